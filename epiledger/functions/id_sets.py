"""Bitmaps of integer ids, stored as 64-bit words, for exact distinct counts.

Group by :func:`bitmap_word_index`, aggregate :func:`bitmap_bit_mask` with ``bit_or``, then apply
``bit_count`` to count distinct ids. Sequential ids shuffle 64 times fewer rows than ``distinct``
would, and sparse ids shuffle at most as many.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, shiftright

from epiledger.functions.columns import ColumnOrName, as_column


def bitmap_word_index(id_col: ColumnOrName) -> Column:
    """Return the index of the 64-bit word that contains the id's bit."""
    return shiftright(id_col, 6)


def bitmap_bit_mask(id_col: ColumnOrName) -> Column:
    """Return a 64-bit mask with only the id's bit set."""
    bit_position = as_column(id_col).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_position)
