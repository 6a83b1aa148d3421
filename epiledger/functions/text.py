"""String trimming and name normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    reflect,
    regexp_replace,
    replace,
    translate,
)

from epiledger.functions.columns import ColumnOrName, as_column

# Every code point with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)


def trim(text: ColumnOrName) -> Column:
    """Strip surrounding whitespace. Spark's built-in ``trim`` leaves tabs and no-break spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_empty(value: ColumnOrName) -> Column:
    """Return whether the value is null or an empty string. The result is never null."""
    return coalesce(as_column(value).cast("string"), lit("")) == ""


def standard_name(header: ColumnOrName) -> Column:
    """The column name for a header field: ``GDP ($ per capita)`` is ``gdp__per_capita``.

    Punctuation goes, accents stay, and each inner space becomes one underscore. The combining
    dot that lower-casing a dotted capital I leaves behind stays too.
    """
    cleaned = regexp_replace(header, r"[^\p{L}\p{N}_\p{IsWhite_Space}]", "")
    return translate(trim(lower(cleaned)), " ", "_")


def fold(name: ColumnOrName) -> Column:
    """Normalize a name to unaccented lowercase alphanumerics, replacing ``&`` with ``and``."""
    # Spark has no function for Unicode decomposition, but ships ICU for its collations.
    decomposed = reflect(
        lit("com.ibm.icu.text.Normalizer"),
        lit("decompose"),
        coalesce(name, lit("")),
        lit(False),
    )
    normalized = replace(lower(decomposed), lit("&"), lit("and"))
    return regexp_replace(normalized, r"[^\p{L}\p{Nd}]", "")
