"""Prefix scans over array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    concat,
    element_at,
    flatten,
    least,
    lit,
    sequence,
    size,
    sqrt,
)


def scan(
    values: Column,
    init: Callable[[Column], Column],
    step: Callable[[Column, Column], Column],
) -> Column:
    """Return the accumulated state after each element of a non-empty array.

    The first state is ``init(element)`` and each later one is ``step(previous_state, element)``.
    Spark copies an array on every append, so states are accumulated in blocks of about sqrt(n)
    elements. Appending to a single flat array would take quadratic time.
    """
    length = size(values)
    block_size = ceil(sqrt(length)).cast("int")

    def append_state(block: Column, index: Column) -> Column:
        return concat(block, array(step(element_at(block, -1), values[index])))

    def append_block(blocks: Column, start: Column) -> Column:
        last_state = F.slice(element_at(blocks, -1), -1, 1)
        indexes = sequence(start, least(start + block_size, length) - 1)
        block = F.slice(aggregate(indexes, last_state, append_state), 2, block_size)
        return concat(blocks, array(block))

    block_starts = F.filter(
        sequence(lit(1), length, block_size), lambda index: index < length
    )
    return flatten(aggregate(block_starts, array(array(init(values[0]))), append_block))
