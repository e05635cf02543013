"""Small helpers for column expressions over whole texts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words between spaces, tabs and line breaks.
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


#: Items that are gathered one by one before they are added to those found so far.
BLOCK = 256


def in_blocks(items: Column) -> Column:
    """A list of at least one item cut into lists of ``BLOCK``.

    Adding an item to a list copies the list, so long lists are put together from blocks.
    """
    last = F.floor((F.size(items) - 1) / BLOCK).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(items, i * BLOCK + 1, F.lit(BLOCK)))
