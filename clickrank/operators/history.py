"""Sums and latest values over everything that happened before a row, also for very active keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Length of the time slots that a key's rows are dealt by, in milliseconds.
SLOT_MS = 3_600_000

# A key with more rows than this is dealt by time slots.
BUSY_ROWS = 100_000


def busy_keys(key: str, *tables: DataFrame, most: int = BUSY_ROWS) -> list:
    """The values of ``key`` with more than ``most`` rows in all ``tables``: at most one for every ``most`` rows."""
    rows = reduce(DataFrame.unionAll, [table.select(key) for table in tables])
    return [r[0] for r in rows.groupBy(key).count().where(F.col("count") > most).collect()]


def by_activity(rows: DataFrame, key: str, busy: list, follow: Callable[[DataFrame, int | None], DataFrame]) -> DataFrame:
    """``follow(rows, slot)`` for the ``busy`` keys, with time slots, and for all others, without.

    Most keys have few rows, which one shuffle brings together.  ``key`` must not be NULL.
    """
    if not busy:
        return follow(rows, None)
    is_busy = F.col(key).isin(busy)
    return follow(rows.where(~is_busy), None).unionByName(follow(rows.where(is_busy), SLOT_MS))


def add_earlier(
    rows: DataFrame, keys: Sequence[str], time: str, sums: Sequence[str] = (), latest: Sequence[str] = (), slot: int | None = SLOT_MS
) -> DataFrame:
    """Add ``earlier_<column>``: its sum, or largest value, over rows with equal keys and a strictly smaller time.

    The columns ``sums`` are summed up (0 without earlier rows), of the columns ``latest`` the
    largest value is taken (NULL without any).  Rows are dealt by key and time slot, and what
    earlier slots of the key bring is added as one row per slot.  So no task ever orders more than a
    slot of one key, however many rows the key has.  ``rows`` are read twice then.  Without a
    ``slot`` all rows of a key are ordered together, after one shuffle, or none if they are
    dealt by some of the keys already.  The time must not be NULL; NULL keys are equal.
    """
    how = {**{c: F.sum for c in sums}, **{c: F.max for c in latest}}
    if slot is None:
        earlier = Window.partitionBy(*keys).orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
        return rows.select(
            *rows.columns,
            *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"earlier_{c}") for c in sums],
            *[F.max(c).over(earlier).alias(f"earlier_{c}") for c in latest],
        )
    dealt = rows.withColumn("_slot", F.floor(F.col(time) / F.lit(slot)))
    slots = dealt.groupBy(*keys, "_slot").agg(*[f(c).alias(c) for c, f in how.items()])
    before = Window.partitionBy(*keys).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = slots.select(*[F.col(k).alias(f"_at_{k}") for k in [*keys, "_slot"]], *[f(c).over(before).alias(f"_carried_{c}") for c, f in how.items()])
    within = Window.partitionBy(*keys, "_slot").orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_at_{k}")) for k in [*keys, "_slot"]])
    found = dealt.join(carried, same).select(
        *rows.columns,
        *[F.col(f"_carried_{c}") for c in how],
        *[f(c).over(within).alias(f"_within_{c}") for c, f in how.items()],
    )
    return found.select(
        *rows.columns,
        *[(F.coalesce(f"_carried_{c}", F.lit(0)) + F.coalesce(f"_within_{c}", F.lit(0))).alias(f"earlier_{c}") for c in sums],
        # Whatever this slot has is later than all that earlier slots have.
        *[F.coalesce(f"_within_{c}", f"_carried_{c}").alias(f"earlier_{c}") for c in latest],
    )
