"""Dense numbering of rows and values in a fixed order, without a single-task sort.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned on the order, numbered inside each range,
and shifted by the row counts of the ranges before it.  Only the per-range
counts (one row per partition) are combined in a single place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrank.sources.storage import TableStore

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def add_row_index(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "index",
    start: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a dense index ``start, start+1, ...`` following ``order``.

    Rows that tie on ``order`` take adjacent indexes in an unspecified order.
    The index column is LONG and comes first.
    """
    n = _partitions(df, num_partitions)
    columns = df.columns
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_rid", F.monotonically_increasing_id()).select(
        *columns,
        F.shiftright("_rid", _POSITION_BITS).alias("_part"),
        F.col("_rid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).alias("_pos"),
    )
    # Stored once: rows and counts must come from the same ranges, whatever Spark plans later.
    tagged = TableStore(df.sparkSession).put("ranged", tagged)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition: a bounded table, safe to broadcast.
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return tagged.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_pos") + F.lit(start)).cast("long").alias(name), *columns
    )


def dense_codes(
    values: DataFrame,
    order: Sequence[Column],
    name: str = "code",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number the distinct rows of ``values`` 1 to n following ``order``."""
    return add_row_index(values.distinct(), order, name=name, start=1, num_partitions=num_partitions)


def take_first(df: DataFrame, n: int, order: Sequence[Column], num_partitions: int | None = None) -> DataFrame:
    """The first ``n`` rows in ``order`` (all rows when there are fewer)."""
    return slice_rows(df, 0, n, order, num_partitions)


def slice_rows(
    df: DataFrame, offset: int, n: int, order: Sequence[Column], num_partitions: int | None = None
) -> DataFrame:
    """Rows ``offset`` to ``offset + n - 1`` (0-based) in ``order``."""
    indexed = add_row_index(df, order, name="_index", num_partitions=num_partitions)
    return indexed.where((F.col("_index") >= offset) & (F.col("_index") < offset + n)).drop("_index")


def add_scan_index(df: DataFrame, name: str = "index", start: int = 0) -> DataFrame:
    """Index rows in the order the input is read (file order for a file scan).

    No shuffle: each input partition is counted, and the index is the row's
    position inside its partition plus the rows of the partitions before it.
    """
    columns = df.columns
    tagged = df.withColumn("_rid", F.monotonically_increasing_id()).select(
        *columns,
        F.shiftright("_rid", _POSITION_BITS).alias("_part"),
        F.col("_rid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).alias("_pos"),
    )
    # Stored once: rows and counts must come from the same ranges, whatever Spark plans later.
    tagged = TableStore(df.sparkSession).put("ranged", tagged)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return tagged.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_pos") + F.lit(start)).cast("long").alias(name), *columns
    )
