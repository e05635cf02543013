"""Seeded sampling that does not depend on how the input is split or ordered.

Every row gets a priority from a seeded 64-bit hash of its values (and of
its copy number among identical rows), so the priorities behave like an
independent uniform draw per row.  An exact sample of ``n`` rows keeps the
``n`` smallest priorities.  Instead of sorting everything, rows are counted
per priority bucket (the top bits of the hash); buckets wholly below the
cut are kept, and only the one bucket that straddles it is ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Priority buckets: 2**20 counts are a small table, and the straddling bucket
# holds about 1 / 2**20 of the rows.
BUCKET_BITS = 20


def _with_copy_numbers(df: DataFrame) -> DataFrame:
    """Give identical rows the copy numbers 0, 1, ... so each copy draws its own priority."""
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return counted.select(*cols, F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1)).alias("_copy"))


def priority(seed: int, columns: Sequence[str]) -> F.Column:
    """Seeded uniform 64-bit priority of a row."""
    return F.xxhash64(F.lit(seed).cast("long"), *[F.col(c) for c in columns])


def sample_rows(df: DataFrame, n: int, seed: int, unique: bool = False, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Exactly ``min(n, rows)`` rows drawn uniformly without replacement.

    Repeated rows are drawn up to as often as they occur.  ``unique=True``
    states that no row repeats, which skips numbering the copies.
    """
    cols = df.columns
    rows = df.withColumn("_copy", F.lit(0).cast("long")) if unique else _with_copy_numbers(df)
    keyed = rows.withColumn("_prio", priority(seed, [*cols, "_copy"])).withColumn(
        "_bucket", F.shiftright("_prio", 64 - bucket_bits)
    )
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = counts.select("_bucket", "_n", F.sum("_n").over(running).alias("_cum"))
    edge = cumulative.where(F.col("_cum") >= n).orderBy("_bucket").limit(1)
    cut_bucket = edge.select("_bucket").scalar()
    still_needed = edge.select(F.lit(n) - (F.col("_cum") - F.col("_n"))).scalar()
    below = keyed.where(cut_bucket.isNull() | (F.col("_bucket") < cut_bucket))
    order = Window.partitionBy("_bucket").orderBy("_prio", *cols, "_copy")
    at_cut = (
        keyed.where(F.col("_bucket") == cut_bucket)
        .withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= still_needed)
        .drop("_rank")
    )
    return below.unionByName(at_cut).select(*cols)


def sample_fraction(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Distinct values of ``key``, each kept with probability ``fraction`` independently."""
    u = F.xxhash64(F.lit(seed).cast("long"), F.col(key)).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return df.select(key).where(F.col(key).isNotNull() & (u < fraction)).distinct()
