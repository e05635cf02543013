"""Rows whose key occurs more than once, found without gathering a key's rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_first(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Keep the rows whose ``key`` occurs in several rows, and add the smallest of them.

    ``first`` is the smallest ``order`` tuple among the rows of the key.  The rows are dealt by
    key once; counts and minima and the join back to the rows both use that one shuffle.  Both
    stream through the sorted rows of a key and hold none of them, so a key with a large part
    of all rows takes its task longer, but no more memory.
    """
    dealt = rows.select(key, *order).repartition(key)
    # One column's minimum can be hashed by key; that of several has to be sorted.
    first = F.struct(F.min(order[0]).alias(order[0])) if len(order) == 1 else F.min(F.struct(*order))
    firsts = (
        dealt.groupBy(key)
        .agg(first.alias("first"), F.count(F.lit(1)).alias("n_rows"))
        .where(f"n_rows > 1 AND first.{order[0]} IS NOT NULL")  # reads all columns, as the join does, so they share the shuffle
        .drop("n_rows")
    )
    return dealt.join(firsts, key)
