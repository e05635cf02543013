"""Checks of keys that joins assume to be unique."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Non-NULL values of ``key`` that occur in two or more rows of ``df``."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit(key).alias("key_column"),
            F.col(key).cast("long").alias("key_value"),
            F.col("occurrences").cast("long"),
        )
    )


def assert_unique(df: DataFrame, key: str, what: str) -> None:
    """Fail when a value of ``key`` (NULL included) occurs twice in ``df``."""
    clashes = df.groupBy(key).count().where(F.col("count") > 1).limit(1).collect()
    if clashes:
        raise ValueError(f"{what}: value {clashes[0][key]!r} of {key} has {clashes[0]['count']} codes")
