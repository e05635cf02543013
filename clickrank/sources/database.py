"""Relational databases through Spark's JDBC source.

The library's own jobs keep their tables in Parquet; these helpers are for
deployments that load display events into, or read scoring context from, a
relational database.  Reads can be split over a numeric column so that many
tasks fetch ranges in parallel, and filters on the returned DataFrame reach
the database as WHERE clauses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None, partitions: int | None = None) -> None:
    """Replace database table ``table`` with the rows and schema of ``df``."""
    out = df if partitions is None else df.repartition(partitions)
    out.write.mode("overwrite").jdbc(url, table, properties=properties or {})


def read_table(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Read a table, or ``(SELECT ...) AS alias``, optionally split over ``partition_column``."""
    if partition_column is None:
        return spark.read.jdbc(url, table_or_query, properties=properties or {})
    return spark.read.jdbc(
        url,
        table_or_query,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=partitions,
        properties=properties or {},
    )
