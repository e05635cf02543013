"""Ranked-list output written batch by batch, safe to retry.

Layout: ``<out>/batch=<k>/part-*.csv`` holds batch ``k`` without header
lines, and ``<out>/batch=-1/`` holds the one header line ``display_id,ad_id``.
Writing a batch replaces only that batch's folder, so a batch written again
after a failure leaves one copy of its rows, and all batches of a job can be
written by one distributed job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickrank.settings import SCHEMAS
from clickrank.sources.csv_io import READ_OPTIONS, WRITE_OPTIONS

HEADER_BATCH = -1
COLUMNS = ("display_id", "ad_id")


def _write(df: DataFrame, path: str, mode: str) -> None:
    (
        df.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .options(**{**WRITE_OPTIONS, "header": "false"})
        .csv(path)
    )


def start_output(spark: SparkSession, path: str) -> None:
    """Replace any earlier output with an empty one holding only the header line."""
    spark.createDataFrame([(",".join(COLUMNS), HEADER_BATCH)], "line string, batch int").write.mode(
        "overwrite"
    ).partitionBy("batch").text(path)


def ensure_header(spark: SparkSession, path: str) -> None:
    """Write the header line, creating the output if needed; written batches are kept.

    Only the header folder is replaced, so a restarted stream can call this
    again without losing the batches it wrote before.
    """
    spark.createDataFrame([(",".join(COLUMNS), HEADER_BATCH)], "line string, batch int").write.mode(
        "overwrite"
    ).option("partitionOverwriteMode", "dynamic").partitionBy("batch").text(path)


def write_batch(df: DataFrame, path: str, batch: int) -> None:
    """Write (or rewrite) one batch of ranked lists; other batches are left as they are."""
    _write(df.select(*COLUMNS).withColumn("batch", F.lit(batch)), path, "overwrite")


def write_batches(df: DataFrame, path: str, batch_column: str = "batch") -> None:
    """Replace the output with all batches of ``df`` in one job, keyed by ``batch_column``."""
    start_output(df.sparkSession, path)
    _write(df.select(*COLUMNS, F.col(batch_column).cast("int").alias("batch")), path, "overwrite")


def read_rankings(spark: SparkSession, path: str) -> DataFrame:
    """All written rows, parsed with the declared schema; the header line is skipped.

    Ranked texts may hold line breaks, so each file is read whole; a batch has many files.
    """
    schema = T.StructType([*SCHEMAS["sample_submission"].fields, T.StructField("batch", T.IntegerType())])
    written = spark.read.options(**{**READ_OPTIONS, "header": "false", "lineSep": "\n"}).schema(schema).csv(path)
    return written.where(F.col("batch") != HEADER_BATCH).select(*COLUMNS)
