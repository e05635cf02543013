"""Hourly page views and readers per publisher, kept current as page views arrive.

Each batch stores how often each reader came to each publisher in each hour.  Then the hours that the
batch touched, and only those, are summed up anew from all batches so far, and published.  So readers
are counted exactly, late views correct hours long past, and neither the order of views nor the cut
into batches matters.  Everything a batch writes stands under its number and is replaced if it runs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.columns import event_time
from clickrank.operators.joins import broadcast_if_small
from clickrank.settings import SCHEMAS
from clickrank.sources.storage import TableStore
from clickrank.sources.tables import ClickTables
from clickrank.streaming.jobs import BATCH_BYTES, stream_parquet

READERS = "publisher_id bigint, hour_start timestamp, uuid string, page_views bigint, day date, batch_id bigint"
TRAFFIC = "publisher_id bigint, hour_start timestamp, page_views bigint, viewers bigint, batch_id bigint"


def page_publishers(documents_meta: DataFrame) -> DataFrame:
    """The distinct publishers of each page that has any."""
    return documents_meta.where("publisher_id IS NOT NULL").select("document_id", "publisher_id").distinct()


def count_readers(page_views: DataFrame, publishers: DataFrame) -> DataFrame:
    """Page views of each reader per publisher and UTC hour; the publisher is NULL for pages without one."""
    hour = F.timestamp_seconds(F.floor(F.unix_millis(event_time("timestamp")) / 3_600_000) * 3600)
    placed = page_views.select("document_id", "uuid", hour.alias("hour_start")).join(publishers, "document_id", "left")
    counted = placed.groupBy("publisher_id", "hour_start", "uuid").agg(F.count(F.lit(1)).alias("page_views"))
    return counted.withColumn("day", F.date_from_unix_date(F.floor(F.unix_seconds("hour_start") / 86_400).cast("int")))


def latest_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """The published hours: ``publisher_id, hour_start, page_views, viewers``, each as last corrected."""
    published = spark.read.schema(TRAFFIC).parquet(f"{folder}/traffic")
    last = published.groupBy("publisher_id", "hour_start").agg(F.max_by(F.struct("page_views", "viewers"), "batch_id").alias("last"))
    return last.select("publisher_id", "hour_start", "last.page_views", "last.viewers")


def publish_batch(batch: DataFrame, batch_id: int, publishers: DataFrame, folder: str) -> None:
    """Store the readers of a batch and publish the hours it touched, counted over all batches up to it."""
    spark = batch.sparkSession
    counted = count_readers(batch, publishers).withColumn("batch_id", F.lit(batch_id).cast("long"))
    # Partitions by day and batch: a batch that runs again replaces its own rows only.
    (
        counted.repartition("day", "publisher_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "batch_id").parquet(f"{folder}/readers")
    )
    readers = spark.read.schema(READERS).parquet(f"{folder}/readers").where(F.col("batch_id") <= batch_id)
    mine = readers.where(F.col("batch_id") == batch_id)
    days = [r.day for r in mine.select("day").distinct().collect()]  # a few, named so that only their files are read
    per_reader = readers.where(F.col("day").isin(days)).groupBy("publisher_id", "hour_start", "uuid").agg(
        F.sum("page_views").alias("page_views"), F.max("batch_id").alias("last_batch")
    )
    hours = per_reader.groupBy("publisher_id", "hour_start").agg(
        F.sum("page_views").alias("page_views"), F.count(F.lit(1)).alias("viewers"), F.max("last_batch").alias("last_batch")
    )
    corrected = hours.where(F.col("last_batch") == batch_id).drop("last_batch")
    corrected.write.mode("overwrite").parquet(f"{folder}/traffic/batch_id={batch_id}")


def stream_publisher_traffic(page_views: DataFrame, documents_meta: DataFrame, folder: str) -> DataFrame:
    """Work off all page views that have arrived, publishing corrected hours after each batch.

    ``folder`` holds the checkpoint, the readers and the published hours; the next call goes on from there.
    """
    publishers = broadcast_if_small(page_publishers(documents_meta))
    query = (
        page_views.writeStream.foreachBatch(lambda batch, batch_id: publish_batch(batch, batch_id, publishers, folder))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_traffic(page_views.sparkSession, folder)


# ---------------------------------------------------------------- jobs

def run_stream_publisher_traffic(spark, folder: str) -> DataFrame:
    """Hourly page views and readers per publisher, from page views read as a stream."""
    views = stream_parquet(spark, f"{folder}/page_views_sample.parquet", SCHEMAS["page_views_sample"], bytes_per_batch=BATCH_BYTES)
    return stream_publisher_traffic(views, ClickTables(spark, folder).documents_meta, TableStore(spark).path("publisher_traffic"))
