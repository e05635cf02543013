"""Streaming jobs over files that keep arriving.

Each job reads a file source in bounded micro-batches and keeps its progress
in a checkpoint folder, so a stopped job resumes without skipping or
repeating a file.  Sinks are either Spark's file sink (exactly-once through
its commit log) or ``foreachBatch`` writes keyed by batch id, which replace
their own output when a batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickrank.operators import naive_bayes as nb
from clickrank.operators.joins import broadcast_if_small
from clickrank.plans.features import WIDE_COLUMNS, FeatureStage, event_context
from clickrank.plans.ranking import context_features, rank_candidates, requested_events
from clickrank.settings import SCHEMAS
from clickrank.sources import rankings
from clickrank.sources.csv_io import READ_OPTIONS
from clickrank.sources.storage import TableStore
from clickrank.sources.tables import ClickTables


def stream_csv(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Header CSV files arriving in ``folder``, at most ``files_per_batch`` new files per batch."""
    return (
        spark.readStream.options(**READ_OPTIONS)
        .option("maxFilesPerTrigger", files_per_batch)
        .schema(schema)
        .csv(folder)
    )


_GLOB_CHARACTERS = set("*?[]{}\\")

# Size of the new files in one batch.  Each batch reads the static tables anew, so many small
# files should share one.
BATCH_BYTES = 1 << 30


def stream_parquet(
    spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int = 1, bytes_per_batch: int | None = None
) -> DataFrame:
    """Parquet files arriving at ``path``: a folder, or a single file.

    A batch takes ``files_per_batch`` new files, or with ``bytes_per_batch`` as many as have that size.
    A file source watches folders, so the last part of the path is turned into
    a pattern matching exactly that name ('t.parquet' becomes '[t].parquet');
    a pattern matches a file and a folder alike and lists a folder's files.
    """
    parent, separator, name = path.rstrip("/").rpartition("/")
    if name and not (_GLOB_CHARACTERS & set(name)):
        path = f"{parent}{separator}[{name[0]}]{name[1:]}"
    limit = ("maxFilesPerTrigger", files_per_batch) if bytes_per_batch is None else ("maxBytesPerTrigger", bytes_per_batch)
    return spark.readStream.option(*limit).schema(schema).parquet(path)


def drain(stream: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Append every available batch to a Parquet folder and return the folder's rows."""
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(output)
    )
    query.awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(output)


def enrich_impressions(stage: FeatureStage, impressions: DataFrame) -> DataFrame:
    """Wide training rows of arriving impressions: joins with the static display, ad and page tables."""
    t = stage.tables
    ctx = event_context(
        t.display_events, stage.country_dictionary(), stage.province_dictionary(),
        stage.topic_lists(), stage.category_lists(), t.documents_meta, how="left",
    )
    ads = broadcast_if_small(stage.ad_document_features()).select(
        "ad_id", F.col("advertiser_id").alias("advertiser"),
        "ad_source_id", "ad_publisher_id", "ad_topics", "ad_categories",
    )
    return (
        impressions.select("display_id", "ad_id", "clicked")
        .join(ctx, "display_id", "left")
        .join(ads, "ad_id", "left")
        .select(*WIDE_COLUMNS)
    )


def stream_training_set(stage: FeatureStage, impressions: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Append wide training rows for impressions as they arrive; return all rows written."""
    return drain(enrich_impressions(stage, impressions), output, checkpoint)


def latest_model(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently published model under ``folder``."""
    published = spark.read.parquet(folder)
    last = published.agg(F.max("batch_id")).scalar()
    return published.where(F.col("batch_id") == last).drop("batch_id")


def stream_train_model(stage: FeatureStage, impressions: DataFrame, models: str, checkpoint: str) -> DataFrame:
    """Keep per-ad counts and sums as impressions arrive; publish the model after every batch.

    The state is one row per ad.  Each batch publishes the whole model into
    its own ``batch_id=`` folder, so a replayed batch rewrites the same folder.
    """
    features = nb.accepted_rows(enrich_impressions(stage, impressions))
    statistics = nb.class_statistics(features)

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Kept, as the total needs the counts again and would take them from the stream twice.
        counts = batch.persist()
        nb.finalize(counts).write.mode("overwrite").parquet(f"{models}/batch_id={batch_id}")
        counts.unpersist()

    query = (
        statistics.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_model(stage.spark, models)


def stream_rank_requests(
    stage: FeatureStage, requests: DataFrame, model: DataFrame, countries: DataFrame, output: str, checkpoint: str
) -> DataFrame:
    """Rank requests as they arrive and append each batch's lists, keyed by batch id."""
    spark = stage.spark
    events = stage.tables.display_events
    rankings.ensure_header(spark, output)

    def rank_batch(batch: DataFrame, batch_id: int) -> None:
        contexts = context_features(requested_events(events, batch), countries)
        rankings.write_batch(rank_candidates(batch, contexts, model), output, batch_id)

    query = (
        requests.writeStream.foreachBatch(rank_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return rankings.read_rankings(spark, output)


# ---------------------------------------------------------------- jobs

def _stream_folder(store: TableStore, name: str) -> tuple[str, str]:
    root = store.path(f"streams/{name}")
    return f"{root}/output", f"{root}/checkpoint"


def run_stream_training_set(spark, folder: str) -> DataFrame:
    """Wide training rows built from impressions read as a stream."""
    stage = FeatureStage(ClickTables(spark, folder))
    clicks = stream_parquet(spark, f"{folder}/clicks_train.parquet", SCHEMAS["clicks_train"], bytes_per_batch=BATCH_BYTES)
    output, checkpoint = _stream_folder(stage.store, "training_set")
    return stream_training_set(stage, clicks, output, checkpoint)


def run_stream_train_model(spark, folder: str) -> DataFrame:
    """The model kept current from impressions read as a stream."""
    stage = FeatureStage(ClickTables(spark, folder))
    clicks = stream_parquet(spark, f"{folder}/clicks_train.parquet", SCHEMAS["clicks_train"], bytes_per_batch=BATCH_BYTES)
    output, checkpoint = _stream_folder(stage.store, "train_model")
    return stream_train_model(stage, clicks, output, checkpoint)


def run_stream_rank_requests(spark, folder: str) -> DataFrame:
    """Ranked lists of requests read as a stream, with the stored model."""
    from clickrank.plans.model import TrainingStage

    stage = TrainingStage(ClickTables(spark, folder))
    stored = stage.stored_model()
    requests = stream_parquet(spark, f"{folder}/sample_submission.parquet", SCHEMAS["sample_submission"], bytes_per_batch=BATCH_BYTES)
    output, checkpoint = _stream_folder(stage.store, "rank_requests")
    return stream_rank_requests(stage, requests, stored.classes, stored.countries, output, checkpoint)
