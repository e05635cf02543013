"""Whole jobs that store, export and reload: CSV export, batched ranking output,
the hand-in file, model storage, clustered impressions and full rebuilds."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickrank.operators import naive_bayes as nb
from clickrank.operators.numbering import add_row_index
from clickrank.plans.features import WIDE_COLUMNS, FeatureStage, impression_subsample
from clickrank.plans.model import TrainingStage
from clickrank.plans.ranking import RankingStage, rank_candidates
from clickrank.plans.samples import sample_displays
from clickrank.settings import SCHEMAS
from clickrank.sources import rankings
from clickrank.sources.csv_io import export_csv, read_csv, read_csv_in_order, read_csv_text, write_single_csv
from clickrank.sources.model_store import load_model, save_model
from clickrank.sources.storage import NamedTables
from clickrank.sources.tables import ClickTables

# Requests per batch of ranked output.
RANKING_BATCH_SIZE = 10_000

# Impressions in a bucket of the clustered table, about 100 MB.
BUCKET_ROWS = 10_000_000

WIDE_SCHEMA = T.StructType(
    [
        T.StructField(c, t)
        for c, t in zip(
            WIDE_COLUMNS,
            [T.LongType(), T.LongType(), T.IntegerType(), T.StringType(), T.IntegerType(), T.IntegerType(),
             T.LongType(), T.LongType(), T.LongType(), T.StringType(), T.LongType(), T.StringType(),
             T.StringType(), T.LongType(), T.LongType(), T.LongType(), T.LongType(), T.StringType(),
             T.StringType()],
        )
    ]
)


def ranking_stage(spark: SparkSession, folder: str) -> RankingStage:
    return RankingStage(ClickTables(spark, folder))


def export_wide_training_csv(stage: FeatureStage) -> DataFrame:
    """Write the wide training table as header CSV and return it read back with its schema."""
    path = stage.store.path("wide_training_set_csv")
    export_csv(stage.stored_wide_training_set(), path)
    return read_csv(stage.spark, path, WIDE_SCHEMA)


def train_model_from_csv(stage: TrainingStage, path: str) -> DataFrame:
    """Fit the model from a header CSV file of training rows, read by column name.

    Only ad_id, dow, state, platform and month are used; lines that cannot
    become features are stored apart with the reason.  The model is stored
    with its dictionaries and settings and returned as read back.
    """
    spark = stage.spark
    rows = read_csv_text(spark, path)
    needed = ("display_id", "ad_id", "dow", "state", "platform", "month")
    rows = rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in needed])
    stage.store.put("rejected_csv_lines", nb.rejected_rows(rows))
    # Stored, as the total needs the counts again and the text would be read twice for them.
    classes = nb.finalize(stage.store.put("csv_class_statistics", nb.class_statistics(nb.accepted_rows(rows))))
    path_model = stage.store.path("model_from_csv")
    save_model(spark, path_model, classes, stage.country_dictionary(), stage.province_dictionary())
    return load_model(spark, path_model).classes


def ranking_batches(ranked: DataFrame, batch_size: int = RANKING_BATCH_SIZE) -> DataFrame:
    """Number the requests by ascending display id and cut them into batches of ``batch_size``."""
    displays = add_row_index(ranked.select("display_id").distinct(), [F.col("display_id").asc()], name="_n")
    batches = displays.select("display_id", F.floor(F.col("_n") / F.lit(batch_size)).cast("int").alias("batch"))
    return ranked.join(batches, "display_id")


def append_ranking_batches(stage: RankingStage, batch_size: int = RANKING_BATCH_SIZE) -> DataFrame:
    """Write ranked lists batch by batch (first replaces, later ones add) and read them back."""
    path = stage.store.path("ranked_batches")
    rankings.write_batches(ranking_batches(stage.ranked(), batch_size), path)
    return rankings.read_rankings(stage.spark, path)


def submission_file(stage: RankingStage) -> DataFrame:
    """Write ranked lists as one CSV file ordered by display and read its data lines back, numbered from 1."""
    spark = stage.spark
    path = write_single_csv(stage.ranked(), stage.store.path("submission.csv"), ["display_id"])
    return read_csv_in_order(spark, path, SCHEMAS["sample_submission"])


def model_roundtrip(stage: TrainingStage) -> DataFrame:
    """Store the model with dictionaries and settings, and return the classes loaded back."""
    stage.model()
    return load_model(stage.spark, stage.model_path()).classes


def cluster_impressions_by_display(stage: FeatureStage, buckets: int | None = None) -> DataFrame:
    """Store impressions bucketed and sorted by display id, for joins and lookups without a shuffle.

    Without a number of ``buckets`` it follows from the number of impressions.  Each bucket is one file.
    """
    name = "clicks_by_display"
    clicks = stage.tables.clicks_train.select("display_id", "ad_id", "clicked")
    buckets = buckets or max(8, math.ceil(clicks.count() / BUCKET_ROWS))
    (
        clicks.repartition(buckets, "display_id")  # deals rows as the buckets do
        .write.mode("overwrite")
        .bucketBy(buckets, "display_id")
        .sortBy("display_id")
        .option("path", stage.store.path(name))
        .saveAsTable(name)
    )
    return stage.spark.table(name)


def rebuild_derived_tables(stage: TrainingStage, tables: NamedTables) -> DataFrame:
    """Rebuild every derived table from the raw tables, replacing the stored ones; report each one's rows."""
    clicks = stage.tables.clicks_train
    built = {
        "topic_lists": stage.topic_lists,
        "category_lists": stage.category_lists,
        "country_dictionary": stage.country_dictionary,
        "province_dictionary": stage.province_dictionary,
        "impression_subsample": lambda: impression_subsample(clicks),
        "sample_displays": lambda: sample_displays(clicks),
        "training_set": stage.training_set,
        "wide_training_set": stage.wide_training_set,
    }
    counts = [(name, tables.put(name, build()).count()) for name, build in built.items()]
    return stage.spark.createDataFrame(counts, "name string, rows bigint")


def end_to_end_ranking(stage: RankingStage) -> DataFrame:
    """Raw tables to ranked lists: dictionaries and tag lists, training table, model, ranking.

    The model learns from the stored training table.
    """
    stage.stored_wide_training_set()
    stored = stage.stored_model()
    ranked = rank_candidates(stage.requests(), stage.contexts(stored.countries), stored.classes)
    return stage.write_ranked(ranked, "end_to_end_submission")


# ---------------------------------------------------------------- jobs

def run_export_wide_training_csv(spark, folder: str) -> DataFrame:
    """The wide training table written as header CSV and read back."""
    return export_wide_training_csv(FeatureStage(ClickTables(spark, folder)))


def run_train_model_from_csv(spark, folder: str) -> DataFrame:
    """The model fitted from the exported training CSV file."""
    stage = TrainingStage(ClickTables(spark, folder))
    export_wide_training_csv(stage)
    return train_model_from_csv(stage, stage.store.path("wide_training_set_csv"))


def run_append_ranking_batches(spark, folder: str) -> DataFrame:
    """Ranked lists written in batches of 10,000 requests and read back."""
    return append_ranking_batches(ranking_stage(spark, folder))


def run_submission_file(spark, folder: str) -> DataFrame:
    """Ranked lists written as one ordered CSV file with one header line."""
    return submission_file(ranking_stage(spark, folder))


def run_model_roundtrip(spark, folder: str) -> DataFrame:
    """The model's class table after storing and loading."""
    return model_roundtrip(TrainingStage(ClickTables(spark, folder)))


def run_cluster_impressions_by_display(spark, folder: str) -> DataFrame:
    """Impressions stored bucketed and sorted by display id."""
    return cluster_impressions_by_display(FeatureStage(ClickTables(spark, folder)))


def run_rebuild_derived_tables(spark, folder: str) -> DataFrame:
    """Every derived table rebuilt and stored, with its row count."""
    return rebuild_derived_tables(TrainingStage(ClickTables(spark, folder)), NamedTables(spark, folder))


def run_end_to_end_ranking(spark, folder: str) -> DataFrame:
    """The whole pipeline from raw tables to ranked lists."""
    return end_to_end_ranking(ranking_stage(spark, folder))
