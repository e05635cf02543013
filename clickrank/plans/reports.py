"""Data-quality reports and the hold-out evaluation of the ranking."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.functions.columns import geo_part
from clickrank.operators import naive_bayes as nb
from clickrank.operators.joins import broadcast_if_small
from clickrank.operators.keys import duplicate_keys
from clickrank.plans.features import FeatureStage, earliest_events
from clickrank.plans.model import training_stage
from clickrank.plans.ranking import context_features, rank_candidates
from clickrank.sources.tables import ClickTables

# Keys that the joins assume to be unique: (table, key column).
CHECKED_KEYS = (
    ("display_events", "display_id"),
    ("promoted_content", "ad_id"),
    ("documents_meta", "document_id"),
    ("sample_submission", "display_id"),
)

# Reasons an impression misses the inner-joined training table, in the order checked.
UNMATCHED_REASONS = ("no_event", "no_ad", "no_topics", "no_categories", "no_country", "no_region")


def duplicate_key_report(tables: ClickTables) -> DataFrame:
    """Key values occurring in two or more rows where one row per key is assumed."""
    parts = [duplicate_keys(getattr(tables, t), k, t) for t, k in CHECKED_KEYS]
    return reduce(DataFrame.unionByName, parts)


def unmatched_impressions_report(stage: FeatureStage) -> DataFrame:
    """Impressions per reason they miss the inner-joined training table ('matched' when none)."""
    t = stage.tables
    topics = broadcast_if_small(stage.topic_lists().select("document_id", F.lit(True).alias("_t")))
    categories = broadcast_if_small(stage.category_lists().select("document_id", F.lit(True).alias("_c")))
    per_event = (
        t.display_events.select("display_id", "document_id", "geo_location")
        .join(topics, "document_id", "left")
        .join(categories, "document_id", "left")
    )
    per_display = per_event.groupBy("display_id").agg(
        F.bool_or(F.coalesce("_t", F.lit(False))).alias("has_topics"),
        F.bool_or(F.coalesce("_c", F.lit(False))).alias("has_categories"),
        F.bool_or(geo_part("geo_location", 1).isNotNull()).alias("has_country"),
        F.bool_or(geo_part("geo_location", 2).isNotNull()).alias("has_region"),
        F.lit(True).alias("has_event"),
    )
    ads = broadcast_if_small(
        t.promoted_content.select("ad_id").where(F.col("ad_id").isNotNull()).distinct().withColumn("has_ad", F.lit(True))
    )
    joined = t.clicks_train.select("display_id", "ad_id").join(per_display, "display_id", "left").join(ads, "ad_id", "left")
    reason = (
        F.when(F.col("has_event").isNull(), "no_event")
        .when(F.col("has_ad").isNull(), "no_ad")
        .when(~F.col("has_topics"), "no_topics")
        .when(~F.col("has_categories"), "no_categories")
        .when(~F.col("has_country"), "no_country")
        .when(~F.col("has_region"), "no_region")
        .otherwise("matched")
    )
    return joined.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).cast("long").alias("impressions"))


def holdout_top_ad_hits(stage, holdout_modulus: int = 5, clicked_only: bool = False) -> DataFrame:
    """Hit rate and mean reciprocal rank of the clicked ad on held-out displays.

    The model learns from displays whose id is not a multiple of
    ``holdout_modulus``; with ``clicked_only`` from their clicked impressions
    only, so it predicts the clicked ad rather than the shown one.  A held-out display has exactly one distinct clicked
    ad and an event; its candidates are its distinct ads in ascending order,
    ranked in the context of its earliest event row.
    """
    t = stage.tables
    held = F.pmod(F.col("display_id"), F.lit(holdout_modulus)) == 0
    rows = stage.training_rows().where(~held)
    if clicked_only:
        rows = rows.where(F.col("clicked") == 1)
    model = stage.store.put("holdout_model", nb.fit(nb.accepted_rows(rows)))

    clicks = t.clicks_train.where(held)
    per_display = clicks.groupBy("display_id").agg(
        F.array_sort(F.collect_set("ad_id")).alias("_cands"),
        F.collect_set(F.when(F.col("clicked") == 1, F.col("ad_id"))).alias("_clicked"),
    ).where(F.size("_clicked") == 1)
    events = earliest_events(t.display_events.where(held)).join(per_display.select("display_id"), "display_id", "left_semi")
    contexts = context_features(events, stage.country_dictionary())
    requests = per_display.join(events.select("display_id"), "display_id", "left_semi").select(
        "display_id", F.array_join(F.col("_cands").cast("array<string>"), " ").alias("ad_id"), "_cands", "_clicked"
    )
    ranked = rank_candidates(requests, contexts, model, candidates=F.col("_cands"))
    judged = ranked.join(requests.select("display_id", F.col("_clicked")[0].alias("_clicked_ad")), "display_id").select(
        F.array_position(F.split("ad_id", " ").cast("array<bigint>"), F.col("_clicked_ad")).alias("_rank")
    )
    return judged.agg(
        F.count(F.lit(1)).cast("long").alias("displays"),
        F.coalesce(F.sum(F.when(F.col("_rank") == 1, 1).otherwise(0)), F.lit(0)).cast("long").alias("hits"),
        F.avg(1.0 / F.col("_rank")).alias("mrr"),
    ).select(
        "displays", "hits",
        F.try_divide(F.col("hits").cast("double"), F.col("displays").cast("double")).alias("hit_rate"),
        "mrr",
    )

# ---------------------------------------------------------------- jobs

def run_duplicate_key_report(spark, folder: str) -> DataFrame:
    """Repeated key values of the tables joined on them."""
    return duplicate_key_report(ClickTables(spark, folder))


def run_unmatched_impressions_report(spark, folder: str) -> DataFrame:
    """Impressions the inner-joined training table drops, by first missing part."""
    return unmatched_impressions_report(FeatureStage(ClickTables(spark, folder)))


def run_holdout_top_ad_hits(spark, folder: str) -> DataFrame:
    """How often the clicked ad of a held-out display ranks first, and its mean reciprocal rank."""
    return holdout_top_ad_hits(training_stage(spark, folder))


def run_clicked_model_holdout_hits(spark, folder: str) -> DataFrame:
    """The hold-out hit rate and mean reciprocal rank of a model fitted on clicked impressions only."""
    return holdout_top_ad_hits(training_stage(spark, folder), clicked_only=True)
