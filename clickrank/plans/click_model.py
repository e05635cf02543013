"""How likely an ad is to be clicked in its context, learned from past clicks.

A logistic regression in which every value of every feature has a weight of its own.  Rows with the
same features are counted first, so the optimiser passes over far fewer rows than there are impressions,
and the cluster sums up the gradients of each pass.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.columns import calendar_date, day_of_week, geo_part, month_of_year
from clickrank.operators.dealing import deal_by
from clickrank.operators.joins import broadcast_if_small
from clickrank.sources.storage import TableStore
from clickrank.sources.tables import ClickTables

FEATURES = ("dow", "state", "platform", "month", "advertiser", "ads_shown")

# Penalty on each squared weight, next to the mean loss of a row.
PENALTY = 0.0005


def click_contexts(impressions: DataFrame, display_events: DataFrame, promoted_content: DataFrame, documents_meta: DataFrame, store: TableStore) -> DataFrame:
    """The features of each impression, as text, one row per different context of it, with the number of copies.

    Joined as in the wide training table: a display with two events, an ad with two promoters or a
    page with two entries gives several rows there.  Here ``copies`` counts the equal ones.
    """
    pages = documents_meta.groupBy("document_id").agg(F.count(F.lit(1)).alias("entries")).where("entries > 1")
    pages = broadcast_if_small(store.put("repeated_pages", pages))
    entries = F.coalesce("entries", F.lit(1))
    ads = promoted_content.join(pages, "document_id", "left").groupBy("ad_id", F.col("advertiser_id").alias("advertiser")).agg(F.sum(entries).alias("ad_copies"))
    ads = broadcast_if_small(store.put("ad_advertisers", ads))
    date = calendar_date("timestamp")
    events = display_events.join(pages, "document_id", "left").select(
        "display_id", day_of_week(date).alias("dow"), geo_part("geo_location", 1).alias("state"), "platform", month_of_year(date).alias("month"), entries.alias("event_copies")
    )
    shown = deal_by(impressions, "display_id")  # serves the count and both joins
    sizes = shown.groupBy("display_id").agg(F.count_distinct("ad_id").alias("ads_shown"))
    joined = shown.join(sizes, "display_id").join(events, "display_id", "left").join(ads, "ad_id", "left")
    copies = F.coalesce("event_copies", F.lit(1)) * F.coalesce("ad_copies", F.lit(1))
    # A missing value is a value like others, and an empty text needs a name.
    texts = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("missing")).alias(c) for c in FEATURES]
    return joined.select(*impressions.columns, *texts, copies.alias("copies"))


def fit_click_model(contexts: DataFrame, store: TableStore, penalty: float = PENALTY) -> PipelineModel:
    """Fit the weights that minimise the mean log loss plus ``penalty`` times the sum of their squares.

    ``contexts`` has ``clicked`` (rows with NULL are left out), the features and ``copies``.  The
    distinct values of the features and their weights are held by the driver: there are as many
    as countries, advertisers and so on, however many impressions there are.
    """
    counted = contexts.where("clicked IS NOT NULL").groupBy(*FEATURES, "clicked").agg(F.sum("copies").cast("double").alias("copies"))
    counted = store.put("counted_contexts", counted)
    codes, flags = [f"{c}_code" for c in FEATURES], [f"{c}_flags" for c in FEATURES]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(FEATURES), outputCols=codes, handleInvalid="keep"),
        OneHotEncoder(inputCols=codes, outputCols=flags, dropLast=False, handleInvalid="keep"),
        VectorAssembler(inputCols=flags, outputCol="features"),
        # The estimator halves its penalty term.  Values that it never saw weigh 0.
        LogisticRegression(labelCol="clicked", weightCol="copies", regParam=2 * penalty, standardization=False, maxIter=1000, tol=1e-10),
    ]).fit(counted)


def click_probability(contexts: DataFrame, model: PipelineModel) -> DataFrame:
    """The mean click probability over the contexts of each display and ad."""
    distinct = contexts.groupBy("display_id", "ad_id", *FEATURES).agg(F.sum("copies").alias("copies"))
    scored = model.transform(distinct).select("display_id", "ad_id", "copies", vector_to_array("probability")[1].alias("p"))
    return scored.groupBy("display_id", "ad_id").agg((F.sum(F.col("p") * F.col("copies")) / F.sum("copies")).alias("probability"))


def predict_click_probability(tables: ClickTables, store: TableStore) -> DataFrame:
    """Fit and store the model on training impressions; return the click probability of each one still to be ranked."""
    catalogues = (tables.display_events, tables.promoted_content, tables.documents_meta, store)
    path = store.path("click_model")
    fit_click_model(click_contexts(tables.clicks_train.select("display_id", "ad_id", "clicked"), *catalogues), store).write().overwrite().save(path)
    requests = click_contexts(tables.clicks_test.select("display_id", "ad_id"), *catalogues)
    return click_probability(requests, PipelineModel.load(path))


# ---------------------------------------------------------------- jobs

def run_predict_click_probability(spark: SparkSession, folder: str) -> DataFrame:
    """The click probability of every impression to be ranked."""
    return predict_click_probability(ClickTables(spark, folder), TableStore(spark))
