"""Ranking jobs: scoring context, candidate parsing, scoring and ranked lists.

Plan shape: the requested display events are found with a semi join, turned
into feature contexts and counted per (display, context), so identical
context rows are scored once.  Requests meet their contexts in one join on
``display_id``; candidates are exploded, meet the model in a join on
``ad_id`` (broadcast when the stored model is small, otherwise a shuffle
join whose hot ads adaptive execution splits), and regroup by display on the
partitioning the request join already produced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrank.functions.columns import calendar_date, day_of_week, filled_value, month_of_year, parse_id_list, platform_value
from clickrank.operators import naive_bayes as nb
from clickrank.operators.joins import broadcast_if_small
from clickrank.plans.features import encode_geo
from clickrank.plans.model import TrainingStage, training_stage
from clickrank.sources.csv_io import export_csv, read_csv
from clickrank.settings import SCHEMAS
from clickrank.sources.model_store import load_model
from clickrank.sources.tables import ClickTables


def requested_events(display_events: DataFrame, requests: DataFrame) -> DataFrame:
    """Display events whose display is named in ``requests``, copies kept."""
    ids = requests.select("display_id").where(F.col("display_id").isNotNull()).distinct()
    return display_events.join(ids, "display_id", "left_semi")


def scoring_context(events: DataFrame, countries: DataFrame, provinces: DataFrame) -> DataFrame:
    """Six context columns per event row, NULL filled with 0."""
    date = calendar_date("timestamp")
    e = events.select(
        "display_id", "platform", "geo_location",
        day_of_week(date).alias("dow"), month_of_year(date).alias("month"),
    )
    coded = encode_geo(e, countries, provinces, "left")
    return coded.select(
        "display_id",
        F.coalesce("platform", F.lit("0")).alias("platform"),
        F.coalesce("dow", F.lit(0)).cast("int").alias("dow"),
        F.coalesce("month", F.lit(0)).cast("int").alias("month"),
        F.coalesce("state", F.lit(0)).cast("long").alias("state"),
        F.coalesce("province", F.lit(0)).cast("long").alias("province"),
    )


def context_features(events: DataFrame, countries: DataFrame) -> DataFrame:
    """Per event row: ``display_id`` and the model features ``x_*``."""
    date = calendar_date("timestamp")
    c = broadcast_if_small(countries).select(F.col("state").alias("_country"), F.col("index").alias("_state"))
    e = events.select(
        "display_id", "platform",
        day_of_week(date).alias("_dow"), month_of_year(date).alias("_month"),
        F.split_part("geo_location", F.lit(">"), F.lit(1)).alias("_country"),
    ).join(c, "_country", "left")
    return e.select(
        "display_id",
        filled_value("_dow").alias("x_dow"),
        filled_value("_state").alias("x_state"),
        platform_value("platform").alias("x_platform"),
        filled_value("_month").alias("x_month"),
    )


def requests_with_context(requests: DataFrame, contexts: DataFrame) -> DataFrame:
    """Each request with each of its context rows, or one unmatched row."""
    ctx = contexts.withColumn("matched", F.lit(True))
    joined = requests.select("display_id", "ad_id").join(ctx, "display_id", "left")
    return joined.select(
        "display_id", "ad_id",
        *[F.col(f"x_{n}").alias(n) for n in ("dow", "state", "platform", "month")],
        F.coalesce("matched", F.lit(False)).alias("matched"),
    )


def _model_side(model: DataFrame) -> DataFrame:
    return broadcast_if_small(model).select(F.col("ad_id").alias("_ad"), "log_prior", "log_theta")


def _counted_contexts(contexts: DataFrame) -> DataFrame:
    return contexts.groupBy("display_id", *nb.X).agg(F.count(F.lit(1)).alias("_copies"))


def _sort_key(ascending: bool) -> Column:
    s = F.round(nb.score(), nb.SCORE_DECIMALS)
    known = F.col("log_prior").isNotNull() & s.isNotNull()
    # Known ads sort by score, then id; unknown ones only by their input position.
    return F.when(
        known,
        F.struct(
            F.lit(0).alias("k"), (s if ascending else -s).alias("s"), F.col("_ad").alias("tie"),
            F.col("_pos").alias("pos"), F.col("_ad").alias("ad"),
        ),
    ).otherwise(
        F.struct(
            F.lit(1).alias("k"), F.lit(0.0).alias("s"), F.lit(0).cast("long").alias("tie"),
            F.col("_pos").alias("pos"), F.col("_ad").alias("ad"),
        )
    )


def rank_candidates(
    requests: DataFrame,
    contexts: DataFrame,
    model: DataFrame,
    ascending: bool = False,
    unknown: str = "last",
    candidates: Column | None = None,
) -> DataFrame:
    """Ranked candidate lists, one row per request and context row.

    ``requests`` has ``display_id`` and the candidate text ``ad_id``;
    ``contexts`` has ``display_id`` and ``x_*``.  Known candidates come first
    by descending score (ascending with ``ascending=True``), ties to the
    lower id; unknown ones follow in input order, or are left out with
    ``unknown='drop'``.  Requests without a context keep their text.
    """
    cands = parse_id_list("_text") if candidates is None else candidates
    req = requests.select("display_id", F.col("ad_id").alias("_text"), cands.alias("_cands"))
    # One pass: a request without a context keeps one row with NULL features and
    # no candidates, and its text is passed through unchanged at the end.
    joined = req.join(_counted_contexts(contexts), "display_id", "left")
    exploded = joined.select(
        "display_id", *nb.X, "_copies", "_text",
        F.posexplode_outer(F.when(F.col("_copies").isNotNull(), F.col("_cands"))).alias("_pos", "_ad"),
    )
    scored = exploded.join(_model_side(model), "_ad", "left")
    key = _sort_key(ascending)
    if unknown == "drop":
        key = F.when(key["k"] == 0, key)
    keyed = scored.select("display_id", *nb.X, "_copies", "_text", F.when(F.col("_ad").isNotNull(), key).alias("_key"))
    grouped = keyed.groupBy("display_id", *nb.X, "_copies", "_text").agg(F.collect_list("_key").alias("_keys"))
    ranked_text = F.array_join(F.transform(F.array_sort("_keys"), lambda k: k["ad"].cast("string")), " ")
    text = (
        F.when(F.col("_text").isNull(), F.lit(None).cast("string"))
        .when(F.col("_copies").isNull(), F.col("_text"))
        .otherwise(ranked_text)
    )
    copies = F.coalesce(F.col("_copies"), F.lit(1)).cast("int")
    return grouped.select(
        "display_id", text.alias("ad_id"), F.explode(F.array_repeat(F.lit(0), copies)).alias("_n")
    ).drop("_n")


def score_candidates(requests: DataFrame, contexts: DataFrame, model: DataFrame) -> DataFrame:
    """Every candidate of every request and context row with its log score (NULL if unknown)."""
    req = requests.select("display_id", parse_id_list("ad_id").alias("_cands"))
    joined = req.join(_counted_contexts(contexts), "display_id", "inner")
    exploded = joined.select("display_id", *nb.X, "_copies", F.posexplode("_cands").alias("_pos", "_ad"))
    scored = exploded.join(_model_side(model), "_ad", "left")
    out = scored.select(
        "display_id",
        F.col("_pos").cast("int").alias("position"),
        F.col("_ad").alias("ad_id"),
        F.col("log_prior").isNotNull().alias("known"),
        nb.score().alias("log_score"),
        *nb.X,
        F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int"))).alias("_n"),
    )
    return out.drop("_n")


def candidate_probabilities(requests: DataFrame, contexts: DataFrame, model: DataFrame) -> DataFrame:
    """Posterior of each known candidate, normalised over all model classes."""
    scored = score_candidates(requests, contexts, model).where(F.col("known"))
    norms = nb.context_summary(model, contexts).select(*nb.X, "log_norm")
    return scored.join(norms, list(nb.X), "left").select(
        "display_id", "position", "ad_id", F.exp(F.col("log_score") - F.col("log_norm")).alias("probability")
    )


def known_candidates(requests: DataFrame, model: DataFrame) -> DataFrame:
    """Candidate positions whose ad is a model class."""
    exploded = requests.select("display_id", F.posexplode(parse_id_list("ad_id")).alias("position", "ad_id"))
    classes = broadcast_if_small(model).select("ad_id")
    return exploded.join(classes, "ad_id", "left_semi").select(
        "display_id", F.col("position").cast("int"), "ad_id"
    )


# ---------------------------------------------------------------- the ranking stage

class RankingStage(TrainingStage):
    """Training stage plus the requests, their contexts and the stored model."""

    def requests(self) -> DataFrame:
        return self.tables.sample_submission.select("display_id", "ad_id")

    def contexts(self, countries: DataFrame | None = None) -> DataFrame:
        events = requested_events(self.tables.display_events, self.requests())
        return context_features(events, self.country_dictionary() if countries is None else countries)

    def ranked(self, ascending: bool = False, unknown: str = "last") -> DataFrame:
        stored = self.stored_model()
        return rank_candidates(self.requests(), self.contexts(stored.countries), stored.classes, ascending, unknown)

    def write_ranked(self, ranked: DataFrame, name: str = "submission") -> DataFrame:
        export_csv(ranked, self.store.path(name))
        return read_csv(self.spark, self.store.path(name), SCHEMAS["sample_submission"])


def ranking_stage(spark: SparkSession, folder: str) -> RankingStage:
    return RankingStage(training_stage(spark, folder).tables)


class TrainedStage(TrainingStage):
    """Trains with codes of the places that training displays name, so later requests change nothing."""

    def events_to_code(self) -> DataFrame:
        return self.tables.display_events.join(self.tables.clicks_train.select("display_id"), "display_id", "left_semi")


def rank_with_stored_model(requests: DataFrame, display_events: DataFrame, model_path: str) -> DataFrame:
    """Rank requests with a model stored earlier; only the model, the requests and their events are read."""
    stored = load_model(requests.sparkSession, model_path)
    contexts = context_features(requested_events(display_events, requests), stored.countries)
    return rank_candidates(requests, contexts, stored.classes)


# ---------------------------------------------------------------- jobs

def run_events_for_requests(spark, folder: str) -> DataFrame:
    """Display events of the requested displays."""
    stage = ranking_stage(spark, folder)
    return requested_events(stage.tables.display_events, stage.requests())


def run_scoring_context(spark, folder: str) -> DataFrame:
    """The six context columns of each requested display's events."""
    stage = ranking_stage(spark, folder)
    events = requested_events(stage.tables.display_events, stage.requests())
    return scoring_context(events, stage.country_dictionary(), stage.province_dictionary())


def run_parse_candidate_lists(spark, folder: str) -> DataFrame:
    """Each request's candidate text parsed into ad ids."""
    requests = ranking_stage(spark, folder).requests()
    return requests.select("display_id", parse_id_list("ad_id").alias("candidates"))


def run_requests_with_context(spark, folder: str) -> DataFrame:
    """Each request with its display's feature context, flagged when missing."""
    stage = ranking_stage(spark, folder)
    return requests_with_context(stage.requests(), stage.contexts())


def run_known_candidates(spark, folder: str) -> DataFrame:
    """Candidates that are classes of the trained model."""
    stage = ranking_stage(spark, folder)
    return known_candidates(stage.requests(), stage.model())


def run_score_candidates(spark, folder: str) -> DataFrame:
    """Log score of every candidate in its display's context."""
    stage = ranking_stage(spark, folder)
    return score_candidates(stage.requests(), stage.contexts(), stage.model()).drop(*nb.X)


def run_candidate_probabilities(spark, folder: str) -> DataFrame:
    """Posterior probability of every known candidate."""
    stage = ranking_stage(spark, folder)
    return candidate_probabilities(stage.requests(), stage.contexts(), stage.model())


def run_rank_submission(spark, folder: str) -> DataFrame:
    """Ranked candidate lists, best first, written as header CSV and read back."""
    stage = ranking_stage(spark, folder)
    return stage.write_ranked(stage.ranked())


def run_rank_with_stored_model(spark, folder: str) -> DataFrame:
    """Store a model, then rank the requests from it alone, written as header CSV and read back."""
    trained = TrainedStage(ClickTables(spark, folder))
    trained.model()
    stage = ranking_stage(spark, folder)
    return stage.write_ranked(rank_with_stored_model(stage.requests(), stage.tables.display_events, trained.model_path()))


def run_rank_submission_ascending(spark, folder: str) -> DataFrame:
    """Ranked candidate lists, least likely first."""
    return ranking_stage(spark, folder).ranked(ascending=True)


def run_rank_submission_drop_unknown(spark, folder: str) -> DataFrame:
    """Ranked candidate lists without ads the model has never seen."""
    return ranking_stage(spark, folder).ranked(unknown="drop")
