"""Smoothed click-through rates: the baseline a click model is judged against.

Three levels, the finer two from one grouping-sets aggregation:

* ``all``: every impression with a known outcome,
* ``ad``: per ad, its rate shrunk toward the overall rate,
* ``ad_country_platform``: per ad, viewer country and platform, shrunk toward
  the ad's own smoothed rate.

With ``n`` impressions, ``c`` clicks, a parent rate ``p`` and a prior weight
``m`` the smoothed rate is ``(c + m * p) / (n + m)``, so rare ads and rare
segments stay near their parent instead of swinging to 0 or 1.

Counting rules: an impression is one distinct (display, ad) pair, so exact
copies count once; it is clicked when any copy says so, and pairs whose every
copy has a NULL outcome are left out.  A display's country and platform come
from its earliest event row (by time, then platform, then geo path, NULL
first); displays without an event fall into the segment with NULL country and
platform.

Plan shape: impressions are hash-partitioned by display once; the pair
de-duplication and the join with the per-display event both reuse that
partitioning, and the grouping-sets aggregation combines map-side, so an ad
in half of all displays adds partial sums, not a hot shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.functions.columns import geo_part
from clickrank.operators.dealing import deal_by
from clickrank.operators.joins import broadcast_if_small
from clickrank.plans.features import earliest_events
from clickrank.sources.storage import TableStore
from clickrank.sources.tables import ClickTables

# Weight, in impressions, of the parent rate in every smoothed rate.
PRIOR_IMPRESSIONS = 10.0

RATE_COLUMNS = (
    "level", "ad_id", "country", "platform", "impressions", "clicks", "click_rate", "smoothed_rate",
)


def impressions_with_outcome(clicks_train: DataFrame) -> DataFrame:
    """Distinct (display, ad) pairs with ``clicked`` 1 when any copy was clicked; unknown outcomes dropped."""
    return (
        deal_by(clicks_train.select("display_id", "ad_id", "clicked"), "display_id")
        .groupBy("display_id", "ad_id")
        .agg(F.max("clicked").alias("clicked"))
        .where(F.col("clicked").isNotNull())
    )


def ad_click_rates(
    clicks_train: DataFrame,
    display_events: DataFrame,
    store: TableStore,
    prior: float = PRIOR_IMPRESSIONS,
) -> DataFrame:
    """Impressions, clicks, raw and smoothed click rate at the three levels."""
    events = earliest_events(display_events.select("display_id", "timestamp", "platform", "geo_location")).select(
        "display_id", geo_part("geo_location", 1).alias("country"), "platform"
    )
    shown = impressions_with_outcome(clicks_train).join(events, "display_id", "left")
    counts = shown.groupingSets([["ad_id", "country", "platform"], ["ad_id"]], "ad_id", "country", "platform").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).cast("long").alias("impressions"),
        F.sum(F.when(F.col("clicked") > 0, 1).otherwise(0)).cast("long").alias("clicks"),
    )
    counts = store.put("ad_click_counts", counts)

    # A global aggregate over the per-ad rows: always exactly one row, read as numbers.
    overall = counts.where(F.col("_g") == 3).agg(
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("long").alias("impressions"),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("long").alias("clicks"),
    )
    total = overall.first()
    p_all = total["clicks"] / total["impressions"] if total["impressions"] else 0.0

    def smoothed(parent: F.Column) -> F.Column:
        return (F.col("clicks") + F.lit(prior) * parent) / (F.col("impressions") + F.lit(prior))

    raw_rate = F.try_divide(F.col("clicks").cast("double"), F.col("impressions").cast("double"))
    ads = counts.where(F.col("_g") == 3).select(
        F.lit("ad").alias("level"),
        "ad_id",
        F.lit(None).cast("string").alias("country"),
        F.lit(None).cast("string").alias("platform"),
        "impressions",
        "clicks",
        raw_rate.alias("click_rate"),
        smoothed(F.lit(p_all)).alias("smoothed_rate"),
    )
    ads = store.put("ad_click_rates", ads)
    parent = broadcast_if_small(ads.select("ad_id", F.col("smoothed_rate").alias("_parent")))
    segments = (
        counts.where(F.col("_g") == 0)
        .join(parent, "ad_id", "left")
        .select(
            F.lit("ad_country_platform").alias("level"),
            "ad_id",
            "country",
            "platform",
            "impressions",
            "clicks",
            raw_rate.alias("click_rate"),
            smoothed(F.col("_parent")).alias("smoothed_rate"),
        )
    )
    everything = overall.select(
        F.lit("all").alias("level"),
        F.lit(None).cast("long").alias("ad_id"),
        F.lit(None).cast("string").alias("country"),
        F.lit(None).cast("string").alias("platform"),
        "impressions",
        "clicks",
        raw_rate.alias("click_rate"),
        raw_rate.alias("smoothed_rate"),
    )
    return everything.unionByName(ads).unionByName(segments).select(*RATE_COLUMNS)


def smoothed_ad_rates(clicks_train: DataFrame, store: TableStore, prior: float = PRIOR_IMPRESSIONS):
    """Per ad its smoothed click rate, and the overall rate an ad without impressions gets."""
    pairs = impressions_with_outcome(clicks_train)
    per_ad = store.put(
        "ad_click_totals",
        pairs.groupBy("ad_id").agg(
            F.count(F.lit(1)).cast("long").alias("impressions"),
            F.sum(F.when(F.col("clicked") > 0, 1).otherwise(0)).cast("long").alias("clicks"),
        ),
    )
    total = per_ad.agg(
        F.coalesce(F.sum("impressions"), F.lit(0)).alias("impressions"), F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks")
    ).first()
    p_all = total["clicks"] / total["impressions"] if total["impressions"] else 0.0
    rates = per_ad.select(
        "ad_id", ((F.col("clicks") + F.lit(prior) * F.lit(p_all)) / (F.col("impressions") + F.lit(prior))).alias("rate")
    )
    return rates, p_all


# Rates closer than this are equal when ranking, so ties go to the lower ad id.
RATE_DECIMALS = 12


def click_rate_holdout_hits(
    clicks_train: DataFrame, display_events: DataFrame, store: TableStore, holdout_modulus: int = 5
) -> DataFrame:
    """Hit rate and mean reciprocal rank of the clicked ad when candidates are ranked by click rate.

    The same held-out displays as the model's evaluation: display ids that are
    multiples of ``holdout_modulus`` with exactly one distinct clicked ad and
    an event.  Rates are learnt on the other displays; a candidate ranks by
    its smoothed rate (the overall rate for an unseen ad), higher first, ties
    to the lower id.  The clicked ad's position is one plus the candidates
    ahead of it, counted per display without building lists.
    """
    held = F.pmod(F.col("display_id"), F.lit(holdout_modulus)) == 0
    rates, p_all = smoothed_ad_rates(clicks_train.where(~held), store)
    clicks = clicks_train.where(held).select("display_id", "ad_id", "clicked")
    judged = (
        clicks.groupBy("display_id")
        .agg(F.collect_set(F.when(F.col("clicked") == 1, F.col("ad_id"))).alias("_clicked"))
        .where(F.size("_clicked") == 1)
        .select("display_id", F.col("_clicked")[0].alias("clicked_ad"))
        .join(display_events.select("display_id"), "display_id", "left_semi")
    )
    candidates = clicks.select("display_id", "ad_id").distinct().join(judged, "display_id")
    scored = candidates.join(broadcast_if_small(rates), "ad_id", "left").select(
        "display_id", "ad_id", "clicked_ad", F.round(F.coalesce("rate", F.lit(p_all)), RATE_DECIMALS).alias("rate")
    )
    clicked_rate = scored.where(F.col("ad_id") == F.col("clicked_ad")).select(
        "display_id", F.col("rate").alias("_clicked_rate")
    )
    ahead = (F.col("rate") > F.col("_clicked_rate")) | (
        (F.col("rate") == F.col("_clicked_rate")) & (F.col("ad_id") < F.col("clicked_ad"))
    )
    positions = scored.join(clicked_rate, "display_id").groupBy("display_id").agg(
        (F.lit(1) + F.sum(F.when(ahead, 1).otherwise(0))).alias("_rank")
    )
    return positions.agg(
        F.count(F.lit(1)).cast("long").alias("displays"),
        F.coalesce(F.sum(F.when(F.col("_rank") == 1, 1).otherwise(0)), F.lit(0)).cast("long").alias("hits"),
        F.avg(1.0 / F.col("_rank")).alias("mrr"),
    ).select(
        "displays", "hits",
        F.try_divide(F.col("hits").cast("double"), F.col("displays").cast("double")).alias("hit_rate"),
        "mrr",
    )


def run_click_rate_holdout_hits(spark, folder: str) -> DataFrame:
    """The hold-out hit rate and mean reciprocal rank of ranking candidates by their smoothed click rate."""
    t = ClickTables(spark, folder)
    return click_rate_holdout_hits(t.clicks_train, t.display_events, TableStore(spark))


def run_ad_click_rates(spark, folder: str) -> DataFrame:
    """Smoothed click-through rates overall, per ad, and per ad, country and platform."""
    t = ClickTables(spark, folder)
    return ad_click_rates(t.clicks_train, t.display_events, TableStore(spark))
