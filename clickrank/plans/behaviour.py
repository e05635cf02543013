"""What viewers did before an ad was shown to them, and which ad led them to a page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.operators.history import add_earlier, busy_keys, by_activity
from clickrank.operators.joins import broadcast_if_small
from clickrank.sources.storage import TableStore
from clickrank.sources.tables import ClickTables


def shown_ads(clicks_train: DataFrame, clicks_test: DataFrame, display_events: DataFrame) -> DataFrame:
    """Each ad of each display once, with its viewer and time: ``display_id, ad_id, clicked, uuid, time``.

    A display's event is the one least by time, then viewer.  Without an event both are NULL.
    ``clicked`` is 1 if any row of the pair says so.
    """
    clicked = F.when(F.col("clicked") == 1, 1).otherwise(0).alias("clicked")
    rows = clicks_train.select("display_id", "ad_id", clicked).unionByName(clicks_test.select("display_id", "ad_id", F.lit(0).alias("clicked")))
    # Dealt by display first, which serves the grouping and the join.
    pairs = rows.repartition("display_id").groupBy("display_id", "ad_id").agg(F.max("clicked").alias("clicked"))
    events = display_events.groupBy("display_id").agg(F.min(F.struct("timestamp", "uuid")).alias("e"))
    events = events.select("display_id", "e.uuid", F.col("e.timestamp").alias("time"))
    return pairs.join(events, "display_id", "left")


def viewer_history_features(
    clicks_train: DataFrame, clicks_test: DataFrame, display_events: DataFrame, page_views: DataFrame, promoted_content: DataFrame, store: TableStore
) -> DataFrame:
    """For each shown ad, what its viewer had read, been shown and clicked before that moment.

    Only strictly earlier page views and displays of the same viewer count, wherever their rows
    stand: ``earlier_page_views`` (copies counted), ``earlier_shows`` of this ad, ``earlier_clicks``
    on any ad, and ``ad_page_seen``, whether a page that the ad promotes had been viewed.  All are
    NULL for a display without an event.
    """
    shown = store.put("shown_ads", shown_ads(clicks_train, clicks_test, display_events))
    pages = promoted_content.groupBy("ad_id").agg(F.collect_set("document_id").alias("pages"))
    pages = broadcast_if_small(store.put("pages_of_ads", pages))
    known = shown.where("uuid IS NOT NULL").join(pages, "ad_id", "left").select(
        "uuid", "time", "display_id", "ad_id", "pages", F.col("clicked").alias("clicks"), F.lit(1).alias("shows"), F.lit(0).alias("page_views")
    )
    reads = page_views.select(
        "uuid", F.col("timestamp").alias("time"), F.array("document_id").alias("pages"),
        F.lit(0).alias("clicks"), F.lit(0).alias("shows"), F.lit(1).alias("page_views"),
    )
    before = ["earlier_page_views", "earlier_shows", "earlier_clicks"]

    def follow(activity: DataFrame, slot: int | None) -> DataFrame:
        """All steps keep a viewer's rows together, so that they are dealt once."""
        per_viewer = add_earlier(activity, ["uuid"], "time", sums=["page_views", "clicks"], slot=slot)
        per_ad = add_earlier(per_viewer, ["uuid", "ad_id"], "time", sums=["shows"], slot=slot)
        on_pages = per_ad.select("uuid", "time", "display_id", "ad_id", *before, F.col("page_views").alias("reads"), F.explode_outer("pages").alias("page"))
        per_page = add_earlier(on_pages, ["uuid", "page"], "time", sums=["reads"], slot=slot).where("display_id IS NOT NULL")
        return per_page.groupBy("uuid", "display_id", "ad_id").agg(
            *[F.max(c).cast("long").alias(c) for c in before], (F.max("earlier_reads") > 0).alias("ad_page_seen")
        )

    found = by_activity(known.unionByName(reads, allowMissingColumns=True), "uuid", busy_keys("uuid", display_events, page_views), follow)
    columns = ["display_id", "ad_id", "uuid", *before, "ad_page_seen"]
    return found.select(*columns).unionByName(shown.where("uuid IS NULL").select("display_id", "ad_id", "uuid"), allowMissingColumns=True)


def credit_page_reads(
    clicks_train: DataFrame, clicks_test: DataFrame, display_events: DataFrame, page_views: DataFrame, promoted_content: DataFrame, store: TableStore
) -> DataFrame:
    """Credit each reading of an advertised page to the ad that led there.

    A reading is a viewer, page and time; copies count once.  Of the ads that promote the page and
    were shown to the viewer before, the last one clicked gets the credit, else the last one shown;
    of several at one time, the lowest display and then ad.  ``contact`` says which: 'click', 'show' or 'none'.
    """
    pages = broadcast_if_small(store.put("ad_pages", promoted_content.select("ad_id", "document_id").distinct()))
    advertised = pages.select("document_id").distinct()
    reads = page_views.join(advertised, "document_id", "left_semi").select("uuid", "document_id", F.col("timestamp").alias("time")).distinct()
    place = F.struct("time", (-F.col("display_id")).alias("display"), (-F.col("ad_id")).alias("ad"))
    contacts = shown_ads(clicks_train, clicks_test, display_events).where("uuid IS NOT NULL").join(pages, "ad_id").select(
        "uuid", "document_id", "time", F.when(F.col("clicked") == 1, place).alias("click"), F.when(F.col("clicked") == 0, place).alias("show"), F.lit(False).alias("read")
    )
    both = contacts.unionByName(reads.withColumn("read", F.lit(True)), allowMissingColumns=True)
    found = by_activity(
        both, "uuid", busy_keys("uuid", display_events, page_views),
        lambda rows, slot: add_earlier(rows, ["uuid", "document_id"], "time", latest=["click", "show"], slot=slot),
    ).where("read")
    credited = F.coalesce("earlier_click", "earlier_show")
    return found.select(
        "uuid", "document_id", F.col("time").alias("timestamp"),
        F.when(F.col("earlier_click").isNotNull(), "click").when(F.col("earlier_show").isNotNull(), "show").otherwise("none").alias("contact"),
        (-credited["display"]).alias("display_id"),
        (-credited["ad"]).alias("ad_id"),
    )


# ---------------------------------------------------------------- jobs

def run_viewer_history_features(spark, folder: str) -> DataFrame:
    """What each shown ad's viewer had done before."""
    t = ClickTables(spark, folder)
    return viewer_history_features(t.clicks_train, t.clicks_test, t.display_events, t.page_views_sample, t.promoted_content, TableStore(spark))


def run_credit_page_reads(spark, folder: str) -> DataFrame:
    """The ad that each reading of an advertised page is credited to."""
    t = ClickTables(spark, folder)
    return credit_page_reads(t.clicks_train, t.clicks_test, t.display_events, t.page_views_sample, t.promoted_content, TableStore(spark))
