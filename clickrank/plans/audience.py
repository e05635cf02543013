"""Reports on viewers, campaigns and pages: visits, delivery, drift and how well ads fit their page."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrank.functions.columns import calendar_date, day_of_week, geo_part, month_of_year
from clickrank.operators.dealing import deal_by
from clickrank.operators.joins import broadcast_if_small
from clickrank.operators.numbering import dense_codes
from clickrank.sources.storage import TableStore
from clickrank.sources.tables import ClickTables

# A pause longer than this ends a visit.
VISIT_GAP_MS = 1_800_000

SHIFT_FEATURES = ("platform", "country", "dow", "month", "document_id", "uuid", "ad_id")


def clicks_per_display(clicks_train: DataFrame) -> DataFrame:
    """Distinct clicked ads of each display that has any."""
    return clicks_train.where("clicked = 1").select("display_id", "ad_id").distinct().groupBy("display_id").agg(F.count("ad_id").alias("clicks"))


def viewer_visits(
    page_views: DataFrame, display_events: DataFrame, clicks_train: DataFrame, store: TableStore, gap: int = VISIT_GAP_MS
) -> DataFrame:
    """Each viewer's activity cut into visits wherever it pauses for more than ``gap`` ms.

    Activity within one slot of ``gap`` ms always belongs to one visit, so it is summed up per
    slot first.  What is ordered per viewer is then a row per slot, however active the viewer.
    """
    slot = F.floor(F.col("timestamp") / F.lit(gap)).alias("slot")
    activity = page_views.select("uuid", "timestamp", slot, F.lit(1).alias("viewed")).unionByName(
        display_events.select("uuid", "timestamp", slot, F.lit(0).alias("viewed"))
    )
    slots = activity.groupBy("uuid", "slot").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.sum("viewed").alias("page_views")
    )
    in_time = Window.partitionBy("uuid").orderBy("slot")
    pause = F.col("first") - F.lag("last").over(in_time)
    marked = slots.withColumn("starts", F.when(pause <= gap, 0).otherwise(1))
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slots = store.put("visit_slots", marked.withColumn("visit", F.sum("starts").over(so_far)).drop("starts"))

    shown = display_events.select("uuid", slot, "display_id").distinct().join(slots.select("uuid", "slot", "visit"), ["uuid", "slot"])
    displays = (
        shown.select("uuid", "visit", "display_id").distinct()
        .join(clicks_per_display(clicks_train), "display_id", "left")
        .groupBy("uuid", "visit")
        .agg(F.count("display_id").alias("displays"), F.sum("clicks").alias("clicks"))
    )
    visits = slots.groupBy("uuid", "visit").agg(
        F.min("first").alias("visit_start"), F.max("last").alias("visit_end"), F.sum("page_views").alias("page_views")
    )
    return visits.join(displays, ["uuid", "visit"], "left").select(
        "uuid", "visit_start", "visit_end", "page_views",
        F.coalesce("displays", F.lit(0)).cast("long").alias("displays"),
        F.coalesce("clicks", F.lit(0)).cast("long").alias("clicks"),
    )


def campaign_delivery_report(
    clicks_train: DataFrame, display_events: DataFrame, promoted_content: DataFrame, store: TableStore
) -> DataFrame:
    """Impressions, viewers, clicks and click rate per campaign and day, per campaign, and overall.

    Counts are kept per viewer until the last step, so distinct viewers need no lists.
    """
    first = display_events.groupBy("display_id").agg(F.min(F.struct("timestamp", "uuid")).alias("e"))
    events = first.select("display_id", calendar_date("e.timestamp").alias("day"), "e.uuid")
    pairs = clicks_train.groupBy("display_id", "ad_id").agg(F.max(F.when(F.col("clicked") == 1, 1).otherwise(0)).alias("clicked"))
    shown = pairs.join(events, "display_id", "left").groupBy("ad_id", "day", "uuid").agg(
        F.count(F.lit(1)).alias("impressions"), F.sum("clicked").alias("clicks")
    )
    shown = store.put("shown_per_viewer", shown)
    campaigns = broadcast_if_small(store.put("ad_campaigns", promoted_content.select("ad_id", "campaign_id").distinct()))
    in_campaigns = shown.join(campaigns, "ad_id", "left")

    def delivered(rows: DataFrame, level: str, *keys: str) -> DataFrame:
        sums = [F.sum(c).alias(c) for c in ("impressions", "clicks")]
        found = rows.groupBy(*keys, "uuid").agg(*sums).groupBy(*keys).agg(*sums, F.count("uuid").alias("viewers"))
        return found.select(
            F.lit(level).alias("level"),
            (F.col("campaign_id") if "campaign_id" in keys else F.lit(None).cast("long")).alias("campaign_id"),
            (F.col("day") if "day" in keys else F.lit(None).cast("date")).alias("day"),
            F.coalesce("impressions", F.lit(0)).cast("long").alias("impressions"),
            "viewers",
            F.coalesce("clicks", F.lit(0)).cast("long").alias("clicks"),
            F.try_divide(F.col("clicks").cast("double"), F.col("impressions").cast("double")).alias("click_rate"),
        )

    return (
        delivered(in_campaigns, "day", "campaign_id", "day")
        .unionByName(delivered(in_campaigns, "campaign", "campaign_id"))
        .unionByName(delivered(shown, "total"))
    )


def request_shift_report(clicks_train: DataFrame, clicks_test: DataFrame, display_events: DataFrame, store: TableStore) -> DataFrame:
    """How far the values of each feature differ between training displays and those to be ranked."""

    def sided(columns: list[str]) -> DataFrame:
        sides = [clicks.select(*columns).distinct().withColumn("training", F.lit(side)) for clicks, side in ((clicks_train, 1), (clicks_test, 0))]
        return sides[0].unionByName(sides[1])

    date = calendar_date("timestamp")
    values = {
        "platform": F.col("platform"), "country": geo_part("geo_location", 1), "dow": day_of_week(date),
        "month": month_of_year(date), "document_id": F.col("document_id"), "uuid": F.col("uuid"),
    }
    listed = F.explode(F.array(*[F.struct(F.lit(name).alias("feature"), value.cast("string").alias("value")) for name, value in values.items()]))
    events = display_events.join(sided(["display_id"]), "display_id").select("training", listed.alias("v")).select("training", "v.*")
    ads = sided(["display_id", "ad_id"]).select("training", F.lit("ad_id").alias("feature"), F.col("ad_id").cast("string").alias("value"))
    counts = store.put("feature_values", events.unionByName(ads).groupBy("feature", "value").agg(
        F.sum("training").alias("t"), F.sum(1 - F.col("training")).alias("r")
    ))
    totals = counts.groupBy("feature").agg(F.sum("t").alias("training_rows"), F.sum("r").alias("request_rows"))
    share_t = F.try_divide(F.col("t").cast("double"), F.col("training_rows"))
    share_r = F.try_divide(F.col("r").cast("double"), F.col("request_rows"))
    shifts = counts.join(F.broadcast(totals), "feature").groupBy("feature", "training_rows", "request_rows").agg(
        (F.sum(F.abs(share_t - share_r)) / 2).alias("distance"),
        F.sum(F.when(F.col("training_rows") > 0, F.when(F.col("t") == 0, share_r).otherwise(share_r * 0))).alias("unseen_share"),
    )
    features = display_events.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, SHIFT_FEATURES))).alias("feature"))
    return features.join(shifts, "feature", "left").select(
        "feature", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("training_rows", "request_rows")], "distance", "unseen_share"
    )


def _page_tags(kinds: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per page and kind its tags with their highest confidence, ordered by tag."""

    def listed(kind: str, tags: DataFrame, tag: str) -> DataFrame:
        highest = tags.groupBy("document_id", tag).agg(F.max("confidence_level").alias("weight"))
        return highest.select("document_id", F.struct(F.col(tag), "weight").alias(kind))

    entries = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [listed(kind, *source) for kind, source in kinds.items()])
    return entries.groupBy("document_id").agg(*[F.map_from_entries(F.array_sort(F.collect_list(kind))).alias(kind) for kind in kinds])


def _cosine(a: Column, b: Column) -> Column:
    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda s, v: s + v)

    def squared(tags: Column) -> Column:
        return total(F.transform(F.map_values(tags), lambda w: w * w))

    shared = total(F.transform(F.sort_array(F.array_intersect(F.map_keys(a), F.map_keys(b))), lambda k: a[k] * b[k]))
    lengths = squared(a) * squared(b)
    return F.when(lengths > 0, shared / F.sqrt(lengths))


def page_ad_affinity(tables: ClickTables, store: TableStore) -> DataFrame:
    """Cosine similarity of topics, categories and entities of each page and each page advertised on it.

    Impressions shrink to distinct pages and ads before the advertised pages are looked up.
    Pairs that carry a page's tags are many times larger than the tags themselves, so tasks
    keep the smaller side of each join in memory and let the pairs pass by; a sorting join
    would collect them.
    """
    shown = tables.clicks_train.select("display_id", "ad_id").unionByName(tables.clicks_test.select("display_id", "ad_id"))
    impressions = shown.count()
    events = tables.display_events.select("display_id", "document_id")
    on_pages = shown.join(events.hint("shuffle_hash"), "display_id").select("document_id", "ad_id")
    on_pages = deal_by(on_pages, "document_id", "ad_id", rows=impressions).distinct()
    advertised = tables.promoted_content.select("ad_id", F.col("document_id").alias("ad_document_id"))
    pairs = on_pages.join(advertised.hint("shuffle_hash"), "ad_id").select("document_id", "ad_document_id")
    pairs = deal_by(pairs, "document_id", rows=impressions).distinct()

    # Entities go by number, in the order of their ids: every pair carries them.
    codes = store.put("entity_codes", dense_codes(tables.documents_entities.select("entity_id"), [F.col("entity_id")]))
    kinds = {
        "topic": (tables.documents_topics, "topic_id"),
        "category": (tables.documents_categories, "category_id"),
        "entity": (tables.documents_entities.join(codes, "entity_id"), "code"),
    }
    page_tags = store.put("page_tags", _page_tags(kinds))
    for page, tags in (("document_id", "viewed"), ("ad_document_id", "advertised")):
        found = page_tags.select(F.col("document_id").alias(page), F.struct(*kinds).alias(tags))
        pairs = pairs.join(found.hint("shuffle_hash"), page, "left")
    return pairs.select(
        "document_id", "ad_document_id", *[_cosine(F.col(f"viewed.{kind}"), F.col(f"advertised.{kind}")).alias(f"{kind}_match") for kind in kinds]
    )


# ---------------------------------------------------------------- jobs

def run_viewer_visits(spark, folder: str) -> DataFrame:
    """Visits of every viewer with what was read, shown and clicked."""
    t = ClickTables(spark, folder)
    return viewer_visits(t.page_views_sample, t.display_events, t.clicks_train, TableStore(spark))


def run_campaign_delivery_report(spark, folder: str) -> DataFrame:
    """What each campaign delivered per day and in total."""
    t = ClickTables(spark, folder)
    return campaign_delivery_report(t.clicks_train, t.display_events, t.promoted_content, TableStore(spark))


def run_request_shift_report(spark, folder: str) -> DataFrame:
    """How far the displays to be ranked differ from the training displays."""
    t = ClickTables(spark, folder)
    return request_shift_report(t.clicks_train, t.clicks_test, t.display_events, TableStore(spark))


def run_page_ad_affinity(spark, folder: str) -> DataFrame:
    """How closely each advertised page matches the pages it is shown on."""
    return page_ad_affinity(ClickTables(spark, folder), TableStore(spark))
