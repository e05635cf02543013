"""Dictionaries, tag lists, display context and the training tables.

Plan shape: the display events are enriched first (calendar, place codes,
page tags and metadata), the ad catalogue separately (advertiser, promoted
page metadata and tags); impressions then meet the event context in one
shuffle join on ``display_id`` and the ad context in a join on ``ad_id``
that is broadcast when the stored catalogue is small.  Dictionaries and tag
lists are stored tables, so their size is known before they are broadcast.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickrank.functions.columns import calendar_date, day_of_week, event_time, geo_part, month_of_year
from clickrank.operators.joins import broadcast_if_small
from clickrank.operators.keys import assert_unique
from clickrank.operators.lists import code_lists
from clickrank.operators.numbering import dense_codes, take_first
from clickrank.sources.csv_io import export_csv
from clickrank.sources.storage import NamedTables, TableStore
from clickrank.sources.tables import ClickTables

TRAINING_COLUMNS = (
    "display_id", "ad_id", "clicked", "platform", "dow", "month", "ts",
    "state", "province", "addr", "advertiser", "topics", "categories",
)
WIDE_COLUMNS = TRAINING_COLUMNS + (
    "source_id", "publisher_id", "ad_source_id", "ad_publisher_id", "ad_topics", "ad_categories",
)

MODEL_COLUMNS = ("display_id", "ad_id", "clicked", "platform", "dow", "month", "state")

# Working-set size of the feature stage: the first million impressions.
SUBSAMPLE_ROWS = 1_000_000


# ---------------------------------------------------------------- dictionaries

def topic_dictionary(documents_topics: DataFrame) -> DataFrame:
    """Distinct topic ids numbered 1 to n by ascending id, NULL last."""
    return dense_codes(documents_topics.select("topic_id"), [F.col("topic_id").asc_nulls_last()]).select(
        "topic_id", "code"
    )


def category_dictionary(documents_categories: DataFrame) -> DataFrame:
    """Distinct category ids numbered 1 to n by ascending id, NULL last."""
    return dense_codes(documents_categories.select("category_id"), [F.col("category_id").asc_nulls_last()]).select(
        "category_id", "code"
    )


def country_dictionary(display_events: DataFrame) -> DataFrame:
    """Distinct first geo parts numbered 1 to n in binary text order, NULL last."""
    parts = display_events.select(geo_part("geo_location", 1).alias("state"))
    return dense_codes(parts, [F.col("state").asc_nulls_last()], name="index").select("index", "state")


def province_dictionary(display_events: DataFrame) -> DataFrame:
    """Distinct second geo parts numbered 1 to n, NULL last; the country is ignored."""
    parts = display_events.select(geo_part("geo_location", 2).alias("province"))
    return dense_codes(parts, [F.col("province").asc_nulls_last()], name="index").select("index", "province")


def tag_lists(pairs: DataFrame, dictionary: DataFrame, id_column: str, out: str) -> DataFrame:
    """One text list of dictionary codes per document, ascending, repeats kept."""
    coded = pairs.select("document_id", id_column).join(broadcast_if_small(dictionary), id_column)
    return code_lists(coded, "document_id", "code", out)


# ---------------------------------------------------------------- event columns

def split_geo_paths(display_events: DataFrame) -> DataFrame:
    """Each event's geo path with its country, region and area parts."""
    return display_events.select(
        "display_id",
        "geo_location",
        geo_part("geo_location", 1).alias("country"),
        geo_part("geo_location", 2).alias("region"),
        geo_part("geo_location", 3).alias("area"),
    )


def event_calendar(display_events: DataFrame) -> DataFrame:
    """Each event's instant, UTC day of week (0 Sunday) and month."""
    date = calendar_date("timestamp")
    return display_events.select(
        "display_id",
        "timestamp",
        event_time("timestamp").alias("event_time"),
        day_of_week(date).alias("dow"),
        month_of_year(date).alias("month"),
    )


def event_calendar_seconds(display_events: DataFrame) -> DataFrame:
    """Day of week and month with origin plus offset read as seconds (about the year 48421)."""
    date = calendar_date("timestamp", unit="s")
    return display_events.select(
        "display_id",
        "timestamp",
        F.year(date).cast("int").alias("year"),
        day_of_week(date).alias("dow"),
        month_of_year(date).alias("month"),
    )


def earliest_events(display_events: DataFrame) -> DataFrame:
    """One event row per display: least by time, platform and geo path, NULL first."""
    first = Window.partitionBy("display_id").orderBy(
        F.col("timestamp").asc_nulls_first(), F.col("platform").asc_nulls_first(), F.col("geo_location").asc_nulls_first()
    )
    return display_events.withColumn("_r", F.row_number().over(first)).where(F.col("_r") == 1).drop("_r")


def encode_geo(events: DataFrame, countries: DataFrame, provinces: DataFrame, how: str = "left") -> DataFrame:
    """Add ``state`` and ``province`` codes of geo parts 1 and 2.

    Matching is by equal text, so a NULL part never matches.  ``how`` is
    'left' to keep events without a code or 'inner' to drop them.
    """
    c = broadcast_if_small(countries).select(F.col("state").alias("_country"), F.col("index").alias("state"))
    p = broadcast_if_small(provinces).select(F.col("province").alias("_region"), F.col("index").alias("province"))
    with_parts = events.withColumn("_country", geo_part("geo_location", 1)).withColumn(
        "_region", geo_part("geo_location", 2)
    )
    return with_parts.join(c, "_country", how).join(p, "_region", how).drop("_country", "_region")


def encode_event_geo(display_events: DataFrame, countries: DataFrame, provinces: DataFrame) -> DataFrame:
    """Every event with its country and region codes, NULL where none matches."""
    return encode_geo(display_events.select("display_id", "geo_location"), countries, provinces, "left").select(
        "display_id", "state", "province"
    )


def event_context(
    display_events: DataFrame,
    countries: DataFrame,
    provinces: DataFrame,
    topics: DataFrame,
    categories: DataFrame,
    documents_meta: DataFrame | None = None,
    how: str = "left",
) -> DataFrame:
    """Per event row: calendar, place codes, area and the viewed page's tags.

    With ``documents_meta`` the page's source and publisher are added too.
    """
    date = calendar_date("timestamp")
    events = display_events.select(
        "display_id",
        "document_id",
        "platform",
        day_of_week(date).alias("dow"),
        month_of_year(date).alias("month"),
        F.col("timestamp").alias("ts"),
        "geo_location",
        geo_part("geo_location", 3).alias("addr"),
    )
    ctx = encode_geo(events, countries, provinces, how)
    ctx = ctx.join(broadcast_if_small(topics), "document_id", how)
    ctx = ctx.join(broadcast_if_small(categories), "document_id", how)
    if documents_meta is not None:
        meta = documents_meta.select("document_id", "source_id", "publisher_id")
        ctx = ctx.join(broadcast_if_small(meta), "document_id", how)
    return ctx.drop("geo_location")


def ad_document_features(
    promoted_content: DataFrame, documents_meta: DataFrame, topics: DataFrame, categories: DataFrame
) -> DataFrame:
    """Each ad with its promoted page's metadata and tag lists, unmatched parts NULL."""
    meta = documents_meta.select(
        "document_id", F.col("source_id").alias("ad_source_id"), F.col("publisher_id").alias("ad_publisher_id")
    )
    t = topics.select("document_id", F.col("topics").alias("ad_topics"))
    c = categories.select("document_id", F.col("categories").alias("ad_categories"))
    return (
        promoted_content.select("ad_id", "document_id", "advertiser_id")
        .join(meta, "document_id", "left")
        .join(broadcast_if_small(t), "document_id", "left")
        .join(broadcast_if_small(c), "document_id", "left")
        .select("ad_id", "document_id", "advertiser_id", "ad_source_id", "ad_publisher_id", "ad_topics", "ad_categories")
    )


# ---------------------------------------------------------------- the pipeline

class FeatureStage:
    """Builds and stores the derived tables of one folder of raw tables.

    Each derived table is built once per stage and stored, replacing any
    earlier version; later steps read the stored copy.
    """

    def __init__(self, tables: ClickTables, store: TableStore | None = None):
        self.tables = tables
        self.spark = tables.spark
        self.store = store or TableStore(self.spark)
        self._built: dict[str, DataFrame] = {}

    def _stored(self, name: str, build) -> DataFrame:
        if name not in self._built:
            self._built[name] = self.store.put(name, build())
        return self._built[name]

    def prepare(self, ads: bool = True) -> "FeatureStage":
        """Build the dictionaries, tag lists and, with ``ads``, ad features, independent ones at the same time.

        Each is a small job over a catalogue table; submitting independent
        jobs together lets them share the cluster instead of queueing.
        """
        waves = (
            (self.topic_dictionary, self.category_dictionary, self.country_dictionary, self.province_dictionary),
            (self.topic_lists, self.category_lists),
            (self.ad_document_features,) if ads else (),
        )
        with ThreadPoolExecutor(max_workers=4) as pool:
            for wave in waves:
                for future in [pool.submit(step) for step in wave]:
                    future.result()
        return self

    def topic_dictionary(self) -> DataFrame:
        return self._stored("topic_dictionary", lambda: topic_dictionary(self.tables.documents_topics))

    def category_dictionary(self) -> DataFrame:
        return self._stored("category_dictionary", lambda: category_dictionary(self.tables.documents_categories))

    def topic_lists(self) -> DataFrame:
        return self._stored(
            "topic_lists",
            lambda: tag_lists(self.tables.documents_topics, self.topic_dictionary(), "topic_id", "topics"),
        )

    def category_lists(self) -> DataFrame:
        return self._stored(
            "category_lists",
            lambda: tag_lists(
                self.tables.documents_categories, self.category_dictionary(), "category_id", "categories"
            ),
        )

    def events_to_code(self) -> DataFrame:
        """The display events whose countries and regions are numbered."""
        return self.tables.display_events

    def country_dictionary(self) -> DataFrame:
        if "country_dictionary" not in self._built:
            d = self._stored("country_dictionary", lambda: country_dictionary(self.events_to_code()))
            assert_unique(d, "state", "country dictionary")
        return self._built["country_dictionary"]

    def province_dictionary(self) -> DataFrame:
        if "province_dictionary" not in self._built:
            d = self._stored("province_dictionary", lambda: province_dictionary(self.events_to_code()))
            assert_unique(d, "province", "province dictionary")
        return self._built["province_dictionary"]

    def ad_document_features(self) -> DataFrame:
        return self._stored(
            "ad_document_features",
            lambda: ad_document_features(
                self.tables.promoted_content, self.tables.documents_meta, self.topic_lists(), self.category_lists()
            ),
        )

    def impression_subsample(self, n: int = SUBSAMPLE_ROWS) -> DataFrame:
        return self._stored(f"impression_subsample_{n}", lambda: impression_subsample(self.tables.clicks_train, n))

    def training_set(self, impressions: DataFrame | None = None) -> DataFrame:
        """The inner-joined table: only impressions with every part matched."""
        t = self.tables
        self.prepare(ads=False)
        clicks = t.clicks_train if impressions is None else impressions
        ctx = event_context(
            t.display_events, self.country_dictionary(), self.province_dictionary(),
            self.topic_lists(), self.category_lists(), how="inner",
        )
        ads = broadcast_if_small(t.promoted_content.select("ad_id", F.col("advertiser_id").alias("advertiser")))
        return (
            clicks.select("display_id", "ad_id", "clicked")
            .join(ctx, "display_id", "inner")
            .join(ads, "ad_id", "inner")
            .select(*TRAINING_COLUMNS)
        )

    def wide_training_set(self, impressions: DataFrame | None = None) -> DataFrame:
        """Every impression with all optional parts, NULL where a part is missing."""
        t = self.tables
        self.prepare()
        clicks = t.clicks_train if impressions is None else impressions
        ctx = event_context(
            t.display_events, self.country_dictionary(), self.province_dictionary(),
            self.topic_lists(), self.category_lists(), t.documents_meta, how="left",
        )
        ads = broadcast_if_small(self.ad_document_features()).select(
            "ad_id", F.col("advertiser_id").alias("advertiser"),
            "ad_source_id", "ad_publisher_id", "ad_topics", "ad_categories",
        )
        return (
            clicks.select("display_id", "ad_id", "clicked")
            .join(ctx, "display_id", "left")
            .join(ads, "ad_id", "left")
            .select(*WIDE_COLUMNS)
        )

    def model_rows(self) -> DataFrame:
        """The columns a model learns from, with one row for each row of the wide table.

        Pages and ads whose keys repeat multiply rows there.  Here such keys are counted, and the
        joins that only add columns are left out.
        """
        t = self.tables
        pages = t.documents_meta.groupBy("document_id").agg(F.count(F.lit(1)).alias("_pages")).where("_pages > 1")
        pages = broadcast_if_small(self._stored("repeated_pages", lambda: pages))
        promoted = t.promoted_content.select("ad_id", "document_id").join(pages, "document_id", "left")
        ads = promoted.groupBy("ad_id").agg(F.sum(F.coalesce("_pages", F.lit(1))).alias("_ads")).where("_ads > 1")
        ads = broadcast_if_small(self._stored("repeated_ads", lambda: ads))
        countries = broadcast_if_small(self.country_dictionary()).select(F.col("state").alias("_country"), F.col("index").alias("state"))
        date = calendar_date("timestamp")
        events = (
            t.display_events.select(
                "display_id", "document_id", "platform", day_of_week(date).alias("dow"), month_of_year(date).alias("month"),
                geo_part("geo_location", 1).alias("_country"),
            )
            .join(countries, "_country", "left")
            .join(pages, "document_id", "left")
            .drop("document_id", "_country")
        )
        copies = (F.coalesce("_pages", F.lit(1)) * F.coalesce("_ads", F.lit(1))).cast("int")
        return (
            t.clicks_train.select("display_id", "ad_id", "clicked")
            .join(events, "display_id", "left")
            .join(ads, "ad_id", "left")
            .select(*MODEL_COLUMNS, F.explode(F.array_repeat(F.lit(0), copies)).alias("_copy"))
            .drop("_copy")
        )

    def stored_training_set(self) -> DataFrame:
        return self._stored("training_set", self.training_set)

    def stored_wide_training_set(self) -> DataFrame:
        return self._stored("wide_training_set", self.wide_training_set)


def impression_subsample(clicks_train: DataFrame, n: int = SUBSAMPLE_ROWS) -> DataFrame:
    """The first ``n`` impressions by display, ad and click (NULL last)."""
    order = [F.col("display_id").asc(), F.col("ad_id").asc(), F.col("clicked").asc_nulls_last()]
    return take_first(clicks_train.select("display_id", "ad_id", "clicked"), n, order)


# ---------------------------------------------------------------- jobs

def _stage(spark, folder: str) -> FeatureStage:
    return FeatureStage(ClickTables(spark, folder))


def run_topic_dictionary(spark, folder: str) -> DataFrame:
    """Topic ids and their dense codes."""
    return _stage(spark, folder).topic_dictionary()


def run_category_dictionary(spark, folder: str) -> DataFrame:
    """Category ids and their dense codes."""
    return _stage(spark, folder).category_dictionary()


def run_topic_lists(spark, folder: str) -> DataFrame:
    """Per document, its topic codes as one comma-separated text; replaces the stored table."""
    return NamedTables(spark, folder).put("topic_lists", _stage(spark, folder).topic_lists())


def run_category_lists(spark, folder: str) -> DataFrame:
    """Per document, its category codes as one comma-separated text; replaces the stored table."""
    return NamedTables(spark, folder).put("category_lists", _stage(spark, folder).category_lists())


def run_country_dictionary(spark, folder: str) -> DataFrame:
    """Codes of the countries (geo part 1) of all display events; replaces the stored table."""
    return NamedTables(spark, folder).put("country_dictionary", _stage(spark, folder).country_dictionary())


def run_province_dictionary(spark, folder: str) -> DataFrame:
    """Codes of the regions (geo part 2) of all display events; replaces the stored table."""
    return NamedTables(spark, folder).put("province_dictionary", _stage(spark, folder).province_dictionary())


def run_split_geo_paths(spark, folder: str) -> DataFrame:
    """Country, region and area of each display event."""
    return split_geo_paths(ClickTables(spark, folder).display_events)


def run_event_calendar(spark, folder: str) -> DataFrame:
    """Day of week and month of each display event."""
    return event_calendar(ClickTables(spark, folder).display_events)


def run_event_calendar_seconds(spark, folder: str) -> DataFrame:
    """Day of week and month with the time offset read as seconds."""
    return event_calendar_seconds(ClickTables(spark, folder).display_events)


def run_encode_event_geo(spark, folder: str) -> DataFrame:
    """Country and region codes of every display event."""
    stage = _stage(spark, folder)
    return encode_event_geo(stage.tables.display_events, stage.country_dictionary(), stage.province_dictionary())


def run_ad_document_features(spark, folder: str) -> DataFrame:
    """Each ad with its promoted page's metadata and tag lists."""
    return _stage(spark, folder).ad_document_features()


def run_impression_subsample(spark, folder: str) -> DataFrame:
    """The first million impressions in display, ad, click order; replaces the stored table."""
    return NamedTables(spark, folder).put("impression_subsample", impression_subsample(ClickTables(spark, folder).clicks_train))


def run_training_set(spark, folder: str) -> DataFrame:
    """The inner-joined training table; replaces the stored one."""
    return NamedTables(spark, folder).put("training_set", _stage(spark, folder).training_set())


def run_wide_training_set(spark, folder: str) -> DataFrame:
    """The left-joined training table with both pages' features; replaces the stored one and is exported as header CSV."""
    stage = _stage(spark, folder)
    wide = NamedTables(spark, folder).put("wide_training_set", stage.wide_training_set())
    export_csv(wide, stage.store.path("wide_training_set_csv"))
    return wide


def run_subsample_training_set(spark, folder: str) -> DataFrame:
    """The wide training table over the first million impressions only; replaces the stored one."""
    stage = _stage(spark, folder)
    return NamedTables(spark, folder).put("subsample_training_set", stage.wide_training_set(stage.impression_subsample()))
