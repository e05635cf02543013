"""Fixed settings of the click model and its tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Event time offsets are milliseconds after this instant (2016-06-14 03:59:59.998 UTC).
TIME_ORIGIN_MS = 1465876799998

# Model input, in this order: day of week, country code, platform, month.
FEATURES = ("dow", "state", "platform", "month")

# Additive smoothing of the multinomial naive Bayes feature estimates.
ALPHA = 1.0

# Text that marks an unknown platform in display events, and the value it becomes.
UNKNOWN_PLATFORM = "\\N"
UNKNOWN_PLATFORM_VALUE = 4.0

# Separator of geo paths such as 'US>CA>807'.
GEO_SEPARATOR = ">"

# Declared schemas of the raw tables.
SCHEMAS: dict[str, T.StructType] = {
    "clicks_train": T.StructType([
        T.StructField("display_id", T.LongType()),
        T.StructField("ad_id", T.LongType()),
        T.StructField("clicked", T.IntegerType()),
    ]),
    "clicks_test": T.StructType([
        T.StructField("display_id", T.LongType()),
        T.StructField("ad_id", T.LongType()),
    ]),
    "sample_submission": T.StructType([
        T.StructField("display_id", T.LongType()),
        T.StructField("ad_id", T.StringType()),
    ]),
    "display_events": T.StructType([
        T.StructField("display_id", T.LongType()),
        T.StructField("uuid", T.StringType()),
        T.StructField("document_id", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("platform", T.StringType()),
        T.StructField("geo_location", T.StringType()),
    ]),
    "page_views_sample": T.StructType([
        T.StructField("uuid", T.StringType()),
        T.StructField("document_id", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("platform", T.IntegerType()),
        T.StructField("geo_location", T.StringType()),
        T.StructField("traffic_source", T.IntegerType()),
    ]),
    "promoted_content": T.StructType([
        T.StructField("ad_id", T.LongType()),
        T.StructField("document_id", T.LongType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("advertiser_id", T.LongType()),
    ]),
    "documents_meta": T.StructType([
        T.StructField("document_id", T.LongType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("publisher_id", T.LongType()),
        T.StructField("publish_time", T.TimestampType()),
    ]),
    "documents_topics": T.StructType([
        T.StructField("document_id", T.LongType()),
        T.StructField("topic_id", T.LongType()),
        T.StructField("confidence_level", T.DoubleType()),
    ]),
    "documents_categories": T.StructType([
        T.StructField("document_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("confidence_level", T.DoubleType()),
    ]),
    "documents_entities": T.StructType([
        T.StructField("document_id", T.LongType()),
        T.StructField("entity_id", T.StringType()),
        T.StructField("confidence_level", T.DoubleType()),
    ]),
}

RAW_TABLES = tuple(SCHEMAS)
