"""Viewer, campaign and page reports against their reference SQL."""

import os
import re
from types import SimpleNamespace

import pytest

from clickrank.operators.dealing import deal_by
from clickrank.plans import audience
from clickrank.plans.reference_sql import reference_sql
from clickrank.sources.storage import TableStore
from tests.compare import assert_same_rows

JOBS = {
    "viewer_visits": audience.run_viewer_visits,
    "campaign_delivery_report": audience.run_campaign_delivery_report,
    "request_shift_report": audience.run_request_shift_report,
    "page_ad_affinity": audience.run_page_ad_affinity,
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, data_root, name, tables):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no folder {tables}")
    assert_same_rows(JOBS[name](spark, folder), reference_sql(name), folder)


def test_pairs_of_pages_are_dealt_and_not_sorted_with_their_tags(spark, monkeypatch, capsys):
    monkeypatch.setattr(audience, "deal_by", lambda df, *keys, rows: deal_by(df, *keys, rows=rows, rows_per_task=8))
    displays = spark.range(800).selectExpr("id AS display_id", "id DIV 40 AS ad_id")
    tags = spark.range(40).selectExpr("id AS document_id", "id % 2 AS topic_id", "id % 2 AS category_id", "IF(id % 2 = 0, 'e', 'E') AS entity_id", "0.5D AS confidence_level")
    tables = SimpleNamespace(
        clicks_train=displays.where("display_id < 400"),
        clicks_test=displays.where("display_id >= 400"),
        display_events=spark.range(800).selectExpr("id AS display_id", "id % 40 AS document_id"),
        promoted_content=spark.range(20).selectExpr("id AS ad_id", "id AS document_id"),
        documents_topics=tags.select("document_id", "topic_id", "confidence_level"),
        documents_categories=tags.select("document_id", "category_id", "confidence_level"),
        documents_entities=tags.select("document_id", "entity_id", "confidence_level"),
    )
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        found = audience.page_ad_affinity(tables, TableStore(spark))
        found.explain()
        rows = found.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = capsys.readouterr().out
    assert not re.search(r"Sort \[(ad_)?document_id", plan)
    assert re.search(r"hashpartitioning\(document_id#\d+L?, 100\)", plan)
    assert len(rows) == 800
    for page, ad_page, *matches in rows:
        assert matches == [1.0 if (page - ad_page) % 2 == 0 else 0.0] * 3
