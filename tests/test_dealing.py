"""Rows are dealt so that no task gets more of a large table than of a small one."""

from clickrank.operators.dealing import deal_by
from clickrank.plans import rates


def test_large_tables_get_more_tasks(spark):
    dealt = deal_by(spark.range(20_000), "id", rows_per_task=200)
    assert dealt.rdd.getNumPartitions() == 100
    assert max(len(rows) for rows in dealt.rdd.glom().collect()) < 400


def test_impressions_stay_as_dealt(spark, monkeypatch):
    monkeypatch.setattr(rates, "deal_by", lambda df, key: deal_by(df, key, rows_per_task=200))
    clicks = spark.range(20_000).selectExpr("id AS display_id", "id % 7 AS ad_id", "1 AS clicked")
    assert rates.impressions_with_outcome(clicks).rdd.getNumPartitions() == 100
