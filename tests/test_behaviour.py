"""Behaviour before an ad: against reference SQL on whole tables, and against small cases worked out by hand."""

import os

import pytest

from clickrank.operators.history import add_earlier, busy_keys
from clickrank.plans import behaviour
from clickrank.plans.reference_sql import reference_sql
from clickrank.settings import SCHEMAS
from clickrank.sources.storage import TableStore
from tests.compare import assert_same_rows

JOBS = {"viewer_history_features": behaviour.run_viewer_history_features, "credit_page_reads": behaviour.run_credit_page_reads}
HOUR = 3_600_000


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, data_root, name, tables):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no folder {tables}")
    assert_same_rows(JOBS[name](spark, folder), reference_sql(name), folder)


def test_earlier_rows_across_time_slots(spark):
    times = [0, 5, 5, HOUR - 1, HOUR, HOUR, 9 * HOUR, 9 * HOUR + 1]
    rows = spark.createDataFrame([("a", t, i + 1) for i, t in enumerate(times)] + [("b", 7, 100)], "key string, time long, n int")
    found = add_earlier(rows.selectExpr("*", "n AS last"), ["key"], "time", sums=["n"], latest=["last"])
    expected = [(i + 1, sum(j + 1 for j, u in enumerate(times) if u < t), max((j + 1 for j, u in enumerate(times) if u < t), default=None)) for i, t in enumerate(times)]
    assert sorted((r.n, r.earlier_n, r.earlier_last) for r in found.collect()) == [*expected, (100, 0, None)]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_busy_viewers_get_the_same_rows(spark, sf001, name, monkeypatch):
    monkeypatch.setattr(behaviour, "busy_keys", lambda key, *tables: busy_keys(key, *tables, most=20))
    assert_same_rows(JOBS[name](spark, sf001), reference_sql(name), sf001)


def test_viewers_are_dealt_once(spark, tables):
    found = behaviour.viewer_history_features(*tables, TableStore(spark))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.fixture(scope="module")
def tables(spark):
    """Viewer v sees ads 1 and 2 at time 10, ad 1 at 20 and 30; two displays share time 20; display 5 has no event."""
    return [
        spark.createDataFrame([(1, 1, 1), (1, 1, 1), (1, 2, 0), (2, 1, None), (3, 2, 1), (5, 1, 1)], SCHEMAS["clicks_train"]),
        spark.createDataFrame([(4, 1)], SCHEMAS["clicks_test"]),
        spark.createDataFrame(
            [(4, "v", 9, 30, "1", None), (1, "v", 9, 10, "1", None), (2, "v", 9, 20, "1", None), (2, "w", 9, 25, "1", None), (3, "v", 9, 20, "1", None)],
            SCHEMAS["display_events"],
        ),
        spark.createDataFrame([("v", 70, 30, 1, None, 1), ("v", 70, 15, 1, None, 1), ("v", 70, 15, 1, None, 1), ("w", 70, 1, 1, None, 1)], SCHEMAS["page_views_sample"]),
        spark.createDataFrame([(1, 70, 1, 1), (2, 71, 1, 1), (1, 72, 2, 2)], SCHEMAS["promoted_content"]),
    ]


def test_only_strictly_earlier_behaviour_counts(spark, tables):
    found = behaviour.viewer_history_features(*tables, TableStore(spark))
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 1, "v", 0, 0, 0, False),
        (1, 2, "v", 0, 0, 0, False),
        (2, 1, "v", 2, 1, 1, True),
        (3, 2, "v", 2, 1, 1, False),
        (4, 1, "v", 2, 2, 2, True),
        (5, 1, None, None, None, None, None),
    ]


def test_last_click_gets_the_credit(spark, tables):
    found = behaviour.credit_page_reads(*tables, TableStore(spark))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("v", 70, 15, "click", 1, 1),
        ("v", 70, 30, "click", 1, 1),
        ("w", 70, 1, "none", None, None),
    ]
