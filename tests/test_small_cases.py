"""Small cases with values worked out by hand from the definitions."""

import math

import pytest
from pyspark.sql import functions as F

from clickrank.functions.columns import calendar_date, day_of_week, geo_part, month_of_year, parse_id_list, platform_value
from clickrank.operators import naive_bayes as nb
from clickrank.operators.lists import code_lists
from clickrank.operators.numbering import add_row_index, dense_codes
from clickrank.plans.ranking import rank_candidates, score_candidates


def _model(spark):
    rows = [(10, 2.0, 1.0, 1.0, 6.0), (10, 3.0, 1.0, 2.0, 6.0), (20, 0.0, 3.0, 4.0, 6.0), (30, 5.0, 2.0, 3.0, 7.0)]
    df = spark.createDataFrame(rows, "ad_id long, x_dow double, x_state double, x_platform double, x_month double")
    return nb.fit(df)


def test_model_statistics(spark):
    got = {r.ad_id: r for r in _model(spark).collect()}
    assert got[10].class_count == 2 and got[10].feature_sums == [5.0, 2.0, 3.0, 12.0]
    assert got[10].log_prior == pytest.approx(math.log(1 / 2))
    assert got[20].log_prior == pytest.approx(math.log(1 / 4))
    assert got[10].log_theta == pytest.approx([math.log(v / 26) for v in (6, 3, 4, 13)])
    assert got[20].log_theta == pytest.approx([math.log(v / 17) for v in (1, 4, 5, 7)])
    assert got[30].log_theta == pytest.approx([math.log(v / 21) for v in (6, 3, 4, 8)])


def _contexts(spark, rows):
    return spark.createDataFrame(rows, "display_id long, x_dow double, x_state double, x_platform double, x_month double")


@pytest.mark.parametrize(
    "context,scores,posterior,best,worst",
    [
        ((2, 1, 1, 6), (-11.815991, -15.047235, -13.286444), (0.787817, 0.031125, 0.181057), "10 30 20", "20 30 10"),
        ((0, 3, 4, 6), (-18.817692, -15.945972, -19.647422), (0.052346, 0.924822, 0.022832), "20 10 30", "30 10 20"),
        ((0, 0, 0, 0), (-0.693147, -1.386294, -1.386294), (0.5, 0.25, 0.25), "10 20 30", "20 30 10"),
    ],
)
def test_scores_posteriors_and_rankings(spark, context, scores, posterior, best, worst):
    model = _model(spark)
    contexts = _contexts(spark, [(1, *map(float, context))])
    requests = spark.createDataFrame([(1, "10 20 30")], "display_id long, ad_id string")
    scored = {r.ad_id: r.log_score for r in score_candidates(requests, contexts, model).collect()}
    assert [scored[a] for a in (10, 20, 30)] == pytest.approx(scores, abs=1e-6)
    summary = nb.context_summary(model, contexts).first()
    assert [math.exp(s - summary.log_norm) for s in (scored[10], scored[20], scored[30])] == pytest.approx(posterior, abs=1e-6)
    assert rank_candidates(requests, contexts, model).first().ad_id == best
    assert rank_candidates(requests, contexts, model, ascending=True).first().ad_id == worst


def test_unknown_ads_and_missing_context(spark):
    model = _model(spark)
    contexts = _contexts(spark, [(1, 2.0, 1.0, 1.0, 6.0), (3, 2.0, 1.0, 1.0, 6.0), (3, 2.0, 1.0, 1.0, 6.0)])
    # Made-up requests: an unknown ad, a repeated id, blanks, an empty list, NULL, and a display without context.
    requests = spark.createDataFrame(
        [(1, "5 10 20"), (2, "30 10"), (3, " 20\t20 99 10 "), (4, ""), (5, None)], "display_id long, ad_id string"
    )
    contexts = contexts.unionByName(_contexts(spark, [(4, 0.0, 0.0, 0.0, 0.0), (5, 0.0, 0.0, 0.0, 0.0)]))
    got = sorted((r.display_id, r.ad_id) for r in rank_candidates(requests, contexts, model).collect())
    assert got == [(1, "10 20 5"), (2, "30 10"), (3, "10 20 20 99"), (3, "10 20 20 99"), (4, ""), (5, None)]
    dropped = sorted((r.display_id, r.ad_id) for r in rank_candidates(requests, contexts, model, unknown="drop").collect())
    assert dropped[0] == (1, "10 20")


def test_declared_classes_and_update(spark):
    rows = spark.createDataFrame(
        [(10, 2.0, 1.0, 1.0, 6.0), (20, 0.0, 3.0, 4.0, 6.0)], "ad_id long, x_dow double, x_state double, x_platform double, x_month double"
    )
    classes = spark.createDataFrame([(10,), (20,), (40,)], "ad_id long")
    got = {r.ad_id: r for r in nb.fit_declared(rows, classes).collect()}
    assert got[40].class_count == 0 and got[40].log_prior == -math.inf
    assert got[40].log_theta == pytest.approx([-math.log(4)] * 4)
    with pytest.raises(Exception):
        nb.fit_declared(rows, classes.where("ad_id <> 20")).collect()
    first = nb.fit(rows.where("ad_id = 10"))
    updated = {r.ad_id: r for r in nb.update(first, rows.where("ad_id = 20")).collect()}
    whole = {r.ad_id: r for r in nb.fit(rows).collect()}
    assert updated == whole
    tripled = {r.ad_id: r for r in nb.fit(rows, epochs=3).collect()}
    assert tripled[10].class_count == 3 and tripled[10].log_prior == pytest.approx(whole[10].log_prior)


def test_calendar_and_geo(spark):
    df = spark.createDataFrame([(0,), (72000002,), (417600002,), (1454400002,)], "ts long")
    ms = calendar_date("ts")
    s = calendar_date("ts", unit="s")
    got = df.select(day_of_week(ms), month_of_year(ms), day_of_week(s), month_of_year(s)).collect()
    assert [tuple(r) for r in got] == [(2, 6, 4, 10), (3, 6, 5, 1), (0, 6, 1, 1), (5, 7, 3, 11)]
    geo = spark.createDataFrame([("US>CA>807",), ("GB>H9",), ("DE",), ("",), (None,)], "g string")
    parts = [tuple(r) for r in geo.select(*[geo_part("g", i) for i in (1, 2, 3)]).collect()]
    assert parts == [("US", "CA", "807"), ("GB", "H9", ""), ("DE", "", ""), ("", "", ""), (None, None, None)]


def test_lists_and_platform(spark):
    texts = spark.createDataFrame([(" 1  2\t3 ",), ("",), (None,)], "t string")
    assert [r[0] for r in texts.select(parse_id_list("t")).collect()] == [[1, 2, 3], [], None]
    pairs = spark.createDataFrame([(1, 10), (1, 2), (1, 2), (1, None), (2, None)], "document_id long, code long")
    assert [tuple(r) for r in code_lists(pairs, "document_id", "code", "codes").collect()] == [(1, "2,2,10")]
    platforms = spark.createDataFrame([("1",), ("\\N",), (None,), (" 2 ",), ("x",)], "p string")
    assert [r[0] for r in platforms.select(platform_value("p")).collect()] == [1.0, 4.0, 0.0, 2.0, None]


def test_rejected_reasons(spark):
    rows = spark.createDataFrame(
        [(1, None, "1", 2, 3, 6), (2, 7, "x", 2, 3, 6), (3, 7, "-1", 2, 3, 6), (4, 7, "\\N", None, None, None)],
        "display_id long, ad_id long, platform string, dow int, state long, month int",
    )
    got = {r.display_id: r.reason for r in nb.rejected_rows(rows).collect()}
    assert got == {1: "null_label", 2: "bad_platform", 3: "negative_feature"}
    accepted = nb.accepted_rows(rows).collect()
    assert [(r.ad_id, r.x_dow, r.x_state, r.x_platform, r.x_month) for r in accepted] == [(7, 0.0, 0.0, 4.0, 0.0)]


def test_dense_numbering_is_order_independent(spark):
    values = spark.createDataFrame([(v,) for v in ["b", "a", None, "", "b", "A"]], "v string")
    got = dense_codes(values.repartition(3), [F.col("v").asc_nulls_last()], num_partitions=4).collect()
    assert sorted((r.code, r.v) for r in got) == [(1, ""), (2, "A"), (3, "a"), (4, "b"), (5, None)]
    rows = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("x")).repartition(7)
    indexed = add_row_index(rows, [F.col("x")], num_partitions=5).collect()
    assert sorted((r["index"], r.x) for r in indexed) == [(i, i) for i in range(1000)]


def test_broadcast_size_check(spark):
    from clickrank.operators.joins import broadcast_if_small, size_estimate

    df = spark.createDataFrame([(1, "abc", [1.0, 2.0]), (None, None, None)], "k long, s string, a array<double>")
    # Per row: 8 + 8 for the long, text bytes + 8, list length * 16 + 8.
    assert size_estimate(df) == (2, (16 + 11 + 40) + (16 + 8 + 8))
    assert broadcast_if_small(df, max_bytes=50) is df
    assert broadcast_if_small(df, max_rows=1) is df
    assert broadcast_if_small(df) is not df
