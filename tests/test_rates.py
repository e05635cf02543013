"""Click-through rates: a small case worked out by hand and the sf0.01 tables against SQL."""

import pytest

from clickrank.plans import rates
from clickrank.plans.reference_sql import reference_sql
from clickrank.sources.storage import TableStore
from tests.compare import assert_same_rows


def test_small_case(spark, scratch):
    # Made-up rows: a copied row, a pair known only through one of its copies, a pair
    # with no known outcome, a display without an event and one with two event rows.
    clicks = spark.createDataFrame(
        [(1, 7, 1), (1, 7, 1), (1, 8, 0), (2, 7, None), (2, 8, 0), (2, 8, 1), (3, 7, 0), (4, 8, 0)],
        "display_id long, ad_id long, clicked int",
    )
    events = spark.createDataFrame(
        [(1, 100, "2", "US>CA>807"), (1, 50, "1", "GB>H9"), (2, 10, "\\N", None), (4, 5, "3", "US>TX")],
        "display_id long, timestamp long, platform string, geo_location string",
    )
    got = {
        (r.level, r.ad_id, r.country, r.platform): r
        for r in rates.ad_click_rates(clicks, events, TableStore(spark, scratch)).collect()
    }
    ad7, ad8 = 5 / 12, 5 / 13
    want = {
        ("all", None, None, None): (5, 2, 0.4, 0.4),
        ("ad", 7, None, None): (2, 1, 0.5, ad7),
        ("ad", 8, None, None): (3, 1, 1 / 3, ad8),
        ("ad_country_platform", 7, "GB", "1"): (1, 1, 1.0, (1 + 10 * ad7) / 11),
        ("ad_country_platform", 7, None, None): (1, 0, 0.0, 10 * ad7 / 11),
        ("ad_country_platform", 8, "GB", "1"): (1, 0, 0.0, 10 * ad8 / 11),
        ("ad_country_platform", 8, None, "\\N"): (1, 1, 1.0, (1 + 10 * ad8) / 11),
        ("ad_country_platform", 8, "US", "3"): (1, 0, 0.0, 10 * ad8 / 11),
    }
    assert set(got) == set(want)
    for key, (n, c, raw, smooth) in want.items():
        r = got[key]
        assert (r.impressions, r.clicks) == (n, c), key
        assert r.click_rate == pytest.approx(raw) and r.smoothed_rate == pytest.approx(smooth), key


def test_empty_input_gives_one_overall_row(spark, scratch):
    clicks = spark.createDataFrame([], "display_id long, ad_id long, clicked int")
    events = spark.createDataFrame([], "display_id long, timestamp long, platform string, geo_location string")
    rows = rates.ad_click_rates(clicks, events, TableStore(spark, scratch)).collect()
    assert [(r.level, r.impressions, r.clicks, r.click_rate) for r in rows] == [("all", 0, 0, None)]


def test_matches_reference_sql(spark, sf001):
    assert_same_rows(rates.run_ad_click_rates(spark, sf001), reference_sql("ad_click_rates"), sf001)


def test_click_rate_holdout_matches_reference_sql(spark, sf001):
    got = rates.run_click_rate_holdout_hits(spark, sf001)
    assert_same_rows(got, reference_sql("click_rate_holdout_hits"), sf001)
    assert got.first().displays > 0


def test_click_rate_holdout_small_case(spark, scratch):
    # Made-up rows.  Rates learnt on displays 1 and 2 (overall 1/2): ad 7 6/11, ad 8 1/2, ad 9 5/11;
    # unseen ad 11 gets 1/2 and ranks after ad 8 on the tie.  Display 15 has two clicked ads and
    # display 20 no event, so only 5 (clicked ad 9 ranks 4th) and 10 (clicked ad 7 ranks 1st) count.
    clicks = spark.createDataFrame(
        [(1, 7, 1), (1, 8, 0), (2, 8, 1), (2, 9, 0),
         (5, 8, 0), (5, 7, 0), (5, 9, 1), (5, 11, 0), (10, 7, 1), (10, 8, 0),
         (15, 7, 1), (15, 8, 1), (20, 7, 1)],
        "display_id long, ad_id long, clicked int",
    )
    events = spark.createDataFrame([(5,), (10,), (15,)], "display_id long")
    r = rates.click_rate_holdout_hits(clicks, events, TableStore(spark, scratch)).first()
    assert (r.displays, r.hits) == (2, 1)
    assert r.hit_rate == pytest.approx(0.5) and r.mrr == pytest.approx((1 / 4 + 1) / 2)
