"""Sampling: exact sizes, repeatability, copies, and independence from partitioning."""

from collections import Counter

from pyspark.sql import functions as F

from clickrank.operators.sampling import sample_fraction, sample_rows
from clickrank.plans import samples


def _rows(spark):
    # Small impressions with repeated rows, NULL clicks and one display holding many ads.
    data = [(d, a, c) for d in range(1, 60) for a, c in ((7, 0), (d + 100, 1))]
    data += [(5, 105, 1)] * 3 + [(6, 7, None), (6, 7, None)] + [(1000, a, 0) for a in range(200, 260)]
    return spark.createDataFrame(data, "display_id long, ad_id long, clicked int"), data


def test_exact_size_and_sub_multiset(spark):
    df, data = _rows(spark)
    got = [tuple(r) for r in sample_rows(df, 40, seed=7).collect()]
    assert len(got) == 40
    assert not Counter(got) - Counter(data)


def test_all_rows_when_fewer(spark):
    df, data = _rows(spark)
    got = [tuple(r) for r in sample_rows(df, 10_000, seed=7).collect()]
    assert Counter(got) == Counter(data)


def test_repeatable_and_partition_independent(spark):
    df, _ = _rows(spark)
    a = Counter(tuple(r) for r in sample_rows(df, 25, seed=3).collect())
    b = Counter(tuple(r) for r in sample_rows(df.repartition(5).orderBy(F.rand(1)), 25, seed=3).collect())
    c = Counter(tuple(r) for r in sample_rows(df, 25, seed=4).collect())
    assert a == b
    assert a != c


def test_small_bucket_count_still_exact(spark):
    df, data = _rows(spark)
    got = [tuple(r) for r in sample_rows(df, 33, seed=11, bucket_bits=2).collect()]
    assert len(got) == 33
    assert not Counter(got) - Counter(data)


def test_sample_displays_covers_all_when_large(spark, sf001):
    clicks = spark.read.parquet(f"{sf001}/clicks_train.parquet")
    got = {r[0] for r in samples.sample_displays(clicks).collect()}
    want = {r[0] for r in clicks.select("display_id").distinct().collect()}
    assert got == want


def test_sample_displays_limits_count(spark, sf001):
    clicks = spark.read.parquet(f"{sf001}/clicks_train.parquet")
    got = [r[0] for r in samples.sample_displays(clicks, rows=5_000, displays=300, seed=5).collect()]
    assert len(got) == len(set(got)) == 300
    ids = {r[0] for r in clicks.select("display_id").distinct().collect()}
    assert set(got) <= ids


def test_fraction_sample_size(spark, sf001):
    clicks = spark.read.parquet(f"{sf001}/clicks_train.parquet")
    distinct = clicks.select("display_id").distinct().count()
    kept = sample_fraction(clicks, "display_id", 0.1, 42).count()
    sd = (distinct * 0.1 * 0.9) ** 0.5
    assert abs(kept - 0.1 * distinct) <= 4 * sd


def test_approx_distinct_within_bounds(spark, sf001):
    clicks = spark.read.parquet(f"{sf001}/clicks_train.parquet")
    got = samples.approx_distinct(clicks, {"ads": "ad_id", "displays": "display_id"}).first()
    exact_ads = clicks.select("ad_id").distinct().count()
    exact_displays = clicks.select("display_id").distinct().count()
    assert got["ads"] == exact_ads  # below the exact-count limit
    assert abs(got["displays"] - exact_displays) <= 0.05 * exact_displays


def test_sampled_displays_are_counted(spark, sf0001):
    clicks = spark.read.parquet(f"{sf0001}/clicks_train.parquet")
    found = samples.run_count_sampled_displays(spark, sf0001)
    assert found.columns == ["sampled_displays"]
    assert found.first()[0] == clicks.select("display_id").distinct().count()
