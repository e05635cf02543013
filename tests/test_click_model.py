"""The click model against an exact minimum found independently, on whole tables and in odd cases."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickrank.plans.click_model import FEATURES, click_probability, fit_click_model, predict_click_probability
from clickrank.plans.features import FeatureStage
from clickrank.sources.storage import TableStore
from clickrank.sources.tables import ClickTables


def _exact(train, weights, clicked, asked, penalty=0.0005):
    """Newton's method on the dense one-hot rows; values that training rows lack have no column."""
    values = [{v: i for i, v in enumerate(sorted({row[k] for row in train}, key=str))} for k in range(train.shape[1])]

    def flags(rows):
        blocks = [np.eye(len(v) + 1)[[v.get(row[k], len(v)) for row in rows]][:, :-1] for k, v in enumerate(values)]
        return np.hstack([np.ones((len(rows), 1)), *blocks])

    x, w = flags(train), np.zeros(1 + sum(map(len, values)))
    share = weights / weights.sum()
    ridge = np.append(0, np.full(len(w) - 1, 2 * penalty))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        gradient = x.T @ (share * (p - clicked)) + ridge * w
        w -= np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + np.diag(ridge), gradient)
    assert np.abs(gradient).max() < 1e-12
    return 1 / (1 + np.exp(-flags(asked) @ w))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_probabilities_are_those_of_the_exact_minimum(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no folder {tables}")
    source = ClickTables(spark, folder)
    stage = FeatureStage(source)

    def joined(impressions):
        sizes = impressions.groupBy("display_id").agg(F.count_distinct("ad_id").alias("ads_shown"))
        wide = stage.wide_training_set(impressions).join(sizes, "display_id").select("display_id", "ad_id", "clicked", *FEATURES)
        return np.array([tuple(r) for r in wide.collect()], dtype=object)

    train = joined(source.clicks_train)
    train = train[[c is not None for c in train[:, 2]]]
    rows, counts = np.unique(train[:, 2:].astype(str), axis=0, return_counts=True)
    asked = joined(source.clicks_test.withColumn("clicked", F.lit(None).cast("int")))
    exact = _exact(rows[:, 1:], counts, rows[:, 0].astype(float), asked[:, 3:].astype(str))
    expected = {}
    for row, p in zip(asked, exact, strict=True):
        expected.setdefault((row[0], row[1]), []).append(p)
    found = {(r.display_id, r.ad_id): r.probability for r in predict_click_probability(source, TableStore(spark)).collect()}
    assert found.keys() == expected.keys()
    assert max(abs(found[k] / np.mean(v) - 1) for k, v in expected.items()) < 0.001


def test_values_never_seen_weigh_nothing(spark):
    columns = ", ".join(f"{c} string" for c in FEATURES)
    rows = [(1, *"abcdef", 3), (0, *"abcdef", 1), (0, *"abcdeg", 4), (None, *"zbcdef", 9)]
    contexts = spark.createDataFrame(rows, f"clicked int, {columns}, copies long")
    model = fit_click_model(contexts, TableStore(spark))
    asked = spark.createDataFrame([(1, 1, *"abcdef", 1), (2, 1, *"xyzxyz", 1)], f"display_id long, ad_id long, {columns}, copies long")
    known, unknown = (r.probability for r in click_probability(asked, model).orderBy("display_id").collect())
    train = np.array([r[1:7] for r in rows[:3]], dtype=object)
    exact = _exact(train, np.array([3, 1, 4]), np.array([1, 0, 0]), np.array([list("abcdef"), list("xyzxyz")], dtype=object))
    assert np.allclose([known, unknown], exact, rtol=1e-3)
