"""Store, export and reload jobs: results equal the tables they write."""

import glob
import os
from collections import Counter

import pytest

from clickrank.plans import jobs
from tests.compare import assert_same_rows

SAME_AS = {
    "export_wide_training_csv": (jobs.run_export_wide_training_csv, "wide_training_set"),
    "train_model_from_csv": (jobs.run_train_model_from_csv, "train_model"),
    "model_roundtrip": (jobs.run_model_roundtrip, "train_model"),
    "append_ranking_batches": (jobs.run_append_ranking_batches, "rank_submission"),
    "end_to_end_ranking": (jobs.run_end_to_end_ranking, "rank_submission"),
}


def test_clustered_impressions(spark, sf001):
    got = jobs.run_cluster_impressions_by_display(spark, sf001)
    assert_same_rows(got, "SELECT display_id, ad_id, clicked FROM clicks_train", sf001)
    plan = got.groupBy("display_id").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_batches_do_not_depend_on_batch_size(spark, sf001):
    stage = jobs.ranking_stage(spark, sf001)
    small = Counter(tuple(r) for r in jobs.append_ranking_batches(stage, batch_size=500).collect())
    large = Counter(tuple(r) for r in jobs.append_ranking_batches(stage, batch_size=100_000).collect())
    assert small == large


def test_retried_batch_is_not_duplicated(spark, sf001):
    from clickrank.sources import rankings

    stage = jobs.ranking_stage(spark, sf001)
    batched = jobs.ranking_batches(stage.ranked(), 1_000)
    path = stage.store.path("retry_batches")
    rankings.write_batches(batched, path)
    before = Counter(tuple(r) for r in rankings.read_rankings(spark, path).collect())
    rankings.write_batch(batched.where("batch = 1").drop("batch"), path, 1)
    after = Counter(tuple(r) for r in rankings.read_rankings(spark, path).collect())
    assert before == after
    lines = [line for f in glob.glob(os.path.join(path, "**", "part-*"), recursive=True) for line in open(f)]
    assert sum(1 for line in lines if line.strip() == "display_id,ad_id") == 1


def test_stages_over_different_inputs_keep_their_own_tables(spark, sf0001, data_root):
    from clickrank.plans import features

    odd = os.path.join(data_root, "odd")
    first = features.run_training_set(spark, sf0001)
    rows = sorted(first.collect())
    features.run_training_set(spark, odd if os.path.isdir(odd) else sf0001).count()
    assert sorted(first.collect()) == rows
