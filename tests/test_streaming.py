"""Streaming jobs equal their batch forms, across batch boundaries and restarts."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickrank.operators import naive_bayes as nb
from clickrank.plans.features import FeatureStage
from clickrank.plans.model import TrainingStage
from clickrank.settings import SCHEMAS
from clickrank.sources import rankings
from clickrank.sources.tables import ClickTables
from clickrank.streaming import jobs as streaming


def _split_into_files(df, folder, parts):
    df.repartitionByRange(parts, "display_id").write.mode("overwrite").parquet(folder)


def _model_rows(df):
    return Counter(
        (r.ad_id, r.class_count, tuple(r.feature_sums), round(r.log_prior, 9), tuple(round(x, 9) for x in r.log_theta))
        for r in df.collect()
    )


def test_stream_training_and_model_match_batch(spark, sf0001, scratch):
    stage = FeatureStage(ClickTables(spark, sf0001))
    clicks = stage.tables.clicks_train
    _split_into_files(clicks, f"{scratch}/clicks", 4)
    stream = streaming.stream_parquet(spark, f"{scratch}/clicks", SCHEMAS["clicks_train"], files_per_batch=1)
    rows = streaming.stream_training_set(stage, stream, f"{scratch}/wide", f"{scratch}/wide_ck")
    want = Counter(tuple(r) for r in stage.wide_training_set().collect())
    assert Counter(tuple(r) for r in rows.collect()) == want

    stream = streaming.stream_parquet(spark, f"{scratch}/clicks", SCHEMAS["clicks_train"], files_per_batch=1)
    model = streaming.stream_train_model(stage, stream, f"{scratch}/models", f"{scratch}/model_ck")
    batch = nb.fit(nb.accepted_rows(stage.wide_training_set()))
    assert _model_rows(model) == _model_rows(batch)
    published = spark.read.parquet(f"{scratch}/models").select("batch_id").distinct().count()
    assert published == 4


def _published_batches(checkpoint):
    return len([name for name in os.listdir(f"{checkpoint}/commits") if name.isdigit()])


@pytest.fixture()
def in_small_files(spark, sf0001, scratch, monkeypatch):
    """The tables with impressions and requests in six files each; streams keep their state in the same folder."""
    split = ("clicks_train", "sample_submission")
    for name in split:
        _split_into_files(getattr(ClickTables(spark, sf0001), name), f"{scratch}/{name}.parquet", 6)
    for name in set(SCHEMAS) - set(split):
        os.symlink(f"{sf0001}/{name}.parquet", f"{scratch}/{name}.parquet")
    monkeypatch.setattr(streaming, "_stream_folder", lambda store, name: (f"{scratch}/output", f"{scratch}/checkpoint"))
    return scratch


def test_small_files_share_a_batch(spark, sf0001, in_small_files):
    scratch = in_small_files
    rows = streaming.run_stream_training_set(spark, scratch)
    want = Counter(tuple(r) for r in FeatureStage(ClickTables(spark, sf0001)).wide_training_set().collect())
    assert Counter(tuple(r) for r in rows.collect()) == want
    assert _published_batches(f"{scratch}/checkpoint") == 1


def test_model_is_published_once_for_small_files(spark, sf0001, in_small_files):
    model = streaming.run_stream_train_model(spark, in_small_files)
    assert _model_rows(model) == _model_rows(nb.fit(nb.accepted_rows(FeatureStage(ClickTables(spark, sf0001)).wide_training_set())))
    assert _published_batches(f"{in_small_files}/checkpoint") == 1


def test_restart_counts_nothing_twice(spark, sf0001, scratch):
    stage = FeatureStage(ClickTables(spark, sf0001))
    clicks = stage.tables.clicks_train
    first = clicks.where(F.col("display_id") % 2 == 0)
    second = clicks.where(F.col("display_id") % 2 == 1)
    first.write.parquet(f"{scratch}/in/part=a")

    def run():
        stream = streaming.stream_parquet(spark, f"{scratch}/in/*", SCHEMAS["clicks_train"])
        return streaming.stream_train_model(stage, stream, f"{scratch}/m", f"{scratch}/ck")

    run()
    run()  # a restart with no new files changes nothing
    second.write.parquet(f"{scratch}/in/part=b")
    model = run()
    batch = nb.fit(nb.accepted_rows(stage.wide_training_set()))
    assert _model_rows(model) == _model_rows(batch)


def test_stream_ranking_restart_does_not_duplicate(spark, sf0001, scratch):
    stage = TrainingStage(ClickTables(spark, sf0001))
    stored = stage.stored_model()
    requests = stage.tables.sample_submission
    _split_into_files(requests, f"{scratch}/requests", 3)

    def run():
        stream = streaming.stream_parquet(spark, f"{scratch}/requests", SCHEMAS["sample_submission"], 1)
        return streaming.stream_rank_requests(
            stage, stream, stored.classes, stored.countries, f"{scratch}/ranked", f"{scratch}/ranked_ck"
        )

    once = Counter(tuple(r) for r in run().collect())
    twice = Counter(tuple(r) for r in run().collect())
    assert once == twice
    assert sum(once.values()) >= requests.count()
    # Replaying a batch by hand rewrites its folder instead of adding rows.
    batch0 = spark.read.option("recursiveFileLookup", "false").csv(f"{scratch}/ranked/batch=0")
    if batch0.count():
        again = rankings.read_rankings(spark, f"{scratch}/ranked/batch=0")
        rankings.write_batch(again, f"{scratch}/ranked", 0)
        assert Counter(tuple(r) for r in rankings.read_rankings(spark, f"{scratch}/ranked").collect()) == twice


def test_stream_csv_keeps_text(spark, scratch):
    # Made-up requests with blanks, tabs, empty text and NULL.
    rows = [(1, "3 2 1"), (2, "\t5  6 "), (3, ""), (4, None)]
    df = spark.createDataFrame(rows, "display_id long, ad_id string")
    from clickrank.sources.csv_io import export_csv

    export_csv(df.repartition(2), f"{scratch}/incoming")
    stream = streaming.stream_csv(spark, f"{scratch}/incoming", SCHEMAS["sample_submission"], files_per_batch=1)
    got = streaming.drain(stream, f"{scratch}/out", f"{scratch}/ck")
    assert sorted(tuple(r) for r in got.collect()) == sorted(rows, key=lambda r: r[0])
