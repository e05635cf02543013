"""Merging batches into a stored model table: accumulate, insert, and never count a batch twice."""

from clickrank.operators import naive_bayes as nb
from clickrank.sources.model_table import ModelTable


def _rows(spark, data):
    return spark.createDataFrame(data, "ad_id long, x_dow double, x_state double, x_platform double, x_month double")


def test_merge_accumulates_inserts_and_ignores_retries(spark, scratch):
    first = _rows(spark, [(10, 2.0, 1.0, 1.0, 6.0), (20, 0.0, 3.0, 4.0, 6.0)])
    batch = _rows(spark, [(10, 3.0, 1.0, 2.0, 6.0), (30, 5.0, 2.0, 3.0, 7.0)])
    table = ModelTable(spark, f"{scratch}/model")
    table.create(nb.fit(first))
    stats = nb.class_statistics(batch)
    table.merge("b1", stats)
    again = {r.ad_id: r for r in table.merge("b1", stats).collect()}
    whole = {r.ad_id: r for r in nb.fit(first.unionByName(batch)).collect()}
    assert again == whole
    assert table.current_version() == 1


def test_failed_merge_is_redone_once(spark, scratch):
    first = _rows(spark, [(10, 2.0, 1.0, 1.0, 6.0)])
    batch = _rows(spark, [(10, 3.0, 1.0, 2.0, 6.0)])
    table = ModelTable(spark, f"{scratch}/model")
    table.create(nb.fit(first))
    # A merge that wrote its version but failed before recording the batch.
    nb.merge_statistics(table.current(), nb.class_statistics(batch)).write.parquet(f"{scratch}/model/versions/v=1")
    merged = {r.ad_id: r for r in table.merge("b1", nb.class_statistics(batch)).collect()}
    assert merged[10].class_count == 2
