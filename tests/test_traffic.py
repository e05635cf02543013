"""Publisher traffic from a stream: whole tables against SQL, and views that arrive late, in any order, around a stop."""

import os
import random

import pytest

from clickrank.plans.reference_sql import reference_sql
from clickrank.settings import SCHEMAS
from clickrank.sources.tables import ClickTables
from clickrank.streaming import traffic
from clickrank.streaming.jobs import stream_parquet
from tests.compare import assert_same_rows, duckdb_rows, normalise


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no folder {tables}")
    assert_same_rows(traffic.run_stream_publisher_traffic(spark, folder), reference_sql("stream_publisher_traffic"), folder)


def test_small_files_share_a_batch(spark, sf0001, scratch, monkeypatch):
    ClickTables(spark, sf0001).page_views_sample.repartition(6).write.parquet(f"{scratch}/page_views_sample.parquet")
    os.symlink(f"{sf0001}/documents_meta.parquet", f"{scratch}/documents_meta.parquet")
    monkeypatch.setattr(traffic.TableStore, "path", lambda store, name: f"{scratch}/{name}")
    assert_same_rows(traffic.run_stream_publisher_traffic(spark, scratch), reference_sql("stream_publisher_traffic"), sf0001)
    assert [name for name in os.listdir(f"{scratch}/publisher_traffic/traffic") if "=" in name] == ["batch_id=0"]


def test_any_order_of_batches_and_a_stop_give_the_same(spark, sf0001, scratch):
    source = ClickTables(spark, sf0001)
    parts = source.page_views_sample.randomSplit([1.0] * 5, seed=3)
    random.Random(3).shuffle(parts)
    incoming = f"{scratch}/incoming"
    for part in parts[:3]:
        part.coalesce(1).write.mode("append").parquet(incoming)
    views = stream_parquet(spark, incoming, SCHEMAS["page_views_sample"])
    first = traffic.stream_publisher_traffic(views, source.documents_meta, f"{scratch}/state").count()
    for part in parts[3:]:
        part.coalesce(1).write.mode("append").parquet(incoming)
    found = traffic.stream_publisher_traffic(views, source.documents_meta, f"{scratch}/state")
    expected = normalise(duckdb_rows(reference_sql("stream_publisher_traffic"), sf0001)[1])
    assert normalise([tuple(r) for r in found.collect()]) == expected
    assert 0 < first <= len(expected)
    # The last batch runs again, as after a failure: nothing is lost or counted twice.
    publishers = traffic.page_publishers(source.documents_meta)
    last = max(int(name.split("=")[1]) for name in os.listdir(f"{scratch}/state/traffic") if "=" in name)
    for _ in range(2):
        traffic.publish_batch(parts[0], last + 1, publishers, f"{scratch}/state")
    again = traffic.latest_traffic(spark, f"{scratch}/state").agg({"page_views": "sum"}).first()[0]
    extra = traffic.count_readers(parts[0], publishers).agg({"page_views": "sum"}).first()[0]
    assert again == sum(row[2] * n for row, n in expected.items()) + extra
