"""Ranked lists keep their text in every form of output."""

import pytest

from clickrank.settings import SCHEMAS
from clickrank.sources import rankings
from clickrank.sources.csv_io import read_csv_in_order, write_single_csv

# Made-up request texts: a request without an event keeps its text, whatever it holds.
ROWS = [(1, "3 1 2"), (2, " 7\n8 "), (2, ""), (3, None), (4, 'a "b", c'), (5, "display_id,ad_id"), (6, "9\t\r\n10")]


@pytest.fixture(scope="module")
def ranked(spark):
    return spark.createDataFrame(ROWS, SCHEMAS["sample_submission"])


def test_batches_keep_texts(ranked, spark, scratch):
    rankings.start_output(spark, f"{scratch}/out")
    rankings.write_batch(ranked.where("display_id < 3"), f"{scratch}/out", 0)
    rankings.write_batch(ranked.where("display_id >= 3"), f"{scratch}/out", 1)
    rankings.write_batch(ranked.where("display_id >= 3"), f"{scratch}/out", 1)
    assert sorted(map(tuple, rankings.read_rankings(spark, f"{scratch}/out").collect()), key=str) == sorted(ROWS, key=str)


@pytest.mark.parametrize("rows", [ROWS, [r for r in ROWS if r[0] not in (2, 6)]])
def test_one_file_keeps_texts_and_order(spark, scratch, rows):
    path = write_single_csv(spark.createDataFrame(rows, SCHEMAS["sample_submission"]), f"{scratch}/ranked.csv", ["display_id"])
    read = sorted(tuple(r) for r in read_csv_in_order(spark, path, SCHEMAS["sample_submission"]).collect())
    assert [r[0] for r in read] == list(range(1, len(rows) + 1))
    assert [r[1] for r in read] == [r[0] for r in rows]
    assert sorted((r[1:] for r in read), key=str) == sorted(rows, key=str)
