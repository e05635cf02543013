"""CSV files read in blocks: line breaks in quoted texts, unclosed quotes and lines that don't fit."""

import csv
import os

import pytest
from pyspark.sql import types as T

from clickrank.sources.csv_io import ingest_files, read_csv, read_csv_checked, read_csv_reported, read_csv_text, scan_csv

SCHEMA = T.StructType().add("id", "long").add("text", "string").add("note", "string")


@pytest.fixture()
def small_blocks(spark):
    """Have files split every 2,000 bytes, as large ones are split every 128 megabytes."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def _write(path, rows, line_end="\n"):
    with open(path, "w", newline="") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerow(["id", "text", "note"])
        writer.writerows(rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_texts_with_line_breaks_are_read_by_many_tasks(spark, scratch, small_blocks, line_end):
    texts = ['plain', 'two\nlines', 'a "quoted"\nword,\n\n"', '"\n"', 'x' * 3000 + '\n' + 'y' * 3000, 'back\rwards', ',"\n,']
    rows = [(i, texts[i % len(texts)], f"n{i}") for i in range(300)]
    _write(f"{scratch}/texts.csv", rows, line_end)
    df = read_csv(spark, f"{scratch}/texts.csv", SCHEMA)
    assert sorted(tuple(r) for r in df.collect()) == rows
    assert df.rdd.getNumPartitions() > 1
    first = scan_csv(spark, f"{scratch}/texts.csv", max_rows=40)
    assert sorted(tuple(r) for r in first.collect()) == rows[:40]
    assert first.schema["id"].dataType == T.IntegerType()


def test_ordinary_files_are_split(spark, scratch, small_blocks):
    _write(f"{scratch}/plain.csv", [(i, 'say "hi", then', "") for i in range(2000)])
    df = read_csv(spark, f"{scratch}/plain.csv", SCHEMA)
    assert df.rdd.getNumPartitions() >= 8
    assert df.count() == 2000


@pytest.mark.parametrize("note", ["", "two\nlines"])
def test_text_columns_are_named_by_the_header_and_read_by_many_tasks(spark, scratch, small_blocks, note):
    rows = [(str(i), 'say "hi", then', note) for i in range(2000)]
    _write(f"{scratch}/plain.csv", rows)
    df = read_csv_text(spark, f"{scratch}/plain.csv").select("note", "text", "id")
    assert df.rdd.getNumPartitions() > 1
    assert sorted((int(r.id), r.text, r.note or "") for r in df.collect()) == [(int(i), text, n) for i, text, n in rows]


def test_a_file_with_an_unclosed_quote_fails_alone(spark, scratch):
    _write(f"{scratch}/good.csv", [(i, "a", "b") for i in range(1000)])
    lines = open(f"{scratch}/good.csv").read().split("\n")
    # Deliberately broken copy: one quote that never closes, among a thousand lines.
    lines[500] = '499,"a,b'
    with open(f"{scratch}/broken.csv", "w") as file:
        file.write("\n".join(lines))
    report = {r.table: r for r in ingest_files(spark, [f"{scratch}/broken.csv", f"{scratch}/good.csv"], f"{scratch}/tables").collect()}
    assert (report["good"].status, report["good"].rows) == ("loaded", 1000)
    assert (report["broken"].status, report["broken"].rows) == ("failed", 0)
    assert "not closed" in report["broken"].error


def test_lone_quotes_inside_fields_are_kept(spark, scratch):
    with open(f"{scratch}/inches.csv", "w") as file:
        file.write('id,text,note\n1,5" pipe,x\n2,6" pipe,y\n3,none,"z"\n')
    assert [r.text for r in read_csv(spark, f"{scratch}/inches.csv", SCHEMA).collect()] == ['5" pipe', '6" pipe', "none"]


def test_lines_that_do_not_fit_are_reported_or_fail(spark, scratch):
    with open(f"{scratch}/odd.csv", "w") as file:
        file.write('id,text,note\n1,a,b\nx,a,b\n2,a\n3,"a\nb",c\n4,a,b,c\n')
    good, bad = read_csv_checked(spark, f"{scratch}/odd.csv", SCHEMA)
    assert sorted(r.id for r in good.collect()) == [1, 3]
    assert sorted(r.line for r in bad.collect()) == ["2,a", "4,a,b,c", "x,a,b"]
    read_csv_reported(spark, f"{scratch}/odd.csv", SCHEMA, f"{scratch}/report")
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/report/counts").collect()] == [("odd", 3)]
    assert os.path.isdir(f"{scratch}/report/lines")
    with pytest.raises(Exception, match="Malformed"):
        read_csv(spark, f"{scratch}/odd.csv", SCHEMA).count()
