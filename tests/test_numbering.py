"""Row indexes are dense and follow the order, whatever the plan; text survives CSV."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickrank.operators.numbering import add_row_index, slice_rows
from clickrank.sources.csv_io import export_csv, read_csv


def test_indexes_are_dense_without_exchange_reuse(spark):
    rows = spark.range(20_000, numPartitions=5).select(F.xxhash64("id").alias("key"), F.concat(F.lit("x"), "id").alias("other"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        found = add_row_index(rows, [F.col("key")]).collect()
        cut = slice_rows(rows, 700, 50, [F.col("key")]).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    expected = sorted(r.key for r in rows.collect())
    assert [r.key for r in sorted(found, key=lambda r: r["index"])] == expected
    assert sorted(r["index"] for r in found) == list(range(20_000))
    assert sorted(r.key for r in cut) == expected[700:750]


def test_text_with_line_breaks_survives_csv(spark, scratch):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType())])
    rows = [(1, "3\n4"), (2, 'say "x",\n\ny'), (3, ""), (4, None), (5, " a ")]
    export_csv(spark.createDataFrame(rows, schema), f"{scratch}/texts")
    assert sorted(tuple(r) for r in read_csv(spark, f"{scratch}/texts", schema).collect()) == rows
