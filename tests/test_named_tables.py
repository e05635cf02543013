"""Tables that later runs find and replace."""

import os

import pytest
from pyspark.sql import functions as F

from clickrank.sources.storage import NamedTables


def test_reruns_replace_the_table_and_leave_no_pile(spark):
    source = "made/up/folder"  # only names the tables
    assert not NamedTables(spark, source).exists("numbers")
    results = [NamedTables(spark, source).put("numbers", spark.range(n)) for n in (3, 5, 7, 9)]
    tables = NamedTables(spark, f"{source}/")
    assert tables.get("numbers").count() == 9
    assert [r.count() for r in results[2:]] == [7, 9]  # the version before is still readable
    assert len(os.listdir(f"{tables.root}/numbers")) == 2
    assert not NamedTables(spark, "another/folder").exists("numbers")


def test_a_run_that_fails_changes_nothing(spark):
    tables = NamedTables(spark, "failing")
    for n in (3, 4):
        tables.put("numbers", spark.range(n))
    with pytest.raises(Exception, match="stops here"):
        tables.put("numbers", spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stops here"))).otherwise(F.col("id")).alias("id")))
    assert tables.get("numbers").count() == 4
    assert tables.put("numbers", tables.get("numbers").where("id > 0")).count() == 3  # may be built from the current version
