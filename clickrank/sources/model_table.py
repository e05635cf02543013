"""A stored model table that batches are merged into, each batch at most once.

Layout under the table folder:

* ``versions/v=<n>/``  Parquet, the whole model after the n-th merge
* ``ledger/``          Parquet, one row per merged batch: batch_id, version

The current model is the highest version named in the ledger.  A merge
writes the next version and then records the batch; a retry after a failure
before the ledger row rewrites the same version, and a retry after success
finds the batch in the ledger and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.operators import naive_bayes as nb


class ModelTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _version_path(self, version: int) -> str:
        return f"{self.path}/versions/v={version}"

    def _ledger(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/ledger")

    def _record(self, batch_id: str, version: int) -> None:
        row = self.spark.createDataFrame([(batch_id, version)], "batch_id string, version int")
        row.write.mode("append").parquet(f"{self.path}/ledger")

    def create(self, model: DataFrame, batch_id: str = "initial") -> DataFrame:
        """Start the table from a fitted model, replacing any earlier table."""
        model.write.mode("overwrite").parquet(self._version_path(0))
        row = self.spark.createDataFrame([(batch_id, 0)], "batch_id string, version int")
        row.write.mode("overwrite").parquet(f"{self.path}/ledger")
        return self.current()

    def current_version(self) -> int:
        return self._ledger().agg(F.max("version")).first()[0]

    def current(self) -> DataFrame:
        return self.spark.read.parquet(self._version_path(self.current_version()))

    def merged(self, batch_id: str) -> bool:
        return self._ledger().where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def merge(self, batch_id: str, statistics: DataFrame) -> DataFrame:
        """Add a batch's per-ad counts and sums: existing ads accumulate, new ads are inserted."""
        if self.merged(batch_id):
            return self.current()
        version = self.current_version()
        updated = nb.merge_statistics(self.current(), statistics)
        updated.write.mode("overwrite").parquet(self._version_path(version + 1))
        self._record(batch_id, version + 1)
        return self.current()
