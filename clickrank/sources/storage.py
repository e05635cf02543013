"""Stored tables: those of one run, and those that later runs find and replace."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    It is the one that ``spark.checkpoint.dir`` or ``setCheckpointDir`` names.  Only a session
    on a single machine may do without: it gets a temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="clickrank-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


class TableStore:
    """Stored tables under one root folder, one Parquet folder per table name.

    ``put`` replaces a table entirely (a missing one is simply created) and
    returns the stored rows read back, which cuts the lineage of what follows.
    Without an explicit root every store gets its own folder, so stages over
    different inputs in one application never replace each other's tables
    while results read from them are still in use.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        if root is None:
            root = f"{work_dir(spark)}/clickrank-{spark.sparkContext.applicationId}/tables-{uuid.uuid4().hex[:16]}"
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def put(self, name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(name))
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


class NamedTables:
    """Tables that a later run finds under their names and replaces.

    They stand under ``spark.checkpoint.dir``, apart for each folder of raw tables.  A table has two
    places.  A new version is written to the one that is not in use, and counts from the moment it is
    complete: readers get the old table or the new one, never a mix, and a run that fails changes
    nothing.  The version before stays readable until the next one is written, and no more than these
    two exist.  One run at a time may write a table.
    """

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.root = f"{work_dir(spark)}/clickrank-tables/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"

    def _completed(self, place: str) -> int:
        """When the version at ``place`` was completed, or 0 if there is none."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{place}/_SUCCESS")
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return files.getFileStatus(path).getModificationTime() if files.exists(path) else 0

    def _places(self, name: str) -> list[str]:
        """Both places of a table, the older or unfinished version first."""
        return sorted((f"{self.root}/{name}/{place}" for place in ("a", "b")), key=self._completed)

    def exists(self, name: str) -> bool:
        return self._completed(self._places(name)[1]) > 0

    def path(self, name: str) -> str:
        """Where the current version is."""
        return self._places(name)[1]

    def get(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def put(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table and return the stored rows."""
        place = self._places(name)[0]
        df.write.mode("overwrite").parquet(place)
        return self.spark.read.parquet(place)
