"""Storing the fitted model with everything scoring needs, and loading it back.

Layout under the model folder (all written by Spark):

* ``classes/``    Parquet, one row per ad: counts, sums and log values
* ``countries/``  Parquet, the country dictionary the state feature was coded with
* ``provinces/``  Parquet, the province dictionary
* ``settings/``   JSON, one row: feature order, smoothing, time origin and unit
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from clickrank.settings import ALPHA, FEATURES, TIME_ORIGIN_MS


@dataclass
class StoredModel:
    classes: DataFrame
    countries: DataFrame
    provinces: DataFrame
    settings: dict


def default_settings() -> dict:
    return {
        "features": ",".join(FEATURES),
        "alpha": ALPHA,
        "time_origin_ms": TIME_ORIGIN_MS,
        "time_unit": "ms",
        "label": "ad_id",
    }


def save_model(
    spark: SparkSession,
    path: str,
    classes: DataFrame,
    countries: DataFrame,
    provinces: DataFrame,
    settings: dict | None = None,
) -> None:
    """Write the model's class table, dictionaries and settings under ``path``."""
    root = path.rstrip("/")
    row = Row(**(settings or default_settings()))
    writes = (
        lambda: classes.write.mode("overwrite").parquet(f"{root}/classes"),
        lambda: countries.write.mode("overwrite").parquet(f"{root}/countries"),
        lambda: provinces.write.mode("overwrite").parquet(f"{root}/provinces"),
        lambda: spark.createDataFrame([row]).coalesce(1).write.mode("overwrite").json(f"{root}/settings"),
    )
    # The four parts are independent jobs; they run side by side.
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for future in [pool.submit(w) for w in writes]:
            future.result()


def load_model(spark: SparkSession, path: str) -> StoredModel:
    """Read a model written by :func:`save_model`, without any training data."""
    root = path.rstrip("/")
    settings = spark.read.json(f"{root}/settings").first().asDict()
    return StoredModel(
        classes=spark.read.parquet(f"{root}/classes"),
        countries=spark.read.parquet(f"{root}/countries"),
        provinces=spark.read.parquet(f"{root}/provinces"),
        settings=settings,
    )
