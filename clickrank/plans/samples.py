"""Samples, working sets, row indexes and slices of the impressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.operators.numbering import add_row_index, slice_rows
from clickrank.operators.sampling import sample_fraction, sample_rows
from clickrank.plans.features import WIDE_COLUMNS, FeatureStage
from clickrank.plans.model import model_accuracy, training_stage
from clickrank.operators import naive_bayes as nb
from clickrank.sources.storage import NamedTables, TableStore
from clickrank.sources.tables import ClickTables

# Sample sizes of the feature stage: ten million impressions, then up to a
# million of their displays.
SAMPLE_IMPRESSIONS = 10_000_000
SAMPLE_DISPLAYS = 1_000_000
SEED = 42

# Held-out slice of the training table: skip 70 million rows, take 100,000.
SLICE_OFFSET = 70_000_000
SLICE_ROWS = 100_000



def impression_order() -> list:
    """Display, then ad, then click with NULL last."""
    return [F.col("display_id").asc(), F.col("ad_id").asc(), F.col("clicked").asc_nulls_last()]


def sample_impressions(clicks_train: DataFrame, n: int = SAMPLE_IMPRESSIONS, seed: int = SEED) -> DataFrame:
    """A uniform sample of exactly ``n`` impressions (all when there are fewer)."""
    return sample_rows(clicks_train.select("display_id", "ad_id", "clicked"), n, seed)


def sample_displays(
    clicks_train: DataFrame, rows: int = SAMPLE_IMPRESSIONS, displays: int = SAMPLE_DISPLAYS, seed: int = SEED
) -> DataFrame:
    """Up to ``displays`` displays of an impression sample; displays with more ads are likelier."""
    ids = sample_impressions(clicks_train, rows, seed).select("display_id").distinct()
    # Drawing reads its input more than once, so the first sample is stored.
    ids = TableStore(clicks_train.sparkSession).put("displays_of_sample", ids)
    return sample_rows(ids, displays, seed + 1, unique=True)


def indexed_impressions(clicks_train: DataFrame) -> DataFrame:
    """Every impression with its 0-based position in display, ad, click order."""
    return add_row_index(clicks_train.select("display_id", "ad_id", "clicked"), impression_order())


def validation_slice(wide: DataFrame, offset: int = SLICE_OFFSET, n: int = SLICE_ROWS) -> DataFrame:
    """Rows ``offset`` to ``offset + n - 1`` of the wide table ordered by all columns, NULL first."""
    order = [F.col(c).asc_nulls_first() for c in WIDE_COLUMNS]
    return slice_rows(wide.select(*WIDE_COLUMNS), offset, n, order)


# ---------------------------------------------------------------- jobs

def run_sample_impressions(spark, folder: str) -> DataFrame:
    """A seeded uniform sample of ten million impressions."""
    return sample_impressions(ClickTables(spark, folder).clicks_train)


def run_sample_displays(spark, folder: str) -> DataFrame:
    """Up to a million displays drawn from a ten-million-impression sample; replaces the stored ones."""
    return NamedTables(spark, folder).put("sample_displays", sample_displays(ClickTables(spark, folder).clicks_train))


def run_count_sampled_displays(spark, folder: str) -> DataFrame:
    """Number of displays in the display sample."""
    sampled = sample_displays(ClickTables(spark, folder).clicks_train)
    return sampled.agg(F.count(F.lit(1)).cast("long").alias("sampled_displays"))


def run_sampled_wide_training_set(spark, folder: str, displays: int | None = SAMPLE_DISPLAYS) -> DataFrame:
    """The wide training table restricted to impressions of ``displays`` sampled displays, or all of it for None."""
    stage = FeatureStage(ClickTables(spark, folder))
    if displays is None:
        return stage.stored_wide_training_set()
    sampled = stage.store.put("sample_displays", sample_displays(stage.tables.clicks_train, displays=displays))
    return stage.stored_wide_training_set().join(sampled, "display_id", "left_semi").select(*WIDE_COLUMNS)


def run_approx_sample_displays(spark, folder: str) -> DataFrame:
    """About a tenth of all displays, each kept independently."""
    return sample_fraction(ClickTables(spark, folder).clicks_train, "display_id", 0.1, SEED)


def run_approx_distinct_classes(spark, folder: str) -> DataFrame:
    """Estimated distinct ads and displays of the training impressions."""
    clicks = ClickTables(spark, folder).clicks_train
    return approx_distinct(clicks, {"ads": "ad_id", "displays": "display_id"})


def approx_distinct(df: DataFrame, columns: dict[str, str], rsd: float = 0.01, exact_below: int = 1_000) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-NULL values, exact for small counts.

    One pass estimates every column; a column whose estimate is near or
    below ``exact_below`` is counted exactly, which is cheap because its
    partial aggregation keeps only a few distinct values per task.
    """
    estimates = df.agg(*[F.approx_count_distinct(c, rsd).alias(name) for name, c in columns.items()]).first()
    return df.agg(
        *[
            (F.count_distinct(c) if estimates[name] < 2 * exact_below else F.approx_count_distinct(c, rsd))
            .cast("long")
            .alias(name)
            for name, c in columns.items()
        ]
    )


def run_indexed_impressions(spark, folder: str) -> DataFrame:
    """Every impression with a dense 0-based index in a fixed order."""
    return indexed_impressions(ClickTables(spark, folder).clicks_train)


def run_validation_slice(spark, folder: str, offset: int = SLICE_OFFSET, n: int = SLICE_ROWS) -> DataFrame:
    """The held-out slice of the wide training table."""
    return validation_slice(training_stage(spark, folder).stored_wide_training_set(), offset, n)


def run_validation_slice_accuracy(spark, folder: str, offset: int = SLICE_OFFSET, n: int = SLICE_ROWS) -> DataFrame:
    """Top-class accuracy on the held-out slice of the model without the slice's rows."""
    stage = training_stage(spark, folder)
    held_out = nb.accepted_rows(validation_slice(stage.stored_wide_training_set(), offset, n))
    held_out = stage.store.put("validation_rows", held_out)
    unseen = stage.store.put("model_without_slice", nb.remove(stage.model(), held_out))
    return model_accuracy(unseen, held_out)
