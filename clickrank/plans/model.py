"""Training jobs: feature rows, rejected rows, the fitted model and its checks."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.operators import naive_bayes as nb
from clickrank.operators.joins import broadcast_if_small
from clickrank.plans.features import FeatureStage
from clickrank.sources.model_store import StoredModel, load_model, save_model
from clickrank.sources.model_table import ModelTable
from clickrank.sources.tables import ClickTables


class TrainingStage(FeatureStage):
    """Feature stage plus the model fitted on all impressions."""

    def training_rows(self) -> DataFrame:
        """The rows that a model learns from; a wide table that this stage has stored holds them already."""
        if "wide_training_set" in self._built:
            return self._built["wide_training_set"]
        return self._stored("model_rows", self.model_rows)

    def accepted(self, rows: DataFrame | None = None) -> DataFrame:
        return nb.accepted_rows(self.training_rows() if rows is None else rows)

    def model_path(self) -> str:
        return self.store.path("model")

    def model(self) -> DataFrame:
        """Fit, store rejected rows and the model with its settings; return the stored classes."""
        if "model" not in self._built:
            rows = self.training_rows()
            with ThreadPoolExecutor(max_workers=1) as pool:
                rejected = pool.submit(self.store.put, "rejected_training_rows", nb.rejected_rows(rows))
                # The total needs the counts again, so they are stored instead of taken twice.
                classes = nb.finalize(self.store.put("class_statistics", nb.class_statistics(nb.accepted_rows(rows))))
                save_model(self.spark, self.model_path(), classes, self.country_dictionary(), self.province_dictionary())
                rejected.result()
            self._built["model"] = load_model(self.spark, self.model_path()).classes
        return self._built["model"]

    def stored_model(self) -> StoredModel:
        self.model()
        return load_model(self.spark, self.model_path())


def training_stage(spark: SparkSession, folder: str) -> TrainingStage:
    return TrainingStage(ClickTables(spark, folder))


def model_accuracy(model: DataFrame, features: DataFrame) -> DataFrame:
    """Share of rows whose best class over all classes is their own label.

    Rows are first counted per (context, label), so the all-class search runs
    once per distinct context, not once per row.
    """
    counted = features.groupBy(*nb.X, "ad_id").agg(F.count(F.lit(1)).alias("_n"))
    best = nb.context_summary(model, counted.select(*nb.X)).select(*nb.X, "best_ad_id")
    judged = counted.join(best, list(nb.X), "left")
    return judged.agg(
        F.sum("_n").cast("long").alias("rows"),
        F.sum(F.when(F.col("best_ad_id") == F.col("ad_id"), F.col("_n")).otherwise(0)).cast("long").alias("correct"),
    ).select(
        F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
        F.coalesce("correct", F.lit(0).cast("long")).alias("correct"),
        F.try_divide(F.col("correct").cast("double"), F.col("rows").cast("double")).alias("accuracy"),
    )


def best_ad_per_context(model: DataFrame, features: DataFrame) -> DataFrame:
    """For each distinct context: the most likely ad and its posterior probability."""
    summary = nb.context_summary(model, features.select(*nb.X))
    return summary.select(
        *[F.col(f"x_{n}").alias(n) for n in ("dow", "state", "platform", "month")],
        "best_ad_id",
        F.exp(F.col("best_score") - F.col("log_norm")).alias("best_probability"),
    )


# ---------------------------------------------------------------- jobs

def run_clean_feature_values(spark, folder: str) -> DataFrame:
    """Numeric day, country code, platform and month of each wide training row."""
    return nb.clean_feature_values(training_stage(spark, folder).training_rows())


def run_feature_vectors(spark, folder: str) -> DataFrame:
    """Label and feature vector of each usable training row."""
    return training_stage(spark, folder).accepted().select("ad_id", nb.feature_array().alias("features"))


def run_reject_invalid_features(spark, folder: str) -> DataFrame:
    """Training rows that cannot become features, with the reason; stored apart."""
    stage = training_stage(spark, folder)
    return stage.store.put("rejected_training_rows", nb.rejected_rows(stage.training_rows()))


def run_train_model(spark, folder: str) -> DataFrame:
    """The fitted model, stored with its dictionaries and settings."""
    return training_stage(spark, folder).model()


def run_fit_model_declared_classes(spark, folder: str) -> DataFrame:
    """The model over all ads of training and test impressions."""
    stage = training_stage(spark, folder)
    t = stage.tables
    classes = t.clicks_train.select("ad_id").unionByName(t.clicks_test.select("ad_id")).where(F.col("ad_id").isNotNull())
    return nb.fit_declared(stage.accepted(), classes)


def run_update_model_with_batch(spark, folder: str) -> DataFrame:
    """A model fitted on even displays, then updated with the odd ones."""
    stage = training_stage(spark, folder)
    rows = nb.accepted_rows(stage.training_rows(), keep=("display_id",))
    first = nb.fit(rows.where(F.pmod("display_id", F.lit(2)) == 0))
    first = stage.store.put("model_first_part", first)
    # Stored, as the total of all classes needs the batch's counts again.
    batch = stage.store.put("batch_statistics", nb.class_statistics(rows.where(F.pmod("display_id", F.lit(2)) != 0)))
    return nb.merge_statistics(first, batch)


def merge_model_update(stage: TrainingStage, cut: int | None = None) -> DataFrame:
    """Start a stored model from displays below ``cut`` and merge the rest in as one batch.

    Without ``cut`` the approximate median display id is used.  The batch is
    merged twice to show that a retry adds nothing.
    """
    rows = nb.accepted_rows(stage.training_rows(), keep=("display_id",))
    if cut is None:
        cut = stage.training_rows().agg(F.percentile_approx("display_id", 0.5)).first()[0] or 0
    table = ModelTable(stage.spark, stage.store.path("model_table"))
    table.create(nb.fit(rows.where(F.col("display_id") < cut)))
    batch = nb.class_statistics(rows.where(~(F.col("display_id") < cut) | F.col("display_id").isNull()))
    batch_id = f"display_id>={cut}"
    table.merge(batch_id, batch)
    return table.merge(batch_id, batch)


def run_merge_model_update(spark, folder: str) -> DataFrame:
    """The stored model table after merging a batch of later displays into it."""
    return merge_model_update(training_stage(spark, folder))


def run_fit_model_epochs(spark, folder: str, epochs: int = 1) -> DataFrame:
    """The model fitted with several passes over the training rows."""
    stage = training_stage(spark, folder)
    return nb.finalize(stage.store.put("epoch_statistics", nb.class_statistics(stage.accepted(), epochs)))


def run_clicked_only_model(spark, folder: str) -> DataFrame:
    """The model fitted on clicked impressions only."""
    stage = training_stage(spark, folder)
    return nb.fit(stage.accepted(stage.training_rows().where(F.col("clicked") == 1)))


def run_count_model_classes(spark, folder: str) -> DataFrame:
    """Classes and training rows held by the fitted model."""
    model = training_stage(spark, folder).model()
    return model.agg(
        F.count(F.lit(1)).cast("long").alias("classes"),
        F.coalesce(F.sum("class_count"), F.lit(0)).cast("long").alias("training_rows"),
    )


def run_model_accuracy(spark, folder: str) -> DataFrame:
    """Top-class accuracy of the model on its own training rows."""
    stage = training_stage(spark, folder)
    return model_accuracy(broadcast_if_small(stage.model()), stage.accepted())


def run_best_ad_per_context(spark, folder: str) -> DataFrame:
    """The most likely ad of each distinct training context."""
    stage = training_stage(spark, folder)
    return best_ad_per_context(stage.model(), stage.accepted())


def run_ad_label_domain(spark, folder: str) -> DataFrame:
    """The distinct ad ids of the training rows: the model's classes."""
    rows = training_stage(spark, folder).training_rows()
    return rows.select("ad_id").where(F.col("ad_id").isNotNull()).distinct()


def run_count_training_classes(spark, folder: str) -> DataFrame:
    """Training rows and distinct ad classes."""
    rows = training_stage(spark, folder).training_rows()
    return rows.agg(
        F.count(F.lit(1)).cast("long").alias("training_rows"),
        F.count_distinct("ad_id").cast("long").alias("classes"),
    )
