"""Multinomial naive Bayes held as a table with one row per class (ad).

For class c, feature j, d features and N training rows, with smoothing alpha:

    n[c]           rows of class c          s[c, j]  sum of x[j] over them
    log_prior[c]   = ln n[c] - ln N
    log_theta[c,j] = ln(s[c,j] + alpha) - ln(sum_j s[c,j] + alpha * d)
    score(c, x)    = log_prior[c] + sum_j x[j] * log_theta[c,j]

``n`` and ``s`` are sums, so fitting is one grouped aggregation (partial
aggregation before the shuffle), batches merge by adding statistics, and the
order of rows or batches never changes the model.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickrank.functions.columns import DECIMAL_TEXT, filled_value, platform_value
from clickrank.settings import ALPHA, FEATURES

MODEL_COLUMNS = ("ad_id", "class_count", "feature_sums", "log_prior", "log_theta")
X = tuple(f"x_{name}" for name in FEATURES)

# Scores closer than this are treated as equal, so ties go to the lower ad id
# whatever the rounding of the last bits of the logarithms.
SCORE_DECIMALS = 9


# ---------------------------------------------------------------- features

def clean_feature_values(rows: DataFrame) -> DataFrame:
    """Numeric features of raw rows: NULL is 0, platform '\\N' is 4, bad platform text NULL."""
    return rows.select(
        "display_id",
        "ad_id",
        filled_value("dow").alias("dow"),
        filled_value("state").alias("state"),
        platform_value("platform").alias("platform"),
        filled_value("month").alias("month"),
    )


def _label(rows: DataFrame) -> Column:
    """The class label as LONG; text that is not an integer gives NULL."""
    if isinstance(rows.schema["ad_id"].dataType, T.StringType):
        text = F.col("ad_id")
        return F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(text, F.lit(" \t\n\r\f")).try_cast("long"))
    return F.col("ad_id").cast("long")


def _feature(rows: DataFrame, name: str) -> Column:
    """A numeric feature as DOUBLE, NULL read as 0; text that is not a number gives NULL."""
    if isinstance(rows.schema[name].dataType, T.StringType):
        text = F.col(name)
        return F.when(text.isNull(), F.lit(0.0)).when(
            text.rlike(DECIMAL_TEXT), F.trim(text, F.lit(" \t\n\r\f")).try_cast("double")
        )
    return filled_value(name)


def classify_rows(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add feature columns ``x_*`` and ``reason`` (NULL for usable rows).

    ``reason`` is the first of 'null_label', 'bad_label', 'bad_platform',
    'bad_feature' and 'negative_feature' that applies.  Typed tables only
    meet 'null_label', 'bad_platform' and 'negative_feature'; the others are
    for text input such as CSV files read without a schema.
    """
    x = {
        "x_dow": _feature(rows, "dow"),
        "x_state": _feature(rows, "state"),
        "x_platform": platform_value("platform"),
        "x_month": _feature(rows, "month"),
    }
    label = _label(rows)
    negative = None
    missing = None
    for name, c in x.items():
        negative = (c < 0) if negative is None else (negative | (c < 0))
        if name != "x_platform":
            missing = c.isNull() if missing is None else (missing | c.isNull())
    reason = (
        F.when(F.col("ad_id").isNull(), F.lit("null_label"))
        .when(label.isNull(), F.lit("bad_label"))
        .when(x["x_platform"].isNull(), F.lit("bad_platform"))
        .when(missing, F.lit("bad_feature"))
        .when(negative, F.lit("negative_feature"))
    )
    return rows.select(*keep, label.alias("ad_id"), *[c.alias(n) for n, c in x.items()], reason.alias("reason"))


def accepted_rows(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Usable rows: ``ad_id`` and the feature columns ``x_*``."""
    return classify_rows(rows, keep).where(F.col("reason").isNull()).drop("reason")


def rejected_rows(rows: DataFrame) -> DataFrame:
    """Rows that cannot become features, with the reason."""
    raw = rows.select("display_id", "ad_id", "platform", "dow", "state", "month")
    classified = classify_rows(raw.withColumn("_label", F.col("ad_id")), keep=("display_id", "platform", "_label"))
    return classified.where(F.col("reason").isNotNull()).select(
        "display_id", F.col("_label").alias("ad_id"), "platform", "reason"
    )


def feature_array(prefix: str = "x_") -> Column:
    """The feature vector [dow, state, platform, month] as ARRAY<DOUBLE>."""
    return F.array(*[F.col(f"{prefix}{name}") for name in FEATURES])


# ---------------------------------------------------------------- fitting

def class_statistics(features: DataFrame, epochs: int = 1) -> DataFrame:
    """Per class: row count and feature sums, multiplied by ``epochs`` passes."""
    e = F.lit(epochs)
    return features.groupBy("ad_id").agg(
        (F.count(F.lit(1)) * e).cast("long").alias("class_count"),
        F.array(*[(F.sum(c) * e).cast("double") for c in X]).alias("feature_sums"),
    )


def finalize(statistics: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Add ``log_prior`` and ``log_theta`` to per-class counts and sums.

    The total row count enters as a scalar subquery.  A class with no rows
    gets a log prior of minus infinity.
    """
    total = statistics.agg(F.sum("class_count").cast("double")).scalar()
    d = len(FEATURES)
    row_total = F.aggregate("feature_sums", F.lit(0.0), lambda acc, s: acc + s)
    log_prior = F.when(F.col("class_count") > 0, F.ln(F.col("class_count").cast("double")) - F.ln(total)).otherwise(
        F.lit(-math.inf)
    )
    log_theta = F.transform("feature_sums", lambda s: F.ln(s + F.lit(alpha)) - F.ln(row_total + F.lit(alpha * d)))
    return statistics.select(
        F.col("ad_id").cast("long"),
        F.col("class_count").cast("long"),
        "feature_sums",
        log_prior.alias("log_prior"),
        log_theta.alias("log_theta"),
    )


def fit(features: DataFrame, epochs: int = 1, alpha: float = ALPHA) -> DataFrame:
    """Fit the model on rows with ``ad_id`` and ``x_*`` feature columns."""
    return finalize(class_statistics(features, epochs), alpha)


def fit_declared(features: DataFrame, classes: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Fit over a declared class list; declared classes without rows get count 0.

    A training label outside the list fails the job.
    """
    stats = class_statistics(features)
    declared = classes.select(F.col("ad_id").cast("long").alias("ad_id"), F.lit(True).alias("_declared")).distinct()
    zero = F.array(*[F.lit(0.0)] * len(FEATURES))
    joined = stats.join(declared, "ad_id", "full").select(
        "ad_id",
        F.when(F.col("_declared").isNull(), F.raise_error(F.concat(F.lit("label outside the declared classes: "), F.col("ad_id").cast("string"))))
        .otherwise(F.coalesce("class_count", F.lit(0).cast("long")))
        .cast("long")
        .alias("class_count"),
        F.coalesce("feature_sums", zero).alias("feature_sums"),
    )
    return finalize(joined, alpha)


def update(model: DataFrame, batch_features: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Add a batch of rows to a fitted model: counts and sums add up."""
    return merge_statistics(model, class_statistics(batch_features), alpha)


def remove(model: DataFrame, features: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Take rows that a model was fitted on out of it: the result equals a fit without them.

    Counts and sums are subtracted, so the other rows are not read again.  A class
    that keeps no row goes.
    """
    gone = class_statistics(features).select(
        "ad_id", (-F.col("class_count")).alias("class_count"), F.transform("feature_sums", lambda s: -s).alias("feature_sums")
    )
    return finalize(_sum_statistics(model, gone).where("class_count > 0"), alpha)


def _sum_statistics(model: DataFrame, statistics: DataFrame) -> DataFrame:
    """Per class, the counts and sums of both tables added up."""
    both = model.select("ad_id", "class_count", "feature_sums").unionByName(
        statistics.select("ad_id", "class_count", "feature_sums")
    )
    return both.groupBy("ad_id").agg(
        F.sum("class_count").cast("long").alias("class_count"),
        F.array(*[F.sum(F.col("feature_sums")[i]).cast("double") for i in range(len(FEATURES))]).alias("feature_sums"),
    )


def merge_statistics(model: DataFrame, statistics: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Add per-class statistics to a model's and recompute every log value."""
    return finalize(_sum_statistics(model, statistics), alpha)


# ---------------------------------------------------------------- scoring

def score(prefix: str = "x_") -> Column:
    """log_prior + x . log_theta for model columns next to feature columns."""
    total = F.col("log_prior")
    for i, name in enumerate(FEATURES):
        total = total + F.col(f"{prefix}{name}") * F.col("log_theta")[i]
    return total


def _block_summary(model: pd.DataFrame, contexts: pd.DataFrame) -> pd.DataFrame:
    """Best class and log-sum-exp of one block of classes, for every context."""
    cols = list(X)
    if model.empty or contexts.empty:
        return pd.DataFrame(columns=[*cols, "top", "best_ad_id", "peak", "mass"])
    model = model.sort_values("ad_id", kind="stable")
    ids = model["ad_id"].to_numpy(np.int64)
    prior = model["log_prior"].to_numpy(np.float64)
    theta = np.stack(model["log_theta"].to_numpy()).astype(np.float64)
    xs = contexts[cols].to_numpy(np.float64)
    step = max(1, 4_000_000 // max(1, len(ids)))
    top, best, peak, mass = [], [], [], []
    for lo in range(0, len(xs), step):
        with np.errstate(invalid="ignore"):
            scores = prior[None, :] + xs[lo:lo + step] @ theta.T
        rounded = np.round(scores, SCORE_DECIMALS)
        pick = np.argmax(rounded, axis=1)
        rows = np.arange(len(pick))
        m = scores.max(axis=1)
        with np.errstate(invalid="ignore", over="ignore"):
            s = np.where(np.isfinite(m), np.exp(scores - m[:, None]).sum(axis=1), 0.0)
        top.append(rounded[rows, pick])
        best.append(ids[pick])
        peak.append(m)
        mass.append(s)
    out = contexts[cols].copy()
    out["top"] = np.concatenate(top)
    out["best_ad_id"] = np.concatenate(best)
    out["peak"] = np.concatenate(peak)
    out["mass"] = np.concatenate(mass)
    return out


def context_summary(model: DataFrame, contexts: DataFrame, classes_per_block: int = 5_000) -> DataFrame:
    """For each distinct context (``x_*`` columns): best class over all classes and the normaliser.

    Returns the ``x_*`` columns, ``best_ad_id`` (highest score, ties to the
    lowest id), ``best_score`` and ``log_norm`` (log of the sum of exp(score)
    over all classes).  Classes are split into blocks, and contexts into as many
    parts as keep the cluster busy; each part meets every block in a vectorised
    task of its own, and blocks combine by their maxima, so no context-by-class
    rows are ever written or shuffled.
    """
    n_classes = model.count()
    blocks = max(1, math.ceil(n_classes / classes_per_block))
    split = max(1, math.ceil(2 * model.sparkSession.sparkContext.defaultParallelism / blocks))

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    keys = ["_block", "_part"]
    m = model.select("ad_id", "log_prior", "log_theta", F.pmod(F.xxhash64("ad_id"), F.lit(blocks)).alias("_block"), each(split).alias("_part"))
    ctx = contexts.select(*X).distinct().select(*X, each(blocks).alias("_block"), F.pmod(F.xxhash64(*X), F.lit(split)).alias("_part"))
    # An explicit number of partitions is kept, where small ones would be merged into one task.
    m, ctx = (side.repartition(blocks * split, *keys) for side in (m, ctx))
    schema = ", ".join(f"{c} double" for c in X) + ", top double, best_ad_id long, peak double, mass double"
    parts = m.groupBy(*keys).cogroup(ctx.groupBy(*keys)).applyInPandas(
        lambda a, b: _block_summary(a.drop(columns=keys), b.drop(columns=keys)), schema
    )
    combined = parts.groupBy(*X).agg(
        F.max("top").alias("_top"),
        F.max("peak").alias("_peak"),
        F.collect_list(F.struct("top", "best_ad_id", "peak", "mass")).alias("_parts"),
    )
    best = F.array_min(F.transform(F.filter("_parts", lambda p: p["top"] == F.col("_top")), lambda p: p["best_ad_id"]))
    mass = F.aggregate("_parts", F.lit(0.0), lambda acc, p: acc + F.exp(p["peak"] - F.col("_peak")) * p["mass"])
    return combined.select(
        *X,
        best.alias("best_ad_id"),
        "_top",
        (F.col("_peak") + F.ln(mass)).alias("log_norm"),
    ).join(
        model.select(F.col("ad_id").alias("best_ad_id"), "log_prior", "log_theta"), "best_ad_id", "left"
    ).select(*X, "best_ad_id", score().alias("best_score"), "log_norm")
