"""Outcome-model jobs: frame, split, weights, fits, scores and hold-out metrics.

One training run stores, in the session's shared work folder, the model frame
with each row's split per outcome, the fitted coefficients and the scored
test rows. Reading those stored tables back cuts the lineage before fitting,
and every evaluation job reads them instead of refitting. Within a session a
run is reused as long as the crash table has the same files.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import clipped_exp, safe_divide
from ..operators import modeling as ML
from ..operators.count_models import compare_count_models
from ..operators.inference import Z_95
from ..sources import replace_table, stored_files, table_path, work_dir
from . import common


@dataclass
class ModelRun:
    frame: str
    coefficients: str
    scores: str


_RUNS: dict[tuple, ModelRun] = {}

# Outcome models fitted at the same time (their Spark jobs share the executors).
PARALLEL_FITS = 3


def _fit(train: DataFrame, outcome: str, times: str | None = None) -> tuple[ML.FeatureSpec, list[float], float]:
    """Features, coefficients and intercept of a class-weighted model; ``times`` names a column of row counts."""
    weights = ML.class_weights(train, outcome, times)
    # Two rows at most: a bounded broadcast.
    weighted = train.join(F.broadcast(weights.select(F.col("class").alias(outcome), "weight")), outcome)
    spec = ML.learn_features(train, times=times)
    return spec, *ML.fit_penalised_logistic(weighted, spec, outcome, "weight", times=times)


def _build(spark: SparkSession, base: str) -> ModelRun:
    root = f"{work_dir(spark)}/roadlens/models"
    frame = ML.model_frame(common.features(spark, base, with_row_id=True))
    # The split reads its input several times (bucket totals, then assignment), so the frame is stored first.
    stored = spark.read.parquet(replace_table(frame, f"{root}/frame"))
    frame_path = replace_table(ML.stratified_test_flag(stored, ML.OUTCOMES), f"{root}/frame_split")
    stored = spark.read.parquet(frame_path)
    # All fits read the same features, so equal ones are counted together once for all outcomes.
    alike = spark.read.parquet(replace_table(ML.count_alike(stored), f"{root}/frame_alike"))

    # The three fits are independent: their Spark jobs run side by side, so
    # the executors stay busy while the driver solves each Newton step.
    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        fitted = dict(zip(ML.OUTCOMES, pool.map(lambda o: _fit(ML.counted_training_rows(alike, o), o, "times"), ML.OUTCOMES)))

    coef_rows = []
    score_frames = []
    for o in ML.OUTCOMES:
        spec, coefs, intercept = fitted[o]
        coef_rows += ML.coefficient_rows(o, spec, coefs)
        p = ML.probability(ML.linear_score(spec, coefs, intercept))
        test = stored.where(F.col(f"test_{o}"))
        score_frames.append(
            test.select(
                F.lit(o).alias("outcome"),
                "crash_record_id",
                F.col(o).cast("int").alias("label"),
                p.alias("probability"),
                *ML.ID_COLS,
            )
        )
    coef_df = spark.createDataFrame(coef_rows, "outcome string, feature string, coefficient double")
    coef_path = replace_table(ML.with_odds(coef_df), f"{root}/coefficients")
    scores = score_frames[0]
    for s in score_frames[1:]:
        scores = scores.unionByName(s)
    scores = scores.withColumn("prediction", (F.col("probability") >= 0.5).cast("int"))
    score_path = replace_table(scores, f"{root}/test_scores")
    return ModelRun(frame_path, coef_path, score_path)


def model_run(spark: SparkSession, base: str) -> ModelRun:
    key = (spark.conf.get("spark.app.id", str(id(spark))), base, stored_files(spark, table_path(base, "crash_reports")))
    if key not in _RUNS:
        _RUNS[key] = _build(spark, base)
    return _RUNS[key]


def _scores(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(model_run(spark, base).scores)


# ------------------------------------------------------------------ jobs

def outcome_model_frame(spark: SparkSession, base: str) -> DataFrame:
    return ML.model_frame(common.features(spark, base), keep=[])


def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    stored = spark.read.parquet(model_run(spark, base).frame)
    return ML.split_counts(stored)


def balanced_class_weights(spark: SparkSession, base: str) -> DataFrame:
    stored = spark.read.parquet(model_run(spark, base).frame)
    out = None
    for o in ML.OUTCOMES:
        w = ML.class_weights(stored.where(~F.col(f"test_{o}")), o).select(
            F.lit(o).alias("outcome"), F.col("class").cast("int").alias("class"), "class_rows", "weight"
        )
        out = w if out is None else out.unionByName(w)
    return out


def coefficient_table(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(model_run(spark, base).coefficients).select(
        "outcome", "feature", "coefficient", "odds_ratio", "direction"
    )


def extreme_coefficients(spark: SparkSession, base: str) -> DataFrame:
    return ML.extreme_coefficients(coefficient_table(spark, base))


def model_test_scores(spark: SparkSession, base: str) -> DataFrame:
    return _scores(spark, base).select("outcome", "crash_record_id", "label", "probability", "prediction")


def confusion_matrices(spark: SparkSession, base: str) -> DataFrame:
    return ML.confusion(_scores(spark, base))


def classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    return ML.classification_metrics(_scores(spark, base))


def roc_curves(spark: SparkSession, base: str) -> DataFrame:
    return ML.roc_curve(_scores(spark, base)).select("outcome", "point", "threshold", "fpr", "tpr")


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return ML.roc_auc(_scores(spark, base))


def pr_curves(spark: SparkSession, base: str) -> DataFrame:
    return ML.pr_curve(_scores(spark, base)).select("outcome", "point", "threshold", "precision", "recall")


def average_precision(spark: SparkSession, base: str) -> DataFrame:
    return ML.average_precision(_scores(spark, base))


def train_outcome_models(spark: SparkSession, base: str) -> DataFrame:
    """Per outcome: split sizes, prevalence and hold-out quality of its model."""
    run = model_run(spark, base)
    stored = spark.read.parquet(run.frame)
    scores = spark.read.parquet(run.scores)
    sizes = None
    for o in ML.OUTCOMES:
        s = stored.agg(
            F.lit(o).alias("outcome"),
            F.count_if(~F.col(f"test_{o}")).cast("bigint").alias("train_rows"),
            F.count_if(F.col(f"test_{o}")).cast("bigint").alias("test_rows"),
            F.count_if(F.col(o) == 1).cast("bigint").alias("positives"),
            F.count(F.lit(1)).alias("__n"),
        )
        sizes = s if sizes is None else sizes.unionByName(s)
    sizes = sizes.withColumn("prevalence", safe_divide("positives", "__n")).drop("__n")
    return (
        sizes.join(ML.roc_auc(scores), "outcome", "left")
        .join(ML.average_precision(scores), "outcome", "left")
        .join(ML.classification_metrics(scores), "outcome", "left")
        .select(
            "outcome", "train_rows", "test_rows", "positives", "prevalence", "roc_auc", "average_precision",
            "accuracy", "balanced_accuracy", "precision", "recall", "f1",
        )
    )


def model_quality_by_year(spark: SparkSession, base: str, last_training_year: int = 2021) -> DataFrame:
    """How well models of the years up to ``last_training_year`` rank and predict each later year.

    Class weights shift the predicted odds; multiplying them by the ratio of positives to
    negatives in the training rows makes the probabilities comparable with observed rates.
    An outcome without both classes in its training rows has no rows.
    """
    frame = ML.model_frame(common.features(spark, base, with_row_id=True).where("year IS NOT NULL"), keep=[*ML.ID_COLS, "year"])
    rows = spark.read.parquet(replace_table(frame, f"{work_dir(spark)}/roadlens/models/frame_by_year"))
    train, later = rows.where(F.col("year") <= last_training_year), rows.where(F.col("year") > last_training_year)
    n, *positives = train.agg(F.count("*"), *[F.count_if(F.col(o) == 1) for o in ML.OUTCOMES]).first()
    scores = spark.createDataFrame([], "outcome string, test_year bigint, training_rows bigint, label int, probability double")
    for o, positive in zip(ML.OUTCOMES, positives):
        if 0 < positive < n:
            score = ML.linear_score(*_fit(train, o)) + math.log(positive / (n - positive))
            scores = scores.unionAll(later.select(F.lit(o), "year", F.lit(n), F.col(o), ML.probability(score)))
    scores = spark.read.parquet(replace_table(scores, f"{work_dir(spark)}/roadlens/models/scores_by_year"))
    key = ["outcome", "test_year"]
    rates = scores.groupBy(*key).agg(
        F.first("training_rows").alias("training_rows"),
        F.count("*").alias("test_rows"),
        F.sum("label").alias("positives"),
        F.avg("label").alias("observed_rate"),
        F.avg("probability").alias("mean_probability"),
        F.avg((F.col("probability") - F.col("label")) ** 2).alias("brier_score"),
    )
    return rates.join(ML.roc_auc(scores, key), key).join(ML.average_precision(scores, key), key)


def injury_count_models(spark: SparkSession, base: str) -> DataFrame:
    """Which regression of the number of injuries explains the many crashes without any.

    Rows with a negative or fractional number of injuries are left out.
    """
    injuries = F.coalesce("injuries_total", F.lit(0.0))
    counted = common.features(spark, base).withColumn("injuries", injuries).where((injuries >= 0) & (injuries % 1 == 0))
    frame = ML.model_frame(counted, keep=["injuries"])
    stored = spark.read.parquet(replace_table(frame, f"{work_dir(spark)}/roadlens/models/frame_of_counts"))
    spec = ML.learn_features(stored)
    with ML.model_rows(stored, spec, F.col("injuries"), F.lit(1.0)) as rows:
        found = compare_count_models(rows, len(spec.names()) + 1)
    return spark.createDataFrame(
        found,
        "model string, row_count bigint, dispersion double, zero_inflation double, log_likelihood double, aic double, "
        "observed_zero_share double, expected_zero_share double",
    )


def odds_ratio_intervals(spark: SparkSession, base: str) -> DataFrame:
    """95% confidence intervals of every condition's odds ratio, from unweighted models of all crashes.

    Standard errors come from the curvature of the fitted objective. An outcome that lacks a class has no rows.
    """
    frame = ML.model_frame(common.features(spark, base), keep=[])
    stored = spark.read.parquet(replace_table(frame, f"{work_dir(spark)}/roadlens/models/frame_of_all"))
    n, *positives = stored.agg(F.count("*"), *[F.count_if(F.col(o) == 1) for o in ML.OUTCOMES]).first()
    found, spec = [], ML.learn_features(stored) if n else None
    for o, positive in zip(ML.OUTCOMES, positives):
        if 0 < positive < n:
            with ML.model_rows(stored, spec, F.col(o), F.lit(1.0)) as rows:
                beta, hessian = ML.newton_logistic(rows, len(spec.names()) + 1)
            errors = np.sqrt(np.diag(np.linalg.inv(hessian))).tolist()
            found += list(zip([o] * len(spec.names()), spec.names(), beta, errors))
    ratios = spark.createDataFrame(found, "outcome string, feature string, coefficient double, std_error double")
    return ratios.withColumns({
        "odds_ratio": clipped_exp(F.col("coefficient")),
        "lower": clipped_exp(F.col("coefficient") - Z_95 * F.col("std_error")),
        "upper": clipped_exp(F.col("coefficient") + Z_95 * F.col("std_error")),
    })
