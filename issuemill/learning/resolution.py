"""Estimate how long an issue takes to resolve."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.functions.dates import MS_PER_DAY, instant_ms
from issuemill.functions.fields import component_set, created_ms, field
from issuemill.functions.text import words
from issuemill.learning.examples import (
    IS_TEST,
    IS_TRAIN,
    UNLIMITED_ITERATIONS,
    examples,
    categorical_tokens,
    create_model_folder,
    prefix_tokens,
    with_features,
)
from issuemill.storage.files import Folder, join_path
from issuemill.storage.tables import publish

_DAYS_STATS_FILE = "days_seen.json"
_TOLERANCE = 1e-3


def _days_to_resolve() -> Column:
    days = (instant_ms(field("updated")) - created_ms()) / MS_PER_DAY
    return F.when(field("resolution").isNotNull() & (days >= 0), days)


def _train(train_df: DataFrame, model_folder: Folder) -> None:
    """Save the min, median and max resolution days and, if they vary, a regression on their log.

    Resolution times are long-tailed. Fitting on the log scale targets the median, which keeps the
    absolute error low.
    """
    n_rows, min_days, median_days, max_days = train_df.agg(
        F.count("*"),
        F.min("actual"),
        F.percentile_approx("actual", 0.5),
        F.max("actual"),
    ).first()
    stats = {
        "least": min_days,
        "median": median_days,
        "most": max_days,
        "n_iterations": 0,
    }
    if min_days != max_days:
        # An L1 penalty of this size drops tokens whose effect is within sampling noise.
        l1_penalty = 2 / math.sqrt(n_rows)
        estimator = LinearRegression(
            regParam=l1_penalty,
            elasticNetParam=1.0,
            maxIter=UNLIMITED_ITERATIONS,
            tol=_TOLERANCE,
        )
        model = estimator.fit(
            with_features(train_df.withColumn("label", F.log1p("actual")))
        )
        model.save(join_path(model_folder.path, "model"))
        stats["n_iterations"] = model.summary.totalIterations
    model_folder.add_marker(_DAYS_STATS_FILE, stats)


def _score(df: DataFrame, model_folder: Folder) -> DataFrame:
    stats = model_folder.read_marker(_DAYS_STATS_FILE)
    df = df.withColumn("baseline", F.lit(stats["median"]).cast("double"))
    if stats["least"] == stats["most"]:
        return df.withColumn("predicted_days", F.col("baseline"))
    model = LinearRegressionModel.load(join_path(model_folder.path, "model"))
    clipped_days = F.greatest(
        F.lit(stats["least"]), F.least(F.lit(stats["most"]), F.expm1("prediction"))
    )
    return model.transform(with_features(df)).withColumn("predicted_days", clipped_days)


def predict_resolution_days(
    issues: DataFrame, folder: str, cutoff: datetime
) -> DataFrame:
    """Predict the number of days from creation to resolution for every issue.

    The features are the project, priority, issue type, severity, environment, components and
    summary. The evaluation compares mean absolute error with a baseline that always predicts the
    training median.
    """
    tokens = F.concat(
        categorical_tokens(
            "project", "priority", "issue_type", "severity", "environment"
        ),
        prefix_tokens("component", component_set()),
        words(field("summary")),
    )
    examples_df = examples(issues, _days_to_resolve(), cutoff, tokens=tokens)
    model_folder = create_model_folder(issues.sparkSession, folder)
    _train(examples_df.filter(IS_TRAIN), model_folder)
    columns = ["issue_key", "role", "actual_days", "predicted_days"]
    predictions = _score(examples_df, model_folder).withColumnRenamed(
        "actual", "actual_days"
    )
    scored = publish(predictions.select(*columns, "baseline"), folder, "predictions")
    evaluation = scored.filter(IS_TEST).agg(
        F.count("*").alias("n_test"),
        F.avg(F.abs(F.col("predicted_days") - F.col("actual_days"))).alias(
            "mean_error_days"
        ),
        F.avg(F.abs(F.col("baseline") - F.col("actual_days"))).alias(
            "baseline_error_days"
        ),
        F.lit(model_folder.read_marker(_DAYS_STATS_FILE)["n_iterations"]).alias(
            "n_iterations"
        ),
    )
    publish(evaluation, folder, "evaluation")
    return scored.select(columns)
