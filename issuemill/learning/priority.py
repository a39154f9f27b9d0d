"""Predict an issue's priority from its text and categorical fields."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuemill.functions.fields import PRIORITIES, field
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

_LABELS_FILE = "labels.json"
_TOLERANCE = 1e-3


def _train(train_df: DataFrame, model_folder: Folder) -> None:
    """Save the labels, most frequent first, and a logistic regression if there are two or more."""
    label_counts = dict(train_df.groupBy("actual").count().collect())
    labels = sorted(label_counts, key=lambda label: (-label_counts[label], label))
    n_iterations = 0
    if len(labels) > 1:
        indexed = train_df.withColumn(
            "label", F.array_position(F.lit(labels), F.col("actual")) - 1
        )
        # An L1 penalty of this size drops tokens whose effect is within sampling noise.
        l1_penalty = 1 / math.sqrt(sum(label_counts.values()))
        estimator = LogisticRegression(
            regParam=l1_penalty,
            elasticNetParam=1.0,
            maxIter=UNLIMITED_ITERATIONS,
            tol=_TOLERANCE,
        )
        model = estimator.fit(with_features(indexed))
        model.save(join_path(model_folder.path, "model"))
        n_iterations = model.summary.totalIterations
    model_folder.add_marker(
        _LABELS_FILE, {"labels": labels, "n_iterations": n_iterations}
    )


def _score(df: DataFrame, model_folder: Folder) -> DataFrame:
    labels = model_folder.read_marker(_LABELS_FILE)["labels"]
    label_array = F.lit(labels).cast("array<string>")
    df = df.withColumn("baseline", F.get(label_array, 0))
    if len(labels) < 2:
        confidence = F.when(F.isnotnull("baseline"), 1.0)
        return df.withColumns(
            {"predicted": F.col("baseline"), "confidence": confidence}
        )
    model = LogisticRegressionModel.load(join_path(model_folder.path, "model"))
    return model.transform(with_features(df)).withColumns(
        {
            "predicted": F.get(label_array, F.col("prediction").cast("int")),
            "confidence": F.array_max(vector_to_array(F.col("probability"))),
        }
    )


def predict_priorities(
    issues: DataFrame,
    folder: str,
    cutoff: datetime,
    priorities: Sequence[str] = PRIORITIES,
) -> DataFrame:
    """Predict a priority and its probability for every issue.

    Issues whose priority is not in `priorities` are scored too. The features are the summary,
    description, issue type, environment and severity. The evaluation compares accuracy with a
    baseline that always predicts the most frequent priority.
    """
    tokens = F.concat(
        categorical_tokens("issue_type", "environment", "severity"),
        prefix_tokens("summary", words(field("summary"))),
        words(field("description")),
    )
    label = F.when(field("priority").isin(*priorities), field("priority"))
    examples_df = examples(issues, label, cutoff, tokens=tokens)
    model_folder = create_model_folder(issues.sparkSession, folder)
    _train(examples_df.filter(IS_TRAIN), model_folder)
    columns = ["issue_key", "role", "actual", "predicted", "confidence"]
    scored = publish(
        _score(examples_df, model_folder).select(*columns, "baseline"),
        folder,
        "predictions",
    )
    evaluation = scored.filter(IS_TEST).agg(
        F.count("*").alias("n_test"),
        F.avg((F.col("predicted") == F.col("actual")).cast("int")).alias("accuracy"),
        F.avg((F.col("baseline") == F.col("actual")).cast("int")).alias(
            "baseline_accuracy"
        ),
        F.lit(model_folder.read_marker(_LABELS_FILE)["n_iterations"]).alias(
            "n_iterations"
        ),
    )
    publish(evaluation, folder, "evaluation")
    return scored.select(columns)
