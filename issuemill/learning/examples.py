"""Build training and test examples from issues."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.functions.dates import to_epoch_ms
from issuemill.functions.fields import created_ms, field
from issuemill.operators.versions import get_current_values
from issuemill.storage.files import Folder, join_path
from issuemill.storage.scratch import materialize

IS_TRAIN = "role = 'train'"
IS_TEST = "role = 'test'"

# Tokens are hashed to this many features, which bounds a linear model's size.
NUM_HASHED_FEATURES = 1 << 14

# Spark ML estimators require an iteration limit. With this value, only the tolerance stops a fit.
UNLIMITED_ITERATIONS = 2**31 - 1


def assign_split_role(actual: Column, cutoff: datetime) -> Column:
    """Return 'unlabelled' for a null label, 'train' if created before the cutoff, else 'test'.

    A time-based split evaluates the model the way it will be used: on newer issues.
    """
    return (
        F.when(actual.isNull(), "unlabelled")
        .when(created_ms() < to_epoch_ms(cutoff), "train")
        .otherwise("test")
    )


def examples(
    issues: DataFrame, actual: Column, cutoff: datetime, **input_cols: Column
) -> DataFrame:
    """Materialize one row per issue key with its input columns, `actual` label and split `role`."""
    role = assign_split_role(actual, cutoff)
    return materialize(
        get_current_values(issues, role=role, actual=actual, **input_cols), "examples"
    )


def create_model_folder(spark: SparkSession, folder: str) -> Folder:
    """Return the next versioned folder under `models`, so retraining preserves earlier models."""
    models_folder = Folder(spark, join_path(folder, "models"))
    next_version = (
        max((int(name) for name in models_folder.names() if name.isdigit()), default=0)
        + 1
    )
    return Folder(spark, join_path(models_folder.path, str(next_version)))


def prefix_tokens(prefix: str, tokens: Column) -> Column:
    """Prefix each token so that identical tokens from different fields remain distinct."""
    return F.transform(tokens, lambda token: F.concat_ws(":", F.lit(prefix), token))


def categorical_tokens(*field_names: str) -> Column:
    """Build one token from the value of each field. Null is treated as its own category."""
    values = {
        name: F.col(name) if name == "project" else field(name) for name in field_names
    }
    return F.array(
        *[F.concat_ws(":", F.lit(name), value) for name, value in values.items()]
    )


def with_features(df: DataFrame) -> DataFrame:
    """Add `features`, a hashed vector of `tokens`. Unseen tokens need no special handling."""
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    return hashing_tf.transform(df)
