"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from issuemill.session import is_local
from issuemill.storage.files import join_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="issuemill-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the session's checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return join_path(
        _shared_root(spark), f"issuemill-{app_id}", f"{label}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Write the DataFrame to shared scratch storage and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so a later join broadcasts the data only if it really is small.
    """
    path = scratch_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_counted(df: DataFrame, label: str = "step") -> tuple[DataFrame, int]:
    """Materialize the DataFrame and return it with the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.count("*").alias("n_rows")), label
    )
    return materialized_df, observation.get["n_rows"]
