from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from issuemill.session import build_session
from issuemill.sources.tracker import Tracker
from tests.awkward import EdgeCaseGenerator
from tests.builders import issue, write_tracker

SMALL_JOB_SETTINGS = {"spark.driver.memory": "6g", "spark.sql.shuffle.partitions": "4"}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(8, SMALL_JOB_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tracker(
        tmp_path_factory.mktemp("awkward"), EdgeCaseGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A tracker directory with one visible, requested project and no other data."""
    tables = {"projects": [("ALPHA", "Alpha")], "report_requests": [(1, "ALPHA")]}
    return write_tracker(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session")
def ten_issues(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Tracker:
    """A ten-issue tracker, small enough to compute the expected reports by hand."""
    issues = [
        ("ALPHA-1", "New Bug", "P1 V. High", ["UI"]),
        ("ALPHA-2", "Closed", "P1 V. High", ["UI"]),
        ("ALPHA-3", "In Test", "P3 Medium", ["API", "UI"]),
        ("ALPHA-4", "Failed", None, ["UI", "API"]),
        ("ALPHA-5", "Triage", "P2 High", ["API"]),
        ("ALPHA-6", "Investigate/Fix", "P3 Medium", []),
        ("ALPHA-7", "New Bug", "Unranked", ["UI"]),
        ("OPS-1", "Triage", "P2 High", ["db"]),
        ("OPS-2", "New Bug", "P1 V. High", ["db"]),
        ("HIDDEN-1", "New Bug", "P1 V. High", ["UI"]),
    ]
    tables = {
        "issues": [
            issue(seq, key, status=status, priority=priority, components=components)
            for seq, (key, status, priority, components) in enumerate(issues)
        ],
        "projects": [("ALPHA", "Alpha"), ("BETA", "Beta"), ("OPS", "Operations")],
        "report_requests": list(enumerate(["ALPHA", "BETA", "OPS", "HIDDEN"])),
        "status_overrides": [("OPS", "Triage"), ("OPS", "Work in Progress")],
    }
    return Tracker(spark, write_tracker(tmp_path_factory.mktemp("ten"), tables))
