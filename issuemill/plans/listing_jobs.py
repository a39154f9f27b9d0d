"""Jobs that save listings or process saved listings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuemill.functions.display import UNWRITABLE_PLACEHOLDER
from issuemill.operators.cell_rules import find_rule_failures, find_rule_hits
from issuemill.operators.history import get_open_issues_as_of
from issuemill.operators.mapping import REPORT_MAPPING, FieldMapping, get_cell_columns
from issuemill.plans.carry_over import read_saved_listing
from issuemill.sources.tracker import Tracker
from issuemill.storage.datasets import PROJECT_PARTITION_COLS, repartition_by_project
from issuemill.storage.runs import DEFAULT_PREFIX, Run
from issuemill.storage.tables import publish


def save_open_listing(
    tracker: Tracker,
    folder: str,
    run_time: datetime,
    prefix: str = DEFAULT_PREFIX,
    name: str | None = None,
    mapping: FieldMapping = REPORT_MAPPING,
) -> Run:
    """Save the issues that were open as of `run_time` as the flat `open` dataset of a new run."""
    open_issues = get_open_issues_as_of(
        tracker.issues, tracker.updates, tracker.open_statuses, run_time, mapping
    )
    run = Run.start(tracker.spark, folder, run_time, prefix, name)
    run.save("open", repartition_by_project(open_issues), PROJECT_PARTITION_COLS)
    run.finish()
    return run


def flag_saved_listing(
    run: Run, rules: DataFrame, kind: str = "all", list_failures: bool = False
) -> DataFrame:
    """Evaluate rules on a saved listing and publish the matches as the run's `<kind>_hits` table.

    With `list_failures`, cells on which a rule cannot be evaluated are written to `<kind>_failures`.
    """
    listing = read_saved_listing(run, kind)
    if list_failures:
        publish(find_rule_failures(listing, rules), run.path, f"{kind}_failures")
    return publish(find_rule_hits(listing, rules), run.path, f"{kind}_hits")


def compute_listing_checksums(
    listing: DataFrame, keys: Sequence[str] = PROJECT_PARTITION_COLS
) -> DataFrame:
    """Compute per-table checksums for verifying a stored listing's completeness and row order."""
    cell_cols = get_cell_columns(listing)
    cell_metrics = {
        "n_chars": F.length,
        "n_blank": lambda cell: (cell == "").cast("int"),
        "n_unwritable": lambda cell: (cell == UNWRITABLE_PLACEHOLDER).cast("int"),
    }
    return listing.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.min_by(cell_cols[0], "sheet_row").alias("first_key"),
        F.max_by(cell_cols[0], "sheet_row").alias("last_key"),
        *[
            F.sum(sum(map(metric, cell_cols))).alias(name)
            for name, metric in cell_metrics.items()
        ],
    )
