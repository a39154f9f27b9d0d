"""Queries that apply highlight rules to the report's listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.functions.fields import PRIORITIES
from issuemill.operators.cell_rules import (
    Cell,
    CellRule,
    find_custom_rule_hits,
    count_rule_hits,
)
from issuemill.plans.listing_jobs import flag_saved_listing
from issuemill.plans.report import Report
from issuemill.queries import RUN_TIME
from issuemill.sources.tracker import Tracker
from issuemill.storage.datasets import PROJECT_PARTITION_COLS
from issuemill.storage.runs import Run
from issuemill.storage.scratch import scratch_folder
from issuemill.storage.tables import read_published


def _save_listing(tracker: Tracker) -> Run:
    run = Run.start(tracker.spark, scratch_folder(tracker.spark, "report"), RUN_TIME)
    run.save("all", Report.of(tracker, RUN_TIME).listing("all"), PROJECT_PARTITION_COLS)
    run.finish()
    return run


def flag_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the full listing, evaluate every rule on its cells, and write the hits alongside it."""
    tracker = Tracker(spark, data_dir)
    return flag_saved_listing(_save_listing(tracker), tracker.cell_rules)


def rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cells where rule evaluation fails, to tell broken rules from those with no hits."""
    tracker = Tracker(spark, data_dir)
    run = _save_listing(tracker)
    flag_saved_listing(run, tracker.cell_rules, list_failures=True)
    return read_published(spark, run.path, "all_failures")


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells and rows each rule matches per admitted project, including zero counts."""
    tracker = Tracker(spark, data_dir)
    return count_rule_hits(tracker.issues, tracker.cell_rules, tracker.admitted)


def _is_unassigned_and_urgent(cell: Cell) -> Column:
    return (cell.value == "") & (cell["Priority"] == PRIORITIES[0])


def _is_reporter(cell: Cell) -> Column:
    return (cell.value != "") & (cell.value == cell["Reporter"])


def _is_same_as_above(cell: Cell) -> Column:
    return (cell.value != "") & (cell.value == cell.above())


def _is_higher_priority_than_next(cell: Cell) -> Column:
    def parse_level(severity: Column) -> Column:
        return F.regexp_substr(severity, F.lit(r"(?<=\AS)[0-9]\z")).cast("int")

    return parse_level(cell.value) < parse_level(cell.below())


def custom_cell_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate custom predicates that reference other columns and rows of the open listing."""
    rules = [
        CellRule("unowned_urgent", _is_unassigned_and_urgent, ["Assignee"]),
        CellRule("self_assigned", _is_reporter, ["Assignee"]),
        CellRule("same_as_above", _is_same_as_above, ["Components"]),
        CellRule("graver_than_next", _is_higher_priority_than_next, ["Severity"]),
    ]
    return find_custom_rule_hits(
        Report.of(Tracker(spark, data_dir), RUN_TIME).listing("open"), rules
    )
