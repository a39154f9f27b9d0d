"""Evaluate highlight rules against the cells of a listing.

Rules are either rows of a manually maintained table or custom conditions defined in code, which
may reference other columns and adjacent rows. In both cases, a rule that cannot be evaluated on a
cell counts as a non-match, and these failures can be listed separately.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextvars import ContextVar
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.functions.batches import (
    RESULT_TYPE,
    BatchFunction,
    with_error_isolation,
    wrap_series_function,
    wrap_scalar_function,
)
from issuemill.functions.columns import quoted
from issuemill.functions.text import matches_fully
from issuemill.operators.groups import (
    Groups,
    Scan,
    following,
    broadcast_or_salted_join,
    previous,
    row_number,
)
from issuemill.operators.mapping import (
    REPORT_MAPPING,
    FieldMapping,
    get_cell_column_names,
    get_cell_columns,
    to_display_cells,
)
from issuemill.operators.projects import filter_by_projects

_NUMBER_PATTERN = r"-?[0-9]{1,18}(\.[0-9]{1,18})?"
_MAX_NUMBER_LENGTH = 38
_TEXT_TESTS = ("equals", "contains")
_NUMBER_TESTS = ("longer_than", "number_above")
_BAD_ARGUMENT_MESSAGE = "an argument of the test could not be evaluated"

# Collects the error message columns of Python predicates while a custom condition is being built.
_ERROR_MESSAGES: ContextVar[list[Column]] = ContextVar("error_texts")


def _parse_number(text: Column) -> Column:
    is_number = (F.octet_length(text) <= _MAX_NUMBER_LENGTH) & matches_fully(
        text, _NUMBER_PATTERN
    )
    return F.when(is_number, text.try_cast("decimal(36,18)"))


def _in_range(position_col: str, lower: Column, upper: Column) -> Column:
    """Check whether the position is in an inclusive range, treating a null bound as unbounded."""
    return F.col(position_col).between(
        F.coalesce(lower, position_col), F.coalesce(upper, position_col)
    )


def _covered(
    df: DataFrame, rules: DataFrame, keep_cols: Sequence[Column | str]
) -> DataFrame:
    """Join each cell to every rule that covers its column, ignoring the rule's row range."""
    cell_cols = get_cell_columns(df)
    column_numbers = F.explode(F.sequence(F.lit(1), F.lit(len(cell_cols))))
    rules_by_column = rules.withColumns(
        {"threshold": _parse_number(F.col("operand")), "col_no": column_numbers}
    ).where(_in_range("col_no", F.col("first_col"), F.col("last_col")))
    exploded_cells = F.posexplode(F.array(*cell_cols)).alias("index", "cell")
    cells = df.select("seq", *keep_cols, exploded_cells).withColumn(
        "col_no", F.col("index") + 1
    )
    return broadcast_or_salted_join(cells, rules_by_column, ["col_no"], ["seq"])


def _matches_rule() -> Column:
    test_name, cell, operand, threshold = map(
        F.col, ("test_name", "cell", "operand", "threshold")
    )
    return (
        F.when(test_name == "equals", cell == operand)
        .when(test_name == "contains", cell.contains(operand))
        .when(test_name == "longer_than", F.length(cell) > threshold)
        .when(test_name == "number_above", _parse_number(cell) > threshold)
    )


def _in_rule_row_range() -> Column:
    return _in_range("row_no", F.col("first_row"), F.col("last_row"))


def find_rule_hits(listing: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per listing cell and table rule that covers and matches it.

    Column and row numbers are 1-based. The supported tests are equals, contains, longer_than and
    number_above.
    """
    keep_cols = ["project", "row_no", get_cell_columns(listing)[0].alias("issue_key")]
    hits = _covered(listing, rules, keep_cols).where(
        _in_rule_row_range() & _matches_rule()
    )
    return hits.select("project", "row_no", "col_no", "rule_no", "issue_key")


def find_rule_failures(listing: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per cell and table rule that covers it but cannot be evaluated on it.

    The `reason` is, in order of precedence, 'unknown_test', 'bad_operand' or 'not_a_number' (a cell
    that number_above cannot parse). A rule that evaluates to false is not a failure.
    """
    test_name = F.col("test_name")
    operand = F.col("operand")
    is_bad_operand = operand.isNull() | (
        test_name.isin(*_NUMBER_TESTS) & _parse_number(operand).isNull()
    )
    is_known_test = test_name.isin(*_TEXT_TESTS, *_NUMBER_TESTS)
    rule_error = F.when(~is_known_test, "unknown_test").when(
        is_bad_operand, "bad_operand"
    )
    candidate_rules = rules.withColumn("fault", rule_error).where(
        rule_error.isNotNull() | (test_name == "number_above")
    )
    reason = F.coalesce(
        "fault", F.when(_parse_number(F.col("cell")).isNull(), "not_a_number")
    )
    return (
        _covered(listing, candidate_rules, ["project", "row_no"])
        .where(_in_rule_row_range() & reason.isNotNull())
        .select("project", "row_no", "col_no", "rule_no", reason.alias("reason"))
    )


def count_rule_hits(
    issues: DataFrame,
    rules: DataFrame,
    projects: DataFrame,
    mapping: FieldMapping = REPORT_MAPPING,
) -> DataFrame:
    """Count the cells and rows each rule would match in each project's listing, including zeros.

    Rules are evaluated map-side, so only the matches are shuffled for the join with row numbers.
    """
    project_issues = filter_by_projects(issues, projects)
    hits_per_row = (
        _covered(to_display_cells(project_issues, mapping), rules, [])
        .where(_matches_rule())
        .groupBy("seq", "rule_no", "first_row", "last_row")
        .agg(F.count("*").alias("n_cells"))
    )
    row_numbers = Groups.of(issues, ["project"], ["seq"]).scan(
        project_issues.select("project", "seq"), {"row_no": row_number()}
    )
    counts = (
        hits_per_row.join(row_numbers, "seq")
        .where(_in_rule_row_range())
        .groupBy("project", "rule_no")
        .agg(F.sum("n_cells").alias("n_cells"), F.count("*").alias("n_rows"))
    )
    grid = broadcast_or_salted_join(
        projects.select("project"), rules.select("rule_no"), [], ["project"]
    )
    return grid.join(counts, ["project", "rule_no"], "left").fillna(0)


class Cell:
    """The cell a condition is evaluated on, with access to other columns and adjacent rows."""

    def __init__(
        self, columns: dict[str, str], heading: str, neighbours: dict[str, Scan]
    ) -> None:
        self.heading = heading
        self._columns = columns
        self._neighbours = neighbours

    @property
    def value(self) -> Column:
        """The cell's text."""
        return self[self.heading]

    def __getitem__(self, heading: str) -> Column:
        """Return the text under `heading` in the same row."""
        return quoted(self._columns[heading])

    def above(self, heading: str | None = None) -> Column:
        """Return the previous row's text under this or another heading; null in a project's first row."""
        return self._neighbour(previous, heading or self.heading)

    def below(self, heading: str | None = None) -> Column:
        """Return the next row's text under this or another heading; null in a project's last row."""
        return self._neighbour(following, heading or self.heading)

    def _neighbour(self, window_func: Callable[[Column], Scan], heading: str) -> Column:
        name = f"_{window_func.__name__}_{list(self._columns).index(heading)}"
        self._neighbours[name] = window_func(self[heading])
        return F.col(name)


@dataclass(frozen=True)
class CellRule:
    """A named cell condition, optionally restricted to specific headings and a row range."""

    name: str
    condition: Callable[[Cell], Column]
    headings: Sequence[str] = ()
    first_row: int | None = None
    last_row: int | None = None


def _try_evaluate(condition: Column, in_scope: Column) -> Column:
    """Evaluate to 'true' or 'false' (null counts as 'false'), or null if an in-scope row raises."""
    # Spark has no general try/catch, but `try_to_binary` returns null if its argument raises. The
    # `when` branch stops Spark from evaluating a common subexpression outside that guard.
    result = F.coalesce(F.when(in_scope, condition).cast("string"), F.lit("false"))
    return F.try_to_binary(result, F.lit("utf-8")).cast("string")


def _make_arrow_predicate(func: BatchFunction) -> Callable[..., Column]:
    safe_func = with_error_isolation(func, pa.bool_())

    def predicate(*args: Column) -> Column:
        all_rows = F.col("row_no") >= 1
        arg_checks = [_try_evaluate(F.hash(arg) == 0, all_rows) for arg in args]
        has_valid_args = F.concat(*arg_checks).isNotNull()
        guarded_args = [F.when(has_valid_args, arg) for arg in args]
        result = F.arrow_udf(lambda *columns: safe_func(*columns), RESULT_TYPE)(
            has_valid_args, *guarded_args
        )
        error = F.when(has_valid_args, result["error"]).otherwise(_BAD_ARGUMENT_MESSAGE)
        _ERROR_MESSAGES.get([]).append(error)
        is_match = result["value"].eqNullSafe("true")
        return F.when(error.isNotNull(), F.raise_error(error)).otherwise(is_match)

    return predicate


def pandas_predicate(func: Callable[..., object]) -> Callable[..., Column]:
    """Wrap a pandas Series function as a predicate over cells or expressions derived from them.

    If the function raises, the batch is bisected to isolate the offending cell, and the condition
    fails for that cell only. An argument that raises likewise fails only its own cell.
    """
    return _make_arrow_predicate(wrap_series_function(func))


def python_predicate(func: Callable[..., object]) -> Callable[..., Column]:
    """Like `pandas_predicate`, but for a scalar function called with one row's values."""
    return _make_arrow_predicate(
        wrap_scalar_function(lambda *values: bool(func(*values)))
    )


def _evaluate_custom_rules(
    listing: DataFrame, rules: Sequence[CellRule], failures: bool
) -> DataFrame:
    """Return the cells that match a custom rule or, with `failures`, those on which it raises."""
    columns = get_cell_column_names(listing)
    neighbours: dict[str, Scan] = {}
    entries = []
    for rule in rules:
        in_scope = _in_range("row_no", F.lit(rule.first_row or 1), F.lit(rule.last_row))
        for heading in rule.headings or columns:
            _ERROR_MESSAGES.set(errors := [])
            condition = rule.condition(Cell(columns, heading, neighbours))
            result = _try_evaluate(condition, in_scope)
            error = (
                F.coalesce(*errors, F.lit(f"cannot evaluate {condition}"))
                if failures
                else None
            )
            entry = F.struct(F.lit(rule.name), F.lit(heading), F.lit(error))
            entries.append(
                F.when(result.isNull() if failures else result == "true", entry)
            )
    if neighbours:
        listing = Groups.of(listing, ["project"], ["seq"]).scan(listing, neighbours)
    rule_results = F.array(*entries).cast(
        "array<struct<rule_name:string,heading:string,error:string>>"
    )
    return listing.select(
        "project",
        "row_no",
        F.inline(F.array_compact(rule_results)),
        get_cell_columns(listing)[0].alias("issue_key"),
    )


def find_custom_rule_hits(listing: DataFrame, rules: Sequence[CellRule]) -> DataFrame:
    """Return one row per listing cell and custom rule that matches it."""
    return _evaluate_custom_rules(listing, rules, failures=False).drop("error")


def find_custom_rule_failures(
    listing: DataFrame, rules: Sequence[CellRule]
) -> DataFrame:
    """Return one row per cell and custom rule that raises on it, with the `error` message.

    For Python predicates, `error` holds the exception. Spark does not expose its own exceptions,
    so for those it names the condition instead.
    """
    return _evaluate_custom_rules(listing, rules, failures=True)
