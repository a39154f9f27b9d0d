"""Build reports incrementally by reusing earlier runs' listings for unchanged projects.

Every report saves a content digest for each project's listing, and later runs compare their own
digests against it. Unchanged projects are not sorted or written again. Instead, the digests table
records which run stores their rows, and readers load them from that run and update the titles to
the new run time.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.functions.display import replace_title_time
from issuemill.operators.listings import issue_count_per_row
from issuemill.operators.mapping import get_cell_column_names, get_cell_columns
from issuemill.storage.runs import Run

DIGESTS = "digests"
# Limit how many earlier runs a report references, so its read cost does not grow with history.
MAX_EARLIER_RUNS = 8

_DIGEST_COLUMNS = ("n_rows", "digest", "held_in")
_HASH_HALVES = ("low", "high")


def row_hashes(cells: DataFrame) -> Column:
    """Return a 128-bit hash of a `to_display_cells` row's cell values and ordering columns."""
    hash_cols = ["seq", "is_open", "section", *get_cell_columns(cells)]
    return F.struct(
        *[F.xxhash64(F.lit(half), *hash_cols).alias(half) for half in _HASH_HALVES]
    )


def sum_row_hashes() -> Column:
    """Sum a group's `_hashes`. The result has the same fields, so it can be re-aggregated."""
    hashes = F.col("_hashes")
    return F.struct(
        *[F.sum(hashes[half].cast("decimal(38)")).alias(half) for half in _HASH_HALVES]
    )


def compute_content_digests(
    cells: DataFrame,
    subjects: DataFrame,
    keys: Sequence[str],
    pre_aggregated: DataFrame | None = None,
) -> DataFrame:
    """Compute each subject's `n_rows` and a `digest` of its name, column names and row `_hashes`.

    The hashes are summed, so no sort is needed and only partial sums are shuffled. If given,
    `pre_aggregated` is read instead of `cells` and must hold row counts and `sum_row_hashes` sums.
    """
    source_df = cells if pre_aggregated is None else pre_aggregated
    hash_sums = F.array(*[sum_row_hashes()[half] for half in _HASH_HALVES]).alias(
        "sums"
    )
    totals = source_df.groupBy(*keys).agg(
        F.sum(issue_count_per_row(source_df)).alias("n_rows"), hash_sums
    )
    digest_input = F.struct(
        "project_name", F.lit(repr(get_cell_column_names(cells))), "n_rows", "sums"
    )
    digests = subjects.join(totals, list(keys), "left").fillna(0, "n_rows")
    digest_cols = {
        "digest": F.sha2(F.to_json(digest_input), 256),
        "held_in": F.lit(None).cast("string"),
    }
    return digests.withColumns(digest_cols).select(*keys, *_DIGEST_COLUMNS)


def _keys(digests: DataFrame) -> list[str]:
    return [name for name in digests.columns if name not in _DIGEST_COLUMNS]


def with_source_runs(
    digests: DataFrame, previous_run: Run, listing_kinds: Collection[str]
) -> DataFrame:
    """Set `held_in` to the name of the run that stores each unchanged subject's rows.

    Runs that were deleted or are missing a file for any of `listing_kinds` are not reused. Their
    subjects are rebuilt, so data loss does not propagate from one nightly run to the next.
    """
    previous_digests = previous_run.read(DIGESTS).fillna(previous_run.name, "held_in")
    run_sizes = previous_digests.groupBy("held_in").agg(F.sum("n_rows").alias("n"))
    source_runs = [
        row.held_in
        for row in run_sizes.orderBy(F.desc("n"), "held_in").take(MAX_EARLIER_RUNS)
    ]
    source_runs = [
        name
        for name in source_runs
        if all(map(previous_run.sibling(name).holds, listing_kinds))
    ]
    join_keys = [*_keys(digests), "n_rows", "digest"]
    return digests.drop("held_in").join(
        previous_digests.filter(F.col("held_in").isin(source_runs)), join_keys, "left"
    )


def read_saved_listing(run: Run, kind: str) -> DataFrame:
    """Read a finished run's full listing, including rows reused from earlier runs."""
    listing = run.read(kind)
    for name in run.draws_on:
        reused_digests = run.read(DIGESTS).filter(F.col("held_in") == name)
        reused_rows = (
            run.sibling(name)
            .read(kind)
            .join(reused_digests, _keys(reused_digests), "left_semi")
        )
        listing = listing.unionByName(
            reused_rows.withColumn("title", replace_title_time("title", run.run_time))
        )
    return listing
