"""Exact and near-duplicate line deduplication across a corpus.

Exact duplicates are reduced to their first occurrence, then `line_links` finds near-duplicates
among the remaining lines. Uses only built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.functions.columns import null_to_empty
from issuemill.llm.frames import stored
from issuemill.llm.line_links import LineLinks

_MAX_ID = 2**63 - 1
_DOCUMENT_KEYS = ["place", "text_hash"]


def _is_blank(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\f\v")) == ""


def dedup_lines(docs: DataFrame, max_edits: int = 2) -> DataFrame:
    """Remove every line that is an exact or near-duplicate of an earlier line in the corpus.

    Returns each row's `doc_id`, deduplicated `text`, `n_lines`, `n_exact_removed`, `n_near_removed`
    and `n_links`, the number of near-duplicates (earlier or later) of the lines that first occur in
    that document.

    Lines are split on newlines and ordered by `doc_id`, then line number. Near-duplicates have an
    edit distance of at most `max_edits` regardless of length, so among all lines of up to
    `max_edits` characters only the first is kept. Blank lines are always kept.

    Null text is treated as empty and counts as one blank line. Null IDs sort last. Rows with the
    same ID are ordered by text hash, and rows with the same ID and hash are treated as one document
    and get the same result. Other columns are dropped, and empty input returns no rows.
    """
    text = null_to_empty("text")
    keyed_docs = docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("place"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )
    distinct_lines = (
        keyed_docs.select(
            *_DOCUMENT_KEYS,
            F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
        )
        .filter(~_is_blank(F.col("line")))
        .groupBy("line")
        .agg(F.min(F.struct(*_DOCUMENT_KEYS, "line_no")).alias("first"))
        .withColumns(
            {"line_id": F.monotonically_increasing_id(), "length": F.length("line")}
        )
    )
    distinct_lines = stored(distinct_lines, "distinct-lines")

    linked_lines = stored(
        LineLinks(distinct_lines, max_edits).per_line(), "linked-lines"
    )
    line_no = F.col("first.line_no")
    doc_stats = (
        distinct_lines.select("first")
        .unionByName(linked_lines, allowMissingColumns=True)
        .groupBy(*[F.col("first")[name].alias(name) for name in _DOCUMENT_KEYS])
        .agg(
            F.collect_set(line_no).alias("firsts"),
            F.collect_list(F.when(F.col("is_copy"), line_no)).alias("copies"),
            F.sum("n_links").alias("n_links"),
        )
    )

    annotated_docs = keyed_docs.join(doc_stats, _DOCUMENT_KEYS, "left").select(
        "doc_id",
        F.split("text", "\n").alias("lines"),
        *[F.coalesce(name, F.array()).alias(name) for name in ("firsts", "copies")],
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
    blank_indices = F.array_compact(
        F.transform("lines", lambda line, i: F.when(_is_blank(line), i))
    )
    kept_indices = F.sort_array(
        F.concat(blank_indices, F.array_except("firsts", "copies"))
    )
    n_lines, n_kept, n_near_dups = (
        F.size(name).cast("long") for name in ("lines", "kept", "copies")
    )
    return annotated_docs.withColumn("kept", kept_indices).select(
        "doc_id",
        F.array_join(F.transform("kept", lambda i: F.col("lines")[i]), "\n").alias(
            "text"
        ),
        n_lines.alias("n_lines"),
        (n_lines - n_kept - n_near_dups).alias("n_exact_removed"),
        n_near_dups.alias("n_near_removed"),
        "n_links",
    )
