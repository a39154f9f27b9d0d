"""Participation metrics for issue reporters and commenters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuemill.functions.dates import instant_ms, ms_to_timestamp
from issuemill.functions.fields import field
from issuemill.operators.counts import TOTAL_LABEL

# 2^14 registers: at most about 16 KB per sketch, for a standard error of 0.8%.
SKETCH_PRECISION = 14


def build_participant_sketches(issues: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the reporters and commenters per project and UTC month."""
    comments = field("comments")
    comment_events = F.arrays_zip(
        comments["author"]["displayName"], comments["updated"]
    )
    events = F.array_prepend(
        F.coalesce(
            comment_events.cast("array<struct<person:string,at:string>>"), F.array()
        ),
        F.struct(field("reporter").alias("person"), field("created").alias("at")),
    )
    month = F.trunc(ms_to_timestamp(instant_ms(F.col("at"))).cast("date"), "month")
    # Hash names first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("person"), SKETCH_PRECISION)
    return (
        issues.select("project", F.inline(events))
        .dropna(subset="person")
        .groupBy("project", month.alias("month"))
        .agg(sketch.alias("sketch"))
        .dropna(subset="month")
        .withColumn("month", F.substring(F.col("month").cast("string"), 1, 7))
    )


def estimate_participants(sketches: DataFrame) -> DataFrame:
    """Estimate distinct participants per project and month, with all totals, by merging sketches.

    `level` is the grouping ID: 2 if aggregated across projects, plus 1 if aggregated across months.
    """
    totals = sketches.cube("project", "month").agg(
        F.grouping_id().cast("int").alias("level"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_people"),
    )
    return totals.fillna(TOTAL_LABEL).select("level", "project", "month", "n_people")


def frequent_commenters(issues: DataFrame, one_in: int = 200) -> DataFrame:
    """Return the authors of at least 1/`one_in` of all comments, with exact counts."""
    authors = issues.select(
        F.explode(field("comments")["author"]["displayName"]).alias("author")
    )
    counts = authors.dropna().groupBy("author").agg(F.count("*").alias("n_comments"))
    return counts.withColumn(
        "n_total", counts.agg(F.sum("n_comments")).scalar()
    ).filter(F.col("n_comments") * one_in >= F.col("n_total"))
