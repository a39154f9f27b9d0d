"""Helpers for column references, null handling and common aggregates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(*names: str) -> Column:
    """Reference a column or nested field by literal names, escaping dots and backticks."""
    return F.col(".".join("`" + name.replace("`", "``") + "`" for name in names))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def null_to_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def null_to_false(condition: Column | str) -> Column:
    """Replace null with false."""
    return F.coalesce(condition, F.lit(False))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true."""
    labels = [
        F.when(condition, label).otherwise("")
        for label, condition in conditions.items()
    ]
    return F.array_remove(F.array(*labels), "")


def weighted_mode(value: Column, count: Column) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by smallest value."""
    return F.min_by(value, F.when(value.isNotNull(), F.struct(-count, value)))
