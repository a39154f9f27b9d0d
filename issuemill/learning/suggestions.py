"""Suggest components and assignees for issues."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.concurrency import run_concurrently
from issuemill.functions.columns import null_to_false
from issuemill.functions.fields import component_set, field
from issuemill.functions.text import words
from issuemill.learning.examples import (
    IS_TEST,
    IS_TRAIN,
    examples,
    categorical_tokens,
    assign_split_role,
    prefix_tokens,
)
from issuemill.learning.votes import VoteModel
from issuemill.storage.files import join_path
from issuemill.storage.scratch import materialize
from issuemill.storage.tables import publish

_CHOICE_COLUMNS = ("first_choice", "second_choice", "third_choice")


def _only(names: Column) -> Column:
    return F.when(F.size(names) == 1, F.get(names, 0))


def _text_columns() -> dict[str, Column]:
    """Return the raw text columns, which are much cheaper to sort, shuffle and store than tokens."""
    return {name: field(name) for name in ("summary", "description")}


def _tokenize(df: DataFrame, passthrough_col: str) -> DataFrame:
    """Tokenize rows into one global scope, as words indicate the same component in any project."""
    summary_tokens = prefix_tokens("summary", words(F.col("summary")))
    tokens = F.concat(
        categorical_tokens("project"), summary_tokens, words(F.col("description"))
    )
    return df.select(passthrough_col, F.lit("").alias("scope"), tokens.alias("tokens"))


def _predict_components(train_df: DataFrame, df: DataFrame, folder: str) -> DataFrame:
    """Predict each row's component, with its share of the top three scores as `confidence`."""
    train_df = _tokenize(train_df, "label")
    model, tokenized = run_concurrently(
        df.sparkSession,
        lambda: VoteModel.train(train_df, join_path(folder, "component_model")),
        lambda: materialize(_tokenize(df, "issue_key"), "tokens"),
    )
    confidence = F.try_divide(F.max("score"), F.sum("score")).cast("double")
    return (
        model.best(tokenized, 3)
        .groupBy("issue_key")
        .agg(
            F.min_by("label", "place").alias("suggested"),
            F.coalesce(confidence, F.lit(0.0)).alias("confidence"),
        )
    )


def _predict_people(df: DataFrame, folder: str) -> DataFrame:
    """Add each row's top assignees, scoring each distinct (`scope`, `tokens`) pair only once."""
    input_cols = ["scope", "tokens"]
    deduplicated = df.select(input_cols).distinct()
    with_ids = deduplicated.withColumn("issue_key", F.monotonically_increasing_id())
    model, unique_inputs = run_concurrently(
        df.sparkSession,
        lambda: VoteModel.train(
            df.filter(IS_TRAIN), join_path(folder, "assignee_model")
        ),
        lambda: materialize(with_ids, "cases"),
    )
    choice_cols = [
        F.max(F.when(F.col("place") == rank, F.col("label"))).alias(name)
        for rank, name in enumerate(_CHOICE_COLUMNS, 1)
    ]
    predictions = (
        model.best(unique_inputs, len(_CHOICE_COLUMNS))
        .groupBy("issue_key")
        .agg(*choice_cols)
    )
    # Materialize so Spark can broadcast the predictions if small, or else split skewed join keys.
    predictions = materialize(
        unique_inputs.join(predictions, "issue_key").drop("issue_key"), "choices"
    )
    return df.join(predictions, input_cols, "left")


def _publish_with_hit_rate(
    predictions: DataFrame, is_hit: Column, folder: str
) -> DataFrame:
    published = publish(predictions, folder, "predictions")
    evaluation = published.filter(IS_TEST).agg(
        F.count("*").alias("n_test"),
        F.avg(null_to_false(is_hit).cast("int")).alias("hit_rate"),
    )
    publish(evaluation, folder, "evaluation")
    return published


def suggest_components(issues: DataFrame, folder: str, cutoff: datetime) -> DataFrame:
    """Suggest a component for every issue.

    The model is trained on the project and text of issues that have exactly one component.
    """
    examples_df = examples(issues, _only(component_set()), cutoff, **_text_columns())
    train_df = examples_df.filter(IS_TRAIN).withColumnRenamed("actual", "label")
    suggestions = _predict_components(train_df, examples_df, folder)
    predictions = examples_df.select("issue_key", "role", "actual").join(
        suggestions, "issue_key", "left"
    )
    return _publish_with_hit_rate(
        predictions, F.col("suggested") == F.col("actual"), folder
    )


def suggest_assignees(issues: DataFrame, folder: str, cutoff: datetime) -> DataFrame:
    """Suggest up to three assignees per issue, based on who handles its components in its project.

    If an issue has no component, one is first inferred from its text.
    """
    assignee = field("assignee")
    # Text is only needed to infer a missing component or to train on single-component issues.
    max_components = F.when(
        assign_split_role(assignee, cutoff) == "train", 1
    ).otherwise(0)
    needs_text = F.size(component_set()) <= max_components
    text_cols = {
        name: F.when(needs_text, text) for name, text in _text_columns().items()
    }
    examples_df = examples(
        issues, assignee, cutoff, components=component_set(), **text_cols
    )

    components = F.col("components")
    has_no_component = F.size(components) == 0
    component_predictions = _predict_components(
        examples_df.filter(IS_TRAIN)
        .withColumn("label", _only(components))
        .dropna(subset="label"),
        examples_df.filter(has_no_component),
        folder,
    )
    examples_df = examples_df.drop(*text_cols)
    inferred = examples_df.filter(has_no_component).join(
        component_predictions, "issue_key", "left"
    )
    inferred = inferred.withColumn("components", F.array_compact(F.array("suggested")))
    assignee_examples = (
        examples_df.filter(~has_no_component)
        .union(materialize(inferred.select(examples_df.columns), "inferred"))
        .withColumns(
            {"scope": F.col("project"), "label": F.col("actual"), "tokens": components}
        )
    )

    # A row with a null key is not an assignable issue, so it gets no suggestions.
    has_key = F.col("issue_key").isNotNull()
    choice_cols = [F.when(has_key, F.col(name)).alias(name) for name in _CHOICE_COLUMNS]
    predictions = _predict_people(assignee_examples, folder).select(
        "issue_key", "project", "role", "actual", *choice_cols
    )
    is_hit = F.array_contains(F.array(*_CHOICE_COLUMNS), F.col("actual"))
    return _publish_with_hit_rate(predictions, is_hit, folder)
