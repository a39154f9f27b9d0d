"""Sum each issue's votes within its partition, without exploding to one row per vote.

A *vote vector* holds all votes of one token in one scope, as label numbers and fixed-point weights
(`units`). A scope's priors form one more vector, which applies to every issue in that scope. Nearly
all votes come from a few frequent tokens, so a bounded set of vectors is broadcast and only the
rest are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuemill.concurrency import run_concurrently
from issuemill.operators.groups import Groups, row_number
from issuemill.storage.scratch import materialize

# Broadcast size limits. They affect performance only, not the result.
SHARED_VOTES = 1 << 21
_MAX_BROADCAST_VECTORS = 1 << 14
_MAX_BROADCAST_NAME_BYTES = 512

# Maximum number of scores, and of votes to add to them, that a task holds in memory at once.
_CELLS = 1 << 20

_FIXED_POINT_SCALE = 10**7


def _vote_vector_name(token: Column | None = None) -> Column:
    """Build the name of a token's vote vector, or of the scope's priors if no token is given."""
    suffix = [] if token is None else [F.lit(":"), token]
    return F.concat(
        F.octet_length("scope").cast("string"), F.lit(":"), "scope", *suffix
    )


def _build_vote_vectors(labels: DataFrame, votes: DataFrame) -> DataFrame:
    """Build each vector's `name`, `votes` and `n_cast` (its vote count over the training rows)."""
    votes = votes.filter("weight > 0")
    indexed_votes = Groups.of(votes, ["scope", "label"], ["token"]).join(
        votes, labels.select("scope", "label", "label_no")
    )
    # Priors apply to every issue, so rank them as more frequent than any token.
    priors = labels.select(
        _vote_vector_name(), "label_no", "prior", F.lit(float("inf"))
    )
    token_votes = indexed_votes.select(
        _vote_vector_name(F.col("token")).alias("name"), "label_no", "weight", "n"
    )
    vote = F.struct(
        "label_no", (F.col("weight") * _FIXED_POINT_SCALE).cast("int").alias("units")
    )
    aggregates = [
        F.collect_list(vote).alias("votes"),
        (F.sum("n") * F.count("*")).alias("n_cast"),
    ]
    return materialize(
        token_votes.union(priors).groupBy("name").agg(*aggregates), "ballots"
    )


def _select_broadcast_vectors(vectors: DataFrame, max_votes: int) -> DataFrame:
    """Return the names of the vectors with the highest `n_cast`, up to the broadcast limits."""
    order = [F.desc("n_cast"), "name"]
    eligible = vectors.filter(F.octet_length("name") <= _MAX_BROADCAST_NAME_BYTES)
    with_size = eligible.select("name", "n_cast", F.size("votes").alias("size"))
    top_vectors = with_size.orderBy(*order).limit(_MAX_BROADCAST_VECTORS)
    cumulative = top_vectors.withColumn(
        "so_far", F.sum("size").over(Window.orderBy(*order))
    )
    return materialize(
        cumulative.filter(F.col("so_far") <= max_votes).select("name"), "busiest"
    )


def _with_joined_votes(
    issues: DataFrame, rare_vectors: DataFrame, broadcast_names: DataFrame
) -> DataFrame:
    """Add a `votes` column with each row's votes from the vectors that are not broadcast."""
    if rare_vectors.isEmpty():
        return issues.withColumn(
            "votes", F.lit(None).cast(rare_vectors.schema["votes"].dataType)
        )
    tokens = issues.select(
        "issue_key", "scope", F.explode_outer("tokens").alias("token")
    )
    lookups = tokens.select(
        "issue_key", _vote_vector_name(F.col("token")).alias("name")
    )
    lookups = lookups.union(issues.select("issue_key", _vote_vector_name()))
    lookups = materialize(
        lookups.join(F.broadcast(broadcast_names), "name", "left_anti"), "rare-tokens"
    )
    matched = Groups.of(lookups, ["name"], ["issue_key"]).join(lookups, rare_vectors)
    issue_votes = matched.groupBy("issue_key").agg(
        F.flatten(F.collect_list("votes")).alias("votes")
    )
    return issues.join(issue_votes, "issue_key", "left")


def _explode_vector_names(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.Array]:
    """Return the row index and `_vote_vector_name` of every vector that applies to the batch.

    The `name` column must hold the name of each row's priors vector. Arrow builds the names in one
    vectorized call, whereas Spark would interpret a lambda for every token.
    """
    row_indices = np.arange(len(batch))
    prior_names = batch["name"]
    tokens = batch["tokens"]
    token_rows = np.repeat(
        row_indices, pc.list_value_length(tokens).fill_null(0).to_numpy()
    )
    separator = pa.scalar(":", prior_names.type)
    token_names = pc.binary_join_element_wise(
        prior_names.take(token_rows), tokens.flatten(), separator
    )
    return np.concatenate([token_rows, row_indices]), pa.concat_arrays(
        [token_names, prior_names]
    )


def _select_top_labels(
    issues: DataFrame, vectors: pa.Table, n_labels: int, top_k: int
) -> DataFrame:
    """Return each row's `top_k` label numbers with their score (`units`) and rank (`place`).

    Ties go to the lowest label number.
    """
    broadcast_vectors = issues.sparkSession.sparkContext.broadcast(vectors)
    chunk_size, top_k = max(_CELLS // n_labels, 1), min(top_k, n_labels)

    def add_votes(scores: np.ndarray, row_indices: np.ndarray, votes: pa.Array) -> None:
        sizes = pc.list_value_length(votes).fill_null(0).to_numpy()
        label_nos, units = (child.to_numpy() for child in votes.flatten().flatten())
        np.add.at(
            scores,
            np.repeat(row_indices * n_labels, sizes) + label_nos,
            units.astype(np.int64),
        )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, votes = (
            broadcast_vectors.value[column].combine_chunks()
            for column in ("name", "votes")
        )
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            row_indices = np.arange(len(chunk))
            scores = np.zeros(len(chunk) * n_labels, np.int64)
            add_votes(scores, row_indices, chunk["votes"])
            lookup_rows, lookup_names = _explode_vector_names(chunk)
            vector_indices = pc.index_in(lookup_names, names)
            for start in range(0, len(vector_indices), chunk_size):
                add_votes(
                    scores,
                    lookup_rows[start : start + chunk_size],
                    votes.take(vector_indices.slice(start, chunk_size)),
                )

            scores = scores.reshape(-1, n_labels)
            top_labels, units = (
                np.empty((len(chunk), top_k), np.int64) for _ in range(2)
            )
            for rank in range(top_k):
                top_labels[:, rank] = best_labels = scores.argmax(axis=1)
                units[:, rank], scores[row_indices, best_labels] = (
                    scores[row_indices, best_labels],
                    -1,
                )
            keys = chunk.select(["issue_key", "scope"]).take(
                np.repeat(row_indices, top_k)
            )
            ranks = np.tile(np.arange(1, top_k + 1, dtype=np.int32), len(chunk))
            columns = [*keys.columns, top_labels.ravel(), units.ravel(), ranks]
            yield pa.record_batch(
                columns, ["issue_key", "scope", "label_no", "units", "place"]
            )

    keys = issues.select("issue_key", "scope")
    schema = keys.selectExpr("*", "0L as label_no", "0L as units", "0 as place").schema
    input_df = issues.withColumns(
        {"name": _vote_vector_name(), "tokens": F.col("tokens").cast("array<string>")}
    )
    return input_df.mapInArrow(score_batches, schema)


def top_labels_exhaustive(
    df: DataFrame, priors: DataFrame, votes: DataFrame, n_labels: int, top_k: int
) -> DataFrame:
    """Compute `VoteModel.best` by scoring every label. No scope may exceed `n_labels` labels."""
    labels = Groups.of(priors, ["scope"], ["label"]).scan(
        priors, {"label_no": row_number(0)}
    )
    labels = materialize(labels, "labels")
    vectors = _build_vote_vectors(labels, votes)
    broadcast_names = _select_broadcast_vectors(vectors, SHARED_VOTES)
    frequent_vectors, rare_vectors = (
        vectors.join(F.broadcast(broadcast_names), "name", how)
        for how in ("semi", "anti")
    )

    sorted_labels = F.sort_array(F.collect_list("label")).alias("labels")
    issues, broadcast_table, scope_labels, scope_window = run_concurrently(
        df.sparkSession,
        lambda: _with_joined_votes(
            df.select("issue_key", "scope", "tokens"), rare_vectors, broadcast_names
        ),
        frequent_vectors.select("name", "votes").toArrow,
        lambda: materialize(labels.groupBy("scope").agg(sorted_labels), "labels"),
        lambda: Groups.of(df, ["scope"], ["issue_key"]),
    )

    # In scopes with fewer than `n_labels` labels, unused numbers rank last and are dropped here.
    ranked = scope_window.join(
        _select_top_labels(issues, broadcast_table, n_labels, top_k), scope_labels
    )
    ranked = ranked.withColumn("label", F.get("labels", F.col("label_no").cast("int")))
    ranked = ranked.dropna(subset="label")
    score = (F.col("units") * F.lit(1 / Decimal(_FIXED_POINT_SCALE))).cast(
        "decimal(19,7)"
    )
    return ranked.select("issue_key", "label", score.alias("score"), "place")
