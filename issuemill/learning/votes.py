"""A voting classifier for high-cardinality labels, such as assignees, persisted as two tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.concurrency import run_concurrently
from issuemill.learning.ballots import top_labels_exhaustive
from issuemill.operators.groups import Groups, top_n_per_group
from issuemill.storage.scratch import materialize
from issuemill.storage.tables import publish, read_published, union_all

_SMOOTHING_ROWS = 2
# If no scope has more labels than this, every label is scored for every issue.
MAX_EXHAUSTIVE_LABELS = 1 << 12
# Otherwise, apply this many top votes per token, and the rest only where they can affect the result.
TOP_VOTES_PER_TOKEN = 32

_TOKEN_KEYS = ["scope", "token"]


def _to_fixed_point(value: Column) -> Column:
    """Cast to decimal so that sums are order-independent and equal inputs get identical scores."""
    return value.cast("decimal(8,7)")


def _materialize_counts(df: DataFrame) -> DataFrame:
    return materialize(df.groupBy(df.columns).agg(F.count("*").alias("n")), "votes")


def _with_total(counts: DataFrame, keys: list[str]) -> DataFrame:
    totals = counts.groupBy(keys).agg(F.sum("n").alias("n_all"))
    return Groups.of(counts, keys, ["label"]).join(counts, totals)


def _aggregate_votes(*vote_dfs: DataFrame) -> DataFrame:
    """Return the `prior` and total vote `weight` for each issue and label."""
    votes = union_all(
        [df.select("issue_key", "label", "prior", "weight") for df in vote_dfs]
    )
    weight = F.sum("weight").cast("decimal(18,7)").alias("weight")
    return votes.groupBy("issue_key", "label").agg(
        F.max("prior").alias("prior"), weight
    )


def _select_top_labels(vote_totals: DataFrame, top_k: int) -> DataFrame:
    scores = vote_totals.selectExpr("issue_key", "label", "prior + weight as score")
    return top_n_per_group(
        scores, ["issue_key"], [F.desc("score"), "label"], top_k, "place"
    )


def _select_deciding_votes(
    vote_totals: DataFrame,
    top_priors: DataFrame,
    token_bounds: DataFrame,
    deferred_votes: DataFrame,
    top_k: int,
) -> list[DataFrame]:
    """Select the `deferred_votes` that can change an issue's top labels or their scores.

    `token_bounds` lists each issue's tokens that have deferred votes, with the largest deferred
    `weight`. Their sum, the slack, is an upper bound on what any label can still gain, so labels
    that cannot reach the current k-th score are pruned. A label missing from `vote_totals` has at
    most the lowest prior in `top_priors`. An issue needs all its tokens' votes only if those missing
    labels cannot be pruned.
    """
    slack = token_bounds.groupBy("issue_key").agg(F.sum("weight").alias("slack"))
    thresholds = (
        _select_top_labels(vote_totals, top_k)
        .groupBy("issue_key")
        .agg(F.min("score").alias("bar"))
    )
    prior_bounds = top_priors.groupBy("issue_key").agg(F.min("prior").alias("outsider"))
    bounds = slack.join(thresholds, "issue_key").join(prior_bounds, "issue_key")
    bounds = materialize(
        bounds.withColumn("is_open", F.expr("outsider + slack >= bar")), "bounds"
    )

    tokens = token_bounds.drop("weight")
    unpruned_tokens = tokens.join(bounds.filter("is_open"), "issue_key", "left_semi")
    candidates = vote_totals.join(bounds.filter("not is_open"), "issue_key").filter(
        "prior + weight + slack >= bar"
    )
    candidate_tokens = candidates.select("issue_key", "label").join(tokens, "issue_key")
    candidate_tokens = materialize(candidate_tokens, "contenders")
    return [
        Groups.of(tokens, _TOKEN_KEYS, ["issue_key"]).join(
            unpruned_tokens, deferred_votes
        ),
        Groups.of(candidate_tokens, [*_TOKEN_KEYS, "label"], ["issue_key"]).join(
            candidate_tokens, deferred_votes
        ),
    ]


@dataclass(frozen=True)
class VoteModel:
    """Scores a label as its prior within a scope plus the votes of an issue's tokens.

    A token's vote for a label is how much more frequent the label is when the token occurs,
    smoothed towards zero. All observed counts are kept, however many labels share a token. Each
    scope is trained independently and the model is persisted as two tables, so neither scopes nor
    labels have to fit on one machine. Large scopes and frequent tokens are joined in slices to
    limit skew.
    """

    priors: DataFrame
    votes: DataFrame

    @classmethod
    def train(cls, train_df: DataFrame, folder: str) -> VoteModel:
        """Train on rows of `scope`, `label` and distinct `tokens`, then save and reload the model."""
        n, n_all = F.col("n"), F.col("n_all")
        # With a plain explode, Spark would recompute the tokens to check for empty arrays.
        label_tokens = train_df.select(
            "scope", "label", F.explode_outer("tokens").alias("token")
        )
        label_tokens = label_tokens.dropna(subset="token")

        def publish_priors() -> DataFrame:
            label_counts = _materialize_counts(train_df.select("scope", "label"))
            label_priors = _with_total(label_counts, ["scope"]).withColumn(
                "prior", _to_fixed_point(n / n_all)
            )
            return publish(
                label_priors.select("scope", "label", "prior"), folder, "priors"
            )

        priors, cooccurrences = run_concurrently(
            train_df.sparkSession,
            publish_priors,
            lambda: _materialize_counts(label_tokens),
        )
        weight = (n - n_all * F.col("prior").cast("double")) / (n_all + _SMOOTHING_ROWS)
        votes = (
            Groups.of(cooccurrences, ["scope", "label"], ["token"])
            .join(_with_total(cooccurrences, ["scope", "token"]), priors)
            .withColumn("weight", _to_fixed_point(F.greatest(weight, F.lit(0))))
        )
        publish(
            votes.select("scope", "token", "label", "n", "prior", "weight"),
            folder,
            "votes",
        )
        return cls.load(train_df.sparkSession, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> VoteModel:
        """Load the model that `train` saved in `folder`."""
        return cls(
            read_published(spark, folder, "priors"),
            read_published(spark, folder, "votes"),
        )

    def best(self, df: DataFrame, top_k: int, leading: int | None = None) -> DataFrame:
        """Return each issue's `top_k` labels with their `score` and rank (`place`).

        `df` must have one row per `issue_key`, with `scope` and `tokens`. By default, each row's
        votes are summed in the task that holds it. If a scope has too many labels, or if `leading`
        is given, low-weight votes are instead pruned wherever they cannot affect the outcome. Both
        strategies give the same result.
        """
        if leading is None:
            n_labels = (
                self.priors.groupBy("scope").count().agg(F.max("count")).first()[0] or 1
            )
            if n_labels <= MAX_EXHAUSTIVE_LABELS:
                return top_labels_exhaustive(
                    df, self.priors, self.votes, n_labels, top_k
                )
            leading = TOP_VOTES_PER_TOKEN
        return self._best_by_leading_votes(df, top_k, leading)

    def _best_by_leading_votes(
        self, df: DataFrame, top_k: int, leading: int
    ) -> DataFrame:
        """Compute `best` using only joins, without scoring every label.

        A label without votes scores just its prior, so among such labels only a scope's `top_k`
        most frequent can be in the result. A frequent word has low-weight votes for about half of
        all labels, so only each token's `leading` highest-weight votes are applied first, and the
        rest only where they can still affect the outcome. The result matches exhaustive scoring for
        any value of `leading`.
        """
        frequent_labels = top_n_per_group(
            self.priors, ["scope"], [F.desc("prior"), "label"], top_k, "_"
        )
        issue_scopes = df.select("issue_key", "scope")
        top_priors = Groups.of(issue_scopes, ["scope"], ["issue_key"]).join(
            issue_scopes, frequent_labels.drop("_")
        )
        top_priors = top_priors.withColumn("weight", _to_fixed_point(F.lit(0)))
        tokens = df.select("issue_key", "scope", F.explode("tokens").alias("token"))
        token_window = Groups.of(tokens, _TOKEN_KEYS, ["issue_key"])

        votes = self.votes.filter("weight > 0").drop("n")
        is_leading = F.col("place") <= leading
        top_votes = top_n_per_group(
            votes, _TOKEN_KEYS, [F.desc("weight"), "label"], leading + 1, "place"
        )
        top_votes = materialize(top_votes, "leading-votes")
        leading_votes = top_votes.filter(is_leading)
        first_deferred = top_votes.filter(~is_leading)
        vote_totals = _aggregate_votes(
            top_priors, token_window.join(tokens, leading_votes)
        )
        if not first_deferred.isEmpty():
            vote_totals = materialize(vote_totals, "tally")
            token_bounds = token_window.join(
                tokens, first_deferred.select(*_TOKEN_KEYS, "weight")
            )
            token_bounds = materialize(token_bounds, "withheld")
            deferred_votes = votes.join(
                leading_votes, [*_TOKEN_KEYS, "label"], "left_anti"
            )
            vote_totals = _aggregate_votes(
                vote_totals,
                *_select_deciding_votes(
                    vote_totals, top_priors, token_bounds, deferred_votes, top_k
                ),
            )
        return _select_top_labels(vote_totals, top_k)
