"""Tests for the ML jobs. Models are evaluated on held-out issues."""

from random import Random

import pytest
from pyspark.sql import functions as F

from issuemill.functions.fields import PRIORITIES
from issuemill.learning.priority import predict_priorities
from issuemill.learning.resolution import predict_resolution_days
from issuemill.learning.suggestions import suggest_assignees, suggest_components
from issuemill.learning.topics import NO_TOPIC, issue_topics
from issuemill.learning.votes import VoteModel
from issuemill.operators.groups import SLICE_ROWS_SETTING
from issuemill.queries.learning import TRAINING_CUTOFF, cluster_issue_topics
from issuemill.sources.tracker import Tracker
from issuemill.storage.tables import read_published
from tests.builders import make_df, issue
from tests.support import (
    get_file_mtimes,
    collect_sorted_rows,
    count_stored_rows,
    settings,
)

EARLY = "2023-09-01T00:59:59.999+0100"
LATE = "2023-09-01T00:00:00.000+0000"
CHOICE_COLS = ["first_choice", "second_choice", "third_choice"]

# (job, prediction column, expected prediction after training on a single issue)
JOBS = [
    (predict_priorities, "predicted", "P4 Low"),
    (suggest_components, "suggested", "UI"),
    (suggest_assignees, "first_choice", "Kim"),
    (predict_resolution_days, "predicted_days", 2.0),
]


@pytest.fixture
def learn(spark, sample_dir, tmp_path):
    def run_job(job):
        issues_df = Tracker(spark, sample_dir).issues
        predictions = job(issues_df, str(tmp_path), TRAINING_CUTOFF).toPandas()
        assert sorted(predictions.issue_key) == sorted(
            {key for (key,) in collect_sorted_rows(issues_df, "issue_key")}
        )
        evaluation = read_published(spark, str(tmp_path), "evaluation").first()
        return (
            predictions,
            predictions[predictions.role == "train"],
            predictions[predictions.role == "test"],
            evaluation,
        )

    return run_job


def test_priority_accuracy_beats_majority_class_baseline_by_ten_points(learn):
    predictions, train, test, evaluation = learn(predict_priorities)
    assert evaluation.accuracy == pytest.approx((test.predicted == test.actual).mean())
    majority_label = train.actual.mode()[0]
    assert evaluation.baseline_accuracy == pytest.approx(
        (test.actual == majority_label).mean()
    )
    assert evaluation.accuracy >= evaluation.baseline_accuracy + 0.1
    assert (
        predictions.predicted.isin(PRIORITIES).all()
        and predictions.confidence.between(0, 1).all()
    )


def test_component_suggestions_meet_min_hit_rate(learn):
    predictions, train, test, evaluation = learn(suggest_components)
    assert evaluation.hit_rate == pytest.approx((test.suggested == test.actual).mean())
    assert evaluation.hit_rate >= 0.6
    assert (
        predictions.suggested.isin(train.actual).all()
        and predictions.confidence.between(0, 1).all()
    )


def test_top_three_assignees_meet_min_hit_rate_and_belong_to_project(learn):
    predictions, train, test, evaluation = learn(suggest_assignees)
    hits = test[CHOICE_COLS].eq(test.actual, axis=0).any(axis=1)
    assert evaluation.hit_rate == pytest.approx(hits.mean())
    assert evaluation.hit_rate >= 0.5
    teams = train.groupby("project").actual.agg(set)
    for project, *choices in predictions[["project", *CHOICE_COLS]].itertuples(
        index=False
    ):
        team = teams.get(project, set())
        assert (
            len(team.intersection(choices))
            == min(3, len(team))
            == 3 - choices.count(None)
        )


def test_resolution_days_mae_beats_median_baseline_by_ten_percent(learn):
    predictions, train, test, evaluation = learn(predict_resolution_days)
    mae = (test.predicted_days - test.actual_days).abs().mean()
    assert evaluation.mean_error_days == pytest.approx(mae)
    assert evaluation.n_iterations > 0
    assert mae <= 0.9 * (train.actual_days.median() - test.actual_days).abs().mean()
    assert predictions.predicted_days.between(0, train.actual_days.max()).all()


@pytest.mark.parametrize(("job", "column", "answer"), JOBS)
def test_training_and_retraining_use_only_the_train_split(
    spark, tmp_path, job, column, answer
):
    train_fields = {
        "priority": "P4 Low",
        "components": ["UI"],
        "assignee": "Kim",
        "created": EARLY,
    }
    test_fields = {
        "priority": "P2 High",
        "components": ["db"],
        "assignee": "Sam",
        "created": LATE,
    }
    resolved_fields = {"resolution": "Fixed", "updated": "2023-09-03T00:59:59.999+0100"}
    rows = [
        issue(1, "A-1", **train_fields, **resolved_fields),
        issue(2, "A-2", **test_fields, **resolved_fields),
        (3, "A", "A-3"),
    ]

    untrained_df = job(
        make_df(spark, "issues", rows[1:]), str(tmp_path), TRAINING_CUTOFF
    )
    assert collect_sorted_rows(untrained_df, column) == [(None,), (None,)]
    trained_df = job(make_df(spark, "issues", rows), str(tmp_path), TRAINING_CUTOFF)
    assert collect_sorted_rows(trained_df, "issue_key", "role", column) == [
        ("A-1", "train", answer),
        ("A-2", "test", answer),
        ("A-3", "unlabelled", answer),
    ]


@pytest.mark.parametrize(("job", "column"), [case[:2] for case in JOBS])
def test_every_issue_gets_a_prediction_on_edge_case_data(
    spark, awkward_dir, tmp_path, job, column
):
    issues_df = Tracker(spark, awkward_dir).issues.where("project = 'ALPHA'")
    predictions_df = job(issues_df, str(tmp_path), TRAINING_CUTOFF).dropna(
        subset=column
    )
    assert collect_sorted_rows(predictions_df, "issue_key") == collect_sorted_rows(
        issues_df.select("issue_key").distinct()
    )


def test_synthetic_topics_are_recovered_and_labelled(spark):
    words_by_project = {
        "PAY": ["invoice", "refund", "wallet", "card"],
        "MAP": ["route", "zoom", "tile", "postcode"],
        "MAIL": ["inbox", "bounce", "attachment", "réponse"],
    }
    choices = Random(5).choices
    rows = [
        issue(
            n,
            f"{project}-{n}",
            summary="It fails",
            description=" ".join(choices(words, k=6)),
        )
        for n, (project, words) in enumerate(list(words_by_project.items()) * 30)
    ]
    topics_df = issue_topics(
        make_df(spark, "issues", [*rows, (99, "X", "X-1")]), n_topics=3, n_words=4
    )
    actual = collect_sorted_rows(topics_df.drop("issue_key").distinct())
    assert actual.pop() == ("X", NO_TOPIC, 1, "")
    assert [
        (project, size, set(words.split(", "))) for project, _, size, words in actual
    ] == [
        (project, 30, set(words)) for project, words in sorted(words_by_project.items())
    ]


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_every_open_issue_gets_one_topic(spark, request, tables):
    tracker = Tracker(spark, request.getfixturevalue(tables))
    flagged_rows = collect_sorted_rows(
        tracker.open_statuses.mark(tracker.issues), "seq", "issue_key", "is_open"
    )
    is_open = {key: flag for _, key, flag in flagged_rows}
    topics_df = cluster_issue_topics(spark, tracker.folder)
    assert collect_sorted_rows(topics_df, "issue_key") == sorted(
        (key,) for key in is_open if is_open[key]
    )


def test_issues_with_identical_text_form_one_topic(spark):
    issues_df = make_df(
        spark, "issues", [issue(n, f"A-{n}", summary="slow page") for n in range(5)]
    )
    assert set(
        collect_sorted_rows(issue_topics(issues_df), "topic_no", "topic_words")
    ) == {(1, "page, slow")}


def test_every_non_empty_text_gets_a_topic_with_large_vocabulary(spark, tmp_path):
    word = F.translate(
        F.format_string("word%s", F.col("id") % 20_000), "0123456789", "bcdfghjklm"
    )
    fields = F.struct(word.alias("summary"), F.lit("").alias("description")).alias(
        "fields"
    )
    key = F.col("id").cast("string").alias("issue_key")
    issues_df = spark.range(39_000).select(key, F.lit("A").alias("project"), fields)
    topics_df = issue_topics(issues_df, n_topics=2, folder=str(tmp_path))
    assert topics_df.where(F.col("topic_no") != NO_TOPIC).count() == 39_000
    assert read_published(spark, str(tmp_path), "evaluation").first().n_iterations > 0


def test_token_shared_by_many_labels_contributes_to_their_scores(spark, tmp_path):
    examples_df = spark.range(60_000).selectExpr(
        "string(id) as issue_key",
        "'A' as scope",
        "format_string('team %s, person %s', id % 4, id div 4 % 30) as label",
        "array(format_string('component %s', id % 4)) as tokens",
    )
    top_labels_df = VoteModel.train(examples_df, str(tmp_path)).best(
        examples_df.where("issue_key = '3'"), 3
    )
    assert [label[:6] for (label,) in collect_sorted_rows(top_labels_df, "label")] == [
        "team 3"
    ] * 3


@pytest.mark.parametrize("leading", [1, 4, 999])
def test_vote_pruning_preserves_top_labels_and_scores(spark, tmp_path, leading):
    # Common tokens are noise for all 60 labels. Only some issues also have informative tokens.
    noise_expr = "transform(sequence(1, 6), n -> string(pmod(hash(id, n), 12)))"
    signal_expr = "transform(sequence(0, 2), n -> concat('about ', (id + n) % 60))"
    examples_df = spark.range(900).selectExpr(
        "string(id) as issue_key",
        "if(id < 4, 'small', 'large') as scope",
        "string(id % if(id < 4, 2, 60)) as label",
        f"array_distinct(concat({noise_expr}, slice({signal_expr}, 1, pmod(hash(id), 4)))) as tokens",
    )
    model = VoteModel.train(examples_df, str(tmp_path))
    priors = model.priors.collect()
    votes = model.votes.collect()
    expected = []
    weights = {(vote.scope, vote.token, vote.label): vote.weight for vote in votes}
    for key, scope, _, tokens in examples_df.collect():
        scores = {
            label: prior
            + sum(weights.get((scope, token, label), 0) for token in tokens)
            for label_scope, label, prior in priors
            if label_scope == scope
        }
        ranked = sorted(scores, key=lambda label: (-scores[label], label))
        expected += [
            (key, label, scores[label], rank)
            for rank, label in enumerate(ranked[:3], 1)
        ]
    assert collect_sorted_rows(model.best(examples_df, 3, leading)) == sorted(expected)


def make_noisy_examples(spark, n_rows):
    """Build examples with uninformative tokens, each weakly weighted for many of the 60 labels."""
    return spark.range(n_rows).selectExpr(
        "string(id) as issue_key",
        "if(id < 4, 'small', 'large') as scope",
        "string(id % if(id < 4, 2, 60)) as label",
        "array_distinct(transform(sequence(1, 8), n -> string(pmod(hash(id, n), 12)))) as tokens",
    )


def test_scoring_does_not_materialize_issue_label_pairs(spark, tmp_path, monkeypatch):
    examples_df = make_noisy_examples(spark, 3000)
    scratch_dir = tmp_path / "scratch"
    model = VoteModel.train(examples_df, str(tmp_path / "model"))
    monkeypatch.setattr(
        "issuemill.storage.scratch._shared_root", lambda _: str(scratch_dir)
    )
    assert model.best(examples_df, 1).count() == 3000
    assert count_stored_rows(scratch_dir) < 3000


@pytest.mark.parametrize("shared_votes", [0, 200, 10**6])
def test_broadcast_and_join_scoring_produce_same_results(
    spark, tmp_path, monkeypatch, shared_votes
):
    examples_df = make_noisy_examples(spark, 300)
    model = VoteModel.train(examples_df, str(tmp_path))
    edge_cases = [
        ("tied", "large", None, []),
        ("no tokens", "small", None, None),
        ("odd tokens", "large", None, [None, "unseen", "3", "3", ""]),
        ("unseen scope", "other", None, ["3"]),
        ("no scope", None, None, ["3"]),
    ]
    schema = "issue_key string, scope string, label string, tokens array<string>"
    examples_df = examples_df.union(spark.createDataFrame(edge_cases, schema))
    expected_df = model.best(examples_df, 3, leading=999)

    monkeypatch.setattr("issuemill.learning.ballots.SHARED_VOTES", shared_votes)
    monkeypatch.setattr("issuemill.learning.ballots._CELLS", 500)
    with settings(spark, {SLICE_ROWS_SETTING: "40"}):
        actual_df = model.best(examples_df, 3)
    assert actual_df.dtypes == expected_df.dtypes
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_suggest_assignees_does_not_materialize_issue_assignee_pairs(
    spark, tmp_path, monkeypatch
):
    assignments = [
        {"components": [f"part {n % 2}"], "assignee": f"person {n:02}"}
        for n in range(100)
    ]
    rows = [
        issue(n, f"A-{n}", created=EARLY, **assignments[n % 100]) for n in range(1000)
    ]
    scratch_dir = tmp_path / "scratch"
    monkeypatch.setattr(
        "issuemill.storage.scratch._shared_root", lambda _: str(scratch_dir)
    )
    suggestions_df = suggest_assignees(
        make_df(spark, "issues", rows), str(tmp_path), TRAINING_CUTOFF
    )
    assert set(collect_sorted_rows(suggestions_df, *CHOICE_COLS)) == {
        ("person 00", "person 02", "person 04"),
        ("person 01", "person 03", "person 05"),
    }
    assert count_stored_rows(scratch_dir) < 4 * len(rows)


def test_issues_with_same_project_and_components_are_scored_once(
    spark, tmp_path, monkeypatch
):
    assignments = [("A", "UI", "Kim"), ("A", "db", "Sam"), ("B", "UI", "Lee")]
    rows = [
        issue(
            n,
            f"{project}-{n}",
            created=EARLY,
            components=[component],
            assignee=assignee,
        )
        for n, (project, component, assignee) in enumerate(assignments * 100)
    ]
    scored_counts, original_best = [], VoteModel.best

    def spy_best(model, examples_df, count):
        scored_counts.append(examples_df.count())
        return original_best(model, examples_df, count)

    monkeypatch.setattr(VoteModel, "best", spy_best)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        suggestions_df = suggest_assignees(
            make_df(spark, "issues", rows), str(tmp_path), TRAINING_CUTOFF
        )
    expected = [
        ("Kim", "Kim", "Sam", None),
        ("Sam", "Sam", "Kim", None),
        ("Lee", "Lee", None, None),
    ]
    assert collect_sorted_rows(suggestions_df, "actual", *CHOICE_COLS) == sorted(
        expected * 100
    )
    assert sum(scored_counts) == len(assignments)


def test_suggest_assignees_materializes_only_required_text(
    spark, tmp_path, monkeypatch
):
    # Use synthetic random text so that compression cannot shrink it much.
    noise = "".join(Random(3).choices("abcdefghijklmnopqrstuvwxyz   ", k=400_000))
    kim = {"assignee": "Kim", "components": ["UI"]}
    sam = {"assignee": "Sam", "components": ["db"]}
    rows = [
        issue(1, "A-1", created=EARLY, description="index", **kim),
        issue(2, "A-1", created=EARLY, description="button", **kim),
        issue(3, "A-2", created=EARLY, description="index", **sam),
        issue(4, "A-3", description="slow index"),
        issue(5, "A-4", description="grey button"),
        issue(6, "A-5", created=LATE, description=noise, **sam),
        issue(7, "A-6", components=["UI"], description=noise),
        issue(
            8,
            "B-1",
            created=EARLY,
            assignee="Lee",
            components=["UI", "db"],
            summary=noise,
        ),
        {**issue(9, "A-7", components=["UI"]), "issue_key": None},
        {**issue(10, "A-8", components=["UI"]), "project": None},
    ]
    scratch_dir = tmp_path / "scratch"
    monkeypatch.setattr(
        "issuemill.storage.scratch._shared_root", lambda _: str(scratch_dir)
    )
    suggestions_df = suggest_assignees(
        make_df(spark, "issues", rows), str(tmp_path), TRAINING_CUTOFF
    )
    first_choices = [
        assignee
        for _, assignee in collect_sorted_rows(
            suggestions_df, "issue_key", "first_choice"
        )
    ]
    assert first_choices == [
        None,
        "Kim",
        "Sam",
        "Sam",
        "Kim",
        "Sam",
        "Kim",
        None,
        "Lee",
    ]
    assert (
        sum(path.stat().st_size for path in get_file_mtimes(scratch_dir))
        < len(noise) / 4
    )
