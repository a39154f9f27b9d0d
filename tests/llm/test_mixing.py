import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from issuemill.llm import queries
from issuemill.llm.mixing import (
    LANDING_UNITS,
    SourceMix,
    run_flight_phase,
    run_landing_phase,
    assign_cyclic_weights,
)
from tests.llm.corpus import LARGE_SCALE_SETTINGS, documents
from tests.support import collect_sorted_rows, settings


def make_source_docs(spark, rows):
    """Build a documents DataFrame from (doc_id, word count, source) tuples."""
    texts = [
        (doc_id, size and "w \t" * size or None, source)
        for doc_id, size, source in rows
    ]
    return documents(spark, texts, ", source string")


def make_source_mix(docs, **options):
    return SourceMix(docs, assign_cyclic_weights(docs, [5, 2, 1]), **options)


def totals_by_source(decisions):
    sampled_words = F.sum(F.col("taken") * F.col("n_rows")).alias("taken")
    groups = decisions.groupBy("source", "source_size", "target")
    totals = groups.agg(
        sampled_words, F.max("size").alias("largest"), F.avg("copies").alias("copies")
    )
    return {row.source: row for row in totals.collect()}


@pytest.mark.parametrize("n_sizes", [1, 2, 900])
def test_flight_phase_preserves_totals_and_inclusion_probabilities(n_sizes):
    rng = np.random.default_rng(n_sizes)
    balancing_vars = np.column_stack([rng.integers(n_sizes, size=90), np.ones(90)])
    inclusion_probs = rng.random(90)
    trials = np.array(
        [run_flight_phase(inclusion_probs, balancing_vars, rng) for _ in range(500)]
    )
    assert np.allclose(trials @ balancing_vars, inclusion_probs @ balancing_vars)
    assert (trials % 1 > 0).sum(axis=1).max() <= LANDING_UNITS
    assert np.abs(trials.mean(axis=0) - inclusion_probs).max() < 0.1
    assert set(run_landing_phase(trials[0], balancing_vars, rng)) == {0, 1}


def test_landing_phase_preserves_inclusion_probabilities_and_bounds_word_count_error():
    rng = np.random.default_rng(3)
    balancing_vars = np.column_stack([rng.integers(20, 200, size=12), np.ones(12)])
    inclusion_probs = rng.uniform(0.1, 0.9, size=12)
    trials = np.array(
        [run_landing_phase(inclusion_probs, balancing_vars, rng) for _ in range(400)]
    )
    assert np.abs(trials.mean(axis=0) - inclusion_probs).max() < 0.08
    assert (
        np.abs((trials - inclusion_probs) @ balancing_vars[:, 0]).max()
        < balancing_vars[:, 0].min()
    )


def test_targets_match_iterative_redistribution_of_excess(spark):
    rng = random.Random(10)
    sizes = {f"s{n:02}": int(rng.lognormvariate(3, 2)) for n in range(40)}
    weights, capped = dict(zip(sizes, [5, 2, 1] * 14)), {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped_weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        shares = {
            name: remaining * w / sum(uncapped_weights.values())
            for name, w in uncapped_weights.items()
        }
        if not (
            over_cap := {
                name for name, share in shares.items() if share > 3 * sizes[name]
            }
        ):
            break
        capped |= {name: 3 * sizes[name] for name in over_cap}
    docs = make_source_docs(
        spark, [(n, size, name) for n, (name, size) in enumerate(sizes.items())]
    )
    targets = dict(
        collect_sorted_rows(make_source_mix(docs).decisions(), "source", "target")
    )
    assert targets == pytest.approx(shares | capped)


def test_targets_match_hand_computed_values(spark):
    rows = [
        (n, *fields)
        for n, fields in enumerate([(1, "B"), (9, "a"), (30, "é"), (60, None)] * 10)
    ]
    totals = totals_by_source(
        make_source_mix(make_source_docs(spark, rows)).decisions()
    )
    # B is capped at 30 words; the remaining 970 are split 2:1:5.
    targets = {name: row.target for name, row in totals.items()}
    assert targets == {"B": 30, "a": 242.5, "é": 121.25, None: 606.25}
    sampled_words = {name: row.taken for name, row in totals.items()}
    assert sampled_words == {"B": 30, "a": 243, "é": 120, None: 600}


def test_skewed_source_is_balanced_across_blocks_deterministically(spark):
    rng = random.Random(8)
    rows = [
        (n, int(rng.lognormvariate(3, 1)), rng.choice("aaabcd")) for n in range(1500)
    ]
    docs = make_source_docs(spark, rows)
    decisions = make_source_mix(docs, block_units=48).decisions()
    for source in totals_by_source(decisions).values():
        assert abs(source.taken - source.target) <= 0.002 * source.target
        assert source.copies == pytest.approx(
            source.target / source.source_size, abs=0.03
        )
    with settings(spark, LARGE_SCALE_SETTINGS):
        rerun_decisions = make_source_mix(
            docs.repartition(5), block_units=48
        ).decisions()
        assert collect_sorted_rows(rerun_decisions) == collect_sorted_rows(decisions)


def test_edge_case_rows_are_counted_and_output_matches_decisions(spark):
    rows = [
        (None, 5, "a"),
        (1, 5, "a"),
        (1, 5, "a"),
        (2, 0, "b"),
        (3, 100_000, None),
        (4, 0, None),
    ]
    docs = make_source_docs(spark, rows)
    mix = make_source_mix(docs)
    sampled_words = {
        name: row.taken for name, row in totals_by_source(mix.decisions()).items()
    }
    assert sampled_words == {"a": 45, "b": 0, None: 100_000}
    assert mix.rows().columns == docs.columns
    assert Counter(row.doc_id for row in mix.rows().collect()) == {
        None: 3,
        1: 6,
        3: 1,
        4: 1,
    }


def test_source_without_weight_is_excluded(spark):
    weights = spark.createDataFrame(
        [("a", 1.0), ("unused", 9.0)], "source string, weight double"
    )
    mix = SourceMix(make_source_docs(spark, [(1, 10, "a"), (2, 10, "b")]), weights)
    assert collect_sorted_rows(mix.decisions(), "doc_id", "target", "taken") == [
        (1, 20, 20),
        (2, 0, 0),
    ]


def test_empty_input_returns_empty_mix(spark):
    mix = make_source_mix(make_source_docs(spark, []))
    assert mix.decisions().isEmpty() and mix.rows().isEmpty()


def test_query_meets_all_targets_within_tolerance(spark, sample_dir):
    decisions = queries.source_mix(spark, sample_dir)
    sources = totals_by_source(decisions).values()
    assert (
        decisions.count() == queries.read_table(spark, sample_dir, "documents").count()
    )
    assert decisions.filter("taken > 3 * size").isEmpty()
    assert sum(row.target - row.source_size for row in sources) == pytest.approx(
        0, abs=1e-6
    )
    assert max(abs(row.taken / row.target - 1) for row in sources) < 0.01
