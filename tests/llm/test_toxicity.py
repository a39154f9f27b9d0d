"""Toxicity tests on synthetic text with injected insults, both plain and obfuscated."""

import math
import random
import re
import subprocess
import sys
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from issuemill.llm import queries
from issuemill.llm.deobfuscation import Deobfuscator, count_ngrams, build_lattice
from issuemill.llm.toxicity import restored_text, toxicity_score, train_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import collect_sorted_rows

INSULTS = ["idiot", "stupid", "worthless"]
OBFUSCATION_CASES = {
    "You 1d10t!": "you idiot",
    "$tup!d, w0rthl3$$": "stupid worthless",
    "I D I O T!!": "idiot",
    "s.t.u.p.i.d": "stupid",
    "s t u p i d  i d 1 0 t": "stupid idiot",
    "stuuuuupid idiiot": "stupid idiot",
    "worthlessssss": "worthless",
    "id-iot st*pid": "idiot stupid",
    "ｉｄｉｏｔ stu​pid": "idiot stupid",
    "stupid/idiot###": "stupid idiot",
    "stu7pid 1*d*1*0*t": "stupid idiot",
    "stup!!!d worthle$$$": "stupid worthless",
}


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    labels = [(n, int(n % 8 == 0)) for n in range(600)]
    texts = [
        " ".join([prose(rng, 60), *rng.choices(INSULTS, k=2 * y)]) for _, y in labels
    ]
    docs_df = documents(
        spark, [*enumerate(texts), (None, "no id"), (1, texts[1]), (600, None)]
    )
    edge_case_labels = [(None, 1), (3, None), (0, 0), (600, 0), (999, 1)]
    return train_toxicity(
        docs_df, make_labels_df(spark, labels + edge_case_labels), max_examples=500
    )


def evaluate_column(spark, texts, column):
    rows = collect_sorted_rows(
        documents(spark, enumerate(texts)).select("doc_id", column.alias("value"))
    )
    return [value for _, value in rows]


def test_restores_obfuscated_words(spark, model):
    restored = evaluate_column(
        spark, [*OBFUSCATION_CASES, None], restored_text("text", model.gram_counts)
    )
    assert restored == [*OBFUSCATION_CASES.values(), ""]


def test_decoding_finds_minimum_cost_path(model):
    rng = random.Random(4)
    deobfuscator = Deobfuscator(model.gram_counts)
    spans = ["".join(rng.choices("diots011356*$|.", k=7)) for _ in range(60)]
    spans += [rng.choice("iots1").join(rng.choices(INSULTS, k=3)) for _ in range(40)]
    for span in spans:
        costs = {}
        for path in product(*build_lattice(span)):
            outputs, channel_costs = zip(*path)
            candidate = " ".join("".join(outputs).split())
            costs[candidate] = min(
                costs.get(candidate, float("inf")), sum(channel_costs)
            )
        totals = {
            candidate: cost + deobfuscator.surprise_of(candidate)
            for candidate, cost in costs.items()
        }
        assert totals[" ".join(deobfuscator.words(span))] == pytest.approx(
            min(totals.values())
        )


def test_restores_doubled_letters_when_ngram_counts_are_pruned(spark):
    rng = random.Random(6)
    text = prose(rng, 30_000)
    cjk_words = [
        "".join(map(chr, rng.sample(range(0x4E00, 0x9FFF), 8))) for _ in range(20_000)
    ]
    ngram_counts = count_ngrams(
        documents(spark, [(1, text), (2, " ".join(cjk_words))]), max_grams=100_000
    )
    assert len(ngram_counts.keys) <= 100_000 < ngram_counts.n_counted / 10
    deobfuscator = Deobfuscator(ngram_counts)
    for word in text.split()[:500]:
        assert deobfuscator.words(re.sub("([dilnru])", r"\1\1", word, count=1)) == [
            word
        ]


def test_restores_insult_after_long_digit_sequence(model):
    digits = "".join(random.Random(2).choices("0123456789", k=20_000))
    assert (
        Deobfuscator(model.gram_counts).words(f"{digits}/w0rthl3ss")[-1] == "worthless"
    )


def test_obfuscation_does_not_change_score(spark, model):
    obfuscated_scores = evaluate_column(
        spark, OBFUSCATION_CASES, toxicity_score("text", model)
    )
    assert obfuscated_scores == evaluate_column(
        spark, OBFUSCATION_CASES.values(), toxicity_score("text", model)
    )
    assert min(obfuscated_scores) >= 0.3 and model.n_examples == 500


def test_scores_match_reference_implementation(spark, model):
    def mix64(value):
        for shift, multiplier in [
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ]:
            value = (value % 2**64 ^ value % 2**64 >> shift) * multiplier
        return value

    def hash_features(word):
        prefixes = [word, *[word[:size] for size in range(3, 8) if size <= len(word)]]
        hashes = [
            sum(mix64(n << 21 | ord(char)) for n, char in enumerate(prefix))
            for prefix in prefixes
        ]
        return [
            0,
            *[
                mix64(prefix_hash + salt) >> 33
                for salt, prefix_hash in enumerate(hashes)
            ],
        ]

    def compute_reference_score(text):
        counts = Counter(
            feature for word in text.split() for feature in hash_features(word)
        )
        feature_values = {feature: math.log2(1 + n) for feature, n in counts.items()}
        feature_values[0] = -math.log1p(counts[0] / 250)
        terms = [
            weight * feature_values.get(feature, 0)
            for feature, weight in zip(model.features, model.weights)
        ]
        return 1 / (1 + math.exp(-model.bias - sum(terms)))

    texts = [
        "",
        "idiot",
        "idiotic stupidity",
        f"{prose(random.Random(5), 300)} idiot idiot",
    ]
    scores = evaluate_column(spark, texts, toxicity_score("text", model))
    assert scores == pytest.approx(list(map(compute_reference_score, texts)))


def test_pickled_model_scores_without_package_installed(model):
    script = "import pickle, sys; print(*pickle.load(sys.stdin.buffer)())"
    pickled_task = cloudpickle.dumps(
        lambda: next(model.scores([pa.array(["1d10t 5tup1d"])]))
    )
    result = subprocess.run(
        [sys.executable, "-I", "-c", script], input=pickled_task, capture_output=True
    )
    assert float(result.stdout) > 0.3


def test_single_class_labels_fall_back_to_smoothed_base_rate(spark):
    docs_df = documents(spark, [(n, "idiot") for n in range(9)])
    model = train_toxicity(docs_df, make_labels_df(spark, [(n, 0) for n in range(9)]))
    assert evaluate_column(spark, ["idiot"], toxicity_score("text", model)) == [
        pytest.approx(0.01)
    ]


def test_edge_cases_are_non_toxic_and_long_texts_are_not_truncated(spark, model):
    long_text = prose(random.Random(1), 400_000)
    texts = [*EDGE_CASE_TEXTS, "1|*$" * 500, long_text, f"{long_text} 5tupid idiot"]
    *clean_scores, toxic_score = evaluate_column(
        spark, texts, toxicity_score("text", model)
    )
    assert (
        0 < min(clean_scores)
        and clean_scores[0] == clean_scores[1]
        and max(clean_scores) < 0.3 < toxic_score <= 1
    )
    assert evaluate_column(spark, [], toxicity_score("text", model)) == []


def test_empty_training_set_predicts_non_toxic(spark):
    model = train_toxicity(documents(spark, []), make_labels_df(spark, []))
    assert evaluate_column(spark, ["1d10t"], toxicity_score("text", model)) == [
        pytest.approx(0.1)
    ]


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    scores_df = queries.toxicity_scores(spark, sample_dir)
    assert collect_sorted_rows(scores_df) == collect_sorted_rows(
        queries.toxicity_scores(spark, str(tmp_path))
    )

    held_out = collect_sorted_rows(
        scores_df.filter("held_out").join(labels_df, "doc_id"), "toxic", "predicted"
    )
    assert held_out.count((1, 1)) >= 0.75 * sum(toxic for toxic, _ in held_out)
    assert held_out.count((0, 1)) <= 0.03 * len(held_out)
