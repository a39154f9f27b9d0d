"""Toxicity scoring that is robust to obfuscated spelling.

Texts are first normalized by `deobfuscation`. A logistic regression model then scores the
deobfuscated words and their stems. There is no built-in word list: predictive words are learned
from labelled documents, in whichever languages they contain.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.llm.batches import (
    SLICE_BYTES,
    PieceCache,
    build_list_array,
    unpack_list_array,
    lengths_to_offsets,
    slice_rows_by_size,
    split_batches,
)
from issuemill.llm.deobfuscation import (
    NgramCounts,
    Deobfuscator,
    count_ngrams,
    split_into_spans,
)
from issuemill.llm.frames import select_id_and_text, stored, sanitize_text

_FEATURE_BITS = 31
_STEM_LENGTHS = (3, 4, 5, 6, 7)
# Emitted for every word, so that the model can require more evidence from longer texts.
_WORD_COUNT_FEATURE = 0
_TYPICAL_WORD_COUNT = 250

# A feature is selected if its association with toxic texts meets these thresholds for the G
# statistic (p = 0.001) and the log rate ratio. Counts within one text saturate at `_BURST`.
_CHI_SQUARE_THRESHOLD = 10.83
_MIN_LIFT = 1.5
_BURST = 8
_TOLERANCE = 1e-3


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which diffuses each input bit across all 64 output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _hash_span_features(restorer: Deobfuscator, spans: list[str]) -> pa.ListArray:
    """Return the feature hashes of each span's deobfuscated words and their stems."""
    words_per_span = list(map(restorer.words, spans))
    words = [word for span_words in words_per_span for word in span_words]
    lengths = np.fromiter(map(len, words), np.int64)
    starts = lengths_to_offsets(lengths)[:-1]
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    positions = np.arange(len(code_points)) - np.repeat(starts, lengths)
    # A stem's hash is the sum of its (position, character) hashes, so prefix sums cover all stems.
    prefix_sums = np.append(
        np.uint64(0),
        np.cumsum(_mix64((positions << 21 | code_points).astype(np.uint64))),
    )

    features = [np.full(len(words), _WORD_COUNT_FEATURE)]
    for feature_type, n_chars in enumerate([lengths, *_STEM_LENGTHS]):
        hashes = _mix64(
            prefix_sums[starts + np.minimum(n_chars, lengths)]
            - prefix_sums[starts]
            + feature_type
        )
        feature = (hashes >> (64 - _FEATURE_BITS)).astype(np.int64)
        features.append(np.where(n_chars <= lengths, feature, -1))
    matrix = np.column_stack(features).astype(np.int32)
    span_offsets = lengths_to_offsets(np.fromiter(map(len, words_per_span), np.int64))
    return build_list_array(
        lengths_to_offsets((matrix >= 0).sum(axis=1))[span_offsets], matrix[matrix >= 0]
    )


def _count_features(
    features: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count feature occurrences per row and return (row index, feature, count) arrays."""
    offsets, hashes = unpack_list_array(features)
    rows = np.repeat(np.arange(len(features)), np.diff(offsets))
    packed_keys, counts = np.unique(
        rows << _FEATURE_BITS | hashes.to_numpy(), return_counts=True
    )
    return (
        packed_keys >> _FEATURE_BITS,
        packed_keys & ((1 << _FEATURE_BITS) - 1),
        counts,
    )


def _scale_feature_counts(features: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    return np.where(
        features == _WORD_COUNT_FEATURE,
        -np.log1p(counts / _TYPICAL_WORD_COUNT),
        np.log2(1 + counts),
    )


def _cells(
    grams: NgramCounts, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per training example and `feature`, with its occurrence count `n`."""
    cache = PieceCache(partial(_hash_span_features, Deobfuscator(grams)))
    for batch in split_batches(batches, "text", SLICE_BYTES // 4):
        rows, features, counts = _count_features(
            cache.expand(split_into_spans(batch["text"]))
        )
        example_columns = {name: batch[name].take(rows) for name in ("doc_id", "toxic")}
        yield pa.RecordBatch.from_pydict(
            example_columns | {"feature": np.int32(features), "n": counts}
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_weights(
    labels: np.ndarray,
    columns: list[tuple[np.ndarray, np.ndarray]],
    penalties: np.ndarray,
) -> tuple[float, np.ndarray, int]:
    """Fit an L2-regularized logistic regression with non-negative weights.

    Each column is a sparse feature given as (row indices, values). Coordinate descent runs until
    the loss converges. Returns the bias, the weights and the number of sweeps.
    """
    bias = float(np.log((labels.sum() + 0.1) / (len(labels) - labels.sum() + 0.9)))
    weights = np.zeros(len(columns))
    logits = np.full(len(labels), bias)
    prev_loss, n_sweeps = np.inf, 0
    while columns:
        n_sweeps += 1
        for i, (rows, values) in enumerate(columns):
            probs = _sigmoid(logits[rows])
            gradient = (probs - labels[rows]) @ values + penalties[i] * weights[i]
            hessian = (probs * (1 - probs)) @ values**2 + penalties[i]
            # Clip the step, since a full Newton step would overshoot where the loss is nearly flat.
            step = max(-gradient / max(hessian, abs(gradient)), -weights[i])
            weights[i] += step
            logits[rows] += step * values
        probs = _sigmoid(logits)
        gradient = (probs - labels).sum()
        step = -gradient / max(probs @ (1 - probs), abs(gradient), 1e-9)
        bias, logits = bias + step, logits + step
        loss = (
            np.logaddexp(0, logits).sum() - labels @ logits + penalties @ weights**2 / 2
        )
        if prev_loss - loss < _TOLERANCE * max(loss, labels.sum()):
            break
        prev_loss = loss
    return float(bias), weights, n_sweeps


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier: the n-gram language model, selected feature hashes and weights."""

    gram_counts: NgramCounts
    features: np.ndarray
    weights: np.ndarray
    bias: float
    n_examples: int
    n_sweeps: int

    def _telling(self, restorer: Deobfuscator, spans: list[str]) -> pa.ListArray:
        offsets, hashes = unpack_list_array(_hash_span_features(restorer, spans))
        feature_idx = pc.index_in(hashes, pa.array(self.features))
        is_selected = feature_idx.is_valid().to_numpy(zero_copy_only=False)
        return build_list_array(
            lengths_to_offsets(is_selected)[offsets], feature_idx.drop_null()
        )

    def scores(self, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        """Yield an array of toxicity scores for each batch of texts."""
        cache = PieceCache(partial(self._telling, Deobfuscator(self.gram_counts)))
        for texts in batches:
            logits = np.full(len(texts), self.bias)
            for row_slice in slice_rows_by_size(pc.binary_length(texts).to_numpy()):
                rows, feature_idx, counts = _count_features(
                    cache.expand(split_into_spans(texts[row_slice]))
                )
                terms = self.weights[feature_idx] * _scale_feature_counts(
                    self.features[feature_idx], counts
                )
                np.add.at(logits, row_slice.start + rows, terms)
            yield pa.array(_sigmoid(logits))


def _select_features(counts_df: DataFrame, toxic_rate: float) -> DataFrame:
    """Select features associated with toxic texts; stronger evidence gives a lower `penalty`."""
    damped_count = (_BURST * F.tanh(F.col("n") / _BURST)).cast("decimal(12, 9)")
    # Decimal sums are order-independent, which keeps feature selection deterministic.
    toxic, clean = (
        F.sum(damped_count * indicator).cast("double")
        for indicator in (F.col("toxic"), 1 - F.col("toxic"))
    )
    g_stat = 2 * sum(
        F.when(
            observed > 0, observed * F.log(observed / (prior * (toxic + clean)))
        ).otherwise(0)
        for observed, prior in [(toxic, toxic_rate), (clean, 1 - toxic_rate)]
    )
    lift = F.log(toxic / (clean + 1) * (1 - toxic_rate) / toxic_rate)
    is_predictive = (
        (F.sum("toxic") > 1) & (g_stat >= _CHI_SQUARE_THRESHOLD) & (lift > _MIN_LIFT)
    )
    penalty = F.when(F.col("feature") == _WORD_COUNT_FEATURE, 1.0).when(
        is_predictive, 0.5 * (4 / lift) ** 4 * (20 / g_stat) ** 2
    )
    return counts_df.groupBy("feature").agg(penalty.alias("penalty")).dropna()


def _sample_labels(docs: DataFrame, labels: DataFrame, max_examples: int) -> pa.Table:
    toxic = F.col("toxic").cast("int")
    valid_df = (
        labels.filter(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("toxic"))
    )
    matched_df = valid_df.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    return (
        matched_df.orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
        .toArrow()
        .sort_by("doc_id")
    )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Train the language model on all `docs` and the classifier on those labelled 0 or 1.

    `labels` has `doc_id` and `toxic`. Rows with a null in either column are ignored, and an id with
    conflicting labels is treated as toxic. If several rows share a labelled id, the text that sorts
    last is used. The classifier is fitted on at most `max_examples` labelled ids, sampled by id
    hash. Unless both classes are present, the model has no features and every text scores close to
    the base rate, or 0.1 if there are no examples.
    """
    grams = count_ngrams(docs)
    sampled_labels = _sample_labels(docs, labels, max_examples)
    ids = sampled_labels["doc_id"].to_numpy()
    toxic = sampled_labels["toxic"].to_numpy().astype(float)

    features = np.zeros(0, np.int32)
    columns = []
    penalties = np.zeros(0)
    if 0 < toxic.sum() < len(toxic):
        counts_df = stored(
            select_id_and_text(docs)
            .join(
                F.broadcast(docs.sparkSession.createDataFrame(sampled_labels)), "doc_id"
            )
            .groupBy("doc_id", "toxic")
            .agg(F.max("text").alias("text"))
            .mapInArrow(
                partial(_cells, grams), "doc_id long, toxic int, feature int, n long"
            ),
            "toxicity-examples",
        )
        # Each feature has at most one row per example, so `max_examples` bounds each collected list.
        feature_table = (
            counts_df.join(
                stored(_select_features(counts_df, float(toxic.mean())), "telling"),
                "feature",
            )
            .groupBy("feature", "penalty")
            .agg(F.sort_array(F.collect_list(F.struct("doc_id", "n"))).alias("cells"))
            .toArrow()
            .sort_by([("penalty", "ascending"), ("feature", "ascending")])
        )
        features = feature_table["feature"].to_numpy()
        penalties = feature_table["penalty"].to_numpy()
        for feature, postings in zip(features, feature_table["cells"]):
            doc_ids, counts = (field.to_numpy() for field in postings.values.flatten())
            columns.append(
                (np.searchsorted(ids, doc_ids), _scale_feature_counts(feature, counts))
            )

    bias, weights, n_sweeps = _fit_weights(toxic, columns, penalties)
    is_nonzero = weights > 0
    return ToxicityModel(
        grams, features[is_nonzero], weights[is_nonzero], bias, len(ids), n_sweeps
    )


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability, from 0 to 1, that a text is toxic, based only on its full content.

    A null or empty text has no words and is scored from the model's bias alone. Identical texts get
    identical scores. The expression works on any DataFrame, including an empty one, and does not
    affect other columns.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return model.scores(batches)

    return score(sanitize_text(text))


def restored_text(text: Column | str, gram_counts: NgramCounts) -> Column:
    """Return the deobfuscated words that the classifier uses as input, joined by spaces."""

    @F.arrow_udf("string")
    def restore(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        deobfuscate = Deobfuscator(gram_counts).words
        cache = PieceCache(
            lambda spans: pa.array(map(deobfuscate, spans), pa.list_(pa.string()))
        )
        for texts in batches:
            slices = slice_rows_by_size(pc.binary_length(texts).to_numpy())
            word_arrays = (
                cache.expand(split_into_spans(texts[row_slice])) for row_slice in slices
            )
            yield pa.concat_arrays(
                [pc.binary_join(words, " ") for words in word_arrays]
            )

    return restore(sanitize_text(text))
