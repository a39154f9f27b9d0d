"""Word deobfuscation using a noisy channel model and a character language model.

Authors evade filters by substituting symbols for letters (`1d10t`), inserting separators
(`i d i o t`, `i.d.i.o.t`) or elongating words (`idiooot`). Each run of identical characters is one
position in a lattice, with an arc for every candidate source string. Viterbi decoding finds the
most likely path under the channel model and a language model trained on the corpus itself, so it
works for whichever languages the corpus contains. No paths are pruned, so decoding is exact, and it
runs in time linear in the word length.
"""

from __future__ import annotations

import math
import re
import string
import unicodedata
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuemill.llm.batches import (
    build_list_array,
    unpack_list_array,
    lengths_to_offsets,
    to_python_strings,
    split_batches,
    sum_by_key,
)
from issuemill.llm.frames import collect_most_frequent, select_id_and_text, stored

# Maps each symbol to the letters it commonly replaces. An asterisk masks any vowel.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "#": "h",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}

# Channel costs in nats, in order: a symbol replacing a letter, a leetspeak symbol not used as a
# letter, a symbol or space inserted within a word, one separating words, a doubled letter, and an
# elongated letter.
_SUBSTITUTION_COST = 1.0
_NON_LETTER_SYMBOL_COST = 2.0
_INSERTION_COST = 2.0
_WORD_SEPARATOR_COST = 2.5
_DOUBLING_COST = 6.0
_ELONGATION_COST = 1.0

# The model counts n-grams up to this order, each keyed by a 64-bit hash.
NGRAM_ORDER = 5
# Only the most frequent n-grams are sent to tasks, at 12 bytes each.
MAX_NGRAMS = 1 << 21
_INDEX_BITS = 18
_COUNT_BATCH_SIZE = 1 << 19
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_PRIOR_STRENGTH = 2.0
_ALPHABET_SIZE = 64
_WORD_START = " " * (NGRAM_ORDER - 1)

# These symbols never replace a letter, so at the start or end of a word they must be punctuation.
_PUNCTUATION = "".join(
    symbol for symbol in string.punctuation if symbol not in LEETSPEAK
)
# A non-repeated letter has one arc. After NGRAM_ORDER - 1 such letters all paths converge to the
# same state, so each ambiguous segment plus those trailing letters can be decoded independently.
_AMBIGUOUS_PATTERN = re.compile(
    rf"(?:(?:[\W\d_]|(.)\1+)(?:([^\W\d_])(?!\2)){{0,{NGRAM_ORDER - 2}}})+(?:([^\W\d_])(?!\3))?"
)
_MAX_CACHE_ENTRIES = 1 << 16
_MAX_CACHED_LENGTH = 32


def split_into_spans(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercase words, merging consecutive single characters into one span."""
    offsets, words = unpack_list_array(
        pc.utf8_split_whitespace(pc.utf8_lower(texts.cast(pa.string())))
    )
    words = pc.ascii_trim(words, _PUNCTUATION)
    is_single_char = pc.utf8_length(words).to_numpy() == 1
    is_single_char |= pc.utf8_length(pc.ascii_rtrim(words, "!")).to_numpy() == 1
    is_span_start = np.ones(len(words) + 1, bool)
    is_span_start[1:-1] = ~(is_single_char[:-1] & is_single_char[1:])
    is_span_start[offsets] = True
    spans = pc.binary_join(build_list_array(np.flatnonzero(is_span_start), words), " ")
    return build_list_array(lengths_to_offsets(is_span_start)[offsets], spans)


def _distinct_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabetic words' code points and each distinct 5-gram's end position and count."""
    span_counts = split_into_spans(texts).flatten().value_counts()
    span_counts = span_counts.filter(pc.utf8_is_alpha(span_counts.field("values")))
    words = span_counts.field("values")
    weights = span_counts.field("counts").to_numpy()
    padded = _WORD_START + f" {_WORD_START}".join(to_python_strings(words)) + " "
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
    # The model predicts each letter plus the space that terminates the word.
    n_predicted = pc.utf8_length(words).to_numpy() + 1
    padding_before = (NGRAM_ORDER - 1) * np.arange(1, len(words) + 1)
    positions = np.arange(n_predicted.sum()) + np.repeat(padding_before, n_predicted)

    hashes = np.zeros(len(positions), np.uint64)
    for lag in range(NGRAM_ORDER):
        hashes += code_points[positions - lag]
        hashes *= np.uint64(_HASH_MULTIPLIER)
    ngram_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
    totals = np.bincount(ngram_ids, np.repeat(weights, n_predicted)).astype(np.int64)
    end_positions = np.zeros(len(totals), np.int64)
    end_positions[ngram_ids] = positions
    return code_points, end_positions, totals


def _count_batch_ngrams(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hash keys and counts for the n-grams of every order and for their contexts."""
    for batch in split_batches(batches, "text", _COUNT_BATCH_SIZE):
        code_points, positions, weights = _distinct_ngrams(batch["text"])
        last_chars = code_points[positions]
        context_keys = np.full(len(positions), _HASH_MULTIPLIER, np.uint64)
        for lag in range(1, NGRAM_ORDER + 1):
            for keys in (
                context_keys,
                (context_keys ^ ~last_chars) * np.uint64(_HASH_MULTIPLIER),
            ):
                yield keys.view(np.int64), weights
            context_keys = (context_keys ^ code_points[positions - lag]) * np.uint64(
                _HASH_MULTIPLIER
            )


@dataclass(frozen=True)
class NgramCounts:
    """Character language model: sorted keys, their counts, and the number of keys before pruning."""

    keys: np.ndarray
    counts: np.ndarray
    n_counted: int


def count_ngrams(docs: DataFrame, max_grams: int = MAX_NGRAMS) -> NgramCounts:
    """Compute exact n-gram counts over all texts, keeping at most the `max_grams` most frequent.

    Pruned n-grams back off to shorter contexts, just like unseen ones. A larger or more varied
    corpus can therefore only evict rare entries; the remaining counts stay exact.
    """
    partial_counts = select_id_and_text(docs).mapInArrow(
        lambda batches: sum_by_key(_count_batch_ngrams(batches)), "key long, n long"
    )
    totals = stored(
        partial_counts.groupBy("key").agg(F.sum("n").alias("n")), "gram-counts"
    )
    keys, counts = (
        column.to_numpy()
        for column in collect_most_frequent(totals, "n", max_grams).columns
    )
    order = keys.view(np.uint64).argsort()
    return NgramCounts(
        keys[order].view(np.uint64), counts[order].astype(np.float32), totals.count()
    )


def _candidate_arcs(
    character: str, length: int, may_be_filler: bool, alternates: bool
) -> list[tuple[str, float]]:
    """Return the candidate decodings of a run of one character, each with its channel cost.

    A symbol that `alternates` with other characters, as in `i*d*i*o*t`, is as likely to be a
    separator as a non-leetspeak symbol. So is a run of three or more, which is often decorative.
    """
    if character.isalpha():
        letters, cost = character, 0.0
        arcs = [(character * 3, _ELONGATION_COST)] if length == 3 else []
    else:
        letters, cost = LEETSPEAK.get(character, ""), _SUBSTITUTION_COST
        is_decorative = length > 2 and not character.isdigit()
        penalty = (
            _NON_LETTER_SYMBOL_COST
            if letters and not (alternates or is_decorative)
            else 0.0
        )
        arcs = [("", _INSERTION_COST + penalty)] if may_be_filler or not letters else []
        is_plain_space = character == " " and not alternates
        arcs.append((" ", 0.0 if is_plain_space else _WORD_SEPARATOR_COST + penalty))
    single_letter_cost = cost + {1: 0.0, 2: _DOUBLING_COST}.get(
        length, _ELONGATION_COST
    )
    arcs += [(letter, single_letter_cost) for letter in letters]
    if length > 1:
        arcs += [
            (letter * 2, cost + _ELONGATION_COST * (length > 2)) for letter in letters
        ]
    return arcs


def build_lattice(span: str, prev_char: str = " ") -> Iterator[list[tuple[str, float]]]:
    """Yield the arcs at each lattice position of a span preceded by `prev_char`.

    A leetspeak symbol can be dropped as filler only if it is a digit after a letter, or a non-digit
    after a letter or digit. A word's last few letters thus come from its last few positions, which
    keeps the number of states per position small even for hashes and long numbers.
    """
    characters = f" {prev_char}{''.join(character for character, _ in groupby(span))}  "
    for position, (character, run) in enumerate(groupby(span)):
        two_before, prev_char, _, _, two_after = characters[position : position + 5]
        may_be_filler = prev_char.isalpha() or (
            prev_char.isdigit() and not character.isdigit()
        )
        yield _candidate_arcs(
            character,
            len(list(run)),
            may_be_filler,
            character in (two_before, two_after),
        )


class Deobfuscator:
    """Decodes obfuscated spans using the language model from `count_ngrams`."""

    def __init__(self, ngrams: NgramCounts) -> None:
        self._keys = memoryview(ngrams.keys)
        self._counts = memoryview(ngrams.counts)
        key_prefixes = (ngrams.keys >> (64 - _INDEX_BITS)).astype(np.int64)
        self._index = memoryview(
            lengths_to_offsets(np.bincount(key_prefixes, minlength=1 << _INDEX_BITS))
        )
        self._step = lru_cache(_MAX_CACHE_ENTRIES)(self._take_arc)
        self._shorter = lru_cache(_MAX_CACHE_ENTRIES)(self._chance)
        self._reading = lru_cache(_MAX_CACHE_ENTRIES)(self._likeliest_reading)

    def _count(self, key: int) -> float:
        key_prefix = key >> (64 - _INDEX_BITS)
        end = self._index[key_prefix + 1]
        position = bisect_left(self._keys, key, self._index[key_prefix], end)
        return (
            self._counts[position]
            if position < end and self._keys[position] == key
            else 0.0
        )

    def _chance(self, ngram: str) -> tuple[float, int]:
        """Return the conditional probability of an n-gram's last character, and its context key.

        Each estimate is smoothed towards that of the next shorter context.
        """
        prior = 1 / _ALPHABET_SIZE
        context_key = _HASH_MULTIPLIER
        if len(ngram) > 1:
            prior, context_key = self._shorter(ngram[1:])
            context_key = (context_key ^ ord(ngram[0])) * _HASH_MULTIPLIER % 2**64
        ngram_count = self._count(
            (context_key ^ ~ord(ngram[-1])) * _HASH_MULTIPLIER % 2**64
        )
        smoothed = (ngram_count + _PRIOR_STRENGTH * prior) / (
            self._count(context_key) + _PRIOR_STRENGTH
        )
        return smoothed, context_key

    def _take_arc(self, state: str, output: str) -> tuple[str, float]:
        """Return the next state (the word's last few letters) and the arc's surprisal."""
        next_state, cost = state, 0.0
        for character in output:
            if character != " " or next_state != _WORD_START:
                cost -= math.log(self._chance(next_state + character)[0])
                next_state = (
                    _WORD_START if character == " " else next_state[1:] + character
                )
        return next_state, cost

    def surprise_of(self, words: str) -> float:
        """Return the negative log probability of unobfuscated words under the language model."""
        return self._take_arc(_WORD_START, f"{words} ")[1]

    def words(self, span: str) -> list[str]:
        """Decode a span into its most likely words."""
        return _AMBIGUOUS_PATTERN.sub(
            self._read_choices, unicodedata.normalize("NFKC", span).lower()
        ).split()

    def _read_choices(self, match: re.Match[str]) -> str:
        start = match.start()
        state = match.string[max(start + 1 - NGRAM_ORDER, 0) : start].rjust(
            NGRAM_ORDER - 1
        )
        decode = (
            self._reading
            if len(match[0]) <= _MAX_CACHED_LENGTH
            else self._likeliest_reading
        )
        return decode(state, match[0])

    def _likeliest_reading(self, initial_state: str, segment: str) -> str:
        """Run Viterbi decoding. Each path is a tuple of (cost, backpointer, last arc's output)."""
        best_paths: dict[str, tuple] = {initial_state: (0.0, None, "")}
        for arcs in build_lattice(segment, initial_state[-1]):
            next_paths: dict[str, tuple] = {}
            for state, path in best_paths.items():
                for output, channel_cost in arcs:
                    next_state, cost = self._step(state, output)
                    cost += path[0] + channel_cost
                    if next_state not in next_paths or cost < next_paths[next_state][0]:
                        next_paths[next_state] = (cost, path, output)
            best_paths = next_paths
        path = best_paths[
            min(
                best_paths,
                key=lambda state: best_paths[state][0] + self._step(state, " ")[1],
            )
        ]
        backtrace = []
        while path:
            _, path, output = path
            backtrace.append(output)
        return "".join(reversed(backtrace))
