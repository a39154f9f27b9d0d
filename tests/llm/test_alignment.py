import random
from collections import Counter
from hashlib import sha256
from itertools import accumulate, combinations_with_replacement, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from issuemill.llm import lossless, queries
from issuemill.llm.alignment import Alignment
from issuemill.llm.fragments import compose, split_into_fragments, identity
from issuemill.llm.vocabulary import read_tokenizer, get_tokenizer_path
from tests.llm.corpus import (
    LARGE_SCALE_SETTINGS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    load_sample_texts,
)
from tests.support import collect_sorted_rows, settings

PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


class ReferenceAligner:
    """Reference implementation: tokenize unchunked texts with both libraries and align by byte."""

    def __init__(self):
        self.a = Tokenizer.from_str(read_tokenizer(queries.BYTE_TOKENIZER))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(
            model_file=str(get_tokenizer_path(queries.PIECE_MODEL))
        )

    def piece_bytes(self, token_id):
        piece = self.b.id_to_piece(token_id)
        is_byte = self.b.is_byte(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if is_byte
            else piece.replace(PIECE_SPACE, " ").encode()
        )

    def tokens(self, text):
        """Return a list of (id, start, end) tokens for each of the tokenizers A and B."""
        b_ids = self.b.encode(text or "")
        pieces = list(map(self.piece_bytes, b_ids))
        if not text or b"".join(pieces) != f" {text}".encode():
            return [], []
        encoded = self.a.encode(f" {text}", add_special_tokens=False)
        return [
            [
                (token_id, *span)
                for token_id, span in zip(
                    ids, pairwise([0, *accumulate(map(len, tokens))])
                )
            ]
            for ids, tokens in [(encoded.ids, encoded.tokens), (b_ids, pieces)]
        ]

    def groups(self, tokenizations):
        shared_ends = sorted(
            {end for *_, end in tokenizations[0]}
            & {end for *_, end in tokenizations[1]}
        )
        ids_by_start = [
            {start: token_id for token_id, start, _ in tokens}
            for tokens in tokenizations
        ]
        return [
            (
                start,
                end,
                *[
                    [ids[pos] for pos in range(start, end) if pos in ids]
                    for ids in ids_by_start
                ],
            )
            for start, end in pairwise([0, *shared_ends])
        ]

    def links(self, tokenizations):
        tokens_by_byte = [
            [token for token in tokens for _ in range(*token[1:])]
            for tokens in tokenizations
        ]
        return [(a[0], b[0]) for a, b in set(zip(*tokens_by_byte))]

    def placed_links(self, text):
        """Return each link as the index and id of its A and B tokens, plus their shared byte span."""
        tokens_by_byte = [
            [
                (index, token_id)
                for index, (token_id, *span) in enumerate(tokens)
                for _ in range(*span)
            ]
            for tokens in self.tokens(text)
        ]
        overlap_sizes = Counter(zip(*tokens_by_byte))
        spans = pairwise([0, *accumulate(overlap_sizes.values())])
        return [(*a, *b, *span) for (a, b), span in zip(overlap_sizes, spans)]

    def results(self, rows):
        """Return the expected rows of `documents`, `groups` and `pair_counts`."""
        tokens = [self.tokens(text) for _, text in rows]
        links = list(map(self.links, tokens))
        groups = list(map(self.groups, tokens))
        counts = Counter(pair for doc_links in links for pair in set(doc_links))
        max_counts = {a: n for (a, _), n in reversed(counts.most_common())}
        summaries = []
        for (doc_id, _), tokenizations, doc_links, doc_groups in zip(
            rows, tokens, links, groups
        ):
            text = ";".join(
                "|".join(",".join(map(str, ids)) for ids in group[2:])
                for group in doc_groups
            )
            n_best = sum(counts[pair] == max_counts[pair[0]] for pair in doc_links)
            metrics = (
                *map(len, tokenizations),
                len(doc_groups),
                len(doc_links),
                n_best,
                sum(map(counts.get, doc_links)),
            )
            summaries.append(
                (doc_id, *metrics, text and sha256(text.encode()).hexdigest())
            )
        group_rows = [
            (row[0], *group)
            for row, doc_groups in zip(rows, groups)
            for group in doc_groups
        ]
        return (
            summaries,
            group_rows,
            sorted((a, b, n, n == max_counts[a]) for (a, b), n in counts.items()),
        )


@pytest.fixture(scope="module")
def sides():
    sp_tokenizer = lossless.load_sentencepiece_tokenizer(
        get_tokenizer_path(queries.PIECE_MODEL).read_bytes()
    )
    return (
        lossless.load_byte_level_tokenizer(read_tokenizer(queries.BYTE_TOKENIZER)),
        sp_tokenizer,
    )


def make_edge_case_rows():
    rng = random.Random(13)
    random_texts = ["".join(rng.choices("ab,. '\n\r\té語😀1", k=60)) for _ in range(40)]
    long_text = prose(rng, 900)
    lossy_texts = [PIECE_SPACE, f"{long_text} {PIECE_SPACE} {long_text}"]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *lossy_texts,
        long_text,
        "<s> <unk> <0x41>",
        " " * 70,
        "ꙮ" * 40,
    ]
    rows = list(enumerate(texts))
    return [(None, long_text), *rows, rows[-1], rows[-1]]


@pytest.mark.parametrize(
    "chunk_bytes, max_broadcast", [(1, 0), (7, 50), (1 << 15, 1 << 20)]
)
def test_alignment_matches_reference_for_any_chunk_size(
    spark, sides, chunk_bytes, max_broadcast
):
    summaries, groups, pairs = ReferenceAligner().results(make_edge_case_rows())
    docs = documents(spark, make_edge_case_rows()).withColumns(
        {"row_no": F.lit(1), "start": F.lit("clash")}
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        alignment = Alignment(docs, *sides, chunk_bytes)
        assert collect_sorted_rows(alignment.documents(max_broadcast)) == summaries
    assert collect_sorted_rows(alignment.pair_counts()) == pairs
    assert sorted(map(repr, collect_sorted_rows(alignment.groups()))) == sorted(
        map(repr, groups)
    )


def test_links_pair_the_tokens_covering_each_byte(spark, sides):
    reference = ReferenceAligner()
    rows = make_edge_case_rows()
    expected = [
        (doc_id, *link)
        for doc_id, text in rows
        for link in reference.placed_links(text)
    ]
    actual = collect_sorted_rows(
        Alignment(documents(spark, rows), *sides, chunk_bytes=50).links()
    )
    assert Counter(actual) == Counter(expected)


def test_fragment_composition_is_associative_with_identity(spark):
    ids = [np.arange(5, dtype=np.uint16), np.arange(10, 16, dtype=np.uint16)]
    ends = [np.array([2, 3, 6, 8, 9]), np.array([1, 3, 4, 5, 8, 9])]

    def make_fragment(start, end):
        return split_into_fragments(
            ids, ends, np.array([[start, end]]), np.array([True])
        )

    split_points = list(combinations_with_replacement(range(10), 4))
    spans = {"x": (0, 1), "y": (1, 2), "z": (2, 3), "whole": (0, 3)}
    table = {
        name: pa.concat_arrays(
            [make_fragment(offsets[first], offsets[last]) for offsets in split_points]
        )
        for name, (first, last) in spans.items()
    }
    x, y, z, whole = map(F.col, spans)
    pairs = {"xy": compose(x, y), "yz": compose(y, z)}
    compositions = [compose(F.col("xy"), z), compose(x, F.col("yz"))]
    compositions += [compose(identity(), whole), compose(whole, identity())]
    rows = (
        spark.createDataFrame(pa.table(table))
        .withColumns(pairs)
        .select(whole, *compositions)
        .collect()
    )
    assert all(actual == row[0] for row in rows for actual in row)


def test_very_long_text_is_fully_aligned(spark, sides):
    rows = [(1, prose(random.Random(3), 30_000))]
    summaries, *_ = ReferenceAligner().results(rows)
    assert (
        collect_sorted_rows(Alignment(documents(spark, rows), *sides).documents())
        == summaries
    )


def test_invalid_utf8_yields_no_tokens_and_empty_input_yields_no_rows(spark, sides):
    invalid_df = spark.sql("select 1 as doc_id, string(unhex('61FF')) as text")
    assert collect_sorted_rows(Alignment(invalid_df, *sides).documents()) == [
        (1, 0, 0, 0, 0, 0, 0, "")
    ]
    empty = Alignment(documents(spark, []), *sides)
    assert (
        empty.documents().isEmpty()
        and empty.groups().isEmpty()
        and empty.links().isEmpty()
    )


def test_query_matches_reference_alignment(spark, sample_dir):
    summaries, *_ = ReferenceAligner().results(load_sample_texts(sample_dir))
    assert (
        collect_sorted_rows(queries.tokenizer_alignment(spark, sample_dir)) == summaries
    )
