import json
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from issuemill.llm import queries
from issuemill.llm.batches import PieceCache
from issuemill.llm.rans import RansCoder, normalize_frequencies
from issuemill.llm.token_files import TokenFiles, write_token_files
from issuemill.llm.vocabulary import (
    PieceEncoder,
    split_texts,
    read_tokenizer,
    can_split_at_words,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, load_sample_texts
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def vocabulary():
    return read_tokenizer(queries.BYTE_TOKENIZER)


def reference_token_stream(vocabulary, rows, eos_id):
    tokenizer = Tokenizer.from_str(vocabulary)
    offset = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        yield doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()
        offset += len(ids)


@pytest.fixture(scope="module")
def odd_rows():
    null_and_duplicate_id_rows = [
        (None, "no id"),
        (-5, "again"),
        (-5, "again"),
        (-5, "other"),
    ]
    return [
        *null_and_duplicate_id_rows,
        *enumerate([*EDGE_CASE_TEXTS, prose(random.Random(1), 40_000)]),
    ]


@pytest.fixture(scope="module")
def odd_files(spark, vocabulary, odd_rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / "odd")
    return write_token_files(
        documents(spark, odd_rows[::-1]), path, vocabulary, 70_000, 20
    )


@pytest.mark.parametrize("n_symbols", [1, 2, 255, 256, 257, 100_003])
@pytest.mark.parametrize("n_kinds", [1, 3, 70_000])
def test_rans_block_round_trips(n_symbols, n_kinds):
    symbols = np.random.default_rng(0).zipf(1.2, n_symbols) % n_kinds
    coder = RansCoder(normalize_frequencies(np.bincount(symbols)))
    assert (coder.decode(*coder.encode(symbols), n_symbols) == symbols).all()


def test_encoded_block_size_is_close_to_entropy():
    symbols = np.random.default_rng(0).zipf(1.2, 500_000) % 5000
    counts = np.bincount(symbols)
    entropy_bytes = -np.log2(counts[symbols] / len(symbols)).sum() / 8
    encoded = RansCoder(normalize_frequencies(counts)).encode(symbols)
    assert sum(map(len, encoded)) < 1.04 * entropy_bytes


def test_piecewise_encoding_matches_full_text_encoding(vocabulary):
    rng = random.Random(2)
    encoder = PieceEncoder(vocabulary)
    fragments = [
        *"aetT   \n\n,.'s1" * 40,
        *map(chr, range(0x400)),
        "\u2003",
        "😀",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(10_000)
    ]
    actual = PieceCache(encoder.encode).expand(
        split_texts(pa.array(texts), encoder.at_words)
    )
    tokenizer = Tokenizer.from_str(vocabulary)
    assert actual.to_pylist() == [tokenizer.encode(text).ids for text in texts]


def test_edge_case_rows_are_stored_in_id_order(odd_files, odd_rows, vocabulary):
    assert collect_sorted_rows(odd_files.documents()) == list(
        reference_token_stream(vocabulary, odd_rows, 70_000)
    )
    offsets = [
        offset
        for _, offset in collect_sorted_rows(odd_files.blocks(), "shard", "start")
    ]
    assert len(offsets) > 4 and offsets == sorted(offsets)


def test_range_read_returns_only_overlapping_documents(spark, odd_files):
    expected = [
        row
        for row in collect_sorted_rows(odd_files.documents())
        if row[1] < 60 and row[1] + row[2] > 30
    ]
    assert (
        collect_sorted_rows(TokenFiles(spark, odd_files.path).documents(30, 60))
        == expected
        != []
    )


@pytest.mark.parametrize(
    "column, damage",
    [("stream", "overlay(stream placing X'00FF' from 1)"), ("start", "start + 1")],
)
def test_reading_corrupted_block_raises(odd_files, monkeypatch, column, damage):
    corrupted_df = (
        odd_files.blocks()
        .filter("length(stream) > 8")
        .withColumn(column, F.expr(damage))
    )
    monkeypatch.setattr(odd_files, "blocks", lambda: corrupted_df)
    with pytest.raises(PythonException, match="damaged block"):
        odd_files.documents().collect()


def test_encodes_full_texts_when_tokenizer_cannot_split_at_words(
    spark, vocabulary, tmp_path
):
    spec = json.loads(vocabulary)
    spec["pre_tokenizer"]["add_prefix_space"] = True
    assert can_split_at_words(json.loads(vocabulary)) and not can_split_at_words(spec)
    rows = list(enumerate(EDGE_CASE_TEXTS))
    files = write_token_files(
        documents(spark, rows), str(tmp_path / "t"), json.dumps(spec), 0
    )
    assert collect_sorted_rows(files.documents()) == list(
        reference_token_stream(json.dumps(spec), rows, 0)
    )


def test_empty_input_writes_no_blocks(spark, vocabulary, tmp_path):
    files = write_token_files(
        documents(spark, []), str(tmp_path / "empty"), vocabulary, 0
    )
    assert files.manifest["n_tokens"] == 0 and files.documents().isEmpty()


def test_query_matches_reference_tokenizer(spark, vocabulary, sample_dir):
    stream = reference_token_stream(vocabulary, load_sample_texts(sample_dir), 0)
    expected = [(*row[:3], zlib.crc32(row[3])) for row in stream]
    assert collect_sorted_rows(queries.token_files(spark, sample_dir)) == expected
