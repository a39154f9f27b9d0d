import json
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from issuemill.llm import bpe, queries
from issuemill.llm.batches import PieceCache
from issuemill.llm.vocabulary import read_tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, load_sample_texts
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def codecs(request):
    tokenizer_json = read_tokenizer(request.param)
    return bpe.BpeCodec(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_encode(tokenizer, doc_id, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    decoded = tokenizer.decode(ids, skip_special_tokens=False)
    return doc_id, len(ids), np.array(ids, "<u4").tobytes(), decoded


def test_random_texts_match_reference_tokenizer(codecs):
    codec, tokenizer = codecs
    rng = random.Random(3)
    substrings = [*"aaetThE  \n\n\t,.'s1é́Σ \u0085日😀", "<|endoftext|>", "'ll", "ing"]
    texts = ["".join(rng.choices(substrings, k=rng.randrange(40))) for _ in range(3000)]
    texts.append("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=20_000)))
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts})
    results = pa.Table.from_batches(codec.decode_batches(codec.encode_batches([batch])))
    expected = [reference_encode(tokenizer, *row) for row in enumerate(texts)]
    assert [tuple(row.values()) for row in results.to_pylist()] == expected


def test_round_trip_handles_edge_case_rows(spark, codecs):
    codec, tokenizer = codecs
    rows = [(None, "no id"), (-1, "twice"), (-1, "twice"), *enumerate(EDGE_CASE_TEXTS)]
    docs = documents(spark, rows)
    expected = [reference_encode(tokenizer, *row) for row in rows]
    assert collect_sorted_rows(bpe.round_trip(docs, codec)) == expected
    assert collect_sorted_rows(bpe.decode(bpe.encode(docs, codec), codec)) == [
        row[::3] for row in expected
    ]
    assert bpe.round_trip(documents(spark, []), codec).isEmpty()


def test_invalid_utf8_is_encoded_as_replacement_character(spark, codecs):
    codec, tokenizer = codecs
    # The invalid UTF-8 byte (0xFF) is injected deliberately.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert collect_sorted_rows(bpe.round_trip(docs, codec)) == [
        reference_encode(tokenizer, 1, "a\ufffdb")
    ]


def test_decode_skips_unknown_ids_and_replaces_invalid_bytes(spark, codecs):
    codec, tokenizer = codecs
    ids = [300, 4_000_000, 127, 65]
    rows = [(1, np.array(ids, "<u4").tobytes()), (2, None)]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, ids binary"), codec
    )
    assert collect_sorted_rows(decoded_df) == [
        (1, tokenizer.decode(ids, skip_special_tokens=False)),
        (2, ""),
    ]


def test_merge_enabling_higher_priority_merge_is_applied_one_pair_at_a_time():
    a, b, ab, aba = range(4)
    table = bpe.MergeTable(np.array([(ab, a, aba), (a, b, ab)]))
    tokens, lengths = table.merge(np.array([a, b, a, b, b]), np.array([4, 0, 1]))
    assert (tokens.tolist(), lengths.tolist()) == ([aba, b, b], [2, 0, 1])


def test_rejects_unsupported_tokenizer_config():
    spec = json.loads(read_tokenizer(queries.WORD_TOKENIZER))
    spec["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.BpeCodec(json.dumps(spec))


def test_full_cache_resets_without_changing_results():
    cache = PieceCache(
        lambda words: pa.array(map(list, words), pa.list_(pa.string())), max_bytes=1
    )
    for words in (["ab", "c", "ab"], ["c", "de"]):
        assert cache.expand(pa.array([words, []])).to_pylist() == [
            list("".join(words)),
            [],
        ]


def test_query_matches_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_str(read_tokenizer(queries.WORD_TOKENIZER))
    results = (
        reference_encode(tokenizer, *row) for row in load_sample_texts(sample_dir)
    )
    expected = [
        (doc_id, n_tokens, sha256(ids).hexdigest(), sha256(text.encode()).hexdigest())
        for doc_id, n_tokens, ids, text in results
    ]
    assert collect_sorted_rows(queries.bpe_round_trip(spark, sample_dir)) == expected
