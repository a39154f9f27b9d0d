import random
import sys
from hashlib import sha256
from itertools import accumulate, product

import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from issuemill.llm import queries
from issuemill.llm.byte_bpe import (
    ByteCodec,
    decode,
    encode,
    token_ids_in_byte_range,
    read_ranks,
)
from issuemill.llm.pretokenize import PreTokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, load_sample_texts
from tests.support import get_query_plan, collect_sorted_rows

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(ranks, pattern=PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def encode_with_codec(codec, texts):
    batches = codec.encode([pa.record_batch({"text": texts})])
    return [ids for batch in batches for ids in batch["ids"].to_pylist()]


@pytest.fixture(scope="module")
def codec():
    return ByteCodec(read_ranks(queries.MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def library():
    return make_tiktoken_encoding(read_ranks(queries.MULTILINGUAL_RANKS))


def test_pretokenizer_matches_regex_on_short_strings():
    texts = [
        "".join(text)
        for size in range(6)
        for text in product("ésrle7!' \n", repeat=size)
    ]
    rng = random.Random(12)
    characters = (
        "''''stmdrvleS  \t\r\n\x1c\x85\xa0\N{EM SPACE}½٣語😀_\N{COMBINING ACUTE ACCENT}"
    )
    texts += [
        "".join(rng.choices(characters, k=rng.randrange(40))) for _ in range(5000)
    ]
    actual = PreTokenizer().split(pa.array(["not in the slice", *texts])[1:])
    assert actual.to_pylist() == list(map(regex.compile(PATTERN).findall, texts))


def test_character_classes_match_tiktoken_for_all_code_points():
    all_chars = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    )
    patterns = [r"\p{L}", r"\p{N}", r"[^\s\p{L}\p{N}]", r"\s"]
    runs = [
        bytes(make_tiktoken_encoding(SINGLE_BYTES, pattern).encode(all_chars)).decode()
        for pattern in patterns
    ]
    assert PreTokenizer().split(pa.array(["".join(runs)])).to_pylist() == [runs]


@pytest.mark.parametrize("seed", range(3))
def test_merges_match_tiktoken_with_shuffled_ranks(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(token) for size in (2, 3, 4, 5) for token in product(b"abc", repeat=size)
    ]
    ranks = SINGLE_BYTES | {
        token: 256 + n for n, token in enumerate(rng.sample(tokens, 200))
    }
    texts = ["".join(rng.choices("aabc", k=size)) for size in [*range(120)] * 10]
    assert encode_with_codec(ByteCodec(ranks), texts) == list(
        map(make_tiktoken_encoding(ranks).encode, texts)
    )


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, codec, library):
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, prose(random.Random(1), 500_000), "ab" * 20_000])
    )
    rows = [(None, "no id"), rows[0], *rows]

    def make_expected_row(doc_id, text):
        ids = library.encode_ordinary(text or "")
        ends = accumulate(map(len, library.decode_tokens_bytes(ids)))
        return doc_id, ids, list(ends), (text or "").encode()

    encoded_df = encode(documents(spark, rows), codec, with_decoded=True)
    assert collect_sorted_rows(encoded_df) == [make_expected_row(*row) for row in rows]
    assert encode(documents(spark, []), codec).isEmpty()


def test_invalid_utf8_is_encoded_as_replacement_character(spark, codec):
    invalid_df = spark.sql("select 1 as doc_id, string(unhex('61FF62')) as text")
    decoded = encode(invalid_df, codec, with_decoded=True).first().decoded
    assert decoded.decode() == "a\N{REPLACEMENT CHARACTER}b"


def test_offsets_allow_decoding_a_byte_range(spark, codec):
    encoded_df = encode(documents(spark, [(1, "one two three four")]), codec)
    id_slices = [
        token_ids_in_byte_range(F.col("ids"), F.col("ends"), *span)
        for span in [(5, 9), (0, 3), (18, 99)]
    ]
    null_ids = F.lit(None).cast("array<int>")
    decoded = encoded_df.select(
        [decode(ids, codec) for ids in [*id_slices, null_ids]]
    ).first()
    assert decoded == (b" two three", b"one", b"", b"")


def test_rejects_unknown_ids_and_incomplete_vocabularies(spark):
    with pytest.raises(ValueError, match="no token for the bytes"):
        ByteCodec({b"a": 0})
    with pytest.raises(PythonException, match="not in the vocabulary"):
        spark.range(1).select(
            decode(F.lit([256]), ByteCodec(SINGLE_BYTES | {b"ab": 257}))
        ).first()


def test_query_matches_tiktoken_without_shuffle(spark, sample_dir, library):
    def make_expected_row(doc_id, text):
        ids = library.encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    result_df = queries.byte_bpe_round_trip(spark, sample_dir)
    assert collect_sorted_rows(result_df) == [
        make_expected_row(*row) for row in load_sample_texts(sample_dir)
    ]
    assert "Exchange" not in get_query_plan(result_df)
