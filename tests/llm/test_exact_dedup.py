import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from issuemill.llm import queries
from issuemill.llm.exact_dedup import TextIndex
from issuemill.llm.sql import EXACT_DUPLICATES_SQL
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_same_as_sql,
    documents,
    prose,
    uses_python_udf,
)
from tests.support import collect_sorted_rows


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    return sorted(
        (doc_id, max(ids), len(ids), doc_id == max(ids), sha256(text).hexdigest())
        for text, ids in groups.items()
        for doc_id in ids
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    texts = (
        [prose(rng, 8) for _ in range(300)]
        + 2 * EDGE_CASE_TEXTS
        + ["Été", "été", "ÉTé"]
    )
    texts += [rng.choice(["One HOT text", "one hot text"]) for _ in range(170)]
    texts += ["long " * 300_000 + suffix for suffix in "aAb"]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("hash_bits, depths_differ", [(64, True), (7, False)])
def test_bucket_splits_and_hash_collisions_match_brute_force(
    spark, rows, tmp_path, hash_bits, depths_differ
):
    index = TextIndex(
        documents(spark, rows), str(tmp_path), bucket_bytes=2400, hash_bits=hash_bits
    )
    expected = brute_force_dedup(rows)
    assert collect_sorted_rows(index.groups()) == expected
    expected_df = documents(spark, [rows[row[0]] for row in expected if row[3]])
    assert index.kept_rows().columns == expected_df.columns and collect_sorted_rows(
        index.kept_rows()
    ) == collect_sorted_rows(expected_df)

    slots_per_bucket = Counter(
        bucket for (bucket,) in collect_sorted_rows(index.directory, "bucket")
    )
    assert slots_per_bucket.total() == 2**index.depth
    assert (len(set(slots_per_bucket.values())) > 1) == depths_differ
    assert (
        max(Counter(collect_sorted_rows(index.entries, "bucket", "page")).values())
        < 100
    )
    assert max(collect_sorted_rows(index.entries, "chain_no")) > (1,)


def test_deduplicates_with_null_ids_and_identical_rows(spark, tmp_path):
    docs = documents(
        spark, [(None, "a"), (-4, "A"), (None, "b"), (7, "c"), (7, "c"), (7, "d")]
    )
    index = TextIndex(docs, str(tmp_path))
    deduplicated_rows = collect_sorted_rows(index.kept_rows(), "doc_id", "text")
    assert deduplicated_rows == [(None, "b"), (-4, "A"), (7, "c"), (7, "d")]
    assert collect_sorted_rows(
        index.groups().filter("not kept"), "doc_id", "keep_id"
    ) == [(None, -4), (7, 7)]


def test_empty_input_yields_empty_index(spark, tmp_path):
    index = TextIndex(documents(spark, []), str(tmp_path))
    assert index.groups().isEmpty() and index.kept_rows().isEmpty()


def test_query_matches_reference_sql_without_python_udfs(spark, sample_dir):
    groups_df = queries.exact_duplicates(spark, sample_dir)
    assert_same_as_sql(groups_df, EXACT_DUPLICATES_SQL, sample_dir, "documents")
    assert not uses_python_udf(groups_df)
