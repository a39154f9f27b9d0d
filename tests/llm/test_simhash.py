import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from issuemill.llm import queries
from issuemill.llm.simhash import (
    SimHashGroups,
    build_blocking_masks,
    find_close_pairs,
    find_fingerprint_links,
)
from tests.llm.corpus import (
    LARGE_SCALE_SETTINGS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    load_sample_texts,
)
from tests.support import collect_sorted_rows, settings


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(rows):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    component_ids = reference_connected_components(fingerprints, edges)
    return sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    )


def make_near_duplicate_fingerprints(n):
    """Generate distinct fingerprints by repeatedly flipping up to five bits of an earlier one."""
    rng = random.Random(n)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < n:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(rng.choice(fingerprints[-8:]) ^ flip_mask)
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


def hamming_distances(left, right):
    return np.bitwise_count((left[:, None] ^ right).view(np.uint64))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_comparison_finds_pairs_within_hamming_radius(radius):
    left = make_near_duplicate_fingerprints(333)[::2]
    right = make_near_duplicate_fingerprints(333)
    actual = find_close_pairs(left, right, radius, shared_mask=0xFFFF)
    assert sorted(zip(*actual)) == sorted(
        zip(*np.nonzero(hamming_distances(left, right) <= radius))
    )


@pytest.mark.parametrize(
    "n_fingerprints, n_masks", [(10, 4), (10**9, 10), (10**12, 20)]
)
def test_any_three_bits_are_disjoint_from_some_blocking_mask(n_fingerprints, n_masks):
    masks = build_blocking_masks(3, n_fingerprints)
    assert len(masks) == n_masks
    for bits in combinations(range(64), 3):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


def test_tiling_skewed_buckets_preserves_connected_components(spark):
    fingerprints = make_near_duplicate_fingerprints(1200)
    df = spark.createDataFrame(zip(fingerprints.tolist()), "bits long")
    links = collect_sorted_rows(find_fingerprint_links(df, 3, tile_rows=100))
    all_pairs = fingerprints[
        np.argwhere(hamming_distances(fingerprints, fingerprints) <= 3)
    ].tolist()
    assert reference_connected_components(
        fingerprints.tolist(), links
    ) == reference_connected_components(fingerprints.tolist(), all_pairs)


def test_chained_near_duplicates_and_edge_case_texts_match_brute_force(spark):
    rng = random.Random(6)
    words = prose(rng, 400).split()
    texts = [*EDGE_CASE_TEXTS, prose(rng, 70_000)] + ["Hot"] * 30
    for _ in range(40):
        words[rng.randrange(400)] = prose(rng, 1).upper()
        texts.append(" ".join(words))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    expected = brute_force_clusters(rows)
    expected_deduped_df = documents(
        spark, [rows[n] for n, _, component_id in expected if n == component_id]
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        groups = SimHashGroups(documents(spark, rows))
        assert collect_sorted_rows(groups.assignments()) == expected
        assert collect_sorted_rows(groups.kept_rows()) == collect_sorted_rows(
            expected_deduped_df
        )


def test_keeps_one_row_per_group_with_null_ids_and_duplicate_rows(spark):
    rows = [(None, "a"), (3, "A"), (None, "b"), (7, "c"), (7, "c"), (7, "d")]
    groups = SimHashGroups(documents(spark, rows))
    assert collect_sorted_rows(groups.kept_rows(), "doc_id", "text") == [
        rows[n] for n in (2, 1, 3, 5)
    ]
    ids = collect_sorted_rows(groups.assignments(), "doc_id", "component_id")
    assert ids == [(None, None), (None, 3), (3, 3), (7, 7), (7, 7), (7, 7)]


def test_empty_input_returns_no_groups(spark):
    groups = SimHashGroups(documents(spark, []))
    assert groups.assignments().isEmpty() and groups.kept_rows().isEmpty()


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_clusters(load_sample_texts(sample_dir))
    assert collect_sorted_rows(queries.simhash_groups(spark, sample_dir)) == expected
