"""The documents in these tests, and the modifications to their copies, are synthetic."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from issuemill.llm import queries
from issuemill.llm.merkle import ManifestLayout, Manifest, fold, write_manifest
from tests.llm.corpus import (
    LARGE_SCALE_SETTINGS,
    EDGE_CASE_TEXTS,
    documents,
    uses_python_udf,
)
from tests.support import collect_sorted_rows, count_stored_rows, settings

INTERNAL_COLUMN_NAMES = (
    "id",
    "tree",
    "digest",
    "position",
    "width",
    "proof",
    "slot_0",
    "shown",
)


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def hash_leaf(values):
    return digest(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        ]
    )


def nulls_first(value):
    return value is not None, value


def reference_tree(nodes, fanout):
    """Return the Merkle root and each node's proof as a list of (left siblings, right siblings)."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, slot = divmod(leaf_index // span, fanout)
            proof.append(
                (
                    "".join(groups[group_index][:slot]),
                    "".join(groups[group_index][slot + 1 :]),
                )
            )
        nodes, span = [digest(*group) for group in groups], span * fanout
    return nodes[0], proofs


def reference_manifest(entries, fanout):
    """Return sorted (id, leaf, subroot, root, proof) rows for the given (group, id, leaf) entries."""
    groups = defaultdict(list)
    for group, *entry in sorted(
        entries, key=lambda entry: list(map(nulls_first, entry))
    ):
        groups[group].append(entry)
    trees = [
        reference_tree([leaf for _, leaf in members], fanout)
        for members in groups.values()
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in trees], fanout)
    rows = [
        (row_id, leaf, subroot, root, proof + subroot_proof)
        for members, (subroot, proofs), subroot_proof in zip(
            groups.values(), trees, subroot_proofs
        )
        for (row_id, leaf), proof in zip(members, proofs)
    ]
    return sorted(rows, key=lambda row: list(map(nulls_first, row)))


def reference_audit(data_dir, transform_row):
    columns = list(queries.MANIFEST_LAYOUT.columns)
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=columns)
    rows = {row["doc_id"]: row for row in table.to_pylist()}
    entries = [
        (row["lang"], doc_id, hash_leaf(row.values())) for doc_id, row in rows.items()
    ]
    for doc_id, leaf, subroot, root, proof in reference_manifest(entries, 8):
        node = hash_leaf(transform_row(rows[doc_id]).values())
        for left_siblings, right_siblings in proof:
            node = digest(left_siblings, node, right_siblings)
        yield doc_id, leaf, subroot, root, digest(
            *map("".join, proof)
        ), node, node == root


def table(spark, rows):
    df = documents(spark, rows, ", lang string")
    return df.withColumns(dict.fromkeys(INTERNAL_COLUMN_NAMES, F.lit("clash")))


def layout(fanout):
    return ManifestLayout(["doc_id", "text", "lang"], "doc_id", "lang", fanout)


@pytest.mark.parametrize("fanout, forced", [(3, LARGE_SCALE_SETTINGS), (8, {})])
def test_trees_of_varied_shapes_match_reference(spark, tmp_path, fanout, forced):
    rng = random.Random(fanout)
    sizes = {
        None: 9,
        "": 1,
        "=": 8,
        "Z": 2,
        "a": 65,
        "é": 3,
        "￮": 1,
        "😀": 27,
        "en": 64,
    }
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    ids = rng.sample(range(-500, 500), len(langs))
    rows = [
        (n, rng.choice([*EDGE_CASE_TEXTS, "-", "1:-"]), lang)
        for n, lang in zip(ids, langs)
    ]
    rows += [
        (None, "no id", "de"),
        *[(7, "twice", "de")] * 2,
        (7, "long " * 500_000, "de"),
    ]
    with settings(spark, forced):
        write_manifest(table(spark, rows), str(tmp_path), layout(fanout))
        manifest = Manifest(spark, str(tmp_path))
        proofs = manifest.proofs().withColumn(
            "folded", fold(F.col("leaf"), F.col("proof"))
        )
        actual = collect_sorted_rows(proofs)
    expected = reference_manifest(
        [(row[2], row[0], hash_leaf(row)) for row in rows], fanout
    )
    assert actual == [(*row, manifest.root) for row in expected]
    subroots = dict(collect_sorted_rows(manifest.subroots()))
    assert set(subroots) == {*sizes, "de"} and subroots[""] == hash_leaf(rows[9])


def test_verify_accepts_only_unchanged_manifest_rows(spark, tmp_path):
    manifest_rows = [
        (None, "a", "en"),
        (1, None, "en"),
        (2, "b", "en"),
        (2, "c", "fr"),
        (3, "d", None),
    ]
    modified_rows = [
        (None, "A", "en"),
        (1, "", "en"),
        (2, "c", "en"),
        (3, "d", ""),
        (4, "d", None),
    ]
    manifest = write_manifest(table(spark, manifest_rows), str(tmp_path), layout(2))
    with settings(spark, LARGE_SCALE_SETTINGS):
        result_df = manifest.verify(
            table(spark, [*manifest_rows, manifest_rows[2], *modified_rows])
        )
        actual = collect_sorted_rows(result_df, "id", "verified", F.isnull("proof"))
    assert actual == [
        *[
            (row_id, verified, False)
            for row_id in (None, 1)
            for verified in (False, True)
        ],
        *[
            (2, False, False),
            *[(2, True, False)] * 3,
            (3, False, False),
            (3, True, False),
        ],
        (4, False, True),
    ]


def test_differences_reports_missing_duplicated_and_modified_rows(spark, tmp_path):
    missing = (None, "a", "en")
    duplicated = (1, None, None)
    deduplicated = (2, "", "en")
    original = (3, "c", "en")
    modified = (3, "C", "en")
    manifest_rows = [missing, duplicated, deduplicated, deduplicated, original]
    manifest = write_manifest(table(spark, manifest_rows), str(tmp_path), layout(8))
    assert manifest.differences(table(spark, manifest_rows[::-1])).isEmpty()
    assert manifest.differences(table(spark, [])).count() == len(set(manifest_rows))

    differences = manifest.differences(
        table(spark, [duplicated, duplicated, deduplicated, modified])
    )
    counts = {
        missing: (1, 0),
        duplicated: (1, 2),
        deduplicated: (2, 1),
        original: (1, 0),
        modified: (0, 1),
    }
    assert set(collect_sorted_rows(differences)) == {
        (row[0], hash_leaf(row), *counts[row]) for row in counts
    }


def test_changes_since_diffs_manifests_without_source_data(spark, tmp_path):
    sizes = {None: 5, "": 1, "same": 20, "shifted": 14, "shrunk": 9, "gone": 2}
    old_rows = [
        (n, f"text {n}", lang) for lang, size in sizes.items() for n in range(size)
    ]
    dropped = {(3, "text 3", "shifted"), (4, "text 4", None), *old_rows[-10:]}
    new_rows = [row for row in old_rows if row not in dropped] + [
        (4, None, None),
        old_rows[0],
    ]
    new_rows += [(None, "", "new"), *[(n, "grown", "") for n in range(1, 70)]]
    old, new, empty = (
        write_manifest(table(spark, rows), f"{tmp_path}/{index}", layout(4))
        for index, rows in enumerate([old_rows, new_rows, []])
    )

    def reference_diff(before, after):
        counts = {
            row: (Counter(before)[row], Counter(after)[row]) for row in before + after
        }
        return {
            (row[2], row[0], hash_leaf(row), a, b)
            for row, (a, b) in counts.items()
            if a != b
        }

    with settings(spark, LARGE_SCALE_SETTINGS):
        assert set(collect_sorted_rows(new.changes_since(old))) == reference_diff(
            old_rows, new_rows
        )
    assert set(collect_sorted_rows(empty.changes_since(old))) == reference_diff(
        old_rows, []
    )
    assert old.changes_since(old).isEmpty()
    empty.layout = layout(5)
    with pytest.raises(ValueError, match="layouts"):
        old.changes_since(empty)


def test_single_edit_expands_one_node_per_level(spark, tmp_path, monkeypatch):
    docs = spark.range(8**3).selectExpr("id as doc_id", "'a' as text", "'en' as lang")
    edited_docs = docs.withColumn("text", F.expr("if(doc_id = 77, 'b', text)"))
    old = write_manifest(docs, f"{tmp_path}/old", layout(8))
    new = write_manifest(edited_docs, f"{tmp_path}/new", layout(8))
    monkeypatch.setattr(
        "issuemill.storage.scratch._shared_root", lambda _: f"{tmp_path}/work"
    )
    assert collect_sorted_rows(new.changes_since(old), "id", "n_before", "n_now") == [
        (77, 0, 1),
        (77, 1, 0),
    ]
    assert count_stored_rows(tmp_path / "work") == 2 * 3


def test_single_leaf_is_root_and_empty_table_has_no_root(spark, tmp_path):
    row = (1, "alone", "en")
    single_leaf = write_manifest(table(spark, [row]), str(tmp_path / "lone"), layout(8))
    assert collect_sorted_rows(single_leaf.proofs()) == [
        (1, *[digest("1:15:alone2:en")] * 3, [])
    ]
    assert single_leaf.verify(table(spark, [])).isEmpty()
    empty = write_manifest(table(spark, []), str(tmp_path / "empty"), layout(8))
    assert empty.root is None and empty.proofs().isEmpty()
    assert collect_sorted_rows(empty.verify(table(spark, [row])), "verified") == [
        (False,)
    ]


def test_sample_audit_matches_reference(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    audit = queries.audit_copy(
        docs, docs.withColumn("n_chars", F.least("n_chars", F.lit(999)))
    )
    expected = reference_audit(
        sample_dir, lambda row: row | {"n_chars": min(row["n_chars"], 999)}
    )
    assert collect_sorted_rows(audit) == list(expected) and not uses_python_udf(audit)
