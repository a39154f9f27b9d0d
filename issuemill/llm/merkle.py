"""Merkle tree manifest for a dataset, with a single root hash and an inclusion proof for each row.

Each row is hashed to a leaf. The leaves of each group form a tree whose root is the group's
*subroot*, and the subroots form a top-level tree whose root is the manifest *root*. Each level is
built with a pivot: conditional aggregates place a parent's children in one column per slot. The
parent digest is the hash of those columns concatenated, and a child's siblings are the other slots.

Proofs are propagated top-down one level at a time, so no join key has more rows than the fanout,
regardless of group size. Only digests are shuffled, and only built-in DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuemill.functions.columns import null_to_empty, null_to_false, quoted
from issuemill.llm.frames import stored
from issuemill.operators.groups import Groups
from issuemill.storage.datasets import Dataset
from issuemill.storage.files import Folder
from issuemill.storage.tables import union_all

_MANIFEST_FILE = "manifest.json"
_NODE_KEYS = ["tree", "position"]
# A proof has one step per level, holding the left and right siblings as concatenated hex digests.
_PROOF_SCHEMA = "array<struct<before:string,after:string>>"


@dataclass(frozen=True)
class ManifestLayout:
    """Manifest configuration: the columns to hash, the sort and grouping columns, and the fanout."""

    columns: Sequence[str]
    id_column: str
    group_column: str
    fanout: int = 8

    def __post_init__(self) -> None:
        if self.fanout < 2:
            raise ValueError("the fanout must be at least 2")

    @property
    def slots(self) -> list[str]:
        return [f"slot_{i}" for i in range(self.fanout)]

    def leaf(self) -> Column:
        """Return the SHA-256 digest of a row's configured columns."""
        return F.sha2(
            F.concat(*[_length_prefixed(quoted(name)) for name in self.columns]), 256
        )


def _length_prefixed(value: Column) -> Column:
    """Encode a value as '<byte length>:<value>', or '-' if null, so concatenation is unambiguous."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def fold(leaf: Column, proof: Column) -> Column:
    """Recompute the root hash from a leaf and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.concat(step["before"], acc, step["after"]), 256),
    )


def concat_sibling_digests(proof: Column) -> Column:
    """Concatenate a proof's sibling digests, from leaf to root and from left to right."""
    steps = F.transform(proof, lambda step: F.concat(step["before"], step["after"]))
    return F.array_join(steps, "")


def _with_node_positions(nodes: DataFrame) -> DataFrame:
    """Add each node's `position` in its `tree`, ordered by `id`, and the node count as `width`.

    Range partitioning spreads a large tree over many tasks. Each task numbers its rows locally, and
    computing the global offsets takes only one row per tree and partition.
    """
    sort_keys = ["tree", "id", "digest"]
    sorted_nodes = nodes.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    index_cols = {
        "stretch": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    sorted_nodes = stored(sorted_nodes.withColumns(index_cols), "sorted-nodes")
    tree_window = Window.partitionBy("tree")
    n = F.col("n")
    partition_offsets = (
        sorted_nodes.groupBy("tree", "stretch")
        .agg(F.count("*").alias("n"), F.min("serial").alias("first"))
        .withColumn(
            "shift", F.sum(n).over(tree_window.orderBy("stretch")) - n - F.col("first")
        )
        .withColumn("width", F.sum(n).over(tree_window))
    )
    position = (F.col("serial") + F.col("shift")).alias("position")
    return sorted_nodes.join(partition_offsets, ["tree", "stretch"]).select(
        *sort_keys, position, "width"
    )


def _build_parent_level(nodes: DataFrame, layout: ManifestLayout) -> DataFrame:
    """Build the parent level of trees with multiple nodes, keeping child digests in slot columns."""
    fanout = layout.fanout
    slot = F.col("position") % layout.fanout
    child_digests = [
        F.max(F.when(slot == i, F.col("digest"))).alias(name)
        for i, name in enumerate(layout.slots)
    ]
    position = F.expr(f"position div {fanout}").alias("position")
    width = F.expr(f"(width + {fanout - 1}) div {fanout}").alias("width")
    pivoted = (
        nodes.filter("width > 1").groupBy("tree", position, width).agg(*child_digests)
    )
    return pivoted.withColumn("digest", F.sha2(F.concat_ws("", *layout.slots), 256))


def _write_levels(
    leaves: DataFrame, layout: ManifestLayout, folder: Folder, name: str
) -> list[Dataset]:
    """Build and write each tree level bottom-up from leaves with `tree`, `id` and `digest`."""
    levels = [Dataset.write(_with_node_positions(leaves), folder, f"{name}-0")]
    max_width = levels[0].read(folder).agg(F.max("width")).first()[0] or 0
    while max_width > layout.fanout ** (len(levels) - 1):
        parents = _build_parent_level(levels[-1].read(folder), layout)
        levels.append(Dataset.write(parents, folder, f"{name}-{len(levels)}"))
    return levels


def _collect_roots(levels: Sequence[DataFrame]) -> DataFrame:
    return union_all(
        [level.filter("width = 1").select("tree", "digest") for level in levels]
    )


def _extract_group(tree_col: str) -> Column:
    return F.when(F.col(tree_col) != "", F.substr(tree_col, F.lit(2))).alias("group")


def _find_mismatched_positions(nodes: DataFrame) -> DataFrame:
    """Return, as `parent`, the positions that differ between two manifests or exist in only one."""
    mismatched = nodes.groupBy(*_NODE_KEYS, "digest").count().filter("count = 1")
    return stored(mismatched.selectExpr("tree", "position as parent"), "unlike-nodes")


class Manifest:
    """Reader for a manifest written by `write_manifest`. The source data is not required."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        folder = Folder(spark, path)
        metadata = folder.read_marker(_MANIFEST_FILE)
        self.layout = ManifestLayout(**metadata["layout"])
        self._groups, self._crown = (
            [Dataset(**level).read(folder) for level in metadata[section]]
            for section in ("rows", "groups")
        )
        self.root: str | None = metadata["root"]

    def subroots(self) -> DataFrame:
        """Return each `group`, as a string, and its `subroot`, to locate differences by group."""
        return self._crown[0].select(
            _extract_group("id"), F.col("digest").alias("subroot")
        )

    def proofs(self) -> DataFrame:
        """Return `id`, `leaf`, `subroot`, `root` and `proof` for every row in the manifest."""
        return self._with_proofs(self._groups[0]).select(
            "id", "leaf", "subroot", "root", "proof"
        )

    def verify(self, df: DataFrame) -> DataFrame:
        """Verify each row, returning the `proofs` columns plus `folded_root` and `verified`.

        `folded_root` is recomputed from the row's current values and the stored sibling digests.
        If several manifest entries share the id, one with a matching leaf is preferred, falling
        back to the first. A row whose id is not in the manifest has no proof and fails verification.
        """
        row_id = quoted(self.layout.id_column)
        join_key = _length_prefixed(F.col("id")).alias("key")
        actual = df.select(row_id.alias("id"), self.layout.leaf().alias("shown"))
        actual = stored(actual.select("*", join_key), "shown-leaves")
        expected = self._groups[0].select(
            join_key, F.struct(*_NODE_KEYS, "width", "digest").alias("node")
        )
        exact_matches = expected.groupBy(
            "key", F.col("node.digest").alias("shown")
        ).agg(F.min("node").alias("equal"))
        first_per_id = expected.groupBy("key").agg(F.min("node").alias("first"))
        matched = Groups.of(actual, ["key"], ["shown"]).join(
            actual.join(exact_matches, ["key", "shown"], "left"), first_per_id, "left"
        )
        nodes = matched.withColumn("node", F.coalesce("equal", "first"))
        proofs_df = self._with_proofs(
            stored(nodes.select("id", "shown", "node.*"), "shown-nodes")
        )
        folded_root = fold(F.col("shown"), F.col("proof")).alias("folded_root")
        return proofs_df.select(
            "id", "leaf", "subroot", "root", "proof", folded_root
        ).withColumn("verified", null_to_false(F.col("folded_root") == F.col("root")))

    def differences(self, df: DataFrame) -> DataFrame:
        """Return each `id` and `leaf` whose count in `df` (`n_found`) differs from `n_listed`.

        Inclusion proofs only cover rows that are present, whereas this also detects missing and
        duplicated rows. A modified row appears under both its old and new leaf. The result is
        empty for an exact copy.
        """
        expected = self._groups[0].selectExpr(
            "id", "digest as leaf", "true as is_listed"
        )
        actual = df.select(
            quoted(self.layout.id_column), self.layout.leaf(), F.lit(False)
        )
        is_listed = F.col("is_listed")
        counts = [
            F.count_if(is_listed).alias("n_listed"),
            F.count_if(~is_listed).alias("n_found"),
        ]
        return (
            expected.union(actual)
            .groupBy("id", "leaf")
            .agg(*counts)
            .filter("n_listed != n_found")
        )

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Return each `group`, `id` and `leaf` whose `n_now` differs from `n_before` in `previous`.

        The source data is not read. Both manifests are traversed top-down, expanding only
        mismatched nodes, so an updated or appended row adds just a few comparisons per level.
        An insert or delete shifts the group's later leaves, which are compared and cancel out.
        A modified row appears under both its old and new leaf. The layouts must match.
        """
        if previous.layout != self.layout:
            raise ValueError("manifests of different layouts cannot be compared")
        sides = {False: previous._groups, True: self._groups}
        is_new = F.col("is_new")
        nodes = None
        parent = F.expr(f"position div {self.layout.fanout}")
        for height in reversed(range(max(map(len, sides.values())))):
            side_levels = [
                (side, tree[height])
                for side, tree in sides.items()
                if height < len(tree)
            ]
            level = union_all(
                [df.withColumn("is_new", F.lit(side)) for side, df in side_levels]
            )
            if nodes is not None:
                children = level.filter("width > 1").withColumn("parent", parent)
                expanded = children.join(
                    _find_mismatched_positions(nodes), ["tree", "parent"], "left_semi"
                )
                level = level.filter("width = 1").unionByName(expanded.drop("parent"))
            nodes = level
        counts = [
            F.count_if(~is_new).alias("n_before"),
            F.count_if(is_new).alias("n_now"),
        ]
        leaves = nodes.groupBy(
            _extract_group("tree"), "id", F.col("digest").alias("leaf")
        )
        return leaves.agg(*counts).filter("n_before != n_now")

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        empty_proof = _collect_roots(self._crown).select(
            "tree", F.array().cast(_PROOF_SCHEMA).alias("proof")
        )
        subroot_proofs = self._descend(self._crown, empty_proof).selectExpr(
            "id as tree", "proof"
        )
        leaf_proofs = self._descend(
            [leaves, *self._groups[1:]], stored(subroot_proofs, "subroot-proofs")
        )
        renamed = leaf_proofs.withColumnsRenamed({"digest": "leaf", "top": "subroot"})
        return renamed.withColumn("root", F.lit(self.root).cast("string"))

    def _descend(
        self, levels: Sequence[DataFrame], root_proofs: DataFrame
    ) -> DataFrame:
        """Propagate each tree's root proof to its leaves, adding `proof` and the tree root `top`."""
        fanout = self.layout.fanout
        slots = self.layout.slots
        own_slot = F.col("own_slot")
        before = [
            F.when(own_slot > i, F.col("run")[name]) for i, name in enumerate(slots)
        ]
        after = [
            F.when(own_slot < i, F.col("run")[name]) for i, name in enumerate(slots)
        ]
        step = F.array(
            F.struct(F.concat_ws("", *before), F.concat_ws("", *after))
        ).cast(_PROOF_SCHEMA)

        proofs_df = None
        for level in reversed(levels):
            roots = level.filter("width is null or width = 1").withColumn(
                "top", F.col("digest")
            )
            parts = [roots.join(root_proofs, "tree", "left")]
            if proofs_df is not None:
                child_digests = F.struct(*slots).alias("run")
                parents = proofs_df.select(
                    "tree",
                    F.col("position").alias("parent"),
                    child_digests,
                    "top",
                    "proof",
                )
                children = level.filter("width > 1").selectExpr(
                    "*",
                    f"position div {fanout} as parent",
                    f"position % {fanout} as own_slot",
                )
                # Force a sort-merge join: Spark greatly underestimates proof size and might broadcast.
                joined = children.join(parents.hint("merge"), ["tree", "parent"])
                parts.append(joined.withColumn("proof", F.concat(step, "proof")))
            proofs_df = union_all(
                [part.select(*level.columns, "top", "proof") for part in parts]
            )
        return proofs_df


def write_manifest(df: DataFrame, path: str, layout: ManifestLayout) -> Manifest:
    """Write the manifest of `df` to a new folder. It becomes visible only once fully written.

    Leaves are sorted by id within each group. Each chunk of `fanout` nodes is hashed into a parent,
    even a trailing chunk of one, until a single node remains; a group with one leaf uses it as its
    subroot. Subroots are combined the same way, in the byte order of their group values as strings.
    Digests are SHA-256 and are passed to the next hash as lowercase hex.

    Null is distinct from '' in every column. Null ids and groups sort first. Rows with the same id
    are ordered by leaf digest, and duplicate rows each get an entry. Text is hashed in full, and
    columns outside the layout are ignored. An empty table has no proofs and a root of None.
    """
    folder = Folder(df.sparkSession, path)
    # The prefix distinguishes the empty-string group from the null group and sorts it after null.
    tree_key = null_to_empty(
        F.concat(F.lit("="), quoted(layout.group_column).cast("string"))
    )
    leaves = df.select(tree_key, quoted(layout.id_column), layout.leaf()).toDF(
        "tree", "id", "digest"
    )
    group_levels = _write_levels(stored(leaves, "leaves"), layout, folder, "rows")

    subroots = _collect_roots([level.read(folder) for level in group_levels])
    subroots = subroots.selectExpr("'' as tree", "tree as id", "digest")
    top_levels = _write_levels(subroots, layout, folder, "groups")
    root = top_levels[-1].read(folder).first()
    levels = {
        "rows": list(map(asdict, group_levels)),
        "groups": list(map(asdict, top_levels)),
    }
    folder.add_marker(
        _MANIFEST_FILE,
        {"layout": asdict(layout), "root": root and root.digest, **levels},
    )
    return Manifest(df.sparkSession, path)
