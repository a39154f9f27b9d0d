"""Cross-references between issues, extracted from their descriptions and comments.

Each function takes stored issues and deduplicates them by key, keeping the row with the highest
`seq`. References are extracted from the text before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.functions.fields import field
from issuemill.functions.text import (
    ISSUE_KEY_PATTERN,
    NAME_PATTERN,
    comment_text,
    discussion_text,
    matches_fully,
    extract_names_after,
    names_in,
)
from issuemill.functions.transforms import last_entry
from issuemill.operators.filters import OpenStatuses
from issuemill.operators.graph import (
    resolve_chain_ends,
    connected_components,
    compute_reachability,
    hint_shuffle_join,
)
from issuemill.operators.groups import Groups
from issuemill.operators.versions import get_current_values
from issuemill.storage.scratch import materialize


def _remove_self_references(references: Column) -> Column:
    return F.array_remove(references, F.col("issue_key"))


def _flag_known_keys(
    df: DataFrame, name: str, row_id_col: str, issues: DataFrame
) -> DataFrame:
    """Add `is_known`: whether column `name` holds an existing issue key. `name` may be skewed."""
    known_keys = issues.select(
        F.col("issue_key").alias(name), F.lit(True).alias("is_known")
    ).distinct()
    return (
        Groups.of(df, [name], [row_id_col])
        .join(df, known_keys, "left")
        .fillna(False, "is_known")
    )


def mentions(issues: DataFrame, pattern: str = ISSUE_KEY_PATTERN) -> DataFrame:
    """Count each issue's mentions of names matching `pattern`, flagging existing issue keys."""
    references = get_current_values(
        issues, names=_remove_self_references(names_in(discussion_text(), pattern))
    )
    mention_counts = (
        references.select(
            F.col("issue_key").alias("from_key"), F.explode("names").alias("to_key")
        )
        .groupBy("from_key", "to_key")
        .agg(F.count("*").alias("n_mentions"))
    )
    flagged = _flag_known_keys(
        materialize(mention_counts, "mentions"), "to_key", "from_key", issues
    )
    return flagged.select("from_key", "to_key", "n_mentions", "is_known")


def find_mention_clusters(issues: DataFrame) -> DataFrame:
    """Cluster issues by connected component of the mention graph, labeled by the smallest key."""
    # Matching only the standard key pattern is much cheaper, and lossless if all keys follow it.
    key = F.col("issue_key")
    nonstandard_keys = issues.filter(
        matches_fully(key, NAME_PATTERN) & ~matches_fully(key, ISSUE_KEY_PATTERN)
    )
    links = mentions(
        issues, ISSUE_KEY_PATTERN if nonstandard_keys.isEmpty() else NAME_PATTERN
    ).filter("is_known")
    components = connected_components(
        links.select(F.col("from_key").alias("source"), F.col("to_key").alias("target"))
    )
    members = materialize(
        get_current_values(issues)
        .join(components.withColumnRenamed("node", "issue_key"), "issue_key", "left")
        .select(
            "issue_key", "project", F.coalesce("component", key).alias("cluster_key")
        ),
        "clusters",
    )
    cluster_stats = members.groupBy("cluster_key").agg(
        F.count("*").alias("cluster_size"),
        F.count_distinct("project").alias("n_projects"),
    )
    with_stats = Groups.of(members, ["cluster_key"], ["issue_key"]).join(
        members, cluster_stats
    )
    return with_stats.select("issue_key", "cluster_key", "cluster_size", "n_projects")


def find_duplicate_roots(issues: DataFrame) -> DataFrame:
    """Trace each issue resolved as a duplicate to its root, via its last 'Duplicate of' comment.

    `outcome` is 'root', 'missing' if the chain ends at an unknown key, or 'loop' for a cycle.
    """
    duplicate_of = last_entry(extract_names_after(comment_text(), "Duplicate of "))
    edges = (
        get_current_values(
            issues, target=F.when(field("resolution") == "Duplicate", duplicate_of)
        )
        .dropna(subset="target")
        .withColumnRenamed("issue_key", "source")
    )
    outcome = (
        F.when(F.isnull("end"), "loop")
        .when(F.col("is_known"), "root")
        .otherwise("missing")
    )
    return _flag_known_keys(resolve_chain_ends(edges), "end", "source", issues).select(
        F.col("source").alias("issue_key"),
        F.col("target").alias("points_to"),
        outcome.alias("outcome"),
        F.col("end").alias("root_key"),
        "n_steps",
    )


def compute_blocker_reach(issues: DataFrame, open_statuses: OpenStatuses) -> DataFrame:
    """Count the issues each blocker blocks, directly or transitively, via 'Blocked by' references.

    Leaf issues (those that block nothing) with the same blockers are collapsed into one weighted
    node, so a blocker of a million such issues adds one edge instead of a million.
    """
    blocker_keys = F.array_distinct(
        _remove_self_references(extract_names_after(discussion_text(), "Blocked by "))
    )
    current_issues = get_current_values(
        open_statuses.mark(issues),
        is_open=F.col("is_open"),
        blockers=F.sort_array(blocker_keys),
    )
    current_issues = materialize(current_issues, "blockers")
    direct_counts = (
        current_issues.select(F.explode("blockers").alias("issue_key"))
        .groupBy("issue_key")
        .count()
    )
    direct_counts = direct_counts.withColumnRenamed("count", "n_direct")
    with_counts = current_issues.join(
        hint_shuffle_join(direct_counts), "issue_key", "left"
    )

    # Extracted keys never contain spaces, so a collapsed node's ID cannot collide with a blocker.
    collapsed_id = F.concat(
        F.lit("blocked by "), F.sha2(F.array_join("blockers", " "), 256)
    )
    node_id = (
        F.when(F.isnull("n_direct"), collapsed_id)
        .otherwise(F.col("issue_key"))
        .alias("node")
    )
    nodes = (
        with_counts.filter("n_direct is not null or size(blockers) > 0")
        .groupBy(node_id, "blockers", "n_direct")
        .agg(
            F.count("*").alias("n"),
            F.count_if("is_open").alias("n_open"),
            F.min("project"),
        )
    )
    nodes = materialize(nodes.withColumnRenamed("min(project)", "project"), "blocked")
    blockers = nodes.dropna(subset="n_direct").selectExpr(
        "node", "project", "n_direct", "n_open as own_open"
    )
    candidate_edges = nodes.select(
        F.explode("blockers").alias("source"), F.col("node").alias("target")
    )
    edges = Groups.of(candidate_edges, ["source"], ["target"]).join(
        candidate_edges,
        hint_shuffle_join(blockers.selectExpr("node as source")),
        "left_semi",
    )
    totals = compute_reachability(materialize(edges, "blocks"), nodes, ["n", "n_open"])
    return blockers.join(hint_shuffle_join(totals), "node").selectExpr(
        "node as issue_key",
        "project",
        "n_direct",
        "n - 1 as n_reached",
        "n_open - own_open as n_open_reached",
        "max_steps",
    )
