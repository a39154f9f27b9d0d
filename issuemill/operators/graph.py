"""Graph algorithms on edge tables with the columns `source` and `target`.

Each algorithm traverses long chains in a logarithmic number of iterations, runs to convergence, and
materializes every iteration to shared scratch storage. Shuffle joins keep large graphs from being
collected on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.functions.columns import null_to_false, null_to_zero
from issuemill.operators.groups import (
    DEFAULT_SLICE_ROWS,
    Groups,
    top_n_per_group,
    group_min,
)
from issuemill.storage.scratch import materialize, scratch_folder
from issuemill.storage.tables import VersionedTable, union_all

# (path segment's value, next segment's value or null, first segment's length) -> combined value
PathAccumulator = Callable[[Column, Column, Column], Column]

# Up to this many edges, high-degree nodes are not sliced, so only a broadcast join avoids skew.
_SMALL_GRAPH_MAX_EDGES = 2 * DEFAULT_SLICE_ROWS


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join on a node or edge table so that neither side is broadcast.

    Stored keys compress so well that Spark estimates a million of them as small enough to
    broadcast. It would then collect them on the driver again for every join in a traversal.
    """
    return df.hint("merge")


def _contract_stars(edges: DataFrame, n_edges: int) -> DataFrame:
    """Run one large-star and one small-star step on edges directed from larger to smaller nodes.

    `moved` flags the edges changed by either step.
    """
    node, neighbour, target, min_node = map(
        F.col, ("node", "neighbour", "target", "least")
    )
    # Large-star: link each node's larger neighbours to the minimum node in its neighbourhood. The
    # minimum uses partial aggregation, so a high-degree node's in-edges are never sorted together.
    min_targets = edges.groupBy(F.col("source").alias("neighbour")).agg(
        F.min(target).alias("least")
    )
    adjacency = edges.selectExpr("source as node", "target as neighbour")
    large_star = (
        Groups.of(adjacency, ["neighbour"], ["node"], n_edges)
        .join(
            adjacency,
            (
                min_targets
                if n_edges <= _SMALL_GRAPH_MAX_EDGES
                else hint_shuffle_join(min_targets)
            ),
            "left",
        )
        .select(node, neighbour, F.coalesce(min_node, neighbour).alias("target"))
    )
    node_window = Groups.of(adjacency, ["node"], ["neighbour"], n_edges)
    # Small-star: link each node and its other targets to its minimum target.
    small_star = node_window.scan(large_star, {"least": group_min(target)}).select(
        F.when(target == min_node, node).otherwise(target).alias("source"),
        min_node.alias("target"),
        (neighbour != min_node).alias("moved"),
    )
    return small_star.groupBy("source", "target").agg(F.bool_or("moved").alias("moved"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected `node` with the minimum node of its component, as `component`.

    The minimum nodes themselves are omitted, and edge direction is ignored. Uses the alternating
    star contraction of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), with
    the edges of high-degree nodes split into slices.
    """
    oriented_edges = edges.filter(F.col("source") != F.col("target")).select(
        F.greatest("source", "target").alias("source"),
        F.least("source", "target").alias("target"),
    )
    stars = materialize(
        oriented_edges.distinct().withColumn("moved", F.lit(True)), "components"
    )
    while True:
        n_edges, n_changed = stars.agg(F.count("*"), F.count_if("moved")).first()
        if not n_changed:
            return stars.select(
                F.col("source").alias("node"), F.col("target").alias("component")
            )
        stars = materialize(_contract_stars(stars, n_edges), "components")


def resolve_chain_ends(
    pointers: DataFrame, accumulators: Mapping[str, PathAccumulator] | None = None
) -> DataFrame:
    """Add each node's terminal node `end` and its distance `n_steps`, using pointer jumping.

    Each node must have at most one outgoing edge. Both columns are null for nodes that are on or
    lead into a cycle. Each iteration doubles the distance covered. Acyclic chains occur at every
    length up to the longest, so once an iteration resolves none, only cycles remain. The columns in
    `accumulators` are aggregated along the path.
    """
    accumulators = accumulators or {}
    initial_cols = {
        "end": F.col("target"),
        "n_steps": F.lit(1).cast("long"),
        "is_done": F.lit(False),
    }
    chains = materialize(
        pointers.select("source", "target", *accumulators).withColumns(initial_cols),
        "chains",
    )
    prev_n_pending, n_pending = None, chains.count()
    while n_pending not in (0, prev_n_pending):
        pending = chains.filter(~F.col("is_done"))
        successors = chains.select(
            F.col("source").alias("end"),
            F.struct("end", "n_steps", "is_done", *accumulators).alias("ahead"),
        )
        end_window = Groups.of(pending, ["end"], ["source"], n_pending)
        extended = end_window.join(
            pending, hint_shuffle_join(successors), "left"
        ).select(
            "source",
            "target",
            F.coalesce("ahead.end", "end").alias("end"),
            (F.col("n_steps") + null_to_zero("ahead.n_steps")).alias("n_steps"),
            F.coalesce("ahead.is_done", F.lit(True)).alias("is_done"),
            *[
                combine(F.col(name), F.col("ahead")[name], F.col("n_steps")).alias(name)
                for name, combine in accumulators.items()
            ],
        )
        chains = materialize(extended.unionByName(chains.filter("is_done")), "chains")
        prev_n_pending = n_pending
        n_pending = chains.filter(~F.col("is_done")).count()
    resolved_cols = [
        F.when(F.col("is_done"), F.col(name)).alias(name) for name in ("end", "n_steps")
    ]
    return chains.select("source", "target", *resolved_cols, *accumulators)


def visited(pointers: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return every `node` reachable from `start_nodes`, including the start nodes.

    Each node must have at most one outgoing edge. Each iteration doubles both the distance covered
    and the jump length.
    """
    jumps = materialize(pointers, "jumps")
    seen = materialize(start_nodes.distinct(), "visited")
    while True:
        outgoing = jumps.join(
            hint_shuffle_join(seen.withColumnRenamed("node", "source")), "source"
        )
        reached = outgoing.selectExpr("target as node").distinct()
        new_nodes = reached.join(hint_shuffle_join(seen), "node", "left_anti")
        if (new_nodes := materialize(new_nodes, "visited")).isEmpty():
            return seen
        seen = seen.union(new_nodes)
        next_jumps = jumps.selectExpr("source as target", "target as beyond")
        doubled = Groups.of(jumps, ["target"], ["source"]).join(
            jumps, hint_shuffle_join(next_jumps)
        )
        jumps = materialize(doubled.selectExpr("source", "beyond as target"), "jumps")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest distance `n_steps` from each `source` to every other reachable `target`.

    Edges have length 1 unless they have an `n_steps` column. Once all shortest paths of up to k hops
    are known, any longer one has a prefix of exactly k hops, so only that frontier is extended.
    While the frontier is no larger than the edge table, each iteration doubles k. With higher
    fan-out the stride is reduced, since long strides would produce many duplicate pairs. Each
    iteration writes only the pairs that are new or have a shorter distance.
    """
    n_hops = F.col("n_hops")
    is_self_loop = F.col("source") == F.col("target")
    edge_length = F.col("n_steps") if "n_steps" in edges.columns else F.lit(1)
    grouped_edges = edges.filter(~is_self_loop).groupBy("source", "target")
    paths_table = VersionedTable(
        edges.sparkSession, scratch_folder(edges.sparkSession, "paths")
    )
    paths_table.add(
        grouped_edges.agg(
            F.min(edge_length).cast("long").alias("n_steps"), F.lit(1).alias("n_hops")
        )
    )
    paths, frontier_hops = paths_table.read(), 1
    n_frontier = n_edges = paths.count()
    while n_frontier:
        stride = max(frontier_hops * min(n_edges, n_frontier) // n_frontier, 1)
        frontier = paths.filter(n_hops == frontier_hops).toDF(
            "source", "via", "so_far", "hops_so_far"
        )
        suffixes = paths.filter(n_hops <= stride).withColumnRenamed("source", "via")
        total_length = F.expr(
            "struct(so_far + n_steps as n_steps, hops_so_far + n_hops as n_hops)"
        )
        candidates = (
            Groups.of(frontier, ["via"], ["source"], n_frontier)
            .join(frontier, hint_shuffle_join(suffixes))
            .filter(~is_self_loop)
            .groupBy("source", "target")
            .agg(F.min(total_length).alias("best"))
            .select("source", "target", "best.*")
        )
        known_paths = paths.toDF("first", "last", "fewest", "hops")
        is_redundant = F.expr("source = first and target = last and fewest <= n_steps")
        paths_table.add(
            candidates.join(hint_shuffle_join(known_paths), is_redundant, "left_anti")
        )
        paths = paths_table.read()
        frontier_hops = frontier_hops + stride
        n_frontier = paths.filter(n_hops == frontier_hops).count()
    return paths.groupBy("source", "target").agg(F.min("n_steps").alias("n_steps"))


def _reach_aggregates(
    weight_cols: Sequence[str], n_steps: Column | int
) -> list[Column]:
    """Build aggregates for the sum of each weight and the maximum `max_steps`, offset by `n_steps`."""
    max_steps = F.max(F.col("max_steps") + n_steps).alias("max_steps")
    return [*[F.sum(name).alias(name) for name in weight_cols], max_steps]


def _find_pendant_trees(
    edges: DataFrame, nodes: DataFrame, weight_cols: Sequence[str]
) -> DataFrame:
    """Find the nodes with a single incoming edge, from `parent`, whose descendants form a tree.

    The weights and `max_steps` cover each node's whole subtree. In each iteration, every node sends
    its aggregates to an ancestor at a distance that doubles. Subtrees occur at every height up to
    the maximum, so once the number of receiving nodes stops changing, those nodes are on cycles.
    """
    in_degrees = edges.groupBy("target").agg(
        F.min("source").alias("parent"), F.count("*").alias("n")
    )
    multi_parent = in_degrees.filter("n > 1").select("target")
    non_tree = Groups.of(edges, ["target"], ["source"]).join(
        edges, hint_shuffle_join(multi_parent), "left_semi"
    )
    non_tree = non_tree.selectExpr("source as node", "true as leaks").distinct()
    trees = (
        in_degrees.filter("n = 1")
        .selectExpr(
            "target as node", "parent", "parent as ancestor", "true as receives"
        )
        .join(
            hint_shuffle_join(nodes.select("node", *weight_cols, "max_steps")), "node"
        )
        .join(hint_shuffle_join(non_tree), "node", "left")
    )
    trees = materialize(trees, "trees")
    stride = 1
    prev_n_receiving = None
    n_nodes = n_receiving = trees.count()
    while n_receiving not in (0, prev_n_receiving):
        ancestors = hint_shuffle_join(
            trees.selectExpr("node as ancestor", "ancestor as next")
        )
        active = trees.dropna(subset="ancestor")
        with_ancestors = Groups.of(active, ["ancestor"], ["node"], n_nodes).join(
            active, ancestors
        )
        messages = with_ancestors.selectExpr(
            "ancestor as node",
            *weight_cols,
            f"max_steps + {stride} as max_steps",
            "leaks",
        )
        partials = [
            trees.drop("ancestor", "receives"),
            with_ancestors.selectExpr("node", "next as ancestor"),
            messages.withColumn("receives", F.lit(True)),
        ]
        state_aggs = [
            F.max(name).alias(name)
            for name in ("parent", "ancestor", "receives", "leaks")
        ]
        aggregated = (
            union_all(partials)
            .groupBy("node")
            .agg(*state_aggs, *_reach_aggregates(weight_cols, 0))
        )
        trees = materialize(aggregated, "trees")
        prev_n_receiving = n_receiving
        n_receiving = trees.filter("receives").count()
        stride *= 2
    is_tree = ~null_to_false("receives") & ~null_to_false("leaks")
    return trees.filter(is_tree).select("node", "parent", *weight_cols, "max_steps")


def _exclude_edges(edges: DataFrame, endpoint_col: str, nodes: DataFrame) -> DataFrame:
    """Remove the edges whose `endpoint_col` value is in `nodes`."""
    window = Groups.of(edges, [endpoint_col], ["source", "target"])
    remaining = window.join(
        edges,
        hint_shuffle_join(nodes.selectExpr(f"node as {endpoint_col}")),
        "left_anti",
    )
    return materialize(remaining.select("source", "target"), "edges")


def _chain_accumulators(weight_cols: Sequence[str]) -> dict[str, PathAccumulator]:
    sums: dict[str, PathAccumulator] = dict.fromkeys(
        weight_cols, lambda acc, x, _: acc + null_to_zero(x)
    )
    return sums | {"max_steps": lambda acc, x, n_steps: F.greatest(acc, n_steps + x)}


def _assign_branches(
    edges: DataFrame, nodes: DataFrame, weight_cols: Sequence[str]
) -> DataFrame:
    """Assign each `node` with in-degree and out-degree 1 to its branch, a path between two junctions.

    A `branch` is identified by its first node and runs from the junction `start` to the junction
    `end`, which is `n_steps` from the node. The weights and `max_steps` cover the node and the rest
    of its branch. `before` is the maximum distance from `start` reached by the preceding nodes.
    """
    unpivot_expr = (
        "stack(2, source, target, null, target, null, source) as (node, next, previous)"
    )
    is_interior = ((F.count("next") == 1) & (F.count("previous") == 1)).alias(
        "is_plain"
    )
    neighbours = [F.min(name).alias(name) for name in ("next", "previous")]
    interior = (
        edges.selectExpr(unpivot_expr)
        .groupBy("node")
        .agg(is_interior, *neighbours)
        .filter("is_plain")
    )
    interior = interior.join(hint_shuffle_join(nodes), "node")
    interior = materialize(interior.withColumnRenamed("node", "source"), "plain")

    downstream = resolve_chain_ends(
        interior.withColumnRenamed("next", "target"), _chain_accumulators(weight_cols)
    )
    if not (cycles := downstream.filter("end is null")).isEmpty():
        # If a cycle has no junction, treat its minimum node as one.
        min_nodes = (
            connected_components(cycles).selectExpr("component as source").distinct()
        )
        interior = materialize(
            interior.join(hint_shuffle_join(min_nodes), "source", "left_anti"), "plain"
        )
        downstream = resolve_chain_ends(
            interior.withColumnRenamed("next", "target"),
            _chain_accumulators(weight_cols),
        )

    depths = nodes.selectExpr("node as previous", "max_steps - 1 as depth")
    back_edges = Groups.of(interior, ["previous"], ["source"]).join(
        interior, hint_shuffle_join(depths)
    )
    upstream = resolve_chain_ends(
        back_edges.selectExpr(
            "source", "previous as target", "source as branch", "depth"
        ),
        {
            "branch": lambda acc, x, _: F.coalesce(x, acc),
            "depth": lambda acc, x, n_steps: F.greatest(acc, x - n_steps),
        },
    ).selectExpr("source", "end as start", "branch", "n_steps + depth as before")
    assignments = downstream.drop("target").join(hint_shuffle_join(upstream), "source")
    return materialize(assignments.withColumnRenamed("source", "node"), "branches")


def _aggregate_with_runner_up(
    partials: DataFrame, weight_cols: Sequence[str]
) -> DataFrame:
    """Aggregate partial results per node, adding the farthest-reaching `branch` and a `runner_up`.

    `runner_up` is the value `max_steps` would have without that branch.
    """
    is_first = F.col("place") == 1
    steps_without_best = F.when(is_first, F.col("runner_up")).otherwise(
        F.col("max_steps")
    )
    top_two = top_n_per_group(
        partials, ["node"], [F.desc("max_steps")], 2, "place"
    ).groupBy("node")
    best_branches = top_two.agg(
        F.max(F.when(is_first, F.col("branch"))).alias("branch"),
        F.max(steps_without_best).alias("runner_up"),
    )
    totals = partials.groupBy("node").agg(*_reach_aggregates(weight_cols, 0))
    return materialize(totals.join(hint_shuffle_join(best_branches), "node"), "parts")


def _compute_core_reachability(
    edges: DataFrame, nodes: DataFrame, weight_cols: Sequence[str]
) -> DataFrame:
    """Compute reachability by searching junctions only, contracting each branch to one weighted edge."""
    interior = _assign_branches(edges, nodes, weight_cols)
    junctions = nodes.join(hint_shuffle_join(interior), "node", "left_anti")
    branches = interior.filter("node = branch")
    direct_edges = _exclude_edges(
        _exclude_edges(edges, "source", interior), "target", interior
    )
    contracted_edges = branches.selectExpr(
        "start as source", "end as target", "n_steps + 1 as n_steps"
    )
    paths = shortest_paths(
        contracted_edges.union(direct_edges.withColumn("n_steps", F.lit(1)))
    )
    paths = materialize(paths.union(junctions.selectExpr("node", "node", "0")), "paths")

    # Any node that reaches a junction also reaches all of its outgoing branches.
    outgoing = branches.selectExpr(
        "start as node", *weight_cols, "max_steps + 1 as max_steps", "branch"
    )
    local_totals = union_all([junctions, outgoing]).withColumn(
        "runner_up", F.lit(None).cast("long")
    )
    local_totals = _aggregate_with_runner_up(
        local_totals, weight_cols
    ).withColumnRenamed("node", "target")
    reached = Groups.of(paths, ["target"], ["source"]).join(
        paths, hint_shuffle_join(local_totals)
    )
    distance_cols = {
        name: F.col(name) + F.col("n_steps") for name in ("max_steps", "runner_up")
    }
    totals = _aggregate_with_runner_up(
        reached.withColumns({**distance_cols, "node": F.col("source")}), weight_cols
    )

    # If a branch's end has a path back to its start, the end's totals already include the branch.
    # A node on it then reaches downstream nodes directly, and upstream nodes only via the cycle.
    end_totals = totals.select(
        F.col("node").alias("end"), F.struct(*totals.columns).alias("ahead")
    )
    return_paths = paths.selectExpr(
        "source as end", "target as start", "n_steps as n_back"
    )
    joined = Groups.of(interior, ["end"], ["node"]).join(
        interior, hint_shuffle_join(end_totals)
    )
    joined = Groups.of(interior, ["end", "start"], ["node"]).join(
        joined, hint_shuffle_join(return_paths), "left"
    )
    off_branch_steps = "if(ahead.branch = branch, ahead.runner_up, ahead.max_steps)"
    interior_totals = joined.selectExpr(
        "node",
        *[f"ahead.{name} + if(n_back is null, {name}, 0)" for name in weight_cols],
        f"greatest(max_steps, n_steps + {off_branch_steps}, n_steps + n_back + before)",
    )
    return materialize(
        totals.select("node", *weight_cols, "max_steps").union(interior_totals), "core"
    )


def compute_reachability(
    edges: DataFrame, nodes: DataFrame, weight_cols: Sequence[str]
) -> DataFrame:
    """For each `node`, sum the weights of all nodes reachable from it, including itself.

    `max_steps` is the distance to the farthest reachable node. Both tables must be materialized, and
    the edges must have no duplicates or self-loops.

    Chains and trees are handled without enumerating node pairs. Outgoing pendant trees are collapsed
    into the node they attach to, and incoming ones derive their metrics from the node they lead to.
    In the remaining core, pairs are stored only between junctions, where paths fork or merge.
    """
    output_cols = ["node", *weight_cols, "max_steps"]
    nodes = nodes.withColumn("max_steps", F.lit(0).cast("long")).select(output_cols)
    out_trees = _find_pendant_trees(edges, nodes, weight_cols)
    parent_totals = out_trees.groupBy(F.col("parent").alias("node")).agg(
        *_reach_aggregates(weight_cols, 1)
    )
    collapsed = (
        nodes.union(parent_totals)
        .groupBy("node")
        .agg(*_reach_aggregates(weight_cols, 0))
    )
    nodes = materialize(
        collapsed.join(hint_shuffle_join(out_trees), "node", "left_anti"), "nodes"
    )
    edges = _exclude_edges(edges, "target", out_trees)

    reversed_edges = edges.selectExpr("target as source", "source as target")
    in_trees = _find_pendant_trees(reversed_edges, nodes, []).select("node", "parent")
    core_nodes = nodes.join(hint_shuffle_join(in_trees), "node", "left_anti")
    core_totals = _compute_core_reachability(
        _exclude_edges(edges, "source", in_trees), core_nodes, weight_cols
    )

    accumulators = _chain_accumulators(weight_cols)
    renames = {"node": "source", "parent": "target"}
    chains = resolve_chain_ends(
        in_trees.join(hint_shuffle_join(nodes), "node").withColumnsRenamed(renames),
        accumulators,
    )
    end_totals = core_totals.select(
        F.col("node").alias("end"), F.struct(*accumulators).alias("ahead")
    )
    joined = Groups.of(chains, ["end"], ["source"]).join(
        chains, hint_shuffle_join(end_totals)
    )
    total_cols = [
        combine(F.col(name), F.col("ahead")[name], F.col("n_steps"))
        for name, combine in accumulators.items()
    ]
    return core_totals.union(joined.select("source", *total_cols)).union(
        out_trees.select(output_cols)
    )
