"""Test graph operators against a reference BFS on long chains, cycles and high-degree nodes."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from issuemill.operators import graph, links
from issuemill.operators.filters import OpenStatuses
from issuemill.operators.groups import SLICE_ROWS_SETTING
from issuemill.storage.scratch import materialize
from tests.builders import make_df, issue
from tests.support import (
    get_query_plan,
    collect_sorted_rows,
    count_stored_rows,
    settings,
)


def make_random_edges(seed):
    randrange = Random(seed).randrange
    chain = [(n, n + 1) for n in range(70)]
    cycle = [(100 + n, 100 + (n + 1) % 9) for n in range(9)] + [
        (104, 110),
        (110, 111),
        (107, 112),
    ]
    hub = [(120, n) for n in range(121, 170)] + [(118, 120), (119, 120), (130, 131)]
    tree = [(randrange(200, n), n) for n in range(201, 260)] + [
        (randrange(230, 260), 200),
        (199, 200),
    ]
    random_edges = [(randrange(300, 360), randrange(300, 360)) for _ in range(75)]
    diamond = [(500, 501), (500, 502), (501, 503), (502, 504), (504, 503), (503, 505)]
    fan_in = [(n, randrange(510, n)) for n in range(511, 540)] + [
        (510, 500),
        (520, 540),
        (540, 541),
    ]
    edges = chain + cycle + hub + tree + random_edges + diamond + fan_in
    return edges + [(400, 400), (401, 402), (402, 401)]


def shortest_path_lengths(edges, start):
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for target in adjacency[node]:
            if target not in distances:
                distances[target] = distances[node] + 1
                queue.append(target)
    return distances


@pytest.fixture(autouse=True)
def cut_hubs(spark):
    with settings(spark, {SLICE_ROWS_SETTING: "16"}):
        yield


def make_edges_df(spark, edges):
    return spark.createDataFrame(edges, "source long, target long")


def test_connected_components_are_labelled_by_min_node_id(spark):
    edges = make_random_edges(1)
    undirected_edges = edges + [edge[::-1] for edge in edges]
    component_ids = {
        node: min(shortest_path_lengths(undirected_edges, node))
        for node, _ in undirected_edges
    }
    expected = sorted(
        (node, component)
        for node, component in component_ids.items()
        if node != component
    )
    assert (
        collect_sorted_rows(graph.connected_components(make_edges_df(spark, edges)))
        == expected
    )


def test_chain_ends_resolve_unless_chain_enters_cycle(spark):
    pointers = {target: source for source, target in make_random_edges(2)}
    expected = []
    for source, target in sorted(pointers.items()):
        end, n_steps = shortest_path_lengths(pointers.items(), source).popitem()
        expected.append(
            (source, target, *((None, None) if end in pointers else (end, n_steps)))
        )
    assert (
        collect_sorted_rows(
            graph.resolve_chain_ends(make_edges_df(spark, list(pointers.items())))
        )
        == expected
    )


def test_shortest_paths_match_bfs_on_branching_graph(spark):
    randrange = Random(5).randrange
    edges = [(randrange(80), randrange(80)) for _ in range(130)]
    expected = [
        (a, b, n)
        for a in range(80)
        for b, n in shortest_path_lengths(edges, a).items()
        if n
    ]
    assert collect_sorted_rows(
        graph.shortest_paths(make_edges_df(spark, edges))
    ) == sorted(expected)


@pytest.mark.parametrize("seed", [3, 4])
def test_blocker_reach_matches_bfs(spark, seed):
    edges = make_random_edges(seed)
    nodes = {node for edge in edges for node in edge}
    rows = [
        issue(
            node,
            f"A-{node}",
            status="Failed" if node % 3 else "Closed",
            description=" ".join(f"Blocked by A-{a}." for a, b in edges if b == node),
        )
        for node in nodes
    ]
    expected = []
    for node in nodes:
        if distances := {
            other: n for other, n in shortest_path_lengths(edges, node).items() if n
        }:
            n_direct = list(distances.values()).count(1)
            n_open = sum(n % 3 > 0 for n in distances)
            expected.append(
                (
                    f"A-{node}",
                    "A",
                    n_direct,
                    len(distances),
                    n_open,
                    max(distances.values()),
                )
            )
    reach_df = links.compute_blocker_reach(
        make_df(spark, "issues", rows), OpenStatuses()
    )
    assert collect_sorted_rows(reach_df) == sorted(expected)


def test_long_blocker_chain_does_not_materialize_all_pairs(spark, tmp_path):
    length = 100_000
    template_df = make_df(spark, "issues", [issue(0, "A-0", status="Failed")])
    description = F.format_string("Blocked by A-%s", F.col("seq") - 1)
    issues_df = template_df.withColumn(
        "seq", F.explode(F.sequence(F.lit(0), F.lit(length)))
    ).withColumns(
        {
            "issue_key": F.format_string("A-%s", "seq"),
            "fields": F.col("fields").withField("description", description),
        }
    )
    with settings(
        spark, {SLICE_ROWS_SETTING: "50000"}
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr("issuemill.storage.scratch._shared_root", lambda _: str(tmp_path))
        reach_table = (
            links.compute_blocker_reach(issues_df, OpenStatuses())
            .toArrow()
            .sort_by("max_steps")
        )
    assert reach_table["issue_key"].to_pylist() == [
        f"A-{n}" for n in reversed(range(length))
    ]
    for name in ("n_reached", "n_open_reached", "max_steps"):
        assert reach_table[name].to_pylist() == list(range(1, length + 1))
    assert count_stored_rows(tmp_path) < 25 * length


def test_long_cycle_and_chain_between_diamonds_do_not_materialize_all_pairs(
    spark, tmp_path, monkeypatch
):
    n, randrange = 20_000, Random(8).randrange
    cycle = [(node, (node + 1) % n) for node in range(n)]
    diamond = [(0, 1), (0, 2), (1, 3), (2, 3)]
    diamonds = [(offset + a, offset + b) for offset in (n, 2 * n) for a, b in diamond]
    chain = [(node, node + 1) for node in range(n + 3, 2 * n)]
    # A cycle with a few chords covers every kind of branch. Attach trees of varying height to it.
    small_graph = [(-1 - node, -1 - (node + 1) % 60) for node in range(60)]
    small_graph += [(-1 - randrange(60), -1 - randrange(60)) for _ in range(6)]
    small_graph += [(-1 - randrange(node), -1 - node) for node in range(60, 110)]
    edges = sorted(
        {(a, b) for a, b in cycle + diamonds + chain + small_graph if a != b}
    )
    nodes_df = spark.range(-110, 2 * n + 4).selectExpr("id as node", "1L as n")

    monkeypatch.setattr(
        "issuemill.storage.scratch._shared_root", lambda _: str(tmp_path)
    )
    reach_df = graph.compute_reachability(
        materialize(make_edges_df(spark, edges)), nodes_df, ["n"]
    )
    actual = {node: tuple(metrics) for node, *metrics in reach_df.collect()}
    assert {actual[node] for node in range(n)} == {(n, n - 1)}
    assert [actual[n + offset] for offset in (0, 1, 9)] == [
        (n + 4, n + 1),
        (n + 2, n),
        (n - 5, n - 7),
    ]
    for node in range(-110, 0):
        distances = shortest_path_lengths(small_graph, node)
        assert actual[node] == (len(distances), max(distances.values()))
    # Each pointer-doubling search writes log n rows per node; all pairs would take thousands.
    assert count_stored_rows(tmp_path) < 8 * n.bit_length() * len(actual)


def test_visited_returns_nodes_reachable_from_start_nodes(spark):
    pointers = {target: source for source, target in make_random_edges(2)}
    starts_df = spark.createDataFrame([(11,), (111,), (999,)], "node long")
    expected = {
        node
        for start in (11, 111, 999)
        for node in shortest_path_lengths(pointers.items(), start)
    }
    visited_df = graph.visited(make_edges_df(spark, list(pointers.items())), starts_df)
    assert collect_sorted_rows(visited_df) == sorted(zip(expected))


def test_blocker_reach_uses_no_broadcast_exchange(spark, monkeypatch):
    blockers = {1: [], 2: [1], 3: [1], 4: [2, 3], 5: [4]}
    rows = [
        issue(
            n,
            f"A-{n}",
            description=" ".join(
                f"Blocked by A-{blocker_id}" for blocker_id in blocker_ids
            ),
        )
        for n, blocker_ids in blockers.items()
    ]
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args):
        plans.append(get_query_plan(writer._df))
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    reach_df = links.compute_blocker_reach(
        make_df(spark, "issues", rows), OpenStatuses()
    )
    reach_counts = dict(collect_sorted_rows(reach_df, "issue_key", "n_reached"))
    assert reach_counts == {"A-1": 4, "A-2": 2, "A-3": 2, "A-4": 1}
    assert plans and not any(
        "BroadcastExchange" in plan for plan in [*plans, get_query_plan(reach_df)]
    )
