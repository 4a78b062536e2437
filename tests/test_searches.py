"""Tests comparing the nearest-neighbour, fuzzy name and graph searches against brute-force implementations."""

import random
from collections import defaultdict

import pytest

from tests.helpers import bag, make_df, operators_between_scan_and_join
from tieout.operators import graph
from tieout.operators.assignment import match_one_to_one
from tieout.operators.graph import find_connected_components, find_nearest_sources
from tieout.operators.proximity import find_nearest_within_tolerance, sorted_neighbours
from tieout.operators.similarity import find_similar_names


@pytest.mark.parametrize("max_days, max_cents", [(3, 10), (0, 1)])
def test_nearest_within_tolerance_matches_brute_force(spark, max_days, max_cents):
    rng = random.Random(3)

    def make_points(count):
        return [
            (
                point_id,
                rng.choice(["hot", "hot", "cold", None]),
                rng.randint(-12, 12),
                rng.randint(-40, 40),
            )
            for point_id in range(count)
        ] + [(count, "hot", None, 0), (count + 1, "hot", 0, None)]

    probes = make_points(500)
    candidates = make_points(400)
    expected = []
    for probe_id, group, day, cents in probes:
        matches = [
            (abs(day - other_day), abs(cents - other_cents), candidate_id)
            for candidate_id, other_group, other_day, other_cents in candidates
            if None not in (group, day, cents, other_day, other_cents)
            and group == other_group
        ]
        matches = [
            gaps for gaps in matches if gaps[0] <= max_days and gaps[1] <= max_cents
        ]
        expected.append((probe_id, len(matches), min(matches, default=None)))
    probes_df = make_df(spark, "id int, group string, day int, cents long", probes)
    candidates_df = make_df(
        spark, "choice int, group string, day int, cents long", candidates
    )
    for batch_size in (50_000, 3):
        result_df = find_nearest_within_tolerance(
            probes_df, candidates_df, max_days, max_cents, batch_size
        )
        assert bag(result_df.select("id", "candidates", "nearest")) == bag(expected)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("crowd", [0, 50])
def test_similar_names_finds_all_pairs_within_edit_distance(spark, crowd):
    rng, alphabet = random.Random(4), "ABÇ 𝔸"

    def add_typos(name):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", rng.choice(alphabet)])
                + name[pos + rng.randint(0, 1) :]
            )
        return name

    indexed = [
        "".join(rng.choices(alphabet, k=length)) for length in list(range(26)) * 2
    ]
    numbered = [f"CONDOMINIO BLOCO {number}" for number in range(0, 9000, 97)]
    probes, indexed = [
        add_typos(name) for name in indexed * 8 + numbered
    ], indexed + numbered
    candidate_pairs = {
        (a, b) for a in probes for b in indexed if abs(len(a) - len(b)) <= 2
    }
    expected = [
        (a, b, distance)
        for a, b in candidate_pairs
        if (distance := edit_distance(a, b)) <= 2
    ]
    result_df = find_similar_names(
        *(make_df(spark, "name string", [*names, None]) for names in (probes, indexed)),
        crowd,
    )
    assert bag(result_df) == bag(expected)


def build_adjacency(edges):
    nodes_by_key = defaultdict(set)
    adjacency = defaultdict(set)
    for node, key in edges:
        nodes_by_key[key].add(node)
    for node, key in edges:
        adjacency[node] |= nodes_by_key[key]
    return adjacency


def distances(adjacency, start):
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node] - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


def make_chain_edges(nodes, prefix):
    return {
        (node, f"{prefix}{i + offset}")
        for i, node in enumerate(nodes)
        for offset in (0, 1)
    }


def test_connected_components_match_bfs_on_chain_hub_and_random_edges(spark):
    rng = random.Random(5)
    nodes = [f"m{number}" for number in rng.sample(range(1000), 600)]
    edges = make_chain_edges(nodes[:150], "link") | {
        (node, "hub") for node in nodes[150:350]
    }
    edges |= {(rng.choice(nodes[350:]), f"t{rng.randrange(200)}") for _ in range(260)}
    adjacency, expected = build_adjacency(edges), []
    for node in list(adjacency):
        component = distances(adjacency, node)
        expected.append(
            (
                node,
                min(component),
                len(component),
                len({key for member, key in edges if member in component}),
            )
        )
    assert bag(
        find_connected_components(make_df(spark, "member string, tie string", edges))
    ) == bag(expected)


def test_empty_graph_has_no_components(spark):
    assert (
        find_connected_components(
            make_df(spark, "member string, tie string", [])
        ).count()
        == 0
    )


def reference_nearest_sources(edges, sources):
    adjacency, nearest = build_adjacency(edges), {}
    for source in sources:
        for node, hops in distances(adjacency, source).items():
            nearest[node] = min(nearest.get(node, (hops, source)), (hops, source))
    return nearest


def test_nearest_sources_match_bfs_from_each_source(spark):
    rng = random.Random(6)
    edges = make_chain_edges(["z", "b1", "b2", "b3", "b4", "b5", "a"], "link") | {
        ("apart", "own")
    }
    edges |= {(f"m{rng.randrange(60)}", f"t{rng.randrange(25)}") for _ in range(110)}
    # After four hops, the unvisited part of this chain is still too large for a single task.
    edges |= make_chain_edges(["a", *"cdefgh"], "tail")
    sources = ["a", "z", "m1", "m2", "m30", "untied"]
    expected = reference_nearest_sources(edges, sources)
    result_df = find_nearest_sources(
        make_df(spark, "member string, tie string", edges),
        make_df(spark, "member string", sources),
        4,
    )
    assert bag(result_df) == bag((node, *nearest) for node, nearest in expected.items())
    assert (expected["b3"], expected["h"]) == ((3, "a"), (6, "a"))


def test_frontier_expansion_does_not_shuffle_bucketed_edges(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    edges_df = make_df(
        spark, "member string, tie string", make_chain_edges(list("abc"), "link")
    )
    frontier_df = make_df(
        spark, "member string, hops int, source string", [("a", 0, "a")]
    )
    result_df = graph._expand_frontier(
        graph._make_bucketed_joiner(edges_df, 4, 2, str(tmp_path)),
        frontier_df,
        frontier_df,
        1,
    )
    assert [
        "Exchange" in operators
        for operators in operators_between_scan_and_join(result_df)
    ] == [False, False]
    assert bag(result_df) == bag([("b", 1, "a")])


def test_one_to_one_matching_resolves_contention_by_cost_in_few_rounds(spark, tmp_path):
    # All nodes in a component prefer the same candidates. The second component is initially too large for one task.
    dense_pairs = [
        (a, b, a + b)
        for nodes in (range(12), range(100, 140))
        for a in nodes
        for b in nodes
    ]
    pairs_df = make_df(
        spark,
        "a int, b int, cost int",
        [*dense_pairs, (50, 0, 1), (50, 50, 2), (51, 50, 3)],
    )
    matched_df = match_one_to_one(
        pairs_df, "a", "b", ["cost", "a"], str(tmp_path), task_pairs=1200
    )
    assert bag(matched_df) == bag(
        [(51, 50, 3), *(pair for pair in dense_pairs if pair[0] == pair[1])]
    )
    assert len(list(tmp_path.glob("free-*"))) == 6


def test_nearest_sources_on_long_chain_needs_few_materializations(spark, monkeypatch):
    nodes = [f"m{number}" for number in random.Random(7).sample(range(9000), 1102)]
    store_calls = []
    store = graph.store
    edges = make_chain_edges(nodes[:1001], "long") | make_chain_edges(
        nodes[1001:], "short"
    )
    sources = [nodes[i] for i in (0, 1001, -1)]
    monkeypatch.setattr(
        graph,
        "store",
        lambda *args, **kwargs: store_calls.append(1) or store(*args, **kwargs),
    )
    result_df = find_nearest_sources(
        make_df(spark, "member string, tie string", edges),
        make_df(spark, "member string", sources),
    )
    expected = reference_nearest_sources(edges, sources)
    assert bag(result_df) == bag((node, *nearest) for node, nearest in expected.items())
    assert expected[nodes[1000]] == (1000, nodes[0]) and len(store_calls) < 25


def test_sorted_neighbours_have_no_distance_limit_and_offset_duplicate_probes(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    candidates = make_df(
        spark,
        "id int, group string, place int",
        [(i, "g", 1000 * i) for i in range(100)],
    )
    probes = [
        (1, "g", 50_500, 1),
        (2, "g", 50_500, 2),
        (3, "g", -9, 1),
        (4, "g", 99_000, 1),
        (5, "none", 0, 1),
    ]
    probes = make_df(spark, "id int, group string, place int, copy int", probes)
    result_df = sorted_neighbours(probes, candidates, 1, str(tmp_path))
    assert bag(result_df.drop("detour")) == bag(
        [(1, 50), (1, 51), (2, 49), (2, 52), (3, 0), (4, 98), (4, 99)]
    )
