"""Test the conversation trie and its underlying list ranking against plain Python. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict
from itertools import accumulate

from pyspark.sql.functions import col

from tests.helpers import bag, make_df, sample_dir, read_sample_table
from tests.llm.corpus import with_conflicting_columns
from tieout.llm import jobs
from tieout.llm.list_ranking import prefix_sums
from tieout.llm.prefix_trie import build_trie, with_last_turns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force_trie(rows: list[tuple], turnless: tuple[int, ...] = ()) -> list[tuple]:
    conversations = {conv_id: [] for conv_id in turnless}
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations.setdefault(conv_id, []).append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    members = defaultdict(list)
    terminal_ids = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        path = tuple(turn[2:] for turn in sorted(turns))
        terminal_ids[path].append(str(conv_id))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    nodes, leaf_counts, savings = [], {}, {}
    for path in sorted(members, key=len, reverse=True):
        node_savings = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        leaf_counts[path] = sum(leaf_counts[child] for child in children[path]) or 1
        savings[path] = node_savings + sum(savings[child] for child in children[path])
        parent = members[path[:-1]][0] if path else None
        digest = hashlib.sha256(",".join(terminal_ids[path]).encode())
        counts = (
            len(members[path]),
            len(children[path]),
            leaf_counts[path],
            savings[path],
        )
        nodes.append((members[path][0], len(path), parent, *counts, digest.hexdigest()))
        children[path[:-1]].add(path)
    return nodes


def make_turn_rows(conversations: dict[int, list[str]]) -> list[tuple]:
    return [
        (conv_id, turn, "user", text)
        for conv_id, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]


def test_prefix_sums_are_independent_of_block_assignment(spark, tmp_path):
    rng, items, expected = random.Random(1), [], []
    ids = rng.sample(range(-(10**12), 10**12), 700)
    for chain in (ids[:1], ids[1:100], ids[100:]):
        weights = [rng.randint(-9, 9) for _ in chain]
        items += zip(
            chain, [None, *chain], (rng.choice([0, 0, 0, 1, 2]) for _ in chain), weights
        )
        expected += zip(chain, accumulate(weights))
    rng.shuffle(items)
    items_df = make_df(spark, "item long, previous long, block int, weight int", items)
    assert bag(prefix_sums(items_df, ["weight"], str(tmp_path))) == bag(expected)


def test_small_trie_matches_hand_computed_nodes(spark):
    rows = make_turn_rows(
        {
            7: ["hello", "ok"],
            3: ["hello", "ok"],
            10: ["hello", "né🙂"],
            4: ["hello"],
            5: ["bye"],
        }
    )
    trie = build_trie(
        make_df(spark, TURN_SCHEMA, rows), make_df(spark, "conv_id int", [2, 7])
    )
    nodes = {(row.conv_id, row.depth): row for row in trie.nodes.collect()}
    assert {key: row[4:] for key, row in nodes.items()} == {
        (2, 0): (None, 6, 2, 3, 17),
        (3, 1): (2, 4, 2, 2, 17),
        (3, 2): (3, 2, 0, 1, 2),
        (10, 2): (3, 1, 0, 1, 0),
        (5, 1): (2, 1, 0, 1, 0),
    }
    assert sorted(position for row in nodes.values() for position in row[:2]) == list(
        range(1, 11)
    )
    hello_subtree_df = trie.ends.filter(col("node").between(*nodes[3, 1][:2]))
    assert bag(hello_subtree_df.select("conv_id")) == bag([3, 4, 7, 10])


def test_handles_skewed_prefixes_duplicates_and_long_conversations(spark):
    rng = random.Random(2)
    conversations = {
        i: rng.choices(["a", "a", "bb", "ccc", str(i)], k=rng.randint(1, 6))
        for i in range(-50, 350)
    }
    conversations |= {9000 * i: ["a", "bb", "a"] for i in range(-30, 200)}
    conversations |= {400: ["a"] * 700, 401: ["a"] * 333 + ["bb"]}
    rows = make_turn_rows(conversations)
    rng.shuffle(rows)
    trie = build_trie(make_df(spark, TURN_SCHEMA, rows).repartition(5), stretch_turns=4)
    assert bag(jobs.trie_report(trie)) == bag(brute_force_trie(rows))


def test_handles_edge_case_rows(spark):
    rows = [
        *[
            (1, 0, None, None),
            (2, 5, "", ""),
            (2, None, "user", "first"),
            (3, -4, "user", "first"),
        ],
        *[
            (4, 0, "ab", "c"),
            (5, 0, "a", "bc"),
            (6, 0, "user", "x" * 300_000),
            (7, 0, "user", "x" * 300_000),
        ],
        *[
            (8, 1, "user", "same"),
            (8, 1, "user", "same"),
            (9, 1, "user", "b"),
            (9, 1, "user", "a"),
            (9, 1, "bot", "z"),
        ],
        *[
            (10, 0, "u", "a"),
            (10, 1, "u", "b"),
            (11, 0, "u", "b"),
            (11, 1, "u", "a"),
            (None, 0, "user", "nobody's"),
        ],
    ]
    turns_df = with_conflicting_columns(
        make_df(spark, TURN_SCHEMA, rows), "depth", "tokens", "high", "key", "node"
    )
    trie = build_trie(turns_df, make_df(spark, "conv_id long", [0, 0, None, 9]))
    assert bag(jobs.trie_report(trie)) == bag(brute_force_trie(rows, turnless=(0,)))


def test_nodes_with_last_turns_reconstruct_every_conversation(spark):
    rng = random.Random(3)
    rows = make_turn_rows(
        {
            i: rng.choices(["a", "bb", None, "é" * 40], k=rng.randint(1, 5))
            for i in range(120)
        }
    )
    rows += [
        (200, None, None, "first"),
        (200, 1, "user", "same"),
        (200, 1, "user", "same"),
        (None, 0, "user", "a"),
    ]
    turns_df = with_conflicting_columns(
        make_df(spark, TURN_SCHEMA, rng.sample(rows, len(rows))),
        "parent",
        "depth",
        "opening",
    )
    trie = build_trie(turns_df, make_df(spark, "conv_id long", [-1]))
    nodes = with_last_turns(trie, turns_df).collect()
    by_position = {row.node: row for row in nodes}

    def reconstruct_path(node: int) -> list[tuple]:
        node_row = by_position[node]
        return (
            []
            if node_row.parent is None
            else [*reconstruct_path(node_row.parent), (node_row.role, node_row.text)]
        )

    expected = {-1: []}
    for conv_id, _, role, text in rows[:-1]:
        expected.setdefault(conv_id, []).append((role or "", text or ""))
    assert {
        conv_id: reconstruct_path(node) for conv_id, node in trie.ends.collect()
    } == expected
    stored_chars = sum(len(row.text or "") for row in nodes)
    input_chars = sum(len(row[3] or "") for row in rows[:-1])
    assert (
        len(nodes) == len(by_position)
        and input_chars - stored_chars == by_position[1].saved_tokens
    )


def test_handles_empty_input(spark):
    trie = build_trie(turns_df := make_df(spark, TURN_SCHEMA, []))
    assert (
        jobs.trie_report(trie).collect()
        == with_last_turns(trie, turns_df).collect()
        == []
    )


def test_job_matches_brute_force(spark):
    rows = list(
        zip(*read_sample_table("conversations", "sf0.001").to_pydict().values())
    )
    assert bag(jobs.conversation_trie(spark, str(sample_dir("sf0.001")))) == bag(
        brute_force_trie(rows)
    )
