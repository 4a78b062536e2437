"""Build a trie of conversation prefixes and compute prefix-sharing savings with the Euler tour technique.

Each prefix is keyed by the XOR of the 128-bit hashes of its (turn, depth) pairs. All nodes therefore come from one
cumulative XOR and one aggregation, regardless of the trie's depth, and the full text is never shuffled.

Each node then gets an entry arc and an exit arc. Linked together, the arcs form an Euler tour of the trie, in which a
subtree is the range between its root's two arcs. List ranking (``tieout.llm.list_ranking``) gives prefix sums at every
arc, so any subtree sum is the difference of two prefix sums. See Tarjan and Vishkin, "An Efficient Parallel
Biconnectivity Algorithm" (1985).
"""

import hashlib
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lag,
    lead,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    shiftright,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from tieout.functions.text import null_to_blank
from tieout.llm.frames import require_range, shuffle_partitions
from tieout.llm.list_ranking import prefix_sums
from tieout.llm.workers import Batches, map_batches
from tieout.operators.dedup import number_within
from tieout.operators.joins import lookup_join
from tieout.storage import materialize, scratch_folder, eager_shuffle_cleanup, store

_HASH_COLUMNS = ("high", "low")
_TURN_ORDER_COLUMNS = ["turn", "role", "opening", *_HASH_COLUMNS]
_TEXT_PREFIX_CHARS = 24
_NODES_PER_BLOCK = 2**18
_IDS_PER_CHUNK_BITS = 14


class Trie(NamedTuple):
    """A trie's ``nodes``, and ``ends``, which maps each ``conv_id`` to its terminal ``node``.

    Each node has its ``depth``, the minimum ``conv_id`` that shares its prefix, the same for its parent, ``n_convs``
    and ``n_children``. ``n_leaves`` and ``saved_tokens`` are subtree totals. ``node`` and ``exit`` are the positions of
    its entry and exit arcs in the Euler tour, so its descendants are the nodes between the two, and sorting by ``node``
    groups shared prefixes together.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    stretch_turns: int = 4096,
) -> Trie:
    """Build a trie with one node per distinct conversation prefix. The root is at depth 0 and has no text.

    ``turns`` has an integer ``conv_id``, ``turn``, ``role`` and ``text``, and is processed in ``turn_order``.
    ``conversations`` may supply additional ids, which have no turns and end at the root. A node saves the ``tokens`` of
    its last turn (by default, the text length in code points) once for each of its conversations after the first.

    A null role or text is treated as empty. Duplicate rows count as separate turns, and rows with a null ``conv_id``
    are dropped. Other columns are read only by ``tokens``. With no conversations, there are no nodes, not even a root.

    Long conversations are processed in segments of ``stretch_turns`` turns, which does not affect the result.
    """
    require_range("stretch_turns", stretch_turns, 1)
    spark = turns.sparkSession
    token_count = coalesce(
        (length("text") if tokens is None else tokens).cast("long"), lit(0)
    ).alias("tokens")
    order_cols = (value.alias(name) for name, value in turn_order().items())
    hashed_turns = turns.select(
        col("conv_id").cast("long"), token_count, *order_cols
    ).filter("conv_id IS NOT NULL")
    with scratch_folder(spark) as folder, eager_shuffle_cleanup(spark):
        increments = materialize(
            _compute_key_increments(hashed_turns, stretch_turns, folder), folder
        )
        conversation_keys = materialize(
            _compute_conversation_keys(increments, conversations)
        )
        nodes, counts = store(
            _build_nodes(increments, conversation_keys), f"{folder}/nodes"
        )

        # Nodes with the same minimum conv_id form a path, and therefore two contiguous runs of the tour.
        n_blocks = max(shuffle_partitions(spark), counts["rows"] // _NODES_PER_BLOCK)
        nodes = nodes.withColumn(
            "block", pmod(xxhash64("conv_id", "stretch"), lit(n_blocks))
        )
        nodes = materialize(_with_tree_pointers(nodes), folder)
        tour = prefix_sums(
            _build_euler_tour(nodes), ["position", "leaves", "saved"], folder
        )
        nodes = materialize(nodes.join(_aggregate_subtrees(tour), "number"))
    ends = lookup_join(conversation_keys, nodes.select("key", "node"), ["key"]).drop(
        "key"
    )
    node_cols = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children")
    return Trie(
        nodes.select("node", "exit", *node_cols, "n_leaves", "saved_tokens"), ends
    )


def turn_order() -> dict[str, Column]:
    """Return the sort keys for turns: ``turn`` (nulls first), then role, text prefix, and a hash of role and text."""
    role, text = (null_to_blank(col(name).cast("string")) for name in ("role", "text"))
    hashes = {name: xxhash64(lit(name), role, text) for name in _HASH_COLUMNS}
    return {
        "turn": col("turn"),
        "role": role,
        "opening": substring(text, 1, _TEXT_PREFIX_CHARS),
        **hashes,
    }


def with_last_turns(trie: Trie, turns: DataFrame) -> DataFrame:
    """Add each node's ``parent`` node and the ``role`` and ``text`` of its last turn. All are null for the root.

    ``turns`` must be the turns that the trie was built from. Together with the trie's ``ends``, the result represents
    every conversation while storing each shared turn only once. A null role or text is returned as an empty string.
    """
    order_cols = (value.alias(name) for name, value in turn_order().items())
    hashed_turns = turns.select(
        col("conv_id").cast("long"),
        *order_cols,
        null_to_blank(expr("string(text)")).alias("text"),
    )
    hashed_turns = hashed_turns.filter("conv_id IS NOT NULL")
    join_keys = ["conv_id", "turn", *_HASH_COLUMNS]
    numbered = number_within(
        hashed_turns.drop("text"), ["conv_id"], _TURN_ORDER_COLUMNS, "depth"
    ).select(*join_keys, "depth")
    texts = hashed_turns.select(*join_keys, "role", "text").dropDuplicates(join_keys)

    parents = trie.nodes.selectExpr(
        "conv_id AS parent_conv_id", "depth + 1 AS depth", "node AS parent"
    )
    nodes = lookup_join(trie.nodes, parents, ["parent_conv_id", "depth"]).join(
        numbered, ["conv_id", "depth"], "left"
    )
    return lookup_join(nodes, texts, join_keys).select(
        *trie.nodes.columns, "parent", "role", "text"
    )


def with_end_digests(trie: Trie) -> DataFrame:
    """Add ``ends_sha256`` to each node: the SHA-256 of the ascending, comma-separated ids that end at that node.

    Ids are sorted and concatenated in chunks across the cluster. SHA-256 cannot be parallelized, so a single task then
    streams a node's chunks in order, holding only one in memory at a time.
    """
    joined_ids = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    ).cast("binary")
    chunks = trie.ends.groupBy(
        "node", shiftright("conv_id", _IDS_PER_CHUNK_BITS).alias("chunk")
    )
    sorted_chunks = (
        chunks.agg(joined_ids.alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "chunk")
    )
    digests = map_batches(
        sorted_chunks.drop("chunk"),
        _compute_end_digests,
        "node long, ends_sha256 string",
    )
    return trie.nodes.join(digests, "node", "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def _compute_key_increments(
    turns: DataFrame, stretch_turns: int, folder: str
) -> DataFrame:
    """Compute the hash that each turn XORs into its prefix key."""
    numbered = number_within(turns, ["conv_id"], list(turn_order()), "depth", folder)
    hash_cols = (xxhash64("depth", name).alias(name) for name in _HASH_COLUMNS)
    return numbered.select(
        "conv_id",
        "depth",
        "tokens",
        *hash_cols,
        expr(f"depth div {stretch_turns} AS stretch"),
    )


def _compute_conversation_keys(
    increments: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Compute the ``key`` over all turns of each ``conv_id``. An empty conversation gets the root key, zero."""
    if conversations is not None:
        ids = conversations.select(col("conv_id").cast("long")).dropna()
        increments = increments.unionByName(ids, allowMissingColumns=True)
    key = struct(
        *(coalesce(bit_xor(name), lit(0)).alias(name) for name in _HASH_COLUMNS)
    )
    return increments.groupBy("conv_id").agg(key.alias("key"))


def _build_nodes(increments: DataFrame, conversations: DataFrame) -> DataFrame:
    """Return one row per distinct prefix, with its ``key``, its ``parent`` key and a surrogate id, ``number``."""
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carries = increments.groupBy("conv_id", "stretch").agg(
        *(bit_xor(name).alias(name) for name in _HASH_COLUMNS)
    )
    carries = carries.withColumns(
        {
            f"carried_{name}": bit_xor(name).over(preceding_window)
            for name in _HASH_COLUMNS
        }
    )
    increments = increments.join(
        carries.filter("stretch > 0").drop(*_HASH_COLUMNS),
        ["conv_id", "stretch"],
        "left",
    ).fillna(0)

    running_window = Window.partitionBy("conv_id", "stretch").orderBy("depth")
    key = struct(
        *(
            bit_xor(name)
            .over(running_window)
            .bitwiseXOR(col(f"carried_{name}"))
            .alias(name)
            for name in _HASH_COLUMNS
        )
    )
    parent = struct(
        *(col("key")[name].bitwiseXOR(col(name)).alias(name) for name in _HASH_COLUMNS)
    )
    root_rows = conversations.selectExpr(
        "conv_id", "struct(0L AS high, 0L AS low) AS key", "0 AS depth", "0 AS tokens"
    )
    prefixes = (
        increments.withColumn("key", key)
        .withColumn("parent", parent)
        .unionByName(root_rows, allowMissingColumns=True)
    )
    return (
        prefixes.groupBy("key", "parent", "depth", "stretch")
        .agg(
            F.min("conv_id").alias("conv_id"),
            count("*").alias("n_convs"),
            F.max("tokens").alias("tokens"),
        )
        .withColumn("number", monotonically_increasing_id())
    )


def _with_tree_pointers(nodes: DataFrame) -> DataFrame:
    """Add pointers to each node's parent, previous sibling (``elder``) and ``last_child``.

    Siblings are ordered by block, then by ``conv_id``. Children are only grouped within a block to avoid skew, so even
    the root's children are spread across all tasks.
    """
    sibling_groups = nodes.filter("depth > 0").groupBy("parent", "block")
    sibling_groups = sibling_groups.agg(
        max_by("number", "conv_id").alias("last"), count("*").alias("children")
    )
    by_parent = Window.partitionBy("parent").orderBy("block")
    totals = {
        "n_children": F.sum("children").over(by_parent),
        "is_last": lead("last").over(by_parent).isNull(),
    }
    sibling_groups = sibling_groups.withColumns(
        {"last_before": lag("last").over(by_parent), **totals}
    )
    child_stats = sibling_groups.filter("is_last").selectExpr(
        "parent AS key", "last AS last_child", "n_children"
    )
    parents = nodes.selectExpr(
        "key AS parent", "number AS parent_number", "conv_id AS parent_conv_id"
    )
    sibling_groups = sibling_groups.select("parent", "block", "last_before").join(
        parents, "parent"
    )

    prev_sibling = coalesce(
        lag("number").over(Window.partitionBy("parent", "block").orderBy("conv_id")),
        "last_before",
    )
    joined = (
        nodes.join(child_stats, "key", "left")
        .fillna({"n_children": 0})
        .join(sibling_groups, ["parent", "block"], "left")
    )
    return joined.withColumn("elder", prev_sibling).drop(
        "parent", "last_before", "stretch"
    )


def _build_euler_tour(nodes: DataFrame) -> DataFrame:
    """Build the Euler tour as a linked list. Arc 2n enters node n; arc 2n + 1 exits it and holds its weights."""
    entry_arc = "2 * number, coalesce(2 * elder + 1, 2 * parent_number), 0L, 0L"
    exit_arc = "2 * number + 1, coalesce(2 * last_child + 1, 2 * number), bigint(n_children = 0), (n_convs - 1) * tokens"
    arcs = f"stack(2, {entry_arc}, {exit_arc}) AS (item, previous, leaves, saved)"
    return nodes.selectExpr("block", "1L AS position", arcs)


def _aggregate_subtrees(tour: DataFrame) -> DataFrame:
    """Compute each node's entry and exit positions, and its subtree totals as the difference of their prefix sums."""
    sign = expr("if(item % 2 = 1, 1, -1)")
    return tour.groupBy(expr("item div 2").alias("number")).agg(
        F.min("position").alias("node"),
        F.max("position").alias("exit"),
        F.sum(sign * col("leaves")).alias("n_leaves"),
        F.sum(sign * col("saved")).alias("saved_tokens"),
    )


def _compute_end_digests(batches: Batches) -> Batches:
    def hash_chunks(chunks) -> str:
        digest = hashlib.sha256()
        for i, (_, ids) in enumerate(chunks):
            digest.update(b"," + ids if i else ids)
        return digest.hexdigest()

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    digests = (
        (node, hash_chunks(chunks))
        for node, chunks in groupby(rows, lambda row: row[0])
    )
    for digest_batch in batched(digests, 10_000):
        yield pa.record_batch(
            list(map(pa.array, zip(*digest_batch))), ["node", "ends_sha256"]
        )
