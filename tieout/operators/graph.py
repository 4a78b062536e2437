"""Connected components and shortest distances for members linked by shared attributes.

The input is a bipartite edge list of ``member`` and ``tie`` (the shared attribute), without duplicates or nulls.
Members that share a tie are never expanded into all pairs. Every iteration is checkpointed to shared storage, so
losing an executor costs at most one iteration.
"""

from collections import defaultdict
from collections.abc import Callable
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit
from pyspark.sql.types import StructType

from tieout.operators.joins import lookup_join, without_keys
from tieout.sinks.buckets import Buckets
from tieout.storage import (
    materialize,
    new_scratch_path,
    read_stored,
    scratch_folder,
    store,
)

# Joins the edge list to a DataFrame on ``member`` or ``tie``.
_EdgeJoiner = Callable[[DataFrame, str], DataFrame]


def find_connected_components(ties: DataFrame) -> DataFrame:
    """Return each ``member`` with its component's ``group_id`` (smallest member), ``group_size`` and ``group_ties``."""
    with scratch_folder(ties.sparkSession) as folder:
        anchors_df = ties.groupBy("tie").agg(F.min("member").alias("anchor"))
        member_anchors_df = materialize(
            lookup_join(ties, anchors_df, ["tie"]).select("member", "anchor"), folder
        )
        roots_df = contract_to_stars(
            member_anchors_df.filter("member > anchor").toDF("high", "low"), folder
        )
        # Count each tie only once, on its anchor (its smallest member).
        members_df = member_anchors_df.groupBy("member").agg(
            expr("count_if(member = anchor) AS ties")
        )
        members_df = members_df.join(roots_df.toDF("member", "root"), "member", "left")
        members_df = materialize(
            members_df.selectExpr(
                "member", "coalesce(root, member) AS group_id", "ties"
            )
        )
    components_df = members_df.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("ties").alias("group_ties")
    )
    return lookup_join(members_df.drop("ties"), components_df, ["group_id"])


def contract_to_stars(edges_df: DataFrame, folder: str) -> DataFrame:
    """Rewire ``high``-to-``low`` edges until each points to the smallest node in its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows, and a path of length n converges in about log(n) iterations.
    """
    for iteration in count():
        large_star_df = lookup_join(
            edges_df, _min_neighbours(edges_df).toDF("low", "least"), ["low"]
        )
        large_star_df = large_star_df.selectExpr(
            "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
        )
        small_star_df = lookup_join(
            large_star_df, _min_neighbours(large_star_df), ["high"]
        )
        small_star_df = small_star_df.selectExpr(
            "if(low = least, high, low) AS high",
            "least AS low",
            "moved OR low > least AS moved",
        )
        small_star_df = small_star_df.groupBy("high", "low").agg(
            bool_or("moved").alias("moved")
        )
        checkpoint = store(
            small_star_df,
            f"{folder}/edges-{iteration}",
            measures={"moved": "count_if(moved)"},
        )
        edges_df = checkpoint.rows.drop("moved")
        if not checkpoint.counts["moved"]:
            return edges_df


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def find_nearest_sources(
    ties: DataFrame, sources: DataFrame, max_edges_per_task: int = 1_000_000
) -> DataFrame:
    """Return each reachable ``member`` with its minimum ``hops`` and the smallest ``source`` at that distance.

    ``sources`` is a single column of distinct members, and ``ties`` should be materialized. A multi-source
    breadth-first search advances one hop per iteration, which quickly covers the dense part of the graph. After
    4, 8, 16 ... hops, the remaining graph is split into connected components. Unreachable components are dropped,
    and each one with at most ``max_edges_per_task`` edges is fully searched in a single task, regardless of its
    depth. Only larger components continue hop by hop. Their edges are bucketed so that only the frontier is shuffled.
    """
    spark = ties.sparkSession
    folder = new_scratch_path(spark, "distances")
    initial_df = sources.toDF("member").selectExpr(
        "member", "0 AS hops", "member AS source"
    )
    checkpoint = store(initial_df, f"{folder}/step=0")
    frontier_df = checkpoint.rows
    previous_frontier_df = checkpoint.rows.limit(0)
    pending_count = checkpoint.counts["rows"]
    hops = 0
    join_edges = partial(_shuffle_join, ties)
    with scratch_folder(spark) as scratch_path:
        while pending_count:
            hops += 1
            checkpoint = store(
                _expand_frontier(join_edges, frontier_df, previous_frontier_df, hops),
                f"{folder}/step={hops}",
            )
            frontier_df, previous_frontier_df, pending_count = (
                checkpoint.rows,
                frontier_df,
                checkpoint.counts["rows"],
            )
            if pending_count and hops >= 4 and hops.bit_count() == 1:
                visited_df = (
                    read_stored(spark, folder, initial_df.schema)
                    .filter(col("hops") < hops)
                    .select("member")
                )
                remaining_df = _get_reachable_components(
                    materialize(without_keys(ties, "member", visited_df), scratch_path),
                    frontier_df,
                )
                remaining_df, is_small = (
                    materialize(remaining_df, scratch_path),
                    col("group_rows") <= max_edges_per_task,
                )
                store(
                    _bfs_per_component(
                        remaining_df.filter(is_small), hops, initial_df.schema
                    ),
                    f"{folder}/step={hops}-onward",
                )
                ties = remaining_df.filter(~is_small).select("member", "tie")
                if pending_count := ties.count():
                    join_edges = _make_bucketed_joiner(
                        ties,
                        pending_count,
                        max_edges_per_task,
                        f"{scratch_path}/buckets-{hops}",
                    )
    return read_stored(spark, folder, initial_df.schema)


def _shuffle_join(ties: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    return lookup_join(ties, rows, [key], "inner")


def _make_bucketed_joiner(
    ties: DataFrame, size: int, max_edges_per_task: int, folder: str
) -> _EdgeJoiner:
    """Return a joiner over edges bucketed by member and by tie. Keys too skewed for one task use a shuffle join."""
    spark, bucketed_dfs = ties.sparkSession, {}
    for key in ("member", "tie"):
        if (
            ties.groupBy(key)
            .count()
            .filter(col("count") > max_edges_per_task)
            .isEmpty()
        ):
            buckets = Buckets.for_rows(spark, key, size)
            buckets.write(ties, f"{folder}/{key}")
            bucketed_dfs[key] = buckets.read(spark, f"{folder}/{key}", ties.schema)
    return lambda rows, key: (
        bucketed_dfs[key].join(rows, key)
        if key in bucketed_dfs
        else _shuffle_join(ties, rows, key)
    )


def _expand_frontier(
    join_edges: _EdgeJoiner,
    frontier_df: DataFrame,
    previous_frontier_df: DataFrame,
    hops: int,
) -> DataFrame:
    frontier_ties_df = (
        join_edges(frontier_df, "member")
        .groupBy("tie")
        .agg(F.min("source").alias("source"))
    )
    neighbours = join_edges(frontier_ties_df, "tie").groupBy("member")
    neighbours = neighbours.agg(
        lit(hops).alias("hops"), F.min("source").alias("source")
    )
    # The graph is undirected, so any visited neighbour is in one of the last two frontiers.
    return without_keys(
        neighbours, "member", frontier_df.union(previous_frontier_df).select("member")
    )


def _get_reachable_components(ties: DataFrame, frontier_df: DataFrame) -> DataFrame:
    """Return the edges of components with a frontier member, adding ``group_id``, ``group_rows`` and any ``source``."""
    members_df = (
        find_connected_components(ties)
        .join(frontier_df, "member", "left")
        .select("member", "group_id", "source")
    )
    component_edges_df = lookup_join(ties, members_df, ["member"])
    component_stats_df = component_edges_df.groupBy("group_id").agg(
        F.count("*").alias("group_rows"), F.count("source").alias("entries")
    )
    return lookup_join(
        component_edges_df,
        component_stats_df.filter("entries > 0").drop("entries"),
        ["group_id"],
        "inner",
    )


def _bfs_per_component(
    groups: DataFrame, initial_hops: int, schema: StructType
) -> DataFrame:
    def run_bfs(component: pa.Table) -> pa.Table:
        members_by_tie = defaultdict(list)
        ties_by_member = defaultdict(list)
        frontier = {}
        for member, tie, source in zip(
            *component.select(["member", "tie", "source"]).to_pydict().values()
        ):
            members_by_tie[tie].append(member)
            ties_by_member[member].append(tie)
            if source is not None:
                frontier[member] = source
        # Seed the queue in source order so that each member is first reached from its smallest nearest source.
        queue = [
            (member, initial_hops, frontier[member])
            for member in sorted(frontier, key=frontier.get)
        ]
        visited = set(frontier)
        for member, hops, source in queue:
            unvisited = {
                neighbour
                for tie in ties_by_member[member]
                for neighbour in members_by_tie.pop(tie, ())
            } - visited
            visited |= unvisited
            queue.extend((neighbour, hops + 1, source) for neighbour in unvisited)
        column_types = component["member"].type, pa.int32(), component["source"].type
        return pa.table(
            list(map(pa.array, zip(*queue), column_types)), schema.names
        ).slice(len(frontier))

    return groups.groupBy("group_id").applyInArrow(run_bfs, schema.toNullable())
