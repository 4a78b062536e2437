"""Find connected components of similar sets within buckets, avoiding an all-pairs comparison.

The algorithm runs in rounds. In each, a few pivots per bucket are compared with the members in other components, and
are then removed from the bucket. A bucket is resolved once its members form a single component. The first pivot is the
bucket's most representative member, which links a cluster of near-duplicates with one comparison each. Later pivots
are sampled only from outside the bucket's largest component, and their number grows every round. Every pair is
therefore compared, pruned by a bound or already connected, so the components match those of an exhaustive comparison.
"""

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tieout.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from tieout.llm.frames import shuffle_partitions, hash_uniform
from tieout.operators.graph import contract_to_stars
from tieout.operators.joins import lookup_join
from tieout.storage import materialize, store

_PIVOT_GROWTH = 64
_SLICE_MEMBERS = 1024
_SHINGLES_PER_CELL = 2**20

_MEMBER_COLUMNS = ["signature", "set_id", "size", "reach", "proven", "is_own_band"]


def link_buckets(sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """Map each non-root ``set_id`` to ``root``, the smallest ID in its connected component.

    An edge requires a Jaccard similarity of at least ``percent``. Intermediate results are stored in ``folder``.

    ``sets`` is a materialized table of ``set_id``, ``size``, ``shingles`` in ascending unsigned order, and ``buckets``.
    Each bucket has a ``signature``, a ``proven`` lower bound on the differences from a candidate first seen in that
    bucket, and an ``is_own_band`` flag: a pair is searched for only in the band of its larger set.
    """
    members = materialize(
        _with_max_partner_size(sets, percent).select(
            "set_id", "size", "reach", inline("buckets")
        ),
        folder,
    )
    members = members.withColumn("component", col("set_id"))
    star_edges = sets.sparkSession.createDataFrame([], "high long, low long").limit(0)
    for step in count():
        members, counts = store(
            _with_pivots(members, step), f"{folder}/members-{step % 2}"
        )
        if not counts["rows"]:
            return star_edges.toDF("set_id", "root")
        pairs, counts = store(
            _pairs(members, percent),
            f"{folder}/pairs",
            measures={"shingles": "sum(sizes)"},
        )
        members = members.filter("NOT is_pivot").select(*_MEMBER_COLUMNS)
        if counts["rows"]:
            edges = materialize(
                _verified(
                    pairs, sets, counts["shingles"] // _SHINGLES_PER_CELL + 1, percent
                ),
                folder,
            )
            if not edges.isEmpty():
                star_edges = contract_to_stars(
                    star_edges.union(edges), f"{folder}/stars-{step}"
                )
        members = members.join(star_edges.toDF("set_id", "root"), "set_id", "left")
        members = members.select(
            *_MEMBER_COLUMNS, coalesce("root", "set_id").alias("component")
        )


def _with_max_partner_size(sets: DataFrame, percent: int) -> DataFrame:
    """Add ``reach``, an upper bound on the size of a matching set, derived from the shingles unique to each set.

    This bound prunes pages that share a template but are not similar enough, without any pairwise comparison.
    """
    shingles = sets.select("set_id", explode("shingles").alias("shingle"))
    shingle_counts = shingles.groupBy("shingle").agg(
        F.min("set_id").alias("set_id"), F.count("*").alias("holders")
    )
    unique_counts = (
        shingle_counts.filter("holders = 1")
        .groupBy("set_id")
        .agg(F.count("*").alias("private"))
    )
    max_partner_size = expr(
        f"(size - coalesce(private, 0)) * {100 + percent} div {percent} - size"
    )
    return (
        sets.drop("shingles")
        .join(unique_counts, "set_id", "left")
        .withColumn("reach", max_partner_size)
    )


def _with_pivots(members: DataFrame, step: int) -> DataFrame:
    """Return the members of unresolved buckets that could still match there, adding ``is_pivot`` and ``slices``."""
    component_stats = members.groupBy("signature", "component").agg(
        F.count("*").alias("members"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.max(struct(col("reach") / col("size"), "set_id")).alias("typical"),
    )
    bucket_stats = component_stats.groupBy("signature").agg(
        F.sum("members").alias("members"),
        F.max(struct("members", "component")).alias("largest"),
        F.min("least_size").alias("least_size"),
        F.max("most_reach").alias("most_reach"),
        F.max("typical").alias("typical"),
    )
    num_outside_largest = col("members") - col("largest.members")
    # Sampling hashes only the set ID, so a set's pairs come up together across buckets and are verified once.
    is_sampled = hash_uniform(0, "set_id") * num_outside_largest < float(
        _PIVOT_GROWTH**step
    )
    is_pivot = (
        is_sampled & expr("component != largest.component")
        if step
        else expr("set_id = typical.set_id")
    )
    num_slices = ceil(col("members") / _SLICE_MEMBERS)
    return (
        lookup_join(
            members,
            bucket_stats.filter(num_outside_largest > 0),
            ["signature"],
            "inner",
        )
        .filter("size <= most_reach AND reach >= least_size")
        .select(
            *_MEMBER_COLUMNS,
            "component",
            is_pivot.alias("is_pivot"),
            num_slices.alias("slices"),
        )
    )


def _pairs(members: DataFrame, percent: int) -> DataFrame:
    """Return the distinct same-bucket (pivot, member) pairs that no bound prunes. Large buckets are salted."""
    pivots = members.filter("is_pivot").withColumn(
        "slice", explode(sequence(lit(0), col("slices") - 1))
    )
    salted_members = members.withColumn("slice", pmod(xxhash64("set_id"), "slices"))
    return (
        pivots.alias("a")
        .join(salted_members.alias("b"), ["signature", "slice"])
        .filter(
            "a.component != b.component AND (a.set_id < b.set_id OR NOT b.is_pivot)"
        )
        .filter(
            "a.size <= b.reach AND b.size <= a.reach AND (a.is_own_band OR b.is_own_band)"
        )
        .filter(
            f"greatest(a.proven, b.proven) * {100 + percent} <= (a.size + b.size) * {100 - percent}"
        )
        .selectExpr(
            "a.set_id AS pivot",
            "b.set_id AS other",
            "a.size + b.size AS sizes",
            "greatest(a.component, b.component) AS high",
            "least(a.component, b.component) AS low",
        )
        .distinct()
    )


def _verified(pairs: DataFrame, sets: DataFrame, cells: int, percent: int) -> DataFrame:
    """Return the component edges (``high``, ``low``) of the pairs that meet the similarity threshold.

    Pairs are hashed into ``cells`` groups, and each group receives a set only once for all its pairs.
    """
    pairs = pairs.withColumn("cell", pmod(xxhash64("other"), lit(cells)))
    cell_sets = pairs.select(
        col("cell").alias("place"), explode(array("pivot", "other")).alias("set_id")
    )
    cell_sets = cell_sets.distinct().join(sets.select("set_id", "shingles"), "set_id")
    # The rows are few but expensive to process, so repartition explicitly to stop AQE from coalescing partitions.
    tasks = min(shuffle_partitions(pairs.sparkSession), cells)
    lhs = pairs.repartition(tasks, "cell").groupBy("cell")
    rhs = cell_sets.repartition(tasks, "place").groupBy("place")
    verify = partial(_filter_similar_pairs, percent=percent)
    return (
        lhs.cogroup(rhs)
        .applyInArrow(lambda left, right: verify(left, right), "high long, low long")
        .distinct()
    )


def _filter_similar_pairs(pairs: pa.Table, sets: pa.Table, percent: int) -> pa.Table:
    pairs, sets = pairs.sort_by("pivot"), sets.sort_by("set_id")
    shingle_lists = sets["shingles"].combine_chunks()
    shingles = shingle_lists.flatten().to_numpy().view(np.uint64)
    sizes = shingle_lists.value_lengths().to_numpy()
    starts = lengths_to_offsets(sizes)
    pivots, others = (
        np.searchsorted(sets["set_id"].to_numpy(), pairs[side].to_numpy())
        for side in ("pivot", "other")
    )
    run_starts = np.flatnonzero(run_start_mask(pivots))
    intersection_sizes = []
    for pivot, partners in zip(pivots[run_starts], np.split(others, run_starts[1:])):
        pivot_shingles = shingles[starts[pivot] : starts[pivot + 1]]
        partner_shingles = shingles[concat_ranges(starts[partners], sizes[partners])]
        is_shared = (
            pivot_shingles.take(
                np.searchsorted(pivot_shingles, partner_shingles), mode="clip"
            )
            == partner_shingles
        )
        intersection_sizes.append(
            segment_sums(is_shared, lengths_to_offsets(sizes[partners]))
        )
    is_similar = (
        np.concatenate(intersection_sizes) * (100 + percent)
        >= pairs["sizes"].to_numpy() * percent
    )
    return pairs.select(["high", "low"]).filter(is_similar)
