"""Near-duplicate detection using exact, tiled comparison of SimHash fingerprints.

A tile holds distinct fingerprints with the same popcount. The Hamming distance between two fingerprints is at least
the difference of their popcounts, so only tiles whose popcounts are within the radius are paired. Each task compares a
pair of tiles with XOR and popcount, and emits a spanning forest instead of the full edge list.

Popcount pruning alone is still quadratic, so tiles are built within lanes: buckets of fingerprints that match on a
subset of bit fields. Near-duplicates differ in at most ``radius`` fields, and there is a lane mask for every choice of
the remaining fields, so no edge is missed (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). Masks use
more bits as the corpus grows to keep lanes close to the tile size: at radius 3, four masks handle up to a billion
fingerprints, and ten handle up to a few hundred billion.
"""

import math
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tieout.functions.text import quoted
from tieout.llm.frames import (
    document_key,
    require_range,
    shuffle_partitions,
    unused_prefix,
)
from tieout.llm.workers import (
    Batches,
    map_batches,
    map_column_batches,
    split_on_whitespace,
    text_bytes,
)
from tieout.operators.graph import contract_to_stars
from tieout.operators.joins import lookup_join
from tieout.storage import materialize, scratch_folder, store

_SEED = 42
_PIECE_BYTES = 2**18
_COMPARISONS_PER_CHUNK = 2**16


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, tile_rows: int = 8192
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``radius``.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (a 64-bit long) and ``component_id``, the minimum id
    in the group. Null and empty texts have fingerprint 0 and are matched normally. Rows with a null or duplicate id
    are still matched on their text; a group with only null ids has a null ``component_id``. Only ``doc_id`` and
    ``text`` are read, so other column names cannot collide. Empty input returns no rows.
    """
    members = _members(docs, shingle_words, radius, tile_rows)
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return lookup_join(members, component_ids, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, tile_rows: int = 8192
) -> DataFrame:
    """Keep exactly one row per ``simhash_groups`` group: the one with the smallest id, nulls last.

    Ties are broken by text hash, then by the remaining columns cast to strings. All columns are returned
    unchanged. Empty input returns no rows.
    """
    members = _members(docs, shingle_words, radius, tile_rows)
    first_member = F.min(struct(isnull("doc_id"), "doc_id", "text_hash")).alias("first")
    *key_cols, rank_col = (
        unused_prefix(docs) + name for name in ("id", "text", "rank")
    )
    canonical_keys = (
        members.groupBy("root")
        .agg(first_member)
        .select(xxhash64("first.doc_id"), "first.text_hash")
        .toDF(*key_cols)
    )

    # Hashes are never null, so the window and the join share the same keys and the texts are shuffled only once.
    keyed_docs = docs.withColumns(
        dict(zip(key_cols, (xxhash64("doc_id"), xxhash64("text"))))
    )
    tiebreakers = [
        col(quoted(name)).cast("string") for name in docs.columns if name != "text"
    ]
    ranked_docs = keyed_docs.withColumn(
        rank_col, row_number().over(Window.partitionBy(*key_cols).orderBy(*tiebreakers))
    )
    return (
        ranked_docs.filter(col(rank_col) == 1)
        .join(canonical_keys, key_cols)
        .drop(*key_cols, rank_col)
    )


def fingerprint(spark: SparkSession, shingle_words: int = 3) -> Column:
    """Compute the SimHash of the ``text`` column.

    ASCII letters are lowercased and words are split on ASCII whitespace. Each window of ``shingle_words`` words is
    joined with spaces and hashed with XXH64; a shorter text is one shingle. Each bit is set by strict majority vote.
    """
    require_range("shingle_words", shingle_words, 1)

    def fingerprint_batch(texts: pa.BinaryArray) -> pa.Int64Array:
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return map_column_batches(spark, fingerprint_batch, text_bytes(), "long")


def link_fingerprints(
    rows: DataFrame, radius: int, tile_rows: int, folder: str
) -> DataFrame:
    """Map each non-root ``fingerprint`` to its component's minimum, ``root``. Writes intermediates to ``folder``."""
    require_range("radius", radius, 0, 63)
    require_range("tile_rows", tile_rows, 1)
    # Exact duplicates share a fingerprint, so deduplicate first to compare each group only once.
    fingerprints, counts = store(
        rows.select("fingerprint").distinct(), f"{folder}/fingerprints"
    )
    tiles = materialize(
        _tiles(fingerprints, lane_masks(counts["rows"], radius, tile_rows), tile_rows),
        folder,
    )
    edges = map_batches(
        _tile_pairs(tiles, radius),
        partial(_link_tiles, radius=radius),
        "high long, low long",
    )
    return contract_to_stars(materialize(edges.distinct(), folder), folder).toDF(
        "fingerprint", "root"
    )


def lane_masks(count: int, radius: int, tile_rows: int) -> list[int]:
    """Return the lane bit masks that minimize the estimated comparisons for ``count`` fingerprints."""
    target_bits = math.log2(max(count / tile_rows, 1))

    def get_field_width(num_key_fields: int) -> int:
        return (
            min(
                math.ceil(target_bits / num_key_fields), 64 // (radius + num_key_fields)
            )
            if num_key_fields
            else 0
        )

    def estimate_comparisons(num_key_fields: int) -> float:
        return math.comb(radius + num_key_fields, num_key_fields) * max(
            count / 2 ** (num_key_fields * get_field_width(num_key_fields)), tile_rows
        )

    num_key_fields = min(range(64 - radius + 1), key=estimate_comparisons)
    field_width = get_field_width(num_key_fields)
    field_masks = [
        (2**field_width - 1) << (i * field_width)
        for i in range(radius + num_key_fields)
    ]
    return (
        np.array(list(map(sum, combinations(field_masks, num_key_fields))), np.uint64)
        .view(np.int64)
        .tolist()
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in split_on_whitespace(text, _PIECE_BYTES):
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk.lower().split()
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    if words and not num_shingles:
        return int(np.uint64(xxh64_intdigest(b" ".join(words), _SEED)).view(np.int64))
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def _members(
    docs: DataFrame, shingle_words: int, radius: int, tile_rows: int
) -> DataFrame:
    """Return each row's document key, ``fingerprint`` and ``root``, the minimum fingerprint in its component."""
    spark = docs.sparkSession
    key_cols = (expr.alias(name) for name, expr in document_key().items())
    with scratch_folder(spark) as folder:
        fingerprints = materialize(
            docs.select(
                *key_cols, fingerprint(spark, shingle_words).alias("fingerprint")
            ),
            folder,
        )
        roots = link_fingerprints(fingerprints, radius, tile_rows, folder)
        return materialize(
            lookup_join(fingerprints, roots, ["fingerprint"]).withColumn(
                "root", coalesce("root", "fingerprint")
            )
        )


def _tiles(fingerprints: DataFrame, masks: list[int], tile_rows: int) -> DataFrame:
    """Bucket distinct fingerprints by lane and popcount, then split buckets into ``parts`` sized by ``tile_rows``."""
    bucket_cols = ["mask", "lane", "population"]
    bucketed = fingerprints.withColumn("mask", explode(lit(masks).cast("array<long>")))
    bucketed = bucketed.withColumns(
        {"lane": F.expr("fingerprint & mask"), "population": bit_count("fingerprint")}
    )
    part_counts = bucketed.groupBy(*bucket_cols).agg(
        ceil(F.count("*") / tile_rows).alias("parts")
    )
    bucketed = lookup_join(bucketed, part_counts, bucket_cols).withColumn(
        "part", pmod(xxhash64("fingerprint"), "parts")
    )
    tiles = bucketed.groupBy(*bucket_cols, "part", "parts").agg(
        collect_list("fingerprint").alias("fingerprints")
    )
    return tiles.select(
        struct(*bucket_cols, "part").alias("tile"), "parts", "fingerprints"
    )


def _tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Pair each tile (``left``) with itself and every later tile in its lane whose popcount is within ``radius``."""
    buckets = tiles.filter("tile.part = 0").select(
        "tile.mask", "tile.lane", "tile.population", "parts"
    )
    candidate_popcount = explode(
        sequence("tile.population", col("tile.population") + radius)
    ).alias("population")
    pairs = tiles.select("tile", "tile.mask", "tile.lane", candidate_popcount).join(
        buckets, ["mask", "lane", "population"]
    )
    pairs = pairs.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
    pairs = pairs.select(
        "tile", struct("mask", "lane", "population", "part").alias("other")
    ).filter("tile <= other")
    pairs = pairs.join(tiles.select("tile", col("fingerprints").alias("left")), "tile")
    # There are few rows but each is expensive, so repartition explicitly to stop AQE from coalescing partitions.
    pairs = pairs.repartition(shuffle_partitions(tiles.sparkSession), "other")
    right_tiles = tiles.select(
        col("tile").alias("other"), col("fingerprints").alias("right")
    )
    return pairs.join(right_tiles, "other").select("left", "right")


def _link_tiles(batches: Batches, radius: int) -> Batches:
    for batch in batches:
        pairs = zip(batch["left"], batch["right"])
        forests = [
            _spanning_links(left.values.to_numpy(), right.values.to_numpy(), radius)
            for left, right in pairs
        ]
        high, low = np.hstack([np.zeros((2, 0), np.int64), *forests])
        yield pa.record_batch({"high": high, "low": low})


def _spanning_links(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Return a tile pair's spanning forest as a 2 x N array: non-root fingerprints and their component minimums."""
    nodes = parents = np.zeros(0, np.int64)
    chunk_size = max(_COMPARISONS_PER_CHUNK // len(right), 1)
    for start in range(0, len(left), chunk_size):
        chunk = left[start : start + chunk_size]
        distances = np.bitwise_count((chunk[:, None] ^ right).view(np.uint64))
        # Subtracting 1 wraps a distance of 0 to 255, which excludes self-matches.
        left_idx, right_idx = np.divmod(
            np.flatnonzero(distances - np.uint8(1) < radius), len(right)
        )
        if len(left_idx):
            if not len(nodes):
                nodes = np.union1d(left, right)
                parents = np.arange(len(nodes))
            _union_trees(
                parents,
                np.searchsorted(nodes, chunk[left_idx]),
                np.searchsorted(nodes, right[right_idx]),
            )
    return np.array([nodes, nodes[parents]])[:, nodes != nodes[parents]]


def _union_trees(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a union-find forest in place, compressing paths so each node points to its tree's minimum."""
    while (roots_differ := parents[left] != parents[right]).any():
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while (parents[parents] != parents).any():
            parents[:] = parents[parents]
