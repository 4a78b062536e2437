"""Exact Jaccard similarity self-join of documents on word shingles, and the resulting connected components.

1. Deduplicate texts into one shingle set each, and compute each set's PartEnum signatures (``tieout.llm.partenum``).
2. Find the few signatures that occur more than once with a single shuffle of packed blocks, and count them.
3. Prune sets that cannot have a match (most of them). Assign the rest to the buckets of their rarest signatures.
4. Connect the sets in each bucket with ``tieout.llm.bucket_linking``, verifying every link against their shingles.
   When the pairs themselves are needed, ``tieout.llm.link_listing`` enumerates them all instead.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
    xxhash64,
)

from tieout.llm.arrays import (
    balanced_slices,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from tieout.llm.bucket_linking import link_buckets
from tieout.llm.frames import require_range, shuffle_partitions
from tieout.llm.link_listing import find_similar_pairs
from tieout.llm.partenum import PartEnum
from tieout.llm.shingles import shingle_sets
from tieout.llm.workers import Batches, map_batches, text_bytes
from tieout.operators.joins import lookup_join
from tieout.storage import materialize, scratch_folder, eager_shuffle_cleanup, store

# Texts are keyed by a 128-bit hash, since 64-bit hashes would collide across billions of texts.
_TEXT_KEY_COLUMNS = ["text_hash", "text_check"]

_CHUNK_BYTES = 2**19
_SHARD_TEXT_BYTES = 2**23
_MAX_BUFFERED_SIGNATURES = 2**20
_FAN_OUT = 1024

_BLOCK_SCHEMA = "target long, entries binary"
_PROFILE_SCHEMA = (
    "set_id long, size long, shingles array<long>, "
    "buckets array<struct<signature: long, proven: long, is_own_band: boolean>>"
)


class SimilarityJoinResult(NamedTuple):
    """Similarity join output: ``links`` between distinct texts, and ``members`` mapping documents to those texts.

    * ``members``: one row per input row, with ``doc_id``, ``text_id``, ``n_shingles``, ``representative_id`` (the
      minimum id with the same text) and ``n_links`` (the number of other similar rows, including exact duplicates).
    * ``links``: one row per similar pair of texts, with ``text_id`` and ``other_text_id``, their representatives
      ``doc_id`` and ``other_id`` (smaller first), and the intersection and union sizes ``n_common`` and ``n_union``.

    ``text_id`` is an arbitrary surrogate key that distinguishes texts even if document ids are null or duplicated.
    """

    members: DataFrame
    links: DataFrame


def jaccard_groups(
    docs: DataFrame, shingle_words: int = 5, scheme: PartEnum = PartEnum()
) -> DataFrame:
    """Group documents into connected components, linking pairs whose Jaccard similarity meets the scheme's threshold.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (distinct count) and ``component_id``, the minimum id in
    its component. ASCII letters are lowercased, words are split on ASCII whitespace, and a text with fewer than
    ``shingle_words`` words is one shingle. Shingles are compared by 64-bit hash. The threshold is inclusive, and no
    link is lost regardless of how many documents share a text or passage.

    A null text or one without words has no shingles and matches nothing, not even its duplicates. Rows with a null or
    duplicate id are still matched by text; a component with only null ids has a null ``component_id``. Only ``doc_id``
    and ``text`` are read, so other columns cannot cause name collisions. Empty input produces no rows.
    """
    with scratch_folder(docs.sparkSession) as folder, eager_shuffle_cleanup(
        docs.sparkSession
    ):
        doc_keys_df, sets_df, profiles_df = _build_bucket_tables(
            docs, shingle_words, scheme, folder
        )
        roots_df = link_buckets(
            profiles_df.filter(size("buckets") > 0), scheme.percent, folder
        )

        components_df = sets_df.join(
            profiles_df.select("set_id", "size"), "set_id"
        ).join(roots_df, "set_id", "left")
        components_df = components_df.select(
            *_TEXT_KEY_COLUMNS, "size", coalesce("root", "set_id").alias("root")
        )
        members_df = materialize(
            lookup_join(doc_keys_df, components_df, _TEXT_KEY_COLUMNS).select(
                "doc_id", "size", "root"
            )
        )
    grouped_df = lookup_join(
        members_df,
        members_df.groupBy("root").agg(F.min("doc_id").alias("least")),
        ["root"],
    )
    return grouped_df.selectExpr(
        "doc_id", "size AS n_shingles", "if(size = 0, doc_id, least) AS component_id"
    )


def jaccard_links(
    docs: DataFrame, shingle_words: int = 5, scheme: PartEnum = PartEnum()
) -> SimilarityJoinResult:
    """Find all pairs of distinct texts that meet the scheme's similarity threshold, and count each document's links.

    Shingling, the threshold and edge cases follow ``jaccard_groups``: a text without words has no links, and empty
    input produces two empty DataFrames. Exact duplicates are never paired, but near-duplicates are, so the output grows
    quadratically with the size of a near-duplicate cluster. ``jaccard_groups`` avoids that cost.
    """
    with scratch_folder(docs.sparkSession) as folder, eager_shuffle_cleanup(
        docs.sparkSession
    ):
        doc_keys_df, sets_df, profiles_df = _build_bucket_tables(
            docs, shingle_words, scheme, folder
        )
        doc_counts_df = doc_keys_df.groupBy(_TEXT_KEY_COLUMNS).agg(
            F.min("doc_id").alias("least"), F.count("*").alias("copies")
        )
        texts_df = materialize(
            sets_df.join(doc_counts_df, _TEXT_KEY_COLUMNS).join(
                profiles_df.select("set_id", "size"), "set_id"
            ),
            folder,
        )

        links_df = materialize(
            find_similar_pairs(
                profiles_df.filter(size("buckets") > 0), scheme.percent, folder
            ),
            folder,
        )
        endpoints_df = texts_df.select("set_id", struct("least", "set_id", "copies"))
        for join_key, endpoint_col in (("set_id", "one"), ("other_set_id", "other")):
            links_df = lookup_join(
                links_df, endpoints_df.toDF(join_key, endpoint_col), [join_key]
            )
        links_df = materialize(
            links_df.selectExpr(
                "least(one, other) a", "greatest(one, other) b", "n_common", "n_union"
            )
        )

        directed_df = links_df.selectExpr(
            "stack(2, a.set_id, b.copies, b.set_id, a.copies) AS (set_id, partners)"
        )
        link_counts_df = texts_df.join(
            directed_df.groupBy("set_id").agg(F.sum("partners").alias("partners")),
            "set_id",
            "left",
        )
        member_exprs = (
            "set_id AS text_id",
            "size AS n_shingles",
            "least AS representative_id",
        )
        n_links = "if(size = 0, 0, copies - 1 + nvl(partners, 0)) AS n_links"
        members_df = materialize(
            lookup_join(
                doc_keys_df.drop("bytes"), link_counts_df, _TEXT_KEY_COLUMNS
            ).selectExpr("doc_id", *member_exprs, n_links)
        )
    pair_exprs = (
        "a.set_id AS text_id",
        "b.set_id AS other_text_id",
        "a.least AS doc_id",
        "b.least AS other_id",
    )
    return SimilarityJoinResult(
        members_df, links_df.selectExpr(*pair_exprs, "n_common", "n_union")
    )


def _build_bucket_tables(
    docs: DataFrame, shingle_words: int, scheme: PartEnum, folder: str
) -> tuple[DataFrame, ...]:
    """Materialize three tables: each document's text key, each distinct text's ``set_id``, and each set's profile."""
    require_range("shingle_words", shingle_words, 1)
    texts_df = docs.select("doc_id", text_bytes().alias("text"))
    texts_df = texts_df.withColumns(
        {
            name: xxhash64(lit(seed), "text")
            for seed, name in enumerate(_TEXT_KEY_COLUMNS)
        }
    )
    deduped_df = texts_df.drop("doc_id").dropDuplicates(_TEXT_KEY_COLUMNS)
    doc_keys_df = materialize(
        texts_df.select(
            "doc_id", *_TEXT_KEY_COLUMNS, octet_length("text").alias("bytes")
        ),
        folder,
    )
    sets_df = (
        doc_keys_df.drop("doc_id")
        .distinct()
        .withColumn("set_id", monotonically_increasing_id())
    )
    sets_df, metrics = store(
        sets_df, f"{folder}/sets", measures={"bytes": "coalesce(sum(bytes), 0)"}
    )

    shards = metrics["bytes"] // _SHARD_TEXT_BYTES + 1
    shared_df = materialize(
        _find_shared_signatures(
            deduped_df.join(sets_df, _TEXT_KEY_COLUMNS), shingle_words, scheme, shards
        ),
        folder,
    )
    counts_df = lookup_join(
        shared_df, shared_df.groupBy("signature").count(), ["signature"]
    )
    set_signatures_df = counts_df.groupBy("set_id").agg(
        collect_list(struct("signature", "count")).alias("shared")
    )
    set_signatures_df = materialize(
        sets_df.join(set_signatures_df, "set_id", "left"), folder
    )

    build_profiles = partial(
        _build_set_profiles, shingle_words=shingle_words, scheme=scheme
    )
    enriched_df = deduped_df.join(set_signatures_df, _TEXT_KEY_COLUMNS).select(
        "set_id", "text", "shared"
    )
    return (
        doc_keys_df,
        sets_df,
        materialize(map_batches(enriched_df, build_profiles, _PROFILE_SCHEMA), folder),
    )


def _find_shared_signatures(
    texts: DataFrame, shingle_words: int, scheme: PartEnum, shards: int
) -> DataFrame:
    """Return ``set_id`` and ``signature`` for the signatures that occur more than once.

    A text has about one signature per word. One row per signature would be several times the size of the corpus, so
    signatures are shuffled in packed blocks. A task builds a bounded number of blocks at once; if there are more shards
    than that, the blocks are routed through intermediate shuffle stages.
    """
    n_partitions = max(
        min(shuffle_partitions(texts.sparkSession), 4 * shards), math.ceil(shards / 32)
    )
    widths = [1]
    while widths[0] * _FAN_OUT < shards:
        widths.insert(0, widths[0] * _FAN_OUT)

    def group_by_target(blocks_df: DataFrame) -> GroupedData:
        return blocks_df.repartition(n_partitions, "target").groupBy("target")

    def add_shuffle_stage(blocks_df: DataFrame, width: int) -> DataFrame:
        def repartition_blocks(group: pa.Table) -> pa.Table:
            return pa.table(
                _partition_into_blocks(
                    _deserialize_entries(group), group["target"][0].as_py(), width
                )
            )

        return group_by_target(blocks_df).applyInArrow(
            repartition_blocks, _BLOCK_SCHEMA
        )

    # Sort for determinism, so that a task retried after executor loss emits exactly the same blocks.
    sorted_df = texts.sortWithinPartitions(*_TEXT_KEY_COLUMNS).select("set_id", "text")
    emit_blocks = partial(
        _emit_signature_blocks,
        shingle_words=shingle_words,
        scheme=scheme,
        shards=shards,
        width=widths[0],
    )
    blocks_df = reduce(
        add_shuffle_stage,
        widths[1:],
        map_batches(sorted_df, emit_blocks, _BLOCK_SCHEMA),
    )
    return group_by_target(blocks_df).applyInArrow(
        _find_duplicate_signatures, "set_id long, signature long"
    )


def _iter_shingle_chunks(
    batches: Batches, shingle_words: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield chunks of rows with their shingle hashes and the per-row offsets into those hashes."""
    for batch in batches:
        for row_slice in balanced_slices(
            pc.binary_length(batch["text"]).to_numpy(), _CHUNK_BYTES
        ):
            yield batch[row_slice], *shingle_sets(
                batch["text"][row_slice], shingle_words
            )


def _emit_signature_blocks(
    batches: Batches, shingle_words: int, scheme: PartEnum, shards: int, width: int
) -> Batches:
    def iter_entries() -> Iterator[np.ndarray]:
        for chunk, hashes, offsets in _iter_shingle_chunks(batches, shingle_words):
            signatures = scheme.signatures(hashes, offsets)
            set_ids = chunk["set_id"].to_numpy()[signatures.placements.sets]
            yield np.array([set_ids[signatures.placed()], signatures.values])

    for buffer in _buffer_entries(iter_entries()):
        # Signatures repeated within the buffer are already known duplicates, so salt them and send only one sentinel
        # (set id -1) to the unsalted shard. This spreads a hot signature, say one in a third of the corpus, over all
        # shards.
        is_duplicate = _is_duplicate(buffer[1])
        salt = zlib.crc32(buffer[:, 0].tobytes())
        sentinels = np.unique(buffer[1, is_duplicate])
        shard_ids = np.r_[buffer[1] + is_duplicate * salt, sentinels] % shards
        yield _partition_into_blocks(
            np.vstack(
                [
                    np.hstack([buffer, [np.full_like(sentinels, -1), sentinels]]),
                    shard_ids,
                ]
            ),
            salt,
            width,
        )


def _partition_into_blocks(
    entries: np.ndarray, salt: int, width: int
) -> pa.RecordBatch:
    """Pack (set id, signature, shard) entries into one block per range of ``width`` shards.

    Each block targets one shard in its range, selected by ``salt``.
    """
    range_ids = entries[2] // width
    order = np.argsort(
        range_ids.astype(np.min_scalar_type(range_ids.max())), kind="stable"
    )
    block_starts = np.flatnonzero(run_start_mask(range_ids[order]))
    blocks = [
        _serialize_entries(entries.take(indices, axis=1))
        for indices in np.split(order, block_starts[1:])
    ]
    return pa.record_batch(
        {
            "target": range_ids[order[block_starts]] * width + salt % width,
            "entries": blocks,
        }
    )


def _buffer_entries(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += chunk.shape[1]
        if count >= _MAX_BUFFERED_SIGNATURES:
            yield from np.array_split(
                np.hstack(buffer), count // _MAX_BUFFERED_SIGNATURES, axis=1
            )
            buffer, count = [], 0
    if count:
        yield np.hstack(buffer)


def _find_duplicate_signatures(blocks: pa.Table) -> pa.Table:
    set_ids, signatures, _ = _deserialize_entries(blocks)
    is_shared = _is_duplicate(signatures) & (set_ids >= 0)
    return pa.table({"set_id": set_ids[is_shared], "signature": signatures[is_shared]})


def _is_duplicate(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    duplicates = pa.array(sorted_values[~run_start_mask(sorted_values)])
    return pc.is_in(pa.array(values), duplicates).to_numpy(zero_copy_only=False)


def _serialize_entries(entries: np.ndarray) -> bytes:
    """Byte-shuffle and compress int64 rows, so that bytes shared by adjacent values take almost no space."""
    return zstandard.compress(
        entries.view(np.uint8).reshape(3, -1, 8).transpose(0, 2, 1).tobytes(), 1
    )


def _deserialize_entries(blocks: pa.Table) -> np.ndarray:
    buffers = (
        np.frombuffer(zstandard.decompress(block.as_buffer()), np.uint8)
        for block in blocks["entries"]
    )
    return np.hstack(
        [
            buffer.reshape(3, 8, -1).transpose(0, 2, 1).copy().view(np.int64)[:, :, 0]
            for buffer in buffers
        ]
    )


def _build_set_profiles(
    batches: Batches, shingle_words: int, scheme: PartEnum
) -> Batches:
    """Yield each set's size and buckets, including its shingles only if it is in at least one bucket."""
    for chunk, hashes, offsets in _iter_shingle_chunks(batches, shingle_words):
        signatures, (shared_signatures, counts) = (
            scheme.signatures(hashes, offsets),
            chunk["shared"].flatten().flatten(),
        )
        frequencies = (
            counts.take(pc.index_in(pa.array(signatures.values), shared_signatures))
            .fill_null(1)
            .to_numpy()
        )
        selected, proven = scheme.rarest(signatures, frequencies)
        placement_idx = signatures.placed()[selected]
        placements = signatures.placements
        fields = {
            "signature": signatures.values[selected],
            "proven": proven,
            "is_own_band": placements.is_own[placement_idx],
        }
        n_buckets = np.bincount(placements.sets[placement_idx], minlength=len(chunk))
        n_shingles = np.diff(offsets) * (n_buckets > 0)
        shingles = hashes.view(np.int64)[concat_ranges(offsets[:-1], n_shingles)]
        yield pa.record_batch(
            {
                "set_id": chunk["set_id"],
                "size": np.diff(offsets),
                "shingles": pa.ListArray.from_arrays(
                    lengths_to_offsets(n_shingles), shingles
                ),
                "buckets": pa.ListArray.from_arrays(
                    lengths_to_offsets(n_buckets),
                    pa.record_batch(fields).to_struct_array(),
                ),
            }
        )
