"""Cross-document substring deduplication using suffix arrays over a prefix-free parse.

Texts are split into phrases (``tieout.llm.prefix_free``), which are partitioned by trigger into shards of a few
megabytes. Each shard's suffixes are sorted independently. Comparing bytes rather than hashes makes the result exact.

Phrases are shuffled in compressed blocks. Each task has a limited fan-out, so very large shard counts require two or
three shuffle stages. Phrases are deduplicated before every shuffle, so each chunk within a task emits a passage only
once, regardless of how often it occurs.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    isnotnull,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tieout.llm.arrays import (
    from_binary,
    merge_spans,
    lengths_to_offsets,
    segment_ids,
    run_start_mask,
    segment_sums,
    to_binary,
)
from tieout.llm.frames import (
    require_range,
    shuffle_partitions,
    hash_uniform,
    unused_prefix,
    null_safe_join,
    with_struct_fields,
)
from tieout.llm.prefix_free import (
    LOCATION_DTYPE,
    Parse,
    PrefixFreeParser,
    deduplicate_contexts,
    find_repeated_locations,
)
from tieout.llm.workers import Batches, map_batches, map_column_batches, text_bytes
from tieout.storage import materialize, eager_shuffle_cleanup

_BLOCK_SCHEMA = "target long, origin long, phrases binary, places binary"
_RESULT_SCHEMA = (
    "removed_spans array<struct<start: long, end: long>>, kept_bytes binary"
)

_PHRASES_PER_CHUNK = 2**18
_SHARDS_PER_TASK = 16
_HOT_TRIGGER_SAMPLE_COUNT = 64
_MAX_HOT_TRIGGERS = 2**20


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    trigger_bytes: int = 16,
    shard_bytes: int = 2**21,
    fan_out: int = 1024,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs in a document with a smaller id.

    Substrings are matched as UTF-8 bytes against the original input and never cross documents. Adds
    ``removed_spans``, the maximal removed ranges as ``start`` and ``end`` byte offsets, and ``kept_bytes``, the
    remaining bytes. ``text`` is replaced by those bytes, dropping any character split by a span boundary.

    All rows are returned. A null text stays null and has no bytes. Rows that share an id are not deduplicated against
    each other, and rows with a null id are excluded from matching. Existing columns with an output column's name are
    overwritten. Empty input returns no rows.

    The other parameters only affect performance. ``shard_bytes`` is the target text size per shard, and ``fan_out`` is
    the number of blocks a task builds at once. Longer triggers reduce skew but produce more, shorter phrases.
    """
    require_range("min_bytes", min_bytes, 2, 10_000)
    require_range("trigger_bytes", trigger_bytes, 1)
    require_range("fan_out", fan_out, 2)
    spark = docs.sparkSession
    doc_id = col("doc_id").cast("long")
    # Adding a text hash to the key increases shuffle size by 20%, so do it only when there are duplicate ids.
    ids_are_unique = (
        docs.select(doc_id)
        .dropna()
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    join_keys = {
        "doc_id": doc_id,
        "variant": lit(0).cast("long") if ids_are_unique else xxhash64("text"),
    }
    texts = docs.select(
        *(expr.alias(name) for name, expr in join_keys.items()),
        text_bytes().alias("text"),
    ).dropna()

    parser = fit_parser(
        texts, PrefixFreeParser(min_bytes, min(trigger_bytes, min_bytes)), shard_bytes
    )
    spans_col = unused_prefix(docs)
    with eager_shuffle_cleanup(spark):
        spans = _find_repeated_spans(texts, parser, fan_out)
        spans = materialize(
            spans.groupBy(*join_keys).agg(collect_list("span").alias(spans_col))
        )

    inputs = struct(
        text_bytes().alias("text"),
        coalesce(spans_col, array().cast("array<long>")).alias("spans"),
    )
    deduplicated = with_struct_fields(
        null_safe_join(docs, join_keys, spans),
        map_column_batches(spark, _remove_spans, inputs, _RESULT_SCHEMA),
    ).drop(spans_col)
    decoded_text = map_column_batches(
        spark, _decode_utf8_lossy, col("kept_bytes"), "string"
    )
    return deduplicated.withColumn("text", when(isnotnull("text"), decoded_text))


def fit_parser(
    texts: DataFrame, parser: PrefixFreeParser, shard_bytes: int
) -> PrefixFreeParser:
    """Choose the shard count and sample the documents for hot triggers, which would each fill over half a shard.

    The hot trigger list is capped. Missing a hot trigger only makes its shard larger.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_shards = max(
        math.ceil(total_bytes / shard_bytes),
        min(shuffle_partitions(texts.sparkSession), total_bytes // 2**14),
        1,
    )
    phrases_per_shard = 2 * shard_bytes / (parser.depth - parser.trigger_bytes + 2)
    sample_rate = min(_HOT_TRIGGER_SAMPLE_COUNT / (phrases_per_shard / 2), 1.0)

    def extract_contexts(batches: Batches) -> Batches:
        for batch in batches:
            for parse, triggers in parser.parse(batch):
                yield pa.record_batch(
                    {"trigger": triggers.view(np.int64), "context": parse.contexts}
                )

    sample = texts.filter(hash_uniform(0, "doc_id", "variant") < sample_rate)
    trigger_counts = (
        map_batches(sample, extract_contexts, "trigger long, context binary")
        .distinct()
        .groupBy("trigger")
        .count()
    )
    hot_triggers = trigger_counts.filter(
        col("count") >= sample_rate * phrases_per_shard / 2
    ).orderBy(desc("count"), "trigger")
    hot_triggers = (
        hot_triggers.limit(_MAX_HOT_TRIGGERS)
        .select("trigger")
        .toArrow()["trigger"]
        .to_numpy()
    )
    return replace(
        parser, shards=num_shards, hot_triggers=np.sort(hot_triggers.view(np.uint64))
    )


def _find_repeated_spans(
    texts: DataFrame, parser: PrefixFreeParser, fan_out: int
) -> DataFrame:
    """Return ``doc_id``, ``variant`` and ``span``, a duplicate byte range packed as ``start << 32 | end``."""
    widths = [1]
    while widths[0] * fan_out < parser.shards:
        widths.insert(0, widths[0] * fan_out)
    num_partitions = max(
        min(shuffle_partitions(texts.sparkSession), parser.shards),
        parser.shards // _SHARDS_PER_TASK,
    )

    # Block routing depends on input order. Sorting makes that order deterministic, so a task retried after
    # executor loss produces exactly the same shuffle output.
    def shuffle_by_target(blocks: DataFrame) -> DataFrame:
        partition_id = (col("target") % num_partitions).cast("int")
        return blocks.repartitionById(
            num_partitions, partition_id
        ).sortWithinPartitions("target", "origin")

    texts = texts.sortWithinPartitions("doc_id", "variant")
    blocks = shuffle_by_target(
        map_batches(
            texts,
            partial(_emit_phrase_blocks, parser=parser, width=widths[0]),
            _BLOCK_SCHEMA,
        )
    )
    for width in widths[1:]:
        blocks = shuffle_by_target(
            map_batches(
                blocks,
                partial(_repartition_blocks, depth=parser.depth, width=width),
                _BLOCK_SCHEMA,
            )
        )
    return map_batches(
        blocks,
        partial(_sort_shards, parser=parser),
        "doc_id long, variant long, span long",
    )


def _emit_phrase_blocks(
    batches: Batches, parser: PrefixFreeParser, width: int
) -> Batches:
    return _partition_into_blocks(
        (parse for batch in batches for parse, _ in parser.parse(batch)),
        parser.depth,
        width,
    )


def _repartition_blocks(batches: Batches, depth: int, width: int) -> Batches:
    for parts in _unpack_blocks_by_target(batches):
        yield from _partition_into_blocks(parts, depth, width)


def _sort_shards(batches: Batches, parser: PrefixFreeParser) -> Batches:
    for parts in _unpack_blocks_by_target(batches):
        accumulated = None
        # Deduplicate incrementally so memory scales with a shard's distinct contexts rather than total occurrences.
        for chunk in _coalesce_parts(parts):
            if accumulated is not None:
                chunk = deduplicate_contexts(
                    Parse.concatenate([accumulated, chunk]), parser.depth
                )
                is_unresolved = chunk.places["size"] > 0
                yield _to_span_batch(chunk.places[~is_unresolved])
                chunk = chunk.take(np.flatnonzero(is_unresolved))
            accumulated = chunk
        yield _to_span_batch(
            find_repeated_locations(accumulated, parser.depth, parser.trigger_bytes)
        )


def _to_span_batch(locations: np.ndarray) -> pa.RecordBatch:
    starts = locations["start"].astype(np.int64)
    spans = starts << 32 | starts + locations["length"]
    return pa.record_batch(
        {
            "doc_id": locations["doc_id"].copy(),
            "variant": locations["variant"].copy(),
            "span": spans,
        }
    )


def _coalesce_parts(parts: Iterable[Parse]) -> Iterator[Parse]:
    """Coalesce small parts into chunks with a bounded number of phrases."""
    buffer, num_phrases = [], 0
    for part in parts:
        buffer.append(part)
        num_phrases += len(part.places)
        if num_phrases >= _PHRASES_PER_CHUNK:
            chunk = Parse.concatenate(buffer)
            buffer = []
            num_phrases = 0
            yield chunk
    if num_phrases:
        yield Parse.concatenate(buffer)


def _partition_into_blocks(parts: Iterable[Parse], depth: int, width: int) -> Batches:
    """Pack each chunk into one block per range of ``width`` shards, salting each range across ``width`` targets."""
    compressor = zstandard.ZstdCompressor(level=1)
    for origin, chunk in enumerate(
        _coalesce_parts(parts), TaskContext.get().partitionId() << 32
    ):
        salt = xxh64_intdigest(origin.to_bytes(8)) % width
        chunk = deduplicate_contexts(chunk, depth)
        chunk = chunk.take(np.argsort(chunk.places["shard"] // width, kind="stable"))
        targets = chunk.places["shard"].astype(np.int64) // width * width + salt
        data, offsets = from_binary(chunk.contexts)
        # Transpose the location records into byte planes, which compress much better.
        byte_planes = chunk.places.view(np.uint8).reshape(-1, LOCATION_DTYPE.itemsize).T
        block_starts = np.flatnonzero(run_start_mask(targets))
        block_ranges = list(pairwise([*block_starts, len(targets)]))
        phrases = [
            compressor.compress(data[offsets[start] : offsets[stop]])
            for start, stop in block_ranges
        ]
        locations = [
            compressor.compress(byte_planes[:, start:stop].tobytes())
            for start, stop in block_ranges
        ]
        origins = np.full(len(block_ranges), origin)
        yield pa.record_batch(
            {
                "target": targets[block_starts],
                "origin": origins,
                "phrases": phrases,
                "places": locations,
            }
        )


def _unpack_blocks_by_target(batches: Batches) -> Iterator[Iterator[Parse]]:
    """Return one iterator of decompressed blocks per target."""
    decompress = zstandard.ZstdDecompressor().decompress

    def unpack_block(block: dict) -> Parse:
        byte_planes = np.frombuffer(decompress(block["places"]), np.uint8).reshape(
            LOCATION_DTYPE.itemsize, -1
        )
        locations = byte_planes.T.ravel().view(LOCATION_DTYPE)
        data = np.frombuffer(decompress(block["phrases"]), np.uint8)
        return Parse(to_binary(data, lengths_to_offsets(locations["size"])), locations)

    blocks = (block for batch in batches for block in batch.to_pylist())
    return (
        map(unpack_block, group)
        for _, group in groupby(blocks, lambda block: block["target"])
    )


def _remove_spans(inputs: pa.StructArray) -> pa.StructArray:
    """Merge each text's overlapping spans and remove the bytes they cover."""
    data, offsets = from_binary(inputs.field("text").cast(pa.binary()))
    spans = inputs.field("spans")
    row_ids = segment_ids(spans.value_lengths().to_numpy())
    spans = spans.flatten().to_numpy()
    spans = spans[np.argsort(offsets[row_ids] + (spans >> 32))]
    first_spans, ends = merge_spans(
        run_start_mask(row_ids), spans >> 32, spans & (2**32 - 1)
    )
    row_ids = row_ids[first_spans]
    starts = spans[first_spans] >> 32

    boundaries = np.r_[
        0, (np.c_[starts, ends] + offsets[row_ids, None]).ravel(), len(data)
    ]
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = lengths_to_offsets(np.bincount(row_ids, minlength=len(inputs)))
    kept_bytes = to_binary(
        data[keep_mask],
        offsets - lengths_to_offsets(segment_sums(ends - starts, span_offsets)),
    )
    removed_spans = pa.ListArray.from_arrays(
        span_offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    )
    return pa.StructArray.from_arrays(
        [removed_spans, kept_bytes], ["removed_spans", "kept_bytes"]
    )


def _decode_utf8_lossy(values: pa.BinaryArray) -> pa.StringArray:
    return pa.array(
        [value.decode(errors="ignore") for value in values.to_pylist()], pa.string()
    )
