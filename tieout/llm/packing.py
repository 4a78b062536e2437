"""Pack documents into training sequences that follow a target source mixture.

Windows are filled by deficit round-robin scheduling. Each source is a queue of packets, where a packet is a document or
an evenly sized chunk of a long one. Each round distributes one window of credit among the non-empty queues. A queue
emits the packets its deficit covers and carries the remainder into the next round. A small source may therefore skip
some windows, but it stays within one packet of its target share regardless of the number of sources.

A packet's due time is derived from its token offset in its own queue. All packets can therefore be positioned with two
running totals, deficits carry across partitions as they do across windows, and no task waits for another.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    isnull,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tieout.llm.arrays import (
    balanced_slices,
    from_binary,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
    to_binary,
)
from tieout.llm.encoded import encode_documents
from tieout.llm.frames import (
    require_range,
    token_offset_in_group,
    hash_uniform,
    with_token_offsets,
)
from tieout.llm.workers import Batches, map_batches
from tieout.operators.joins import lookup_join
from tieout.storage import materialize, scratch_folder

_PIECE_SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_IDS_PER_BATCH = 2**20


def pack_documents(
    docs: DataFrame,
    end_id: int,
    window_tokens: int = 2048,
    weights: Mapping[str | None, float] | None = None,
    tokenizer_path: str | None = None,
    position: Column | None = None,
    quantum: int | None = None,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split them into pieces that fill windows without gaps.

    Returns one row per piece: ``doc_id``, ``source``, ``start`` and ``length`` within the document, ``doc_tokens``,
    ``sequence_id``, ``offset`` within the sequence, and ``ids`` (little-endian uint32). Every token belongs to
    exactly one piece, and only the last sequence can be short.

    ``weights`` gives each source's target share; the default is its share of all tokens, so no queue is exhausted
    early. Sources without a weight are packed last. A packet has at most ``quantum`` tokens, by default half a window:
    smaller values keep each window closer to the target mixture, and larger values keep longer contexts intact. Each
    queue is ordered by ``position``, a value uniformly distributed from 0 to 1 that defaults to a document hash.
    The result does not depend on how the input is partitioned.

    Each row is packed separately, even if its id is null or duplicated. A null or empty text yields only ``end_id``.
    Null is treated as a regular source. Other columns are read only by ``position``. Empty input produces empty output.
    """
    quantum = -(-window_tokens // 2) if quantum is None else quantum
    require_range("end_id", end_id, 0, 2**32 - 1)
    require_range("window_tokens", window_tokens, 1)
    require_range("quantum", quantum, 1)
    for source, weight in (weights or {}).items():
        require_range(f"the weight of {source}", weight, 0)
    encoded = encode_documents(
        docs,
        end_id,
        tokenizer_path,
        **({} if position is None else {"position": position}),
    )
    source = col("source").cast("string")
    sizes = encoded.sizes.withColumns(
        {"source": source, "tie": xxhash64("doc_id", "text_hash")}
    )
    if position is None:
        sizes = sizes.withColumn("position", hash_uniform(0, "tie"))

    with scratch_folder(docs.sparkSession) as folder:
        packets = materialize(_build_packets(sizes, weights, quantum), folder)
        sorted_packets = sort_array(
            collect_list(struct("start", "n_tokens", "place"))
        ).alias("packets")
        packets_by_doc = materialize(
            _with_global_offsets(packets, window_tokens, folder)
            .groupBy("row")
            .agg(sorted_packets)
        )
    joined = encoded.table.select("row", "doc_id", source, "ids").join(
        packets_by_doc, "row"
    )
    split_fn = partial(
        _split_into_pieces, window_tokens=window_tokens, id_type=encoded.id_type
    )
    return map_batches(
        joined,
        split_fn,
        StructType([*joined.schema[1:3], *StructType.fromDDL(_PIECE_SCHEMA)]),
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window_tokens: int = 2048
) -> DataFrame:
    """Concatenate pieces into training sequences with ``sequence_id``, ``n_tokens`` and padded ``ids``.

    ``doc_ids``, ``starts`` and ``lengths`` list a sequence's pieces in order, for masking attention between documents.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    ).alias("pieces")
    # A sequence's pieces come from different tasks, so sorting them before the shuffle would not help.
    grouped = (
        pieces.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces)
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_ids = rpad(
        ids, lit(4 * window_tokens), lit(pad_id.to_bytes(4, "little"))
    ).alias("ids")
    array_cols = (
        col(f"pieces.{name}").alias(f"{name}s")
        for name in ("doc_id", "start", "length")
    )
    return grouped.select("sequence_id", "n_tokens", *array_cols, padded_ids)


def _build_packets(
    docs: DataFrame, weights: Mapping[str | None, float] | None, quantum: int
) -> DataFrame:
    """Split documents into packets with a queue token offset (``before``) and ``due`` time (credit per unit weight)."""
    queues = docs.groupBy("source").agg(F.sum("n_tokens").alias("tokens"))
    weight_rows = [
        (source, float(weight)) for source, weight in (weights or {}).items() if weight
    ]
    if weight_rows:
        queues = lookup_join(
            queues,
            docs.sparkSession.createDataFrame(
                weight_rows, "source string, weight double"
            ),
            ["source"],
        )
    else:
        queues = queues.withColumn("weight", col("tokens"))

    queued = lookup_join(
        with_token_offsets(docs, ["source"], ["tie", "row"]), queues, ["source"]
    )
    packets = queued.withColumn("parts", ceil(col("n_tokens") / quantum))
    packets = packets.withColumn("part", explode(expr("sequence(0, parts - 1)")))
    start = expr("part * n_tokens div parts")
    end = expr("(part + 1) * n_tokens div parts")
    # Add per-queue jitter of a fraction of a packet, so that many small queues are not all due at once.
    due = (
        col("before") + start + hash_uniform(1, "source") * (end - start)
    ) / coalesce("weight", "tokens")
    return packets.select(
        "row",
        "source",
        start.alias("start"),
        (end - start).alias("n_tokens"),
        (col("before") + start).alias("before"),
        isnull("weight").alias("is_unweighted"),
        due.alias("due"),
    )


def _with_global_offsets(
    packets: DataFrame, window_tokens: int, folder: str
) -> DataFrame:
    """Add each packet's global token offset as ``place``. Each round emits the next window of due packets by queue."""
    sort_keys = ["is_unweighted", "due", "source", "before"]
    # Range boundaries are sampled, so materialize the result to give every consumer the same partitions.
    sliced = materialize(
        packets.repartitionByRange(*sort_keys).withColumn(
            "slice", spark_partition_id()
        ),
        folder,
    )
    slices = sliced.groupBy("slice").agg(F.sum("n_tokens").alias("n_tokens"))
    slices = slices.select(
        "slice", token_offset_in_group([], ["slice"]).alias("earlier")
    )
    scheduled = sliced.withColumn(
        "within", token_offset_in_group(["slice"], sort_keys)
    ).join(slices, "slice")
    rounds = scheduled.withColumn(
        "round", expr(f"(earlier + within) div {window_tokens}")
    )
    round_start = F.min(expr("earlier + within")).over(Window.partitionBy("round"))
    return rounds.withColumn(
        "place", round_start + token_offset_in_group(["round"], ["source", "before"])
    )


def _split_into_pieces(
    batches: Batches, window_tokens: int, id_type: np.dtype
) -> Batches:
    for batch in batches:
        data, byte_offsets = from_binary(batch["ids"].cast(pa.binary()))
        starts, lengths, global_offsets = (
            column.to_numpy() for column in batch["packets"].flatten().flatten()
        )
        rows = segment_ids(batch["packets"].value_lengths().to_numpy())
        # Merge a document's contiguous packets into one run, and split it only at window boundaries.
        runs = np.flatnonzero(run_start_mask(rows, global_offsets - starts))
        ends = global_offsets[runs] + np.add.reduceat(lengths, runs)
        first_windows = global_offsets[runs] // window_tokens
        n_windows = (ends - 1) // window_tokens - first_windows + 1
        runs = np.repeat(runs, n_windows)
        ends = np.repeat(ends, n_windows)
        windows = concat_ranges(first_windows, n_windows)
        piece_starts = np.maximum(global_offsets[runs], windows * window_tokens)
        lengths = np.minimum(ends, (windows + 1) * window_tokens) - piece_starts
        columns = {
            "doc_id": batch["doc_id"].take(rows[runs]),
            "source": batch["source"].take(rows[runs]),
            "start": starts[runs] + piece_starts - global_offsets[runs],
            "length": lengths,
            "doc_tokens": np.diff(byte_offsets)[rows[runs]] // id_type.itemsize,
            "sequence_id": windows,
            "offset": piece_starts % window_tokens,
        }
        pieces = pa.record_batch(columns)
        boundaries = lengths_to_offsets(lengths)
        for chunk in balanced_slices(lengths, _IDS_PER_BATCH):
            ids = data.view(id_type)[
                boundaries[chunk.start] : boundaries[chunk.stop]
            ].astype("<u4")
            yield pieces[chunk].append_column(
                "ids", to_binary(ids, lengths_to_offsets(lengths[chunk]))
            )
