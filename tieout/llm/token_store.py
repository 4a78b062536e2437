"""Tokenized document store: raw token ID files with a minimal perfect hash index for lookups by key.

=====================  ===============================================================================================
``tokens/N.bin``       token IDs for one key range, in ascending key order, little-endian, without padding
``index/N.mph``        one index partition: its key count (8 bytes), its pilots, then one ``SLOT_DTYPE`` per key
``documents/``         Parquet table of every key with its shard, offset and length, used to build the index
``manifest.json``      token ID dtype, index partition count and each shard's global token offset; written last
=====================  ===============================================================================================

The index does not store keys. Each slot holds a fingerprint (a second hash of the key) to detect unknown keys. Tasks
write to a unique temporary file and then rename it, so task retries are idempotent.
"""

import json
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_distinct, lit, pmod, xxhash64
from xxhash import xxh64_intdigest

from tieout.errors import InputError
from tieout.llm import perfect_hash
from tieout.llm.arrays import (
    balanced_slices,
    lengths_to_offsets,
    run_start_mask,
    to_binary,
)
from tieout.llm.frames import require_range, shuffle_partitions
from tieout.llm.tokenizing import TokenizerFile
from tieout.llm.workers import BATCH_BYTES, Batches, map_batches, text_bytes
from tieout.operators.dedup import first_per_key
from tieout.storage import claim_folder, to_qualified_uri, store, write_json

SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<u4"), ("n_tokens", "<u4"), ("offset", "<u8")]
)

_COUNT_DTYPE = np.dtype("<u8")

# Each key is hashed twice: XXH64 of prefix + key string, using Spark's seed.
_HASH_SEED = 42
_HASH_PREFIXES = {"key_hash": "key:", "fingerprint": "fingerprint:"}


@dataclass(frozen=True)
class TokenStore:
    """A fully written store. ``shard_starts`` holds each shard's global token offset, then the total token count."""

    uri: str
    id_type: str
    index_parts: int
    shard_starts: list[int]

    @classmethod
    def open(cls, uri: str) -> "TokenStore":
        """Open a store by URI or absolute path. Neither this method nor ``get`` requires a Spark session."""
        with _open_input(uri, "manifest.json") as file:
            manifest = json.loads(file.read())
        if not manifest:
            raise InputError(f"the token store in {uri} was not written to its end")
        return cls(uri, **manifest)

    def get(self, key: int | str) -> np.ndarray | None:
        """Return a document's token IDs, or None for an unknown key. Takes four small reads at any store size."""
        hashes = [
            xxh64_intdigest(f"{prefix}{key}".encode(), _HASH_SEED)
            for prefix in _HASH_PREFIXES.values()
        ]
        hashes = np.array([hashes], np.uint64)
        with _open_input(
            self.uri, _index_file_path(hashes.view(np.int64)[0, 0] % self.index_parts)
        ) as file:
            num_keys = int(_read_array_slice(file, 0, _COUNT_DTYPE)[0])
            if not num_keys:
                return None
            pilots_offset, slots_offset = _index_offsets(num_keys)
            pilot = _read_array_slice(
                file,
                pilots_offset,
                perfect_hash.PILOT_DTYPE,
                perfect_hash.compute_buckets(hashes, num_keys)[0],
            )
            (slot,) = _read_array_slice(
                file,
                slots_offset,
                SLOT_DTYPE,
                perfect_hash.compute_slots(hashes, pilot, num_keys)[0],
            )
        if slot["fingerprint"] != hashes[0, 1]:
            return None
        with _open_input(self.uri, _token_file_path(slot["shard"])) as file:
            return _read_array_slice(
                file, 0, np.dtype(self.id_type), slot["offset"], slot["n_tokens"]
            )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` of every stored document."""
        return spark.read.parquet(f"{unquote(self.uri)}/documents").select("doc_id")

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Look up documents by ``doc_id`` through the index, dropping unknown and null keys.

        Returns ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (little-endian uint32). Keys are
        repartitioned first by index partition and then by shard, so each file is read by a single task.
        """
        key_ddl = _key_field_ddl(keys_df)
        hashed_df = _with_key_hashes(
            keys_df.select("doc_id").dropna(), self.index_parts
        ).repartition("part")
        locations = f"{key_ddl}, shard long, offset long, n_tokens long"
        locations = map_batches(
            hashed_df.sortWithinPartitions("part"), self._locate, locations
        )
        num_partitions = len(self.shard_starts)
        by_shard_df = locations.repartition(
            num_partitions, "shard"
        ).sortWithinPartitions("shard", "offset")
        return map_batches(
            by_shard_df, self._load, f"{key_ddl}, start long, n_tokens long, ids binary"
        )

    def _locate(self, batches: Batches) -> Batches:
        loaded_part_id = None
        for part_id, batch in _split_batches_by_value(batches, "part"):
            if part_id != loaded_part_id:
                loaded_part_id, (pilots, slots) = part_id, self._index_part(part_id)
            if len(slots):
                hashes = _hashes_to_numpy(batch)
                key_pilots = pilots[perfect_hash.compute_buckets(hashes, len(slots))]
                key_slots = slots[
                    perfect_hash.compute_slots(hashes, key_pilots, len(slots))
                ]
                columns = {
                    name: key_slots[name].astype(np.int64)
                    for name in ("shard", "offset", "n_tokens")
                }
                is_stored = key_slots["fingerprint"] == hashes[:, 1]
                yield pa.record_batch({"doc_id": batch["doc_id"], **columns}).filter(
                    is_stored
                )

    def _index_part(self, part_id: int) -> tuple[np.ndarray, np.ndarray]:
        with _open_input(self.uri, _index_file_path(part_id)) as file:
            num_keys = int(_read_array_slice(file, 0, _COUNT_DTYPE)[0])
            pilots_offset, slots_offset = _index_offsets(num_keys)
            pilots = _read_array_slice(
                file,
                pilots_offset,
                perfect_hash.PILOT_DTYPE,
                0,
                perfect_hash.bucket_count(num_keys),
            )
            return pilots, _read_array_slice(
                file, slots_offset, SLOT_DTYPE, 0, num_keys
            )

    def _load(self, batches: Batches) -> Batches:
        for shard, batch in _split_batches_by_value(batches, "shard"):
            with _open_input(self.uri, _token_file_path(shard)) as file:
                for row_slice in balanced_slices(
                    batch["n_tokens"].to_numpy(), BATCH_BYTES // 4
                ):
                    offsets, token_counts = (
                        batch[name].to_numpy()[row_slice]
                        for name in ("offset", "n_tokens")
                    )
                    token_ids = _read_ranges(
                        file, np.dtype(self.id_type), offsets, token_counts
                    )
                    columns = {
                        "doc_id": batch["doc_id"][row_slice],
                        "start": offsets + self.shard_starts[shard],
                        "n_tokens": token_counts,
                        "ids": to_binary(
                            token_ids.astype("<u4"), lengths_to_offsets(token_counts)
                        ),
                    }
                    yield pa.record_batch(columns)


def write_token_store(
    docs_df: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_documents: int = 100_000,
    part_keys: int = 100_000,
) -> TokenStore:
    """Tokenize the documents, append ``end_id`` to each, and write them to ``folder`` keyed by ``doc_id``.

    ``shard_documents`` and ``part_keys`` are the approximate maximum document counts per shard and index partition.
    Null or empty text is stored as just ``end_id``. Rows with a null ``doc_id`` are dropped, and duplicate keys keep
    the text that sorts first. An existing store in the folder is overwritten; any other non-empty folder is rejected.
    Only ``doc_id`` and ``text`` are read, so other column names cannot collide. Empty input produces an empty store.
    """
    require_range("end_id", end_id, 0, 2**32 - 1)
    require_range("shard_documents", shard_documents, 1)
    require_range("part_keys", part_keys, 1)
    spark = docs_df.sparkSession
    tokenizer = TokenizerFile.read(tokenizer_path)
    texts_df, num_keys = deduplicate_by_key(docs_df)
    uri = to_qualified_uri(spark, claim_folder(spark, folder))
    id_type = tokenizer.id_type(end_id)
    write_json(spark, f"{folder}/manifest.json", None)

    num_shards = max(
        math.ceil(num_keys / shard_documents),
        min(shuffle_partitions(spark), num_keys),
        1,
    )
    texts_df = texts_df.repartitionByRange(num_shards, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    write_shard = partial(
        _write_shard, uri=uri, tokenizer=tokenizer, end_id=end_id, id_type=id_type
    )
    locations = f"{_key_field_ddl(docs_df)}, shard long, offset long, n_tokens long"
    locations = store(
        map_batches(texts_df, write_shard, locations), f"{folder}/documents"
    ).rows

    index_parts = max(math.ceil(num_keys / part_keys), 1)
    _write_hash_index(locations, uri, index_parts)
    tokens_per_shard = dict(locations.groupBy("shard").agg(F.sum("n_tokens")).collect())
    shard_starts = lengths_to_offsets(
        [tokens_per_shard.get(shard, 0) for shard in range(num_shards)]
    ).tolist()
    manifest = {
        "id_type": id_type,
        "index_parts": index_parts,
        "shard_starts": shard_starts,
    }
    write_json(spark, f"{folder}/manifest.json", manifest)
    return TokenStore(uri, **manifest)


def deduplicate_by_key(docs_df: DataFrame) -> tuple[DataFrame, int]:
    """Return one row per non-null ``doc_id``, keeping the text that sorts first (as bytes), and the key count.

    Shards are range-partitioned by key, so all duplicates of a key would land in one task. If a check on the key
    column alone finds duplicates, each task therefore deduplicates its own rows before the shuffle.
    """
    texts_df = docs_df.select("doc_id", text_bytes().alias("text")).dropna(
        subset=["doc_id"]
    )
    num_rows, num_keys = texts_df.agg(F.count("*"), count_distinct("doc_id")).first()
    return (
        texts_df
        if num_rows == num_keys
        else first_per_key(texts_df, ["doc_id"], ["text"])
    ), num_keys


def _write_shard(
    batches: Batches, uri: str, tokenizer: TokenizerFile, end_id: int, id_type: str
) -> Batches:
    """Write a partition's documents as one shard and yield each document's location."""
    if (first_batch := next(batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    with _open_output(uri, _token_file_path(shard)) as file:
        for batch in chain([first_batch], batches):
            token_ids, offsets = tokenizer.encoder().encode(
                batch["text"].cast(pa.binary()), end_id, id_type
            )
            file.write(token_ids)
            columns = {
                "shard": np.full(len(batch), shard),
                "offset": tokens_written + offsets[:-1],
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **columns, "n_tokens": np.diff(offsets)}
            )
            tokens_written += len(token_ids)


def _write_hash_index(locations_df: DataFrame, uri: str, num_parts: int) -> None:
    def write_index_partition(table: pa.Table) -> pa.Table:
        part_id = table["part"][0].as_py()
        table = table.filter(pc.is_valid(table["shard"]))
        hashes = _hashes_to_numpy(table)
        num_keys = len(table)
        pilots = perfect_hash.find_pilots(hashes)
        slots = np.zeros(num_keys, SLOT_DTYPE)
        slot_indices = perfect_hash.compute_slots(
            hashes, pilots[perfect_hash.compute_buckets(hashes, num_keys)], num_keys
        )
        for name in SLOT_DTYPE.names:
            slots[name][slot_indices] = table[name].to_numpy()
        with _open_output(uri, _index_file_path(part_id)) as file:
            file.write(
                np.array(num_keys, _COUNT_DTYPE).tobytes()
                + pilots.tobytes()
                + slots.tobytes()
            )
        return pa.table({"part": [part_id]})

    # Add a placeholder row per index partition so that empty partitions also get a file.
    entries_df = _with_key_hashes(locations_df, num_parts).drop("doc_id")
    entries_df = entries_df.unionByName(
        locations_df.sparkSession.range(num_parts).toDF("part"),
        allowMissingColumns=True,
    )
    entries_df.groupBy("part").applyInArrow(
        write_index_partition, "part long"
    ).write.format("noop").mode("overwrite").save()


def _with_key_hashes(df: DataFrame, num_parts: int) -> DataFrame:
    key = col("doc_id").cast("string")
    hashes = {
        name: xxhash64(concat(lit(prefix), key))
        for name, prefix in _HASH_PREFIXES.items()
    }
    return df.withColumns(hashes).withColumn("part", pmod("key_hash", lit(num_parts)))


def _hashes_to_numpy(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.stack([batch[name].to_numpy() for name in _HASH_PREFIXES], axis=1).view(
        np.uint64
    )


def _key_field_ddl(df: DataFrame) -> str:
    return f"doc_id {df.select('doc_id').schema[0].dataType.simpleString()}"


def _split_batches_by_value(
    batches: Batches, column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split sorted batches wherever the value of ``column`` changes."""
    for batch in batches:
        values = batch[column].to_numpy()
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(values)), len(values)]
        ):
            yield int(values[start]), batch.slice(start, stop - start)


def _token_file_path(shard: int) -> str:
    return f"tokens/{shard:06d}.bin"


def _index_file_path(part_id: int) -> str:
    return f"index/{part_id:06d}.mph"


def _index_offsets(num_keys: int) -> tuple[int, int]:
    """Return the byte offsets of the pilot and slot arrays in an index file."""
    pilot_bytes = (
        perfect_hash.bucket_count(num_keys) * perfect_hash.PILOT_DTYPE.itemsize
    )
    return _COUNT_DTYPE.itemsize, _COUNT_DTYPE.itemsize + pilot_bytes


def _read_array_slice(
    file: pa.NativeFile,
    base_offset: int,
    dtype: np.dtype,
    start: int = 0,
    count: int = 1,
) -> np.ndarray:
    """Read ``count`` items from index ``start`` of the array stored at byte ``base_offset``."""
    content = file.read_at(
        int(count) * dtype.itemsize, base_offset + int(start) * dtype.itemsize
    )
    return np.frombuffer(content, dtype, int(count))


def _read_ranges(
    file: pa.NativeFile, dtype: np.dtype, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Read multiple item ranges, coalescing adjacent ranges into a single request."""
    run_starts = np.flatnonzero(np.r_[True, starts[1:] != (starts + counts)[:-1]])
    requests = zip(starts[run_starts], np.add.reduceat(counts, run_starts))
    return np.concatenate(
        [_read_array_slice(file, 0, dtype, start, count) for start, count in requests]
    )


def _resolve_path(uri: str, name: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(f"{uri.replace('s3a://', 's3://', 1)}/{name}")


def _open_input(uri: str, name: str) -> pa.NativeFile:
    filesystem, path = _resolve_path(uri, name)
    return filesystem.open_input_file(path)


@contextmanager
def _open_output(uri: str, name: str) -> Iterator[pa.NativeFile]:
    filesystem, path = _resolve_path(uri, name)
    filesystem.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}.partial"
    file = filesystem.open_output_stream(temp_path)
    try:
        with file:
            yield file
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)
