"""Tokenize documents once and reuse the token ids across pipeline steps.

Token ids are cached in a table in shared storage. Documents can reference that table in the metadata of their ``text``
column, which survives a Parquet round trip and adds no column. A downstream step can then look up the token ids for
any subset of those documents.
"""

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import monotonically_increasing_id, octet_length

from tieout.llm.arrays import to_binary
from tieout.llm.frames import document_key
from tieout.llm.tokenizing import TokenizerFile
from tieout.llm.workers import map_column_batches, text_bytes
from tieout.operators.joins import lookup_join
from tieout.operators.quality import fingerprints
from tieout.storage import glob, materialize, new_scratch_path, read_stored, store

_CACHED_IDS_TAG = "token_ids"
_KEY_COLUMNS = ["source", "doc_id", "text_hash"]


class EncodedDocuments(NamedTuple):
    """Token ids of dtype ``id_type``, with per-document metadata in a separate narrow DataFrame.

    ``sizes`` has each document's ``source``, ``doc_id``, ``text_hash``, ``n_tokens`` and a unique ``row``, which is the
    join key for its ``ids`` in ``table``.
    """

    sizes: DataFrame
    table: DataFrame
    id_type: np.dtype
    note: dict[str, str]

    def noted_on(self, docs: DataFrame) -> DataFrame:
        """Add the token cache reference to the ``text`` column metadata of any subset of the encoded documents."""
        return docs.withMetadata("text", _metadata(docs) | {_CACHED_IDS_TAG: self.note})


def encode_documents(
    docs: DataFrame,
    end_id: int,
    tokenizer_path: str | None = None,
    **extra_cols: Column,
) -> EncodedDocuments:
    """Tokenize each document, append ``end_id``, and include any ``extra_cols`` in ``sizes``.

    Cached token ids are reused only if they were built with the same tokenizer and ``end_id``, still exist and cover
    exactly these rows, and no extra columns are requested.
    """
    spark = docs.sparkSession
    tokenizer = TokenizerFile.read(tokenizer_path)
    id_type = np.dtype(tokenizer.id_type(end_id))
    cache_key = f"{hashlib.sha256(tokenizer.content).hexdigest()}:{end_id}"

    def encode(texts: pa.BinaryArray) -> pa.BinaryArray:
        return to_binary(*tokenizer.encoder().encode(texts, end_id, id_type))

    metadata_cols = [
        "source",
        *(column.alias(name) for name, column in (document_key() | extra_cols).items()),
    ]
    encoded_df = docs.select(
        *metadata_cols,
        map_column_batches(spark, encode, text_bytes(), "binary").alias("ids"),
    )
    n_tokens = (octet_length("ids") / id_type.itemsize).cast("long")
    encoded_df = encoded_df.withColumns(
        {"n_tokens": n_tokens, "row": monotonically_increasing_id()}
    )

    cache_ref = _metadata(docs).get(_CACHED_IDS_TAG, {})
    if (
        cache_ref.get("recipe") == cache_key
        and not extra_cols
        and glob(spark, cache_ref["path"])
    ):
        tokens_df = read_stored(spark, cache_ref["path"], encoded_df.schema)
        keys_df = materialize(docs.select(metadata_cols))
        sizes_df = materialize(
            lookup_join(
                tokens_df.drop("ids"), keys_df.distinct(), _KEY_COLUMNS, "left_semi"
            )
        )
        if (
            len(
                set(
                    fingerprints(
                        {"wanted": keys_df, "found": sizes_df.select(_KEY_COLUMNS)}
                    ).values()
                )
            )
            == 1
        ):
            return EncodedDocuments(sizes_df, tokens_df, id_type, cache_ref)
    cache_ref = {"path": new_scratch_path(spark, "table"), "recipe": cache_key}
    tokens_df = store(encoded_df, cache_ref["path"]).rows
    return EncodedDocuments(tokens_df.drop("ids"), tokens_df, id_type, cache_ref)


def _metadata(docs: DataFrame) -> dict:
    return docs.select("text").schema[0].metadata
