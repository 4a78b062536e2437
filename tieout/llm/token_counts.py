"""Per-document token counts."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from tieout.llm.tokenizing import TokenizerFile
from tieout.llm.workers import map_column_batches, text_bytes


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns without a shuffle.

    Texts are tokenized in batches balanced by byte size, and long texts are split at boundaries that do not affect
    tokenization. Python workers return only the counts. Rows are counted independently, regardless of id; null or empty
    texts have 0 bytes and 0 tokens. Existing columns with these names are overwritten. Empty input returns no rows.
    """
    n_tokens = token_count(docs.sparkSession, tokenizer_path)
    return docs.withColumns(
        {"n_bytes": octet_length(text_bytes()).cast("long"), "n_tokens": n_tokens}
    )


def token_count(spark: SparkSession, tokenizer_path: str | None = None) -> Column:
    """Return an expression for the number of tokens in the ``text`` column."""
    tokenizer = TokenizerFile.read(tokenizer_path)
    return map_column_batches(
        spark,
        lambda texts: pa.array(tokenizer.encoder().count(texts)),
        text_bytes(),
        "long",
    )
