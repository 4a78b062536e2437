"""Source mixing by temperature sampling.

A source's weight is its share of all tokens, raised to an exponent and normalised. An exponent of 1 keeps the natural
distribution, and 0 gives uniform weights. The exponent is found by bisection, and each source then fills its share of
the token budget from successive permutations of its documents.
"""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, floor, greatest, least, lit

from tieout.llm.encoded import EncodedDocuments
from tieout.llm.frames import (
    document_key,
    require_range,
    token_offset_in_group,
    hash_uniform,
    null_safe_join,
    with_token_offsets,
)
from tieout.llm.token_counts import token_count
from tieout.operators.joins import lookup_join
from tieout.storage import materialize, scratch_folder


def mix_sources(
    docs: DataFrame,
    epochs: float = 1.0,
    target_entropy: float = 1.0,
    max_epochs: float = 4.0,
    tokens: Column | EncodedDocuments | None = None,
    block_documents: int = 64,
    seed: int = 0,
    above_natural: bool = False,
) -> DataFrame:
    """Sample a mixture with ``epochs`` times the corpus's tokens, returning one row each time a document is sampled.

    The weights are flattened until their entropy reaches ``target_entropy``, as a fraction of the uniform entropy,
    subject to no source being read more than ``max_epochs`` times. With ``above_natural``, the target instead
    interpolates between the corpus's natural entropy and the uniform entropy, so any skewed corpus is flattened. Each
    source meets its budget to within half a document, and no document repeats until its source is exhausted.

    Adds ``epoch`` (0-based), ``n_tokens``, the source's ``weight``, the ``exponent``, and ``position``, which ranges
    from 0 to 1 within each source: sorting by it interleaves the sources proportionally. The result depends only on
    the rows and the seed.

    ``tokens`` is a token count column or the encoded form of ``docs``; if omitted, the default tokenizer is used. The
    end-of-document token is counted too, so a null or empty text has one token. Null is treated as a regular source.
    Rows with the same id, text and source are sampled together. Existing columns with an output name are overwritten.
    Empty input produces empty output.
    """
    require_range("epochs", epochs, 0, max_epochs)
    require_range("target_entropy", target_entropy, 0, 1)
    require_range("block_documents", block_documents, 1)
    spark = docs.sparkSession
    key = {"source": col("source"), **document_key()}
    if isinstance(tokens, EncodedDocuments):
        doc_sizes = tokens.sizes.withColumnRenamed("n_tokens", "size")
    else:
        size = (
            greatest(
                token_count(spark) if tokens is None else tokens.cast("long"), lit(0)
            )
            + 1
        )
        doc_sizes = docs.select(
            *(expr.alias(name) for name, expr in key.items()), size.alias("size")
        )
    with scratch_folder(spark) as folder:
        unique_docs = doc_sizes.groupBy(*key).agg(
            F.sum("size").alias("n_tokens"), F.max("size").alias("size")
        )
        unique_docs = materialize(unique_docs, folder)
        sources = unique_docs.groupBy("source").agg(
            F.sum("n_tokens").alias("tokens"), count("*").alias("documents")
        )
        sources = _with_budgets(
            materialize(sources, folder),
            epochs,
            target_entropy,
            max_epochs,
            above_natural,
        )
        sampled = _sample_documents(unique_docs, sources, block_documents, seed)
        sampled = sampled.select(
            *key,
            "epoch",
            col("size").alias("n_tokens"),
            "weight",
            "exponent",
            "position"
        )
        return null_safe_join(docs, key, materialize(sampled), "inner")


def find_exponent(
    sizes: np.ndarray,
    counts: np.ndarray,
    epochs: float,
    target_entropy: float,
    max_epochs: float,
    above_natural: bool = False,
) -> float:
    """Find the exponent, given ``counts[i]`` sources of ``sizes[i]`` tokens. See ``mix_sources`` for constraints."""
    shares = sizes / (sizes @ counts)

    def weights(exponent: float) -> np.ndarray:
        return shares**exponent / (shares**exponent @ counts)

    def entropy(exponent: float) -> float:
        return -(weights(exponent) * np.log(weights(exponent))) @ counts

    def is_below_target_entropy(exponent: float) -> bool:
        baseline = entropy(1) if above_natural else 0
        return entropy(exponent) < baseline + target_entropy * (
            math.log(counts.sum()) - baseline
        )

    def is_within_max_epochs(exponent: float) -> bool:
        return (epochs * weights(exponent) / shares).max() <= max_epochs

    return (
        max(
            _bisect_exponent(is_below_target_entropy),
            _bisect_exponent(is_within_max_epochs),
        )
        if len(sizes) > 1
        else 1.0
    )


def _bisect_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest exponent in [0, 1] that satisfies ``predicate``, or return 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def _with_budgets(
    sources: DataFrame,
    epochs: float,
    target_entropy: float,
    max_epochs: float,
    above_natural: bool,
) -> DataFrame:
    # Collect only the distinct source sizes: n tokens allow fewer than sqrt(2n), regardless of the number of sources.
    histogram = sorted(sources.groupBy("tokens").count().collect())
    sizes, counts = np.array(histogram, float).reshape(-1, 2).T
    exponent = find_exponent(
        sizes, counts, epochs, target_entropy, max_epochs, above_natural
    )
    weight = F.pow("tokens", exponent) / float(sizes**exponent @ counts or 1)
    budget = least(
        F.round(weight * float(epochs * (sizes @ counts))),
        col("tokens") * float(max_epochs),
    )
    return sources.withColumns(
        {"weight": weight, "exponent": lit(exponent), "budget": budget.cast("long")}
    )


def _sample_documents(
    docs: DataFrame, sources: DataFrame, block_documents: int, seed: int
) -> DataFrame:
    """Hash each source's documents into blocks, permute the blocks every epoch, and sample up to the token budget."""
    block_counts = sources.select(
        "source", ceil(col("documents") / block_documents).alias("blocks")
    )
    block = floor(hash_uniform(seed, "doc_id", "text_hash") * col("blocks"))
    docs = lookup_join(docs, block_counts, ["source"]).withColumn("block", block)

    blocks = docs.groupBy("source", "block").agg(F.sum("n_tokens").alias("n_tokens"))
    blocks = lookup_join(blocks, sources.filter("budget > 0"), ["source"], "inner")
    blocks = blocks.withColumn(
        "epoch", explode(F.expr("sequence(0, int((budget - 1) div tokens))"))
    )
    blocks = blocks.withColumn(
        "position", hash_uniform(seed, "source", "epoch", "block")
    )
    blocks = with_token_offsets(blocks, ["source", "epoch"], ["block"]).drop(
        "n_tokens", "position"
    )
    blocks = blocks.withColumn("before", F.expr("epoch * tokens + before")).filter(
        "before < budget"
    )

    sort_keys = [
        hash_uniform(seed, "epoch", "doc_id", "text_hash"),
        "doc_id",
        "text_hash",
    ]
    sampled = lookup_join(docs, blocks, ["source", "block"], "inner")
    sampled = sampled.withColumn(
        "before",
        col("before") + token_offset_in_group(["source", "block", "epoch"], sort_keys),
    )
    return sampled.filter("before + n_tokens / 2 <= budget").withColumn(
        "position", F.expr("before / budget")
    )
