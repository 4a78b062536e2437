"""Job entry points that run each operator with its production settings on a directory of tables.

When an operator returns large values, such as texts or token ids, its job reports their sizes and checksums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    equal_null,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from tieout.llm.hard_negatives import mine_hard_negatives
from tieout.llm.jaccard_join import jaccard_groups
from tieout.llm.language_id import fit_language_model, identify_languages
from tieout.llm.line_dedup import remove_boilerplate
from tieout.llm.mixing import mix_sources
from tieout.llm.packing import pack_documents
from tieout.llm.partenum import PartEnum
from tieout.llm.prefix_trie import Trie, build_trie, with_end_digests
from tieout.llm.quality import evaluate_quality
from tieout.llm.simhash import simhash_groups
from tieout.llm.substring_dedup import remove_repeated_passages
from tieout.llm.tiles import quantize
from tieout.llm.token_counts import count_tokens
from tieout.llm.token_store import TokenStore, write_token_store
from tieout.llm.top_k import exact_top_k
from tieout.sources.tables import read_table
from tieout.storage import new_scratch_path

PACKING_END_ID = 1
STORE_END_ID = 2
TOKEN_LIMIT = 1024


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of at least 50 bytes that occur in an earlier document, and report per-document statistics."""
    deduped = remove_repeated_passages(
        _read_documents(spark, data_dir).select("doc_id", "text"), min_bytes=50
    )
    n_removed = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return deduped.select(
        "doc_id",
        (octet_length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by SimHash over 3-word shingles, linking pairs within Hamming distance 3."""
    groups = simhash_groups(_read_documents(spark, data_dir), shingle_words=3, radius=3)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def mixture_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences that preserve the overall source proportions."""
    pieces = pack_documents(
        _read_documents(spark, data_dir), PACKING_END_ID, window_tokens=2048
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def exact_top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of every 20th embedding, after flooring to multiples of 1/64."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=64)
    return exact_top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding 25% of the documents out of training for evaluation."""
    docs = _read_documents(spark, data_dir)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def token_store_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read each one back from its files by key."""
    store_path = (
        f"{output_dir}/token_store"
        if output_dir
        else new_scratch_path(spark, "token-store")
    )
    store = TokenStore.open(
        write_token_store(
            _read_documents(spark, data_dir), store_path, STORE_END_ID
        ).uri
    )
    return store.fetch(store.keys(spark)).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def cross_site_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines shared by at least five sources, keeping each in its first document, and return all texts."""
    docs = _read_documents(spark, data_dir).select("doc_id", "source", "text")
    return remove_boilerplate(docs, min_sites=5, keep_first=True)


def adaptive_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against a fixed base rule and thresholds fitted to its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    reasons = array_join("failed_signals", ",").alias("failed_signals")
    return evaluate_quality(_read_documents(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", reasons
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than 1,024 tokens."""
    counts = count_tokens(_read_documents(spark, data_dir))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def temperature_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 1.5 epochs, targeting a source entropy 75% of the way from the natural entropy to the maximum."""
    return mix_sources(
        _read_documents(spark, data_dir),
        epochs=1.5,
        target_entropy=0.75,
        max_epochs=4,
        above_natural=True,
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose 5-word shingles have a Jaccard similarity of at least 80%."""
    return jaccard_groups(
        _read_documents(spark, data_dir), shingle_words=5, scheme=PartEnum(percent=80)
    )


def hard_negative_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine five positives for every 100th embedding, and five hard negatives scoring just below each positive."""
    return mine_embedding_negatives(read_table(spark, data_dir, "embeddings"))


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a prefix trie of all conversations' opening turns, and report the savings from each shared prefix."""
    return trie_report(build_trie(read_table(spark, data_dir, "conversations")))


JOBS = (
    suffix_array_dedup,
    simhash_near_dedup,
    mixture_packing,
    exact_top_k_search,
    language_identification,
    token_store_round_trip,
    cross_site_line_dedup,
    adaptive_quality_rules,
    token_counts,
    temperature_mixing,
    jaccard_join,
    hard_negative_mining,
    conversation_trie,
)


def mine_embedding_negatives(embeddings: DataFrame) -> DataFrame:
    """Floor labelled embeddings to multiples of 1/256 and mine hard negatives, using every 100th as an anchor."""
    vectors = quantize(embeddings, 256, "label")
    return mine_hard_negatives(vectors.filter("vec_id % 100 = 0"), vectors)


def trie_report(trie: Trie) -> DataFrame:
    """Return one row per trie node, with a checksum of the conversations that end at that node."""
    return with_end_digests(trie).drop("node", "exit")


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout split excluded from language model training. False for a null id."""
    return equal_null(crc32(col("doc_id").cast("string")) % 4, lit(2))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
