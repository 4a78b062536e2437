"""Quality filters with adaptive thresholds per language and source.

Typical values vary: German has long words, and a shell scripting forum has many symbols. Instead of using fixed
cutoffs, each signal's interquantile range is estimated from a sketch per language and source, and a document fails if
it falls outside that range by several times its width (as with Tukey's fences). The fences shift and widen with each
group, but unlike a percentile cutoff they do not necessarily reject any documents.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    map_from_arrays,
    map_from_entries,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
)
from xxhash import xxh3_64_intdigest

from tieout.llm import quantiles
from tieout.llm.arrays import (
    balanced_slices,
    from_binary,
    mixed,
    factorize,
    run_start_mask,
)
from tieout.llm.frames import unused_prefix, null_safe_join, with_struct_fields
from tieout.llm.workers import map_column_batches, split_on_whitespace, text_bytes
from tieout.operators.joins import lookup_join
from tieout.storage import materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOLS = b"#*$%&|<>"
_GROUP_COLUMNS = ["lang", "source"]
_CHUNK_BYTES = 2**19
_NON_BLANK_LINE_PATTERN = re.compile(rb"(?m)^[^\S\n]*\S[^\n]*")
# ASCII whitespace and UTF-8 continuation bytes.
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts. Its typical range in a group excludes the fraction ``tail`` of documents at each end.

    Most texts have a count of zero for a rare feature, which only shows that its rate is too low to detect at their
    length. Counts are therefore floored at ``least_count`` for sketching, and such a signal's range starts at 0.
    """

    count: str
    per: str
    tail: float = 0.25
    least_count: int = 1
    can_be_too_low: bool = False

    def value(self) -> Column:
        return try_divide(self.count, self.per)

    def value_or_least(self) -> Column:
        return try_divide(greatest(self.count, lit(self.least_count)), self.per)


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", can_be_too_low=True),
    "symbols": QualitySignal("n_symbols", "n_words"),
    # Long duplicate lines show up as repeated words. Dividing by the word count catches short ones, such as menus.
    "duplicate_lines": QualitySignal("n_dup_lines", "n_words", tail=0.1),
    "repeated_words": QualitySignal(
        "n_repeat_words", "n_words", tail=0.1, least_count=6
    ),
}


@dataclass(frozen=True)
class QualityRules:
    """A fixed base rule, plus outlier fences that extend a group's typical range by ``reach`` times its width.

    A (language, source) group with fewer than ``min_documents`` falls back to the language-level fences, and a language
    below that minimum falls back to the corpus-level fences.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    reach: float = 3.0
    min_documents: int = 50
    signals: Mapping[str, QualitySignal] = field(default_factory=SIGNALS.copy)


RULES = QualityRules()


def evaluate_quality(docs: DataFrame, rules: QualityRules = RULES) -> DataFrame:
    """Evaluate each document against fences fitted to the whole input. The text is read once and never shuffled.

    Returns ``doc_id``, ``lang``, ``source`` and the columns added by ``with_counts`` and ``with_quality_flags``. Each
    row is evaluated and counted separately, regardless of its id. Null or empty text has no words and fails the base
    rule. A null language or source is a regular group value, and a value exactly on a fence passes. Other columns are
    not read, so their names cannot conflict. Empty input returns no rows.
    """
    counts_df = materialize(
        with_counts(docs.select("doc_id", *_GROUP_COLUMNS, "text"), rules).drop("text")
    )
    return with_quality_flags(
        counts_df, fit_fences(sketch_signals(counts_df, rules), rules), rules
    )


def filter_by_quality(docs: DataFrame, rules: QualityRules = RULES) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, adding or overwriting the ``COUNT_COLUMNS``."""
    counts_df = materialize(with_counts(docs, rules).filter("NOT base_failed"))
    flagged_df = with_quality_flags(
        counts_df, fit_fences(sketch_signals(counts_df, rules), rules), rules
    )
    return flagged_df.filter("kept").drop("base_failed", "failed_signals", "kept")


def with_counts(docs: DataFrame, rules: QualityRules = RULES) -> DataFrame:
    """Add the ``COUNT_COLUMNS`` for each full text, and ``base_failed`` for too few words or too many repeated words.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines`` counts non-blank
    lines, and ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the words covered
    by a trigram that occurs more than once in the text.
    """
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    counts_df = with_struct_fields(
        docs, map_column_batches(docs.sparkSession, _count_batch, text_bytes(), schema)
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * col(
        "n_words"
    )
    return counts_df.withColumn(
        "base_failed", (col("n_words") < rules.min_words) | is_repetitive
    )


def sketch_signals(counts_df: DataFrame, rules: QualityRules = RULES) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``signal`` from the documents that pass the base rule."""
    signal_values = array(
        *(signal.value_or_least() for signal in rules.signals.values())
    )
    signal_map = map_from_arrays(lit(list(rules.signals)), signal_values)
    signals = counts_df.filter("NOT base_failed").select(
        *_GROUP_COLUMNS, explode(signal_map).alias("signal", "value")
    )
    return quantiles.sketch(signals, [*_GROUP_COLUMNS, "signal"], "value")


def fit_fences(sketches: DataFrame, rules: QualityRules = RULES) -> DataFrame:
    """Compute ``fences`` per ``lang`` and ``source``: a map from each signal to its ``low`` and ``high`` thresholds.

    ``sketches`` may be a union of sketches from several runs.
    """
    sketches = materialize(sketches)
    tails = lit([float(signal.tail) for signal in rules.signals.values()])
    tail = map_from_arrays(lit(list(rules.signals)), tails)[col("signal")]

    def fit_range(group_cols: list[str], name: str) -> DataFrame:
        keys = [*group_cols, "signal"]
        quantiles_df = quantiles.quantiles(
            quantiles.merge(sketches, keys), keys, {"lower": tail, "upper": 1 - tail}
        )
        has_enough_docs = col("count") >= (rules.min_documents if group_cols else 0)
        return quantiles_df.select(
            *keys, when(has_enough_docs, struct("lower", "upper")).alias(name)
        )

    ranges = lookup_join(
        fit_range(_GROUP_COLUMNS, "own"),
        fit_range(["lang"], "language"),
        ["lang", "signal"],
    )
    ranges = lookup_join(ranges, fit_range([], "corpus"), ["signal"])
    bounds = coalesce("own", "language", "corpus")
    is_two_sided = col("signal").isin(
        [name for name, signal in rules.signals.items() if signal.can_be_too_low]
    )
    # Widen the bounds by the sketch's relative error so that the approximation never tightens a fence.
    lower = when(
        is_two_sided, bounds["lower"] / (1 + quantiles.RELATIVE_ERROR)
    ).otherwise(0.0)
    upper = bounds["upper"] / (1 - quantiles.RELATIVE_ERROR)
    margin = rules.reach * (upper - lower)
    fence = struct((lower - margin).alias("low"), (upper + margin).alias("high"))
    fences = map_from_entries(collect_list(struct("signal", fence)))
    return materialize(ranges.groupBy(*_GROUP_COLUMNS).agg(fences.alias("fences")))


def with_quality_flags(
    counts_df: DataFrame, fences: DataFrame, rules: QualityRules = RULES
) -> DataFrame:
    """Add ``failed_signals`` and ``kept``. Groups without fences are checked against the base rule only."""
    fences_col = unused_prefix(counts_df)
    joined_df = null_safe_join(
        counts_df,
        {name: col(name) for name in _GROUP_COLUMNS},
        fences.withColumnRenamed("fences", fences_col),
    )

    def check_signal(name: str, signal: QualitySignal) -> Column:
        value = signal.value()
        fence = try_element_at(fences_col, lit(name))
        return when(
            (value > fence["high"]) | (value < fence["low"]) & signal.can_be_too_low,
            name,
        )

    failed_signals = array_compact(
        array(*(check_signal(*entry) for entry in rules.signals.items()))
    )
    flagged_df = joined_df.withColumn("failed_signals", failed_signals).drop(fences_col)
    return flagged_df.withColumn(
        "kept", ~col("base_failed") & (size("failed_signals") == 0)
    )


def _count_batch(texts: pa.BinaryArray) -> pa.StructArray:
    sizes = pc.binary_length(texts).to_numpy()
    counts = np.zeros((len(COUNT_COLUMNS), len(texts)), np.int64)
    short_rows = np.flatnonzero(sizes <= _CHUNK_BYTES)
    for chunk in balanced_slices(sizes[short_rows], _CHUNK_BYTES):
        counts[:, short_rows[chunk]] = _count(texts.take(short_rows[chunk]))
    for row in np.flatnonzero(sizes > _CHUNK_BYTES):
        counts[:, row] = _count_in_chunks(memoryview(texts[row].as_buffer()))
    return pa.StructArray.from_arrays(list(counts), COUNT_COLUMNS)


def _count_in_chunks(text: memoryview) -> list[int]:
    """Compute the ``COUNT_COLUMNS`` for one long text, keeping only a 64-bit hash per line and trigram in memory."""
    lines = (
        text[line.start() : line.end()]
        for line in _NON_BLANK_LINE_PATTERN.finditer(text)
    )
    lines = np.fromiter(map(xxh3_64_intdigest, lines), np.uint64)
    lines.sort()
    n_lines = len(lines)
    n_dup_lines = np.count_nonzero(~run_start_mask(lines))
    del lines

    n_words = word_chars = n_symbols = 0
    for chunk in map(bytes, split_on_whitespace(text, _CHUNK_BYTES)):
        n_words += len(chunk.split())
        word_chars += len(chunk.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES))
        n_symbols += sum(map(chunk.count, _SYMBOLS))

    repeated = _find_duplicate_hashes(_trigram_hashes(text))
    masks = [
        repeated.searchsorted(hashes, "right") > repeated.searchsorted(hashes)
        for hashes in _trigram_hashes(text)
    ]
    return [
        n_words,
        word_chars,
        n_symbols,
        n_lines,
        n_dup_lines,
        _trigram_coverage_mask(np.concatenate(masks), n_words).sum(),
    ]


def _trigram_hashes(text: memoryview) -> Iterator[np.ndarray]:
    word_hashes = np.zeros(0, np.uint64)
    for chunk in map(bytes, split_on_whitespace(text, _CHUNK_BYTES)):
        word_hashes = np.r_[
            word_hashes[-2:],
            np.fromiter(map(xxh3_64_intdigest, chunk.split()), np.uint64),
        ]
        yield mixed(mixed(word_hashes[:-2]) + word_hashes[1:-1]) + word_hashes[2:]


def _find_duplicate_hashes(chunks: Iterator[np.ndarray]) -> np.ndarray:
    """Return the hashes that occur more than once, in sorted order."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk.data
    hashes = np.frombuffer(buffer, np.uint64)
    hashes.sort()
    is_first = run_start_mask(hashes)
    return hashes[:-1][is_first[:-1] & ~is_first[1:]]


def _count(texts: pa.BinaryArray) -> np.ndarray:
    """Return a matrix of counts with one row per entry in ``COUNT_COLUMNS`` and one column per text."""

    def count_per_text(
        rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(rows, weights, len(texts)).astype(np.int64)

    data, offsets = from_binary(texts)
    is_symbol = np.isin(np.arange(256), list(_SYMBOLS))[data]
    n_symbols = np.diff(np.searchsorted(np.flatnonzero(is_symbol), offsets))

    lines, line_rows = _filter_non_blank(
        pc.split_pattern(texts.view(pa.string()), "\n")
    )
    _, first_indices = np.unique(
        _factorize_per_text(lines, line_rows), return_index=True
    )
    n_dup_lines = count_per_text(line_rows) - count_per_text(line_rows[first_indices])

    words, word_rows = _filter_non_blank(
        pc.ascii_split_whitespace(texts.view(pa.string()))
    )
    word_chars = count_per_text(word_rows, pc.utf8_length(words).to_numpy())
    n_repeat_words = count_per_text(
        word_rows[_in_repeated_trigram(_factorize_per_text(words, word_rows))]
    )
    return np.array(
        [
            count_per_text(word_rows),
            word_chars,
            n_symbols,
            count_per_text(line_rows),
            n_dup_lines,
            n_repeat_words,
        ]
    )


def _filter_non_blank(parts: pa.ListArray) -> tuple[pa.StringArray, np.ndarray]:
    """Flatten ``parts`` and return the non-blank values with their source row indices."""
    values = parts.flatten()
    is_non_blank = pc.binary_length(pc.ascii_trim_whitespace(values)).to_numpy() > 0
    return (
        values.filter(is_non_blank),
        pc.list_parent_indices(parts).to_numpy()[is_non_blank],
    )


def _factorize_per_text(values: pa.StringArray, rows: np.ndarray) -> np.ndarray:
    """Encode values as integer ids, with one id per distinct (text, value) pair."""
    value_ids, n_unique = factorize(values)
    return factorize(rows * n_unique + value_ids)[0]


def _in_repeated_trigram(word_ids: np.ndarray) -> np.ndarray:
    """Flag the words in repeated trigrams. Texts share no word ids, so a trigram spanning two texts never repeats."""
    bigrams, _ = factorize(word_ids[:-2] * len(word_ids) + word_ids[1:-1])
    trigrams, _ = factorize(bigrams * len(word_ids) + word_ids[2:])
    return _trigram_coverage_mask(np.bincount(trigrams)[trigrams] > 1, len(word_ids))


def _trigram_coverage_mask(is_repeated: np.ndarray, n_words: int) -> np.ndarray:
    """Expand a mask of trigram start positions into a mask of all words that those trigrams cover."""
    covered = np.zeros(n_words, bool)
    for shift in range(3):
        covered[shift : shift + len(is_repeated)] |= is_repeated
    return covered
