"""Test quality rules: counts against plain Python, sketches against exact quantiles, fences with injected outliers."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import bag, make_df, sample_dir, read_sample_table
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    load_sample_texts,
    untouched,
    with_conflicting_columns,
)
from tieout.llm import jobs, quality, quantiles
from tieout.llm.quality import (
    fit_fences,
    evaluate_quality,
    filter_by_quality,
    sketch_signals,
)
from tieout.sources.tables import read_table

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(doc_id: int | None, text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = list(filter(word_pattern.search, (text or "").split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def reference_keep_flags(docs: list[dict]) -> dict[int, bool]:
    """Return whether each document is kept, using exact quantiles widened to their sketch bucket boundaries."""
    gamma = 1.01 / 0.99
    doc_counts = [reference_counts(doc["doc_id"], doc["text"]) for doc in docs]
    counts_by_group = defaultdict(list)
    doc_groups = [((doc["lang"], doc["source"]), (doc["lang"],), ()) for doc in docs]
    for counts, groups in zip(doc_counts, doc_groups):
        for group in () if counts[-1] else groups:
            counts_by_group[group].append(counts[1:6])

    def is_within_fences(
        counts: tuple, group: tuple, signal: int, tail: float, min_count: int
    ) -> bool:
        values = [
            max(peer[signal], min_count) / peer[0] for peer in counts_by_group[group]
        ]
        exact_quantiles = np.quantile(values, [tail, 1 - tail], method="inverted_cdf")
        lower, upper = (
            gamma ** math.ceil(math.log(value) / math.log(gamma))
            for value in exact_quantiles
        )
        lower = lower / gamma if signal == 1 else 0
        return (
            lower - 3 * (upper - lower)
            <= counts[1 + signal] / counts[1]
            <= upper + 3 * (upper - lower)
        )

    keep_flags = {}
    signals = [(1, 0.25, 1), (2, 0.25, 1), (3, 0.1, 1), (4, 0.1, 6)]
    for counts, groups in zip(doc_counts, doc_groups):
        group = next(
            group for group in groups if len(counts_by_group[group]) >= 50 or not group
        )
        keep_flags[counts[0]] = not counts[-1] and all(
            is_within_fences(counts, group, *signal) for signal in signals
        )
    return keep_flags


def test_chunked_counts_match_unchunked_counts(monkeypatch):
    repetitive_texts = ["a b c a b c d", "x\nx\n x\n\n\r\nx", "#|" * 9]
    texts = pa.array(
        [row[1] or "" for row in edge_case_rows()] + repetitive_texts, pa.binary()
    )
    expected = quality._count_batch(texts)
    monkeypatch.setattr(quality, "_CHUNK_BYTES", 4)
    assert quality._count_batch(texts) == expected


def test_sketch_fences_vary_by_group_and_keep_flags_match_reference(spark):
    evaluated_df = evaluate_quality(read_table(spark, str(sample_dir()), "documents"))
    assert dict(
        evaluated_df.select("doc_id", "kept").collect()
    ) == reference_keep_flags(read_sample_table("documents").to_pylist())
    groups = fit_fences(sketch_signals(evaluated_df)).collect()
    for signal in quality.SIGNALS:
        assert (
            len(
                {
                    round(row.fences[signal].high - row.fences[signal].low, 9)
                    for row in groups
                }
            )
            > 2
        )


def test_merged_sketches_equal_single_sketch_and_meet_error_bound(spark):
    values = [0.0] * 300 + np.random.default_rng(0).lognormal(0, 3, 1700).tolist()
    rows = [(0, i % 7, value) for i, value in enumerate([*values, None])]
    df = make_df(spark, "all int, part int, value double", rows)
    merged_df = quantiles.merge(quantiles.sketch(df, ["all", "part"], "value"), ["all"])
    assert bag(merged_df) == bag(quantiles.sketch(df, ["all"], "value"))
    _, count, *estimates = quantiles.quantiles(
        merged_df, ["all"], {"low": 0.1, "median": 0.5, "high": 0.99}
    ).first()
    assert count == 2000
    assert estimates == pytest.approx(
        np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf"), rel=0.0101
    )


def test_same_text_passes_in_one_group_and_fails_in_another(spark):
    def make_symbol_text(seed: int) -> str:
        return random_text(80, seed).replace("a ", "a$ ").replace("e ", "e| ")

    def make_long_word_text(seed: int) -> str:
        return random_text(80, seed, "schaft ungen keiten zeuge lichkeit werke haupt")

    baselines = [
        ("en", "web", lambda seed: random_text(80, seed)),
        ("en", None, make_symbol_text),
        ("de", "web", make_long_word_text),
    ]
    rows = [
        (0, make_text(seed), lang, source)
        for lang, source, make_text in baselines
        for seed in range(60)
    ]
    rows += [(0, random_text(80, seed), "en", "web") for seed in range(60, 500)]
    cases = {
        (1, make_symbol_text(1), "en", "web"): ["symbols"],
        (2, make_long_word_text(2), "en", "web"): ["word_length"],
        (3, random_text(80, 3), "de", "web"): ["word_length"],
        (4, make_long_word_text(4), "de", "rare source"): [],
        (5, make_long_word_text(5), "rare language", "web"): ["word_length"],
        (6, random_text(200, 6) + "\nmenu" * 30, "en", "web"): ["duplicate_lines"],
    }
    docs = with_conflicting_columns(
        documents(spark, [*rows, *cases]), "signal", "fences", "kept"
    )
    actual = evaluate_quality(docs).collect()
    failures = {row.doc_id: row.failed_signals for row in actual if row.doc_id}
    assert failures == {row[0]: failed_signals for row, failed_signals in cases.items()}
    assert Counter(row.doc_id for row in actual if row.kept) == {0: len(rows), 4: 1}
    filtered_rows = filter_by_quality(docs).collect()
    assert Counter(row.doc_id for row in filtered_rows) == {0: len(rows), 4: 1}
    assert all(untouched(row, "signal", "fences") for row in filtered_rows)


def test_handles_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (60, "a b c a b c d"),
        (61, "a b"),
        (62, "c a b"),
        (63, "x\nx\n x\n\n\nx"),
        (64, "go " * 60),
    ]
    evaluated_df = evaluate_quality(documents(spark, rows))
    assert bag(evaluated_df.select(*BASE_COLUMNS)) == bag(
        reference_counts(*row[:2]) for row in rows
    )
    assert evaluated_df.filter("kept IS NULL OR kept = base_failed").isEmpty()
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_job_agrees_with_labels_on_sample_data(spark):
    actual = jobs.adaptive_quality_rules(spark, str(sample_dir())).collect()
    assert bag(row[:7] for row in actual) == bag(
        reference_counts(*row) for row in load_sample_texts("sf0.01").items()
    )
    keep_flags = {row.doc_id: row.kept for row in actual}
    labels = read_sample_table("labels").to_pylist()
    assert (
        np.mean([keep_flags[row["doc_id"]] for row in labels if row["quality"]]) > 0.95
    )
    assert (
        np.mean([keep_flags[row["doc_id"]] for row in labels if not row["quality"]])
        < 0.25
    )
