"""Tests for temperature mixing: the exponent reaches the target entropy and the sample matches the weights."""

import math
import struct
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import length
from xxhash import xxh64_intdigest

from tests.helpers import bag, sample_dir, read_sample_table
from tests.llm.corpus import (
    documents,
    library_ids,
    edge_case_rows,
    untouched,
    with_conflicting_columns,
)
from tieout.errors import ConfigError
from tieout.llm import jobs
from tieout.llm.mixing import find_exponent, mix_sources

SIZES = np.array([100.0, 1600.0])
ONCE = np.ones(2)


def hash_to_uniform(*parts: bytes) -> float:
    state = 42
    for part in (struct.pack("<i", 0), *parts):
        state = xxh64_intdigest(part, state)
    return (state >> 11) / 2**53


def reference_sample(source: str, docs: dict[tuple[bytes, bytes], int], budget: int):
    """Yield (doc_id, epoch) pairs, reshuffling the source's blocks each epoch, until the token budget is reached."""
    blocks = {
        key: struct.pack("<q", int(hash_to_uniform(*key) * math.ceil(len(docs) / 64)))
        for key in docs
    }
    used_tokens = 0
    for epoch in range(4):
        epoch_bytes = struct.pack("<i", epoch)
        for key in sorted(
            docs,
            key=lambda key: (
                hash_to_uniform(source.encode(), epoch_bytes, blocks[key]),
                hash_to_uniform(epoch_bytes, *key),
            ),
        ):
            if used_tokens + docs[key] / 2 > budget:
                return
            yield *struct.unpack("<q", key[0]), epoch
            used_tokens += docs[key]


def test_find_exponent_reaches_target_entropy():
    # With an exponent of 0.5, the weights are 1/5 and 4/5.
    entropy = -(0.2 * math.log2(0.2) + 0.8 * math.log2(0.8))
    assert find_exponent(SIZES, ONCE, 1, entropy, max_epochs=100) == pytest.approx(0.5)
    assert find_exponent(SIZES, ONCE, 1, 1.0, max_epochs=100) == pytest.approx(
        0, abs=1e-6
    )
    assert find_exponent(SIZES, ONCE, 1, 0.1, max_epochs=100) == 1


def test_max_epochs_overrides_target_entropy():
    # A fifth of 1,700 tokens is 3.4 epochs of the small source.
    assert find_exponent(SIZES, ONCE, 1, 1.0, max_epochs=3.4) == pytest.approx(0.5)
    assert find_exponent(SIZES, ONCE, 2, 1.0, max_epochs=2) == pytest.approx(1)


def test_each_source_meets_token_budget_without_early_repeats(spark):
    rows = [
        (i, "x" * (5 + 8 * (i % 2)), "en", None if i < 100 else "hot")
        for i in range(1700)
    ]
    docs = documents(spark, rows)
    options = {"max_epochs": 3.4, "tokens": length("text"), "block_documents": 16}
    sampled = mix_sources(docs, **options).collect()

    tokens_by_source = Counter()
    doc_counts = Counter(row.doc_id for row in sampled)
    for row in sampled:
        tokens_by_source[row.source] += row.n_tokens
    assert tokens_by_source == {
        None: pytest.approx(3400, abs=8),
        "hot": pytest.approx(13_600, abs=8),
    }
    assert {doc_counts[i] for i in range(100)} == {3, 4} and {
        doc_counts[i] for i in range(100, 1700)
    } == {0, 1}
    assert len({(row.doc_id, row.epoch) for row in sampled}) == len(sampled)

    sampled.sort(key=lambda row: row.position)
    assert sum(row.source is None for row in sampled[:200]) == pytest.approx(40, abs=6)
    first_epoch, second_epoch = (
        [row.doc_id for row in sampled if (row.source, row.epoch) == (None, epoch)]
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)
    assert bag(mix_sources(docs.repartition(5), **options)) == bag(sampled)


def test_two_epochs_at_natural_weights_sample_each_edge_case_row_twice(spark):
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows()), "block", "size", "epoch"
    )
    sampled = mix_sources(docs, epochs=2, target_entropy=0).collect()
    expected = [
        (*row, len(library_ids(row[1])) + 1, epoch)
        for row in edge_case_rows()
        for epoch in (0, 1)
    ]
    assert Counter((*row[:4], row.n_tokens, row.epoch) for row in sampled) == Counter(
        expected
    )
    assert all(untouched(row, "block", "size") for row in sampled)


def test_handles_empty_input_and_rejects_infeasible_budget(spark):
    assert mix_sources(documents(spark, [])).collect() == []
    with pytest.raises(ConfigError):
        mix_sources(documents(spark, []), epochs=5, max_epochs=4)


def test_job_flattens_source_distribution_and_matches_reference_sample(spark):
    sampled = jobs.temperature_mixing(spark, str(sample_dir())).collect()
    sources = defaultdict(dict)
    for doc in read_sample_table("documents").to_pylist():
        key = struct.pack("<q", doc["doc_id"]), struct.pack(
            "<Q", xxh64_intdigest(doc["text"].encode(), 42)
        )
        sources[doc["source"]][key] = len(library_ids(doc["text"])) + 1
    tokens = np.array([sum(docs.values()) for docs in sources.values()])

    exponents = np.linspace(0, 1, 100_001)
    mixtures = tokens ** exponents[:, None]
    mixtures /= mixtures.sum(axis=1, keepdims=True)
    entropies = -(mixtures * np.log(mixtures)).sum(axis=1)
    best_idx = abs(entropies - (0.75 * entropies[0] + 0.25 * entropies[-1])).argmin()
    assert (
        0.1 < sampled[0].exponent == pytest.approx(exponents[best_idx], abs=1e-4)
        and sampled[0].exponent < 0.9
    )
    assert {row.source: row.weight for row in sampled} == pytest.approx(
        dict(zip(sources, mixtures[best_idx])), rel=1e-4
    )

    budgets = np.round(1.5 * tokens.sum() * mixtures[best_idx])
    expected = [
        row
        for entry, budget in zip(sources.items(), budgets)
        for row in reference_sample(*entry, budget)
    ]
    assert bag((row.doc_id, row.epoch) for row in sampled) == bag(expected)
