"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison. All text is synthetic."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import bag, sample_dir
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tieout.llm import bucket_linking, jaccard_join, jobs, shingles
from tieout.llm.arrays import lengths_to_offsets
from tieout.llm.jaccard_join import jaccard_groups
from tieout.llm.partenum import PartEnum


def shingle_set(text: str | None, size: int = 5) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    )


def brute_force_clusters(
    rows: list[tuple], size: int = 5, percent: int = 80
) -> list[tuple]:
    sets = [shingle_set(row[1], size) for row in rows]
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (
            clusters[a] is not clusters[b]
            and sets[a]
            and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
        ):
            clusters[a] |= clusters[b]
            for i in clusters[b]:
                clusters[i] = clusters[a]
    component_ids = [
        min((rows[i][0] for i in cluster if rows[i][0] is not None), default=None)
        for cluster in clusters
    ]
    return [
        (row[0], len(doc_shingles), component_id)
        for row, doc_shingles, component_id in zip(rows, sets, component_ids)
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = [
            f"edit{rng.randrange(3)}"
        ] * rng.randint(0, 2)
    return " ".join(words)


def numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


@pytest.fixture
def pairs_verified(monkeypatch) -> list[int]:
    """Record how many candidate pairs have their shingles compared in each round."""
    counts = []
    original_verify = bucket_linking._verified

    def count_and_verify(pairs, *args):
        counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(bucket_linking, "_verified", count_and_verify)
    return counts


@pytest.mark.parametrize(
    "scheme", [PartEnum(), PartEnum(50, 4, 2), PartEnum(90, 1, 0), PartEnum(100)]
)
@pytest.mark.parametrize("domain_bits", [64, 58])
def test_sets_at_threshold_share_one_of_their_rarest_signatures(scheme, domain_bits):
    # With the narrow domain, all elements land in a few partitions, forcing sets to fall back on empty signatures.
    rng = np.random.default_rng(domain_bits)
    for n_common in [*range(1, 60), *rng.integers(60, 3000, 60)]:
        n_differing = n_common * (100 - scheme.percent) // scheme.percent
        elements = rng.integers(0, 2**domain_bits, n_common + n_differing, np.uint64)
        split = rng.choice([0, rng.integers(n_differing + 1)])
        set_pair = [
            np.sort(elements[: n_common + split]),
            np.sort(np.r_[elements[:n_common], elements[n_common + split :]]),
        ]
        signatures = scheme.signatures(
            np.concatenate(set_pair), lengths_to_offsets(list(map(len, set_pair)))
        )
        _, inverse, frequencies = np.unique(
            signatures.values, return_inverse=True, return_counts=True
        )
        selected, distance_bounds = scheme.rarest(
            signatures, (frequencies + rng.integers(0, 3, len(frequencies)))[inverse]
        )
        selected = selected[distance_bounds <= n_differing]
        set_indices = signatures.placements.sets[signatures.placed()[selected]]
        assert set(signatures.values[selected[set_indices == 0]]) & set(
            signatures.values[selected[set_indices == 1]]
        )


def test_shingles_are_independent_of_chunk_size(monkeypatch):
    texts = pa.array([random_text(3000, 1), "", "a b", random_text(7, 2)], pa.binary())
    expected = shingles.shingle_sets(texts, 5)
    monkeypatch.setattr(shingles, "_PIECE_BYTES", 50)
    assert all(map(np.array_equal, shingles.shingle_sets(texts, 5), expected))


@pytest.mark.parametrize("size, scheme", [(5, PartEnum()), (2, PartEnum(60, 4, 2))])
def test_clusters_near_threshold_match_brute_force(spark, monkeypatch, size, scheme):
    monkeypatch.setattr(jaccard_join, "_SHARD_TEXT_BYTES", 2**15)
    monkeypatch.setattr(jaccard_join, "_FAN_OUT", size)
    monkeypatch.setattr(bucket_linking, "_PIVOT_GROWTH", 8)
    monkeypatch.setattr(bucket_linking, "_SLICE_MEMBERS", 7)
    rng, texts = random.Random(size), []
    for seed, n_words in enumerate([12, 21, 33, 50, 86, 140, 400]):
        variants = [random_text(n_words, seed)]
        for _ in range(40):
            variants.append(
                apply_random_edits(
                    rng.choice(variants), rng.randint(1, 1 + n_words // (7 * size)), rng
                )
            )
        texts += variants
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    actual = jaccard_groups(documents(spark, rows).repartition(5), size, scheme)
    assert bag(actual) == bag(brute_force_clusters(rows, size, scheme.percent))


def test_pairs_at_exact_threshold_cluster_transitively_across_size_bands(spark):
    sizes = [256, 320, 400, 500, 625, 782]
    actual = jaccard_groups(
        documents(spark, [numbered_words(0, size + 4) for size in sizes])
    )
    assert bag(actual) == bag(
        (doc_id, size, 5 if size == 782 else 0) for doc_id, size in enumerate(sizes)
    )


def test_large_clusters_need_about_one_comparison_per_member(spark, pairs_verified):
    article = numbered_words(0, 200)
    template = numbered_words(1000, 1104)
    near_duplicates = [f"{article} own{i}" for i in range(1500)]
    # These share 100 of their 114 shingles, which puts each pair just below the threshold.
    templated = [
        f"{template} {numbered_words(10**6 + 14 * i, 10**6 + 14 * i + 14)}"
        for i in range(1500)
    ]
    actual = jaccard_groups(
        documents(spark, [*near_duplicates, *templated, *[article] * 1500])
    )
    assert bag(actual.select("doc_id", "component_id")) == bag(
        (i, i if i // 1500 == 1 else 0) for i in range(4500)
    )
    assert sum(pairs_verified) < 3000


def test_handles_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (60, "TWO words"),
        (61, "two\twords two"),
        (62, ""),
        (63, "école"),
        (64, "ÉCOLE"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "size", "set_id", "root", "component_id"
    )
    assert bag(jaccard_groups(docs)) == bag(brute_force_clusters(rows))


def test_handles_empty_input(spark):
    assert jaccard_groups(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark):
    expected = brute_force_clusters(list(load_sample_texts().items()))
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
    assert bag(jobs.jaccard_join(spark, str(sample_dir("sf0.001")))) == bag(expected)
