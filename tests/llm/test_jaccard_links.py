"""Tests for the Jaccard join's links, checked against a brute-force all-pairs comparison. All text is synthetic."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from tests.helpers import bag
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.llm.test_jaccard_join import apply_random_edits, numbered_words, shingle_set
from tieout.llm import link_listing
from tieout.llm.jaccard_join import jaccard_links
from tieout.llm.partenum import PartEnum


def brute_force_links(
    rows: list[tuple], size: int = 5, percent: int = 80
) -> tuple[list[tuple], list[tuple]]:
    """Return the expected member rows and link rows by comparing all pairs of distinct texts."""
    ids_by_text = {}
    for doc_id, text, *_ in rows:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    sets = {text: shingle_set(text, size) for text in ids_by_text}
    min_ids = {
        text: min((doc_id for doc_id in doc_ids if doc_id is not None), default=None)
        for text, doc_ids in ids_by_text.items()
    }
    n_links = {
        text: len(doc_ids) - 1 if sets[text] else 0
        for text, doc_ids in ids_by_text.items()
    }
    links = []
    for a, b in combinations(
        sorted(
            ids_by_text,
            key=lambda text: (min_ids[text] is not None, min_ids[text] or 0),
        ),
        2,
    ):
        intersection_size = len(sets[a] & sets[b])
        union_size = len(sets[a]) + len(sets[b]) - intersection_size
        if intersection_size and 100 * intersection_size >= percent * union_size:
            links.append((min_ids[a], min_ids[b], intersection_size, union_size))
            n_links[a] += len(ids_by_text[b])
            n_links[b] += len(ids_by_text[a])
    return [
        (doc_id, len(sets[text]), min_ids[text], n_links[text])
        for text, doc_ids in ids_by_text.items()
        for doc_id in doc_ids
    ], links


def collect_join_results(docs, *options) -> list:
    members, links = jaccard_links(docs, *options)
    return [bag(members.drop("text_id")), bag(links.drop("text_id", "other_text_id"))]


@pytest.mark.parametrize("few_pairs", [0, 20, 10**6])
def test_pairwise_and_matrix_product_intersection_sizes_match(monkeypatch, few_pairs):
    monkeypatch.setattr(link_listing, "_FEW_PAIRS", few_pairs)
    monkeypatch.setattr(link_listing, "_PRODUCT_SHINGLES", 16)
    rng = random.Random(1)
    left, right = (
        [rng.sample(range(-50, 50), rng.randrange(40)) for _ in range(count)]
        for count in (30, 17)
    )
    expected = [
        [len({*left_set} & {*right_set}) for right_set in right] for left_set in left
    ]
    assert (
        link_listing.intersection_sizes(pa.array(left), pa.array(right)).tolist()
        == expected
    )


@pytest.mark.parametrize("size, scheme", [(5, PartEnum()), (2, PartEnum(60, 4, 2))])
def test_no_missing_or_duplicate_links_across_slices(spark, monkeypatch, size, scheme):
    monkeypatch.setattr(link_listing, "_SLICE_SHINGLES", 2**13)
    rng = random.Random(size)
    texts = [numbered_words(0, count + 4) for count in (256, 320, 400, 500, 625, 782)]
    texts += [f"{numbered_words(1000, 1100)} own{i % 150}" for i in range(200)]
    for seed, n_words in enumerate([12, 33, 86, 400]):
        variants = [random_text(n_words, seed)]
        for _ in range(40):
            variants.append(
                apply_random_edits(
                    rng.choice(variants), rng.randint(1, 1 + n_words // (7 * size)), rng
                )
            )
        texts += variants
    rows = list(enumerate(rng.sample(texts, len(texts))))
    expected = brute_force_links(rows, size, scheme.percent)
    assert collect_join_results(
        documents(spark, rows).repartition(5), size, scheme
    ) == list(map(bag, expected))


def test_handles_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (60, "TWO words"),
        (50, random_text(80, 2) + " more"),
        (None, random_text(80, 2).upper()),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "size", "set_id", "text_id", "least", "copies"
    )
    assert collect_join_results(docs) == list(map(bag, brute_force_links(rows)))


def test_handles_empty_input(spark):
    assert collect_join_results(documents(spark, [])) == [bag([]), bag([])]
