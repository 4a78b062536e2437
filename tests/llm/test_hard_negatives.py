"""Tests for hard-negative mining and its residue arithmetic, checked against Python's arbitrary-precision integers."""

import random

import numpy as np
import pytest

from tests.helpers import bag, make_df, sample_dir, read_sample_table
from tests.llm.corpus import with_conflicting_columns
from tieout.llm import jobs
from tieout.llm.hard_negatives import MiningRules, mine_hard_negatives
from tieout.llm.residues import OVERFLOW_SENTINEL, ResidueProducts
from tieout.llm.tiles import quantize

VECTOR_SCHEMA = "vec_id long, label int, vector array<long>"


def brute_force_triplets(
    anchors: list[tuple], rows: list[tuple], rules: MiningRules = MiningRules()
) -> list[tuple]:
    triplets = []
    for anchor_id, anchor_label, anchor in anchors:
        scored = sorted(
            (-sum(a * b for a, b in zip(anchor, vector)), vec_id, label)
            for vec_id, label, vector in rows
        )
        candidates = [
            (vec_id, label == anchor_label, -score)
            for score, vec_id, label in scored
            if vec_id != anchor_id
        ]
        for positive_id, _, positive_score in [row for row in candidates if row[1]][
            : rules.positives
        ]:
            low, high = (
                rules.low_percent * positive_score,
                rules.high_percent * positive_score,
            )
            negatives = [
                (vec_id, score)
                for vec_id, same_label, score in candidates
                if not same_label and low <= 100 * score <= high
            ]
            ranked = enumerate(negatives[: rules.negatives], 1)
            triplets += [
                (anchor_id, positive_id, rank, vec_id, positive_score, score)
                for rank, (vec_id, score) in ranked
            ]
    return triplets


@pytest.mark.parametrize("width", [0, 1, 64, 1500])
@pytest.mark.parametrize("largest", [1, 125, 10**4, 2**31, 2**62])
def test_residue_products_match_exact_signed_dot_products(width, largest):
    rng = np.random.default_rng(width)
    left, right = (rng.integers(-largest, largest + 1, (9, width)) for _ in range(2))
    left[0], right[0], right[1] = largest, largest, -largest
    expected = (
        np.clip(
            left.astype(object) @ right.astype(object).T,
            -OVERFLOW_SENTINEL,
            OVERFLOW_SENTINEL,
        )
        if width
        else 0
    )
    assert (ResidueProducts(left, right).between(slice(None)) == expected).all()


def test_score_is_exact_when_large_components_cancel():
    left = np.array([[1e40, 1e40, 7.0]])
    right = np.array([[3e39, -3e39, -6.0], [1.0, 0.0, 0.0]])
    assert ResidueProducts(left, right).between(slice(None)).tolist() == [
        [-42, OVERFLOW_SENTINEL]
    ]


@pytest.mark.parametrize(
    "largest, rules", [(3, MiningRules()), (2**29, MiningRules(2, 7, 55, 95))]
)
def test_matches_brute_force_across_tiles_and_batches_with_skewed_data(
    spark, largest, rules
):
    rng = random.Random(largest)
    rows = [
        (
            vec_id,
            rng.choice([0, 0, 0, 1, 2, vec_id]),
            [rng.randint(-largest, largest) if vec_id % 3 else largest for _ in "wxyz"],
        )
        for vec_id in range(-20, 280)
    ]
    vectors = make_df(spark, VECTOR_SCHEMA, rows)
    actual = mine_hard_negatives(
        vectors.filter("vec_id % 4 = 0"), vectors, rules, block_rows=30, wave_anchors=40
    )
    expected = brute_force_triplets(
        [row for row in rows if row[0] % 4 == 0], rows, rules
    )
    assert expected and bag(actual) == bag(expected)


def test_score_window_boundaries(spark):
    scores = {
        1: (0, 10),
        2: (0, 0),
        3: (0, -10),
        4: (1, 11),
        5: (1, 10),
        6: (1, 8),
        7: (1, 7),
        8: (1, 0),
        9: (1, -9),
    }
    vectors = make_df(
        spark,
        VECTOR_SCHEMA,
        [
            (0, 0, [1]),
            *((vec_id, label, [score]) for vec_id, (label, score) in scores.items()),
        ],
    )
    actual = mine_hard_negatives(vectors.filter("vec_id = 0"), vectors)
    assert bag(actual) == bag(
        [(0, 1, 1, 5, 10, 10), (0, 1, 2, 6, 10, 8), (0, 2, 1, 8, 0, 0)]
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, 0, [1.0, -0.001]),
        (2, 0, [0.5]),
        (3, 1, [0.45, 0.0, 2e7]),
        (4, 1, []),
        (5, 2, [0.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf")],
        [float("-inf")],
    ]
    rows = [
        *valid_rows,
        *((vec_id, 1, vector) for vec_id, vector in enumerate(invalid_vectors, 10)),
        (20, None, [0.5]),
        (None, 1, [0.5]),
    ]
    embeddings = make_df(
        spark,
        "vec_id long, label int, embedding array<float>",
        [*rows, valid_rows[0], (2, 1, [0.75])],
    )
    vectors = with_conflicting_columns(
        quantize(with_conflicting_columns(embeddings, "vector"), 256, "label"),
        "positives",
        "score",
        "block",
    )
    quantized_rows = [
        (1, 0, [256, -1]),
        (2, 0, [128]),
        (3, 1, [115, 0, 256 * 2 * 10**7]),
        (4, 1, []),
        (5, 2, [0, 0]),
    ]
    assert bag(mine_hard_negatives(vectors, vectors)) == bag(
        brute_force_triplets(quantized_rows, quantized_rows)
    )


def test_raises_when_positive_score_overflows_64_bits(spark):
    vectors = make_df(spark, VECTOR_SCHEMA, [(0, 0, [2**40]), (1, 0, [2**40])])
    with pytest.raises(Exception, match="does not fit in 64 bits"):
        mine_hard_negatives(vectors, vectors)


@pytest.mark.parametrize("rows", [[], [(0, 1, [1, 2])], [(0, 1, [1]), (1, 1, [1])]])
def test_returns_empty_when_no_triplets_exist(spark, rows):
    vectors = make_df(spark, VECTOR_SCHEMA, rows)
    assert mine_hard_negatives(vectors, vectors).collect() == []


def test_job_matches_brute_force(spark):
    columns = (
        read_sample_table("embeddings")
        .select(["vec_id", "label", "embedding"])
        .to_pydict()
        .values()
    )
    rows = [
        (vec_id, label, np.floor(256 * np.array(vector)).astype(int).tolist())
        for vec_id, label, vector in zip(*columns)
    ]
    expected = brute_force_triplets([row for row in rows if row[0] % 100 == 0], rows)
    assert bag(jobs.hard_negative_mining(spark, str(sample_dir()))) == bag(expected)
