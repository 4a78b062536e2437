"""Tests for top-k search, checked against a brute-force sort of all scores."""

import random

import pytest

from tests.helpers import bag, connect_duckdb, make_df, sample_dir
from tests.llm.corpus import with_conflicting_columns
from tieout.llm import jobs, jobs_sql, tiles
from tieout.llm.tiles import quantize
from tieout.llm.top_k import exact_top_k

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries.items():
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


@pytest.mark.parametrize("largest", [3, 2**28])
def test_matches_brute_force_with_many_tiles_and_duplicate_vectors(spark, largest):
    rng = random.Random(largest)
    vectors = {
        i: [rng.randint(-largest, largest) if i % 3 else largest for _ in range(4)]
        for i in range(-20, 280)
    }
    df = make_df(spark, VECTOR_SCHEMA, vectors.items())
    result_df = exact_top_k(df.filter("vec_id % 4 = 0"), df, k=7, block_rows=40)
    assert bag(result_df) == bag(
        brute_force_top_k(
            {i: vector for i, vector in vectors.items() if i % 4 == 0}, vectors, 7
        )
    )


def test_query_waves_limit_candidate_replication_without_dropping_queries(
    spark, monkeypatch
):
    grid_heights, original_tiles = set(), tiles._tiles
    monkeypatch.setattr(
        tiles,
        "_tiles",
        lambda rows, **kwargs: grid_heights.add(kwargs["grid"][0])
        or original_tiles(rows, **kwargs),
    )
    vectors = {i: [i % 5 - 2, i % 3] for i in range(60)}
    df = make_df(spark, VECTOR_SCHEMA, vectors.items())
    assert bag(exact_top_k(df, df, k=3, block_rows=10, wave_queries=20)) == bag(
        brute_force_top_k(vectors, vectors, 3)
    )
    assert grid_heights == {2}


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_embeddings = {
        1: [1.0, -0.01],
        2: [0.0, 0.0],
        3: [0.5],
        4: [],
        5: [-1.0, 0.26, 3.0],
    }
    invalid_embeddings = [
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf")],
        [float("-inf")],
    ]
    rows = [
        *valid_embeddings.items(),
        *enumerate(invalid_embeddings, 10),
        (None, [1.0]),
        (1, [1.0, -0.01]),
        (3, [0.75]),
    ]
    df = quantize(
        with_conflicting_columns(
            make_df(spark, "vec_id long, embedding array<float>", rows), "vector"
        )
    )
    df = with_conflicting_columns(df, "floor", "norm", "block")
    quantized = {1: [64, -1], 2: [0, 0], 3: [32], 4: [], 5: [-64, 16, 192]}
    assert bag(exact_top_k(df, df)) == bag(brute_force_top_k(quantized, quantized, 20))


def test_includes_finite_vectors_of_any_magnitude(spark):
    embeddings = {
        0: [1.0, 0.5],
        1: [-0.25, 1.0],
        20: [2e7, 1.0],
        21: [1.0, -(2.0**50)],
        22: [0.0, 0.5, 2.0**100],
    }
    df = quantize(
        make_df(spark, "vec_id long, embedding array<float>", embeddings.items())
    )
    quantized = {
        vec_id: [int(64 * component) for component in vector]
        for vec_id, vector in embeddings.items()
    }
    assert bag(exact_top_k(df, df)) == bag(brute_force_top_k(quantized, quantized, 20))


def test_int64_overflow_raises_only_for_scores_in_top_k(spark):
    df = make_df(spark, VECTOR_SCHEMA, [(0, [2**40]), (1, [-(2**40)]), (2, [3])])
    assert bag(exact_top_k(df.filter("vec_id = 0"), df, k=1)) == bag(
        [(0, 1, 2, 3 * 2**40)]
    )
    with pytest.raises(Exception, match="does not fit in 64 bits"):
        exact_top_k(df.filter("vec_id = 0"), df, k=2)


@pytest.mark.parametrize("rows", [[], [(0, [1, 2])]])
def test_returns_empty_result_without_candidates(spark, rows):
    df = make_df(spark, VECTOR_SCHEMA, rows)
    assert exact_top_k(df, df).collect() == []


def test_job_matches_reference_sql(spark):
    expected = (
        connect_duckdb(sample_dir()).sql(jobs_sql.HIGHEST_INNER_PRODUCTS).fetchall()
    )
    assert bag(jobs.exact_top_k_search(spark, str(sample_dir()))) == bag(expected)
