"""Tests for sequence packing: every token is packed exactly once and windows follow the mixture weights."""

import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from tests.helpers import bag, sample_dir
from tests.llm.corpus import (
    documents,
    library_ids,
    edge_case_rows,
    random_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tieout.llm import jobs
from tieout.llm.encoded import encode_documents
from tieout.llm.packing import assemble_sequences, pack_documents
from tieout.storage import materialize


def reference_window_credits(tokens: list[int], weights: list[int], window_tokens: int):
    """Yield each queue's exact cumulative credit after every window, redistributing unused credit to other queues."""
    credits = [Fraction(0)] * len(tokens)
    while credits != tokens:
        remaining = Fraction(window_tokens)
        while remaining and (
            active := [
                queue for queue, count in enumerate(tokens) if credits[queue] < count
            ]
        ):
            total_weight = sum(weights[queue] for queue in active)
            rate = min(
                remaining / total_weight,
                *(
                    (tokens[queue] - credits[queue]) / weights[queue]
                    for queue in active
                ),
            )
            credits = [
                credit + rate * weights[queue] * (queue in active)
                for queue, credit in enumerate(credits)
            ]
            remaining -= rate * total_weight
        yield credits


def assert_windows_filled(segments: list, window_tokens: int) -> None:
    lengths = defaultdict(int)
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert segment.offset == lengths[segment.sequence_id] and segment.length > 0
        lengths[segment.sequence_id] += segment.length
    *full_lengths, last_length = (
        lengths[sequence_id] for sequence_id in range(len(lengths))
    )
    assert set(full_lengths) == {window_tokens} and 0 < last_length <= window_tokens


def cumulative_tokens_by_window(segments: list, sources: list) -> np.ndarray:
    """Return the cumulative token count of each source after every window."""
    token_counts = np.zeros(
        (max(segment.sequence_id for segment in segments) + 1, len(sources)), int
    )
    for segment in segments:
        token_counts[
            segment.sequence_id, sources.index(segment.source)
        ] += segment.length
    return token_counts.cumsum(axis=0)


def test_deficits_stay_within_two_quanta_as_queues_drain(spark):
    weights = {"a": 50, "b": 20, "c": 20, "d": 9, "e": 1}
    rows = [
        (i, random_text(1 + i * 7 % 60, i), "en", "aabcccde"[i % 8]) for i in range(320)
    ]
    served = cumulative_tokens_by_window(
        pack_documents(documents(spark, rows), 1, 128, weights, quantum=16).collect(),
        [*weights],
    )
    credits = np.array(
        list(
            reference_window_credits(served[-1].tolist(), list(weights.values()), 128)
        ),
        float,
    )
    assert abs(served - credits).max() < 2 * 16


def test_weights_hold_across_many_small_sources(spark):
    weights = {f"s{i}": 3 if i % 2 else 1 for i in range(200)}
    docs = documents(
        spark, [(i, random_text(25, i), "en", f"s{i % 200}") for i in range(4000)]
    )
    served = cumulative_tokens_by_window(
        pack_documents(docs, 1, 256, weights, quantum=32).collect(), list(weights)
    )
    for n_windows in (100, 300):
        assert (
            abs(
                served[n_windows - 1]
                - np.array([*weights.values()]) * n_windows * 256 / 400
            ).max()
            < 40
        )
    assert served[99, 1::2].sum() / served[99, ::2].sum() == pytest.approx(3, abs=0.15)


def test_every_window_matches_weights_until_source_is_exhausted(spark):
    rows = [
        (i, random_text(30 + i % 50, i), "en", ["web", "web", "books", None][i % 4])
        for i in range(200)
    ]
    docs = documents(spark, [*rows, (999, random_text(9, 0), "en", "unweighted")])
    weights = {"web": 2, "books": 5, None: 1}
    packed_df = pack_documents(docs, 1, 256, weights, quantum=1)
    segments = packed_df.collect()
    assert_windows_filled(segments, 256)
    assert (
        sum(segment.length for segment in segments if segment.doc_id == 999)
        == len(library_ids(random_text(9, 0))) + 1
    )

    token_counts = Counter()
    for segment in segments:
        token_counts[segment.sequence_id, segment.source] += segment.length
    last_window = {
        source: max(
            segment.sequence_id for segment in segments if segment.source == source
        )
        for source in weights
    }
    assert 20 < last_window["books"] < last_window["web"] - 20
    for window in range(last_window["books"]):
        assert all(
            abs(token_counts[window, source] - 32 * weight) <= 1
            for source, weight in weights.items()
        )
    for window in range(
        last_window["books"] + 1, min(last_window["web"], last_window[None])
    ):
        assert abs(token_counts[window, "web"] - 256 * 2 / 3) < 2

    assert bag(pack_documents(docs.repartition(5), 1, 256, weights, quantum=1)) == bag(
        segments
    )


def test_edge_case_rows_round_trip_through_sequences(spark):
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows()), "ids", "row", "position", "queue"
    )
    packed_df = pack_documents(docs, end_id=1, window_tokens=100)
    segments = packed_df.collect()
    sequences = assemble_sequences(packed_df, pad_id=9, window_tokens=100).collect()
    assert_windows_filled(segments, 100)

    ids = {row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequences}
    assert all(
        ids[row.sequence_id][row.n_tokens :] == [9] * (100 - row.n_tokens)
        for row in sequences
    )
    actual = Counter(
        (
            segment.doc_id,
            segment.doc_tokens,
            segment.start + i,
            ids[segment.sequence_id][segment.offset + i],
        )
        for segment in segments
        for i in range(segment.length)
    )
    encoded = [(row[0], [*library_ids(row[1]), 1]) for row in edge_case_rows()]
    assert actual == Counter(
        (doc_id, len(token_ids), *entry)
        for doc_id, token_ids in encoded
        for entry in enumerate(token_ids)
    )


def test_cached_token_ids_are_reused_only_for_same_texts_and_end_id(spark):
    docs = documents(spark, ["one", "two", (2, None), (2, None)])
    encoded = encode_documents(docs, end_id=1)
    subset_df = materialize(encoded.noted_on(docs.filter("doc_id > 0")))
    reused = encode_documents(subset_df, end_id=1)
    assert reused.note == encoded.note and bag(
        reused.sizes.select("doc_id", "n_tokens")
    ) == bag([(1, 2), (2, 1), (2, 1)])
    assert encode_documents(subset_df, end_id=2).note != encoded.note
    assert (
        encode_documents(subset_df.union(documents(spark, ["other"])), end_id=1).note
        != encoded.note
    )


def test_handles_empty_input(spark):
    assert pack_documents(documents(spark, []), 1).collect() == []


def assert_all_tokens_reported(segments: list, texts: dict[int, str]) -> None:
    assert_windows_filled(segments, 2048)
    ids = {
        doc_id: np.array([*library_ids(text), 1], "<u4")
        for doc_id, text in texts.items()
    }
    covered = Counter()
    for segment in sorted(segments):
        assert (segment.start, segment.doc_tokens) == (
            covered[segment.doc_id],
            len(ids[segment.doc_id]),
        )
        assert segment.ids_crc32 == zlib.crc32(
            ids[segment.doc_id][segment.start : segment.start + segment.length]
        )
        covered[segment.doc_id] += segment.length
    assert covered == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}


def test_job_packs_all_tokens_in_sample_data(spark):
    segments = jobs.mixture_packing(spark, str(sample_dir("sf0.001"))).collect()
    assert_all_tokens_reported(segments, load_sample_texts())
    assert sum(
        segment.length == segment.doc_tokens for segment in segments
    ) > 0.4 * len(load_sample_texts())
