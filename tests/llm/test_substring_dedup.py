"""Test substring deduplication against a brute-force index of all fixed-length substrings."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.helpers import sample_dir
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    load_sample_texts,
    untouched,
    with_conflicting_columns,
)
from tieout.llm import jobs
from tieout.llm.prefix_free import (
    Parse,
    PrefixFreeParser,
    deduplicate_contexts,
    sort_corpus_suffixes,
    find_repeated_locations,
)
from tieout.llm.substring_dedup import fit_parser, remove_repeated_passages
from tieout.llm.suffix_arrays import TextBuffer

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from(b"ab\x00"), max_size=80).map(bytes)


def brute_force_removal_masks(
    rows: list[tuple[int | None, bytes]], depth: int
) -> list[np.ndarray]:
    """Return a boolean mask of the removed bytes for each row."""
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if row[0] is not None):
        for start in range(len(text) - depth + 1):
            first_doc_ids.setdefault(text[start : start + depth], doc_id)
    masks = [np.zeros(len(text), bool) for _, text in rows]
    for (doc_id, text), mask in zip(rows, masks):
        for start in range(len(text) - depth + 1 if doc_id is not None else 0):
            if first_doc_ids[text[start : start + depth]] < doc_id:
                mask[start : start + depth] = True
    return masks


def outcome(text: bytes, mask: np.ndarray) -> tuple[tuple, bytes]:
    boundaries = np.flatnonzero(np.diff(np.r_[False, mask, False])).tolist()
    return (
        tuple(zip(boundaries[::2], boundaries[1::2])),
        np.frombuffer(text, np.uint8)[~mask].tobytes(),
    )


def assert_matches_brute_force(
    actual: list, rows: list[tuple], depth: int = 50
) -> None:
    rows = [(row[0], (row[1] or "").encode()) for row in rows]
    expected = Counter(
        (row[0], *outcome(row[1], mask))
        for row, mask in zip(rows, brute_force_removal_masks(rows, depth))
    )
    assert (
        Counter(
            (row.doc_id, tuple(row.removed_spans), bytes(row.kept_bytes))
            for row in actual
        )
        == expected
    )


def parse_all(
    parser: PrefixFreeParser, texts: list[bytes]
) -> list[tuple[Parse, np.ndarray]]:
    columns = {
        "doc_id": range(len(texts)),
        "variant": [0] * len(texts),
        "text": pa.array(texts, pa.binary()),
    }
    return list(parser.parse(pa.record_batch(columns)))


@settings(max_examples=100, deadline=None, database=None)
@given(SMALL_ALPHABET_BYTES)
def test_suffix_array_matches_sorted_suffixes(text):
    starts = np.arange(len(text))
    suffix_array = TextBuffer(np.frombuffer(text, np.uint8)).suffix_array(
        starts, np.full(len(text), len(text))
    )
    assert suffix_array.order.tolist() == sorted(starts, key=lambda start: text[start:])


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(SMALL_ALPHABET_BYTES, min_size=1, max_size=6),
    st.integers(2, 12),
    st.integers(1, 5),
    st.booleans(),
)
def test_independently_sorted_shards_find_all_repeats(
    texts, depth, trigger_bytes, with_hot_triggers
):
    parser = PrefixFreeParser(depth, min(trigger_bytes, depth), shards=3)
    if with_hot_triggers and (parts := parse_all(parser, texts)):
        parser = PrefixFreeParser(
            depth, parser.trigger_bytes, 3, np.unique(parts[0][1])[::2]
        )
    masks = [np.zeros(len(text), bool) for text in texts]
    for parse, _ in parse_all(parser, texts):
        parse = deduplicate_contexts(parse, depth)
        for shard in range(3):
            shard_parse = parse.take(np.flatnonzero(parse.places["shard"] == shard))
            for location in find_repeated_locations(
                shard_parse, depth, parser.trigger_bytes
            ):
                masks[location["doc_id"]][
                    location["start"] : location["start"] + location["length"]
                ] = True
    assert all(
        map(
            np.array_equal,
            masks,
            brute_force_removal_masks(list(enumerate(texts)), depth),
        )
    )


def test_dictionary_and_parse_yield_corpus_suffix_order():
    rng = random.Random(0)
    ((parse, _),) = parse_all(
        PrefixFreeParser(12, 3), [bytes(rng.choices(b"abc", k=4000)) for _ in range(5)]
    )
    rows, offsets, is_new = sort_corpus_suffixes(parse, 12, 3)
    contexts = parse.contexts.to_pylist()
    phrase_sizes = parse.places["phrase_size"]
    suffixes = [
        contexts[row][offset : offset + 12] for row, offset in zip(rows, offsets)
    ]
    assert is_new.tolist() == [
        current != previous for current, previous in zip(suffixes, [None, *suffixes])
    ]

    triggers = [
        contexts[row][phrase_sizes[row] - 3 : phrase_sizes[row]] for row in rows
    ]
    assert len(rows) > 1000
    for _, group in groupby(
        sorted(zip(triggers, suffixes), key=lambda pair: pair[0]), lambda pair: pair[0]
    ):
        group = list(group)
        assert group == sorted(group)


def test_copies_and_byte_runs_are_deduplicated_before_shuffle():
    passage = random_text(100, 0).encode()
    parts = parse_all(PrefixFreeParser(50, 16), [b"a" * 100_000, *[passage] * 200])
    deduped = deduplicate_contexts(Parse.concatenate([parse for parse, _ in parts]), 50)
    assert deduped.places["size"].sum() < 6 * len(passage)
    assert len(deduped.places) < 300


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    shared_prefix = "é" * 30
    rows = [
        *edge_case_rows(),
        (60, "x" * 49),
        (61, "x" * 50),
        (70, f"{shared_prefix}à"),
        (71, f"{shared_prefix}è!"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "variant", "span", "kept_bytes"
    )
    actual = remove_repeated_passages(docs).collect()
    assert_matches_brute_force(actual, rows)
    assert all(untouched(row, "variant", "span") for row in actual)
    texts = {row.doc_id: row.text for row in actual}
    assert (texts[0], texts[60], texts[61], texts[71]) == (None, "x" * 49, "", "!")


def test_multi_hop_shuffle_and_hot_triggers_do_not_change_result(spark):
    common_phrase = "every third page carries these words"
    rows = [
        (i, f"{random_text(12, i)} {common_phrase} {random_text(12, i % 400 + 1000)}")
        for i in range(900)
    ]
    docs = documents(spark, rows)
    texts_df = docs.select(
        "doc_id", lit(0).cast("long").alias("variant"), col("text").cast("binary")
    )
    parser = fit_parser(texts_df, PrefixFreeParser(50, 16), shard_bytes=2**12)

    def compute_shard_skew(candidate_parser: PrefixFreeParser) -> int:
        parts = parse_all(candidate_parser, [text.encode() for _, text in rows])
        locations = deduplicate_contexts(
            Parse.concatenate([parse for parse, _ in parts]), 50
        ).places
        shard_counts = np.bincount(locations["shard"][locations["size"] > 0])
        return shard_counts.max() / shard_counts.mean()

    assert (
        compute_shard_skew(parser)
        < 1.5
        < 3
        < compute_shard_skew(PrefixFreeParser(50, 16, parser.shards))
    )
    assert_matches_brute_force(
        remove_repeated_passages(docs, shard_bytes=2**12, fan_out=4).collect(), rows
    )


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_data(spark):
    rows = [(doc_id, text.encode()) for doc_id, text in load_sample_texts().items()]
    expected = set()
    for (doc_id, text), mask in zip(rows, brute_force_removal_masks(rows, 50)):
        spans, kept_bytes = outcome(text, mask)
        expected.add(
            (
                doc_id,
                len(text),
                mask.sum(),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert (
        set(
            map(
                tuple,
                jobs.suffix_array_dedup(spark, str(sample_dir("sf0.001"))).collect(),
            )
        )
        == expected
    )
