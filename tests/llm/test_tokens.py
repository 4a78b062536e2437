"""Tests for token counts and the token store, checked against the reference tokenizer libraries on unsplit texts."""

import random
import subprocess
import sys
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from tests.helpers import make_df, sample_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    library_ids,
    edge_case_rows,
    random_text,
    load_sample_texts,
    tokenizer_path,
    untouched,
    with_conflicting_columns,
)
from tieout.errors import ConfigError, InputError
from tieout.llm import jobs, perfect_hash, tokenizing
from tieout.llm.arrays import balanced_slices
from tieout.llm.cli import run_command
from tieout.llm.token_counts import count_tokens
from tieout.llm.token_store import TokenStore, deduplicate_by_key, write_token_store
from tieout.llm.tokenizing import TokenizerFile

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "\x85",
    "\x1c",
    "a",
    "the",
    "é",
    "à",
    "'s",
    "'",
    "1",
    ".",
    "<|endoftext|>",
]


def encode(texts: list[str], name: str = "byte_bpe_50k.json") -> list[list[int]]:
    encoder = TokenizerFile.read(tokenizer_path(name)).encoder()
    batch = pa.array(texts, pa.string()).cast(pa.binary())
    ids, offsets = encoder.encode(batch, 7, "<u4")
    assert (encoder.count(batch) + 1).tolist() == np.diff(offsets).tolist()
    return [ids[start : end - 1].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
        | st.text(max_size=20),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert encode(texts) == list(map(library_ids, texts))


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_WORDS", 100)
    for seed in range(4):
        assert encode([random_text(500, seed)]) == [library_ids(random_text(500, seed))]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_splitting_long_texts_preserves_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_PIECE_BYTES", 128)
    edge_cases = [text for text in EDGE_CASE_TEXTS if text is not None]
    texts = [
        *edge_cases,
        " ".join(
            f"{random_text(seed, seed)} {edge_cases[seed % 11]}" for seed in range(120)
        ),
    ]
    if name.endswith(".model"):
        expected = SentencePieceProcessor(model_file=tokenizer_path(name)).encode(texts)
    else:
        expected = [library_ids(text, name) for text in texts]
    assert encode(texts, name) == expected
    assert (
        len(
            list(
                TokenizerFile.read(tokenizer_path(name))
                .encoder()
                .split(texts[-1].encode())
            )
        )
        > 100
    )


@pytest.mark.parametrize(
    "fragments",
    [
        ["日本語の", "テキスト", "。\r\n"],
        ["word", "\n\n", "  ", "\t"],
        ["it's", "they'll", ",", "12", "_", "é", "<|endoftext|>"],
        ["日本語の", "テキスト"],
        *map(list, ["ACGT", "x", "0123456789", "=-", "\n ", "🙂."]),
    ],
)
def test_splits_texts_without_single_space_separators(monkeypatch, fragments):
    monkeypatch.setattr(tokenizing, "_PIECE_BYTES", 512)
    text = "".join(random.Random(0).choices(fragments, k=10_000))
    split_offsets = [
        offset
        for offset, _ in TokenizerFile.read(tokenizer_path())
        .encoder()
        .split(text.encode())
    ]
    assert encode([text]) == [library_ids(text)]
    assert np.diff([0, *split_offsets, len(text.encode())]).max() <= 3 * 512


def test_peak_memory_is_under_500_mb_for_50_mb_text():
    script = """
import re, pyarrow as pa
from tieout.llm import quality, tokenizing
text = "".join(f"これは{at}番目の日本語のテキストです。\\r\\n\\r\\n" for at in range(90_000)).encode()
texts, encoder = pa.array([text * 10]), tokenizing.TokenizerFile.read().encoder()
assert len(encoder.encode(texts, 1, "<u2")[0]) > 10**7 and quality._count_batch(texts)[0]["n_words"].as_py() == 900_000
print(re.search(r"VmHWM:\\s*(\\d+)", open("/proc/self/status").read())[1])
"""
    peak_kilobytes = subprocess.check_output(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[2]
    )
    assert int(peak_kilobytes) < 500_000


def test_batches_are_balanced_by_bytes():
    sizes = np.array([1] * 90 + [30] * 7 + [0] * 5)
    slices = balanced_slices(sizes, 120)
    assert [sizes[batch].sum() for batch in slices] == [120, 90, 90]
    assert np.array_equal(np.concatenate([sizes[batch] for batch in slices]), sizes)


def test_count_tokens_handles_edge_case_rows(spark):
    actual = count_tokens(
        with_conflicting_columns(documents(spark, edge_case_rows()), "n_tokens")
    ).collect()
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text, *_ in edge_case_rows()
    ]
    assert Counter(
        (row.doc_id, row.n_bytes, row.n_tokens) for row in actual
    ) == Counter(expected)
    assert all(map(untouched, actual))
    assert count_tokens(documents(spark, [])).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The text is intentionally invalid UTF-8.
    docs = spark.range(1).select(lit(b"ab\xff cd").cast("string").alias("text"))
    assert count_tokens(docs).select("n_bytes", "n_tokens").first() == (
        6,
        len(library_ids("ab� cd")),
    )


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 1000, 50_000])
def test_hash_is_minimal_and_perfect(count):
    hashes = np.random.default_rng(count).integers(0, 2**64, (count, 2), np.uint64)
    pilots = perfect_hash.find_pilots(hashes)[
        perfect_hash.compute_buckets(hashes, count)
    ]
    assert sorted(perfect_hash.compute_slots(hashes, pilots, count)) == list(
        range(count)
    )


def test_token_store_returns_every_document_by_key(spark, tmp_path):
    store_dir = tmp_path / "a store"
    rows = edge_case_rows()
    docs = with_conflicting_columns(documents(spark, rows), "shard", "rank", "part")
    store = write_token_store(
        docs, str(store_dir), end_id=70_000, shard_documents=2, part_keys=1
    )

    keyed_texts = sorted(
        ((row[0], row[1] or "") for row in rows if row[0] is not None), reverse=True
    )
    expected = {
        doc_id: [*library_ids(text), 70_000]
        for doc_id, text in sorted(dict(keyed_texts).items())
    }
    stored_bytes = b"".join(
        path.read_bytes() for path in sorted(store_dir.glob("tokens/*"))
    )
    assert np.frombuffer(stored_bytes, "<u4").tolist() == [
        token_id for ids in expected.values() for token_id in ids
    ]

    reader = TokenStore.open(str(store_dir))
    assert {key: reader.get(key).tolist() for key in expected} == expected
    assert all(reader.get(key) is None for key in range(100, 300))

    offsets = dict(zip(expected, accumulate(map(len, expected.values()), initial=0)))
    lookup_keys = [*list(expected)[::2], 50, 50]
    actual = store.fetch(
        make_df(spark, "doc_id long", [*lookup_keys, None, *range(100, 300)])
    ).collect()
    actual = [
        (row.doc_id, row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist())
        for row in actual
    ]
    assert sorted(actual) == [
        (key, offsets[key], len(expected[key]), expected[key])
        for key in sorted(lookup_keys)
    ]
    assert sorted(key for (key,) in store.keys(spark).collect()) == list(expected)


def test_skewed_key_is_partially_aggregated_before_shuffle(spark, capsys):
    docs = spark.range(1, 901, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "string(id) AS text"
    )
    deduped_df, count = deduplicate_by_key(docs)
    deduped_df.explain()
    assert "Partial" in capsys.readouterr().out.rpartition("Exchange")[2]
    assert (
        count == deduped_df.count() == 601
        and deduped_df.filter("doc_id = 0").first().text == b"102"
    )

    deduplicate_by_key(docs.filter("doc_id > 0"))[0].explain()
    assert "Exchange" not in capsys.readouterr().out


def test_write_overwrites_only_an_existing_token_store(spark, tmp_path):
    write_token_store(
        make_df(spark, "doc_id string, text string", [("a/b", "Hello")]),
        str(tmp_path / "store"),
        2,
    )
    with pytest.raises(AnalysisException):
        write_token_store(spark.range(1), str(tmp_path / "store"), 2)
    assert TokenStore.open(str(tmp_path / "store")).get("a/b").tolist() == [
        *library_ids("Hello"),
        2,
    ]
    empty_store = write_token_store(documents(spark, []), str(tmp_path / "store"), 2)
    assert (
        empty_store.get("a/b") is None
        and empty_store.fetch(empty_store.keys(spark)).collect() == []
    )

    with pytest.raises(ConfigError):
        write_token_store(documents(spark, []), str(tmp_path), 2)
    (tmp_path / "store" / "manifest.json").write_text("null")
    with pytest.raises(InputError):
        TokenStore.open(str(tmp_path / "store"))


def test_token_jobs_match_reference_on_sample_data(spark):
    texts = dict(sorted(load_sample_texts().items()))
    data_dir = str(sample_dir("sf0.001"))
    ids = {doc_id: library_ids(text) for doc_id, text in texts.items()}
    expected_counts = [
        (key, len(texts[key].encode()), len(ids[key]), len(ids[key]) > 1024)
        for key in texts
    ]
    assert sorted(jobs.token_counts(spark, data_dir).collect()) == expected_counts

    offsets = accumulate((len(token_ids) + 1 for token_ids in ids.values()), initial=0)
    expected_rows = [
        (key, start, len(ids[key]) + 1, zlib.crc32(np.array([*ids[key], 2], "<u4")))
        for key, start in zip(ids, offsets)
    ]
    assert (
        sorted(jobs.token_store_round_trip(spark, data_dir).collect()) == expected_rows
    )


def test_cli_writes_token_store_and_report(spark, tmp_path):
    path_args = ["--data", str(sample_dir("sf0.001")), "--output", str(tmp_path)]
    assert (
        run_command({"store": jobs.token_store_round_trip}, ["store", *path_args]) == 0
    )
    assert spark.read.parquet(str(tmp_path / "store/rows")).count() == len(
        load_sample_texts()
    )
    assert TokenStore.open(str(tmp_path / "token_store")).get(7).tolist() == [
        *library_ids(load_sample_texts()[7]),
        2,
    ]
