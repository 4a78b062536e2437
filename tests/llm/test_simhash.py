"""Test SimHash grouping against bit-by-bit reference fingerprints and an all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.helpers import make_df, sample_dir
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    load_sample_texts,
    untouched,
    with_conflicting_columns,
)
from tieout.llm import jobs, simhash
from tieout.llm.simhash import (
    drop_near_duplicates,
    lane_masks,
    link_fingerprints,
    simhash_groups,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(fingerprints: list[int], radius: int) -> list[int]:
    """Return the smallest index in each fingerprint's connected component."""
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    groups = np.arange(len(fingerprints))
    for value in values:
        is_linked = np.isin(groups, groups[np.bitwise_count(values ^ value) <= radius])
        groups[is_linked] = groups[is_linked].min()
    return groups.tolist()


def expected_rows(rows: list[tuple]) -> Counter:
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    groups = reference_groups(fingerprints, 3)
    ids_by_group = {
        group: [
            row[0]
            for row, row_group in zip(rows, groups)
            if row_group == group and row[0] is not None
        ]
        for group in groups
    }
    min_ids = [min(ids_by_group[group], default=None) for group in groups]
    return Counter(zip((row[0] for row in rows), fingerprints, min_ids))


@pytest.mark.parametrize("count", [0, 10**4, 10**6, 10**9, 10**11, 10**13])
def test_lane_masks_bound_bucket_size_and_cover_all_three_bit_differences(count):
    masks = [mask % 2**64 for mask in lane_masks(count, 3, 8192)]
    assert len(masks) <= 35 and all(
        count / 2 ** mask.bit_count() <= 4 * 8192 for mask in masks
    )
    for bits in combinations([1 << bit for bit in range(64)], 3):
        assert any(not mask & sum(bits) for mask in masks)


@pytest.mark.parametrize(
    "radius, tile_rows, laid_out_for",
    [(3, 8192, None), (3, 16, None), (6, 400, None), (3, 8192, 10**11)],
)
def test_links_match_reference_across_tile_and_lane_layouts(
    spark, tmp_path, monkeypatch, radius, tile_rows, laid_out_for
):
    if laid_out_for:
        monkeypatch.setattr(
            simhash, "lane_masks", lambda _, *args: lane_masks(laid_out_for, *args)
        )
    rng, values = random.Random(radius), {0, 1, 2**63, 2**64 - 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(12):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
            )
            values.add(value)
    # Add skew: a third of all fingerprints cluster around a single value.
    values |= {
        0xF0F0F0F0F0F0F0F0 ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
        for _ in range(400)
    }
    values = sorted(np.array(list(values), np.uint64).view(np.int64).tolist())

    links_df = link_fingerprints(
        make_df(spark, "fingerprint long", values * 2), radius, tile_rows, str(tmp_path)
    )
    expected = {
        value: values[group]
        for value, group in zip(values, reference_groups(values, radius))
    }
    assert dict(links_df.collect()) == {
        value: root for value, root in expected.items() if value != root
    }


def test_handles_edge_case_rows(spark):
    actual = simhash_groups(
        with_conflicting_columns(
            documents(spark, edge_case_rows()), "fingerprint", "root"
        )
    ).collect()
    assert Counter(
        (row[0], row[1] % 2**64, row[2]) for row in actual
    ) == expected_rows(edge_case_rows())


def test_keeps_one_row_per_group(spark):
    text = random_text(3000, 0)
    other_text = random_text(100, 1)
    rows = [
        (5, text.upper()),
        (3, f"{text} appended"),
        (None, text),
        (8, other_text),
        (8, other_text),
        (8, "lone"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (1, None), (2, "")]), "fingerprint", "rank"
    )
    deduped_df = drop_near_duplicates(docs)
    actual = deduped_df.collect()
    assert Counter(row[:2] for row in actual) == Counter(
        [(3, f"{text} appended"), (8, other_text), (8, "lone"), (1, None)]
    )
    assert deduped_df.columns == docs.columns and all(
        untouched(row, "fingerprint", "rank") for row in actual
    )


def test_texts_are_shuffled_once(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    drop_near_duplicates(documents(spark, ["one", "two"])).explain()
    # The other two exchanges select the rows to keep and join them back to the texts.
    assert capsys.readouterr().out.count("Exchange") == 3


def test_handles_empty_input(spark):
    assert simhash_groups(documents(spark, [])).collect() == []


def test_job_matches_reference_on_sample_data(spark):
    actual = jobs.simhash_near_dedup(spark, str(sample_dir("sf0.01"))).collect()
    expected = expected_rows(list(load_sample_texts("sf0.01").items()))
    assert set(map(tuple, actual)) == {
        (doc_id, f"{value:016x}", group) for doc_id, value, group in expected
    }
