"""Tests for validating deliveries against their senders' control files. All files and their defects are synthetic."""

import pytest

from tests.helpers import bag, read_csv, report, make_zip
from tests.test_intake import write_files
from tieout.errors import DeliveryRefused
from tieout.jobs.gate import gate_deliveries
from tieout.plans.parts import load_json
from tieout.sources.delivered import read_delivery
from tieout.sources.intake import Delivery

FIRST = b'k;v\n1;a\n2;"b\nb"\n'
SECOND = b"k;v\n3;c\n"
PART_FILES = {"1.csv": FIRST, "2.csv": SECOND}
CONTROL_FILE = b"file;records\n1.csv;2\n2.csv;1\n"

# Delivery name -> (files, expected rejection reason, expected verdicts for files that are not "sound").
DELIVERY_CASES = {
    "whole": (
        PART_FILES | {"_list": CONTROL_FILE, "_SUCCESS": b""},
        None,
        {"_SUCCESS": "ignored"},
    ),
    "loosely_written": (
        PART_FILES
        | {"_list": b"Bytes;RECORDS ;File\n;2; 1.csv\n8; 01;2.csv\n8;1;2.csv\n"},
        None,
        {},
    ),
    "nested": (
        {
            "_list": b"file;records\nin/1.zip;2\n",
            "in/1.zip": make_zip({"a.csv": FIRST}),
        },
        None,
        {},
    ),
    "part_lost": (
        {"1.csv": FIRST, "_list": CONTROL_FILE},
        "not_as_stated",
        {"2.csv": "missing"},
    ),
    "all_lost": (
        {"_list": CONTROL_FILE},
        "not_as_stated",
        {"1.csv": "missing", "2.csv": "missing"},
    ),
    "cut_at_a_record": (
        PART_FILES | {"1.csv": FIRST[:8], "_list": CONTROL_FILE},
        "not_as_stated",
        {"1.csv": "miscounted"},
    ),
    "cut_in_a_value": (
        {"2.csv": SECOND[:-1], "_list": b"file;records;bytes\n2.csv;1;9\n"},
        "not_as_stated",
        {"2.csv": "miscounted"},
    ),
    "left_over": (
        PART_FILES | {"3.csv": SECOND, "_list": CONTROL_FILE},
        "not_as_stated",
        {"3.csv": "unlisted"},
    ),
    "stated_twice": (
        PART_FILES | {"_list": CONTROL_FILE + b"2.csv;5\n"},
        "not_as_stated",
        {"2.csv": "miscounted"},
    ),
    "no_figure": (
        PART_FILES | {"_list": b"file;records\n1.csv;2\n2.csv;one\n"},
        "not_as_stated",
        {"2.csv": "miscounted"},
    ),
    "part_hidden": (
        PART_FILES | {".3.csv": SECOND, "_list": CONTROL_FILE + b".3.csv;1\n"},
        "not_as_stated",
        {".3.csv": "miscounted"},
    ),
    "list_lost": (
        PART_FILES | {".old/_list": CONTROL_FILE},
        "no_control_file",
        {".old/_list": "ignored"},
    ),
    "list_empty": (PART_FILES | {"_list": b""}, "damaged_file", {"_list": "empty"}),
    "part_damaged": (
        PART_FILES | {"2.csv": b"", "_list": CONTROL_FILE},
        "damaged_file",
        {"2.csv": "empty"},
    ),
}


@pytest.fixture(scope="module")
def gate(spark, tmp_path_factory):
    """Validate all test deliveries and return the job's output directory and manifest rows."""
    files = {
        f"{name}/{file}": content
        for name, (case_files, *_) in DELIVERY_CASES.items()
        for file, content in case_files.items()
    }
    input_dir = write_files(tmp_path_factory.mktemp("inbox"), files)
    output_dir = tmp_path_factory.mktemp("out")
    return (
        output_dir / "gate",
        gate_deliveries(
            spark, input_dir, str(output_dir), Delivery(control_file="_list")
        ).collect(),
    )


@pytest.mark.parametrize("name", DELIVERY_CASES)
def test_delivery_must_match_control_file(gate, name):
    (output_dir, manifest), (files, rejection_reason, verdicts) = (
        gate,
        DELIVERY_CASES[name],
    )
    expected = {
        f"{name}/{file}": verdict
        for file, verdict in (dict.fromkeys(files, "sound") | verdicts).items()
    }
    actual = bag(
        (row.file, row.verdict, row.refusal) for row in manifest if row.delivery == name
    )
    assert actual == bag(
        (*file_verdict, rejection_reason) for file_verdict in expected.items()
    )
    quarantined = {
        row["file"]: row["fault"]
        for row in read_csv(output_dir / "quarantine")[1]
        if row["delivery"] == name
    }
    assert quarantined == {
        file: verdict
        for file, verdict in expected.items()
        if verdict not in ("sound", "ignored")
    }


def test_accepts_only_data_files_from_valid_deliveries(gate):
    assert report(gate[0])["records"] == 3 + 3 + 2


def test_control_file_is_excluded_from_ledger(spark, tmp_path):
    path = write_files(
        tmp_path, PART_FILES | {"0.csv": b"file;records;bytes\n1.csv;2;\n2.csv;1;\n"}
    )
    ledger_df = read_delivery(spark, Delivery(path, control_file="0.csv"))
    assert ledger_df.columns == ["row_id", "k", "v"]
    assert bag(ledger_df) == bag([(1, "1", "a"), (2, "2", "b\nb"), (3, "3", "c")])
    with pytest.raises(DeliveryRefused, match="too_few_records"):
        read_delivery(spark, Delivery(path, control_file="0.csv", min_records=4))


@pytest.mark.parametrize(
    "files, reason",
    [
        (
            {"1.csv": FIRST, "_list": CONTROL_FILE},
            '2.csv: missing: stated as {"records":1}',
        ),
        (PART_FILES | {"_list": b"file;records\n"}, "no_control_file"),
    ],
)
def test_rejects_incomplete_delivery_even_when_min_records_is_zero(
    spark, tmp_path, files, reason
):
    with pytest.raises(DeliveryRefused, match=reason):
        read_delivery(
            spark,
            Delivery(write_files(tmp_path, files), control_file="_list", min_records=0),
        )


def test_paginated_json_source_detects_missing_page(spark, tmp_path):
    pages = {
        "pages/1.json": b'[{"k": 1}, {"k": 2}]',
        "pages/list.csv": b"file;records\n1.json;2\n2.json;1\n",
    }
    with pytest.raises(DeliveryRefused, match="2.json: missing"):
        load_json(spark, write_files(tmp_path, pages), "pages", control_file="list.csv")
    data_dir = write_files(tmp_path, {"pages/2.json": b'{"k": 3}'})
    assert bag(load_json(spark, data_dir, "pages", control_file="list.csv")) == bag(
        [(1, "1"), (2, "2"), (3, "3")]
    )
