"""Tests for reading and reconciling ledgers delivered as CSV and ZIP files."""

import codecs
import csv
import io

import pytest

from tests import scenario
from tests.helpers import bag, read_sample_table, write_tables, make_zip
from tieout import storage
from tieout.errors import InputError
from tieout.jobs.all_creditors import AgencyRules, reconcile_all_creditors
from tieout.settings import apply_overrides
from tieout.sources.delivered import read_delivery
from tieout.sources.intake import Delivery

EDGE_CASE_VALUES = [
    "007",
    'say "hi"',
    "a;b",
    "two\nlines",
    "cr\r\nlf",
    "São João",
    " padded ",
    "back\\slash",
    '"',
    "#",
    None,
]


def to_csv_bytes(headers, records, line_end="\r\n") -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";", lineterminator=line_end).writerows(
        [headers, *records]
    )
    return buffer.getvalue().encode("utf-8-sig")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_row_ids_are_ordered_by_file_name_and_position(spark, tmp_path, line_end):
    csv_bytes = to_csv_bytes(
        ["Dt. A", "B"], zip(EDGE_CASE_VALUES, EDGE_CASE_VALUES), line_end
    )
    for name, content in {
        "3.csv": csv_bytes,
        "1 é.CSV": csv_bytes,
        "2.zip": make_zip({"notes.txt": "", "x.csv": csv_bytes}),
    }.items():
        (tmp_path / name).write_bytes(content)
    df = read_delivery(spark, Delivery(str(tmp_path)))
    assert df.columns == ["row_id", "Dt. A", "B"]
    assert bag(df) == bag(
        (row_id, value, value) for row_id, value in enumerate(EDGE_CASE_VALUES * 3, 1)
    )


def test_large_uncompressed_file_is_read_in_parallel(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    (tmp_path / "ledger.csv").write_bytes(to_csv_bytes(["n"], zip(range(1, 9000))))
    df = read_delivery(spark, Delivery(str(tmp_path / "ledger.csv")))
    assert bag(df) == bag((row_id, str(row_id)) for row_id in range(1, 9000))
    assert len(df.inputFiles()) > 10


@pytest.mark.parametrize(
    "choice, expected",
    [
        ({}, "z"),
        ({"preferred_member": "a.csv"}, "a"),
        ({"preferred_member": "b.csv"}, "z"),
        ({"member": "*"}, "za"),
    ],
)
def test_zip_member_selection(spark, tmp_path, choice, expected):
    (tmp_path / "ledger.zip").write_bytes(
        make_zip({"z.csv": "k\nz\n", "a.csv": "k\na\n"})
    )
    assert bag(
        read_delivery(spark, Delivery(str(tmp_path / "ledger.zip"), **choice))
    ) == bag(enumerate(expected, 1))


@pytest.mark.parametrize(
    "files",
    [
        {},
        {"a.csv": b""},
        {"a.csv": b"k;v\n1;2\n", "b.csv": b""},
        {"a.csv": b"k;v\n1;2\n", "b.csv": b"v;k\n2;1\n"},
        {
            "a.zip": make_zip({"a.csv": "k;v\n1;2\n"}),
            "b.zip": make_zip({"a.csv": "k\n1\n"}),
        },
        # This archive is intentionally truncated.
        {
            "a.zip": make_zip({"a.csv": "k\n1\n"}),
            "b.zip": make_zip({"a.csv": "k\n1\n"})[:40],
        },
    ],
)
def test_delivery_with_missing_or_unreadable_files_or_mismatched_headers_is_rejected(
    spark, tmp_path, files
):
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    with pytest.raises(InputError):
        read_delivery(spark, Delivery(str(tmp_path)))


@pytest.fixture
def delivered(tmp_path):
    """Write the scenario with CSV/ZIP files in place of ledger tables.

    Return the data directory and the rules pointing to those files.
    """
    tables, overrides = dict(scenario.TABLES), {}
    for creditor, suffix in {
        "instalment": "csv",
        "erp": "zip",
        "notary": "zip",
    }.items():
        headers = read_sample_table(f"{creditor}_ledger", "sf0.001").column_names[1:]
        path = tmp_path / f"{creditor}.{suffix}"
        content = to_csv_bytes(
            map(str.upper, headers),
            (map(row.get, headers) for row in tables.pop(f"{creditor}_ledger")),
        )
        path.write_bytes(
            make_zip({"ledger.csv": content}) if suffix == "zip" else content
        )
        overrides[creditor] = {
            "delivery": {"path": str(path)},
            "byte_order_mark": creditor != "erp",
        }
    return write_tables(tmp_path / "data", **tables), apply_overrides(
        AgencyRules(), overrides
    )


def test_all_creditors_are_reconciled_from_delivered_files(spark, tmp_path, delivered):
    data_dir, rules = delivered
    with storage.temporary_tables(spark):
        import_df = reconcile_all_creditors(
            spark, data_dir, str(tmp_path / "out"), rules=rules
        )
    expected = {
        ("INSTALMENT", "inclusion"): "1-2 2-1",
        ("INSTALMENT", "settlement"): "1-3",
        ("INSTALMENT", "handback"): "1-4 9-9",
        ("ERP", "inclusion"): "100-01 100-02",
        ("ERP", "settlement"): "200-01 200-01 200-02",
        ("ERP", "handback"): "100-04 200-02 300-01",
        ("NOTARY", "inclusion"): "10 11 12",
        ("NOTARY", "settlement"): "20 20",
    }
    expected_rows = bag(
        (*creditor_stage, key)
        for creditor_stage, keys in expected.items()
        for key in keys.split()
    )
    assert bag(import_df.select("credor", "stage", "title_key")) == expected_rows
    version_dir = tmp_path / "out/releases/all_creditors/version=1"
    paths = list(version_dir.glob("*/*/import/**/part-*"))
    assert paths and (version_dir / "release.json").exists()
    for path in paths:
        assert path.read_bytes().startswith(codecs.BOM_UTF8) != path.is_relative_to(
            version_dir / "erp"
        )


@pytest.mark.parametrize(
    "content, reason",
    [("protocolo\n1\n", "dt_anuencia"), ('k\n"1\n', "record 1: malformed")],
)
def test_one_invalid_delivery_aborts_all_creditors_before_writing_output(
    spark, tmp_path, delivered, content, reason
):
    (tmp_path / "notary.zip").write_bytes(make_zip({"ledger.csv": content}))
    with pytest.raises(InputError, match=reason):
        reconcile_all_creditors(
            spark, delivered[0], str(tmp_path / "out"), rules=delivered[1]
        )
    assert [path.name for path in tmp_path.glob("out/**/[!._]*") if path.is_file()] == [
        "1.json"
    ]
    assert (
        reason in (tmp_path / "out/releases/all_creditors/attempts/1.json").read_text()
    )
