"""Tests for strict, parallel file ingestion and the delivery quality gate. All corrupt inputs are synthetic."""

import csv
import gzip
import io
import random
import tracemalloc
import zipfile

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem

from tests.helpers import bag, read_csv, report, make_zip
from tests.test_delivered_files import EDGE_CASE_VALUES, to_csv_bytes
from tieout import cli
from tieout.errors import ConfigError, DeliveryRefused
from tieout.jobs.gate import gate_deliveries
from tieout.sources import quoting, scanning
from tieout.sources.delivered import read_delivery
from tieout.sources.intake import Delivery, ingest_files
from tieout.sources.quoting import Quoting, find_last_record_boundary
from tieout.sources.scanning import FileFormat, FileScanner

VALID_CSV = b"k;v\n1;a\n2;b\n"

# Case name -> (file content, expected verdict, record numbers of the invalid records).
MALFORMED_CSV_CASES = {
    "nothing": (b"", "empty", [None]),
    "blank": (b"\xef\xbb\xbf\r\n\r\n", "no_records", [None]),
    "header": (b"k;v\r\n", "no_records", [None]),
    "open_at_end": (VALID_CSV + b'3;"c\n', "malformed", [3]),
    "open_inside": (b'k;v\n1;"a\n2;b\n3;"c"\n4;d\n', "malformed", [1]),
    "cut_off": (VALID_CSV + b"3", "malformed", [3]),
    "latin": (VALID_CSV + "3;JOÃO\n4;d;e\n".encode("latin-1"), "bad_encoding", [3, 4]),
    "latin_header": ("k;ação\n1;a\n".encode("latin-1"), "bad_encoding", [None]),
    "surplus": (b"k;v\n1;a\n\n2;b;\n3;c\n", "surplus_fields", [2]),
}
OTHER_FILE_CASES = {
    "short.zip": (make_zip({"a.csv": VALID_CSV})[:-9], "unreadable"),
    "flipped.zip": (
        make_zip({"a.csv": VALID_CSV}, zipfile.ZIP_STORED).replace(b"2;b", b"2;c"),
        "unreadable",
    ),
    "notes.zip": (make_zip({"a.txt": VALID_CSV}), "no_csv_member"),
    "zero.zip": (b"", "empty"),
    "short.csv.gz": (gzip.compress(VALID_CSV)[:-9], "unreadable"),
    "upload.part": (VALID_CSV, "unknown_kind"),
    "cut.json": (b'[{"k": 1}, {"k"', "malformed"),
    "trailing.json": (b'[{"k": 1}] [', "malformed"),
    "nan.json": (b'[{"k": NaN}]', "malformed"),
    "latin.json": ('[{"k": "ã"}]'.encode("latin-1"), "bad_encoding"),
    "none.json": (b"[]", "no_records"),
}
MULTIPART_FILES = {
    "good/1.csv": VALID_CSV,
    "good/2.csv.gz": gzip.compress(b'k;v\n3\n4;5" pipe'),
    "good/_SUCCESS": b"",
    "half/1.csv": VALID_CSV,
    "half/2.csv": b"",
    "uneven/1.csv": VALID_CSV,
    "uneven/2.zip": make_zip({"a.csv": b"v;k\n1;a\n"}),
    "few.csv": b"k;v\n1;aaaaaaaaaaaaaaaaaaaaaaaaaaa\n",
    "small.csv": VALID_CSV,
    "page.json": b'[{"k": 1.50, "v": null}, {"k": true, "more": {"a": "b"}}]',
}


def write_files(folder, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


@pytest.fixture(scope="module")
def gate(spark, tmp_path_factory):
    """Run the quality gate and return its output directory and manifest rows keyed by file name."""
    files = {
        f"{name}.csv": content for name, (content, *_) in MALFORMED_CSV_CASES.items()
    }
    files |= {
        f"{name}.zip": make_zip({"a.csv": content})
        for name, (content, *_) in MALFORMED_CSV_CASES.items()
    }
    files |= {
        name: content for name, (content, _) in OTHER_FILE_CASES.items()
    } | MULTIPART_FILES
    input_dir = write_files(tmp_path_factory.mktemp("in box"), files)
    output_dir = tmp_path_factory.mktemp("out")
    manifest = gate_deliveries(
        spark, input_dir, str(output_dir), Delivery(min_bytes=20, min_records=2)
    ).collect()
    assert {row.file: row.bytes for row in manifest} == {
        name: len(content) for name, content in files.items()
    }
    return output_dir / "gate", {row.file: row for row in manifest}


@settings(max_examples=1500, deadline=None, database=None)
@given(st.text('"";\n\ra', max_size=14))
def test_quoting_matches_stdlib_csv_parser(text):
    def parse_csv(chunk: str, **options) -> list[list[str]]:
        return list(
            filter(
                None,
                csv.reader(io.StringIO(chunk, newline=""), delimiter=";", **options),
            )
        )

    quote_state = Quoting(text.encode(), ";")
    for offset in (i + 1 for i, character in enumerate(text) if character == "\n"):
        assert (offset in quote_state.record_ends()) == (
            parse_csv(text[:offset] + "next")[-1] == ["next"]
        )
        assert (
            Quoting(
                text[offset:].encode(), ";", offset not in quote_state.record_ends()
            ).ends_inside
            == quote_state.ends_inside
        )
    if quote_state.is_sound:
        parse_csv(text, strict=True)
    else:
        pytest.raises(csv.Error, parse_csv, text, strict=True)


@pytest.mark.parametrize("kind", ["csv", "zip"])
@pytest.mark.parametrize("name", MALFORMED_CSV_CASES)
def test_plain_and_zipped_csv_report_same_errors(gate, name, kind):
    (folder, manifest), (_, verdict, record_numbers) = gate, MALFORMED_CSV_CASES[name]
    row = manifest[f"{name}.{kind}"]
    assert (row.verdict, row.records, row.admitted, row.refusal) == (
        verdict,
        0,
        False,
        "damaged_file",
    )
    quarantined = [
        error["record_no"]
        for error in read_csv(folder / "quarantine")[1]
        if error["file"] == row.file
    ]
    assert sorted(quarantined) == [str(record_no or "") for record_no in record_numbers]


def test_corrupt_archives_invalid_json_and_unknown_file_types_are_rejected(gate):
    folder, manifest = gate
    expected = {name: verdict for name, (_, verdict) in OTHER_FILE_CASES.items()}
    assert {name: manifest[name].verdict for name in OTHER_FILE_CASES} == expected
    assert expected.items() <= {
        (error["file"], error["fault"]) for error in read_csv(folder / "quarantine")[1]
    }


def test_only_fully_valid_deliveries_meeting_size_thresholds_are_accepted(spark, gate):
    folder, manifest = gate
    rejection_reasons = {
        "half": "damaged_file",
        "uneven": "mixed_headings",
        "few.csv": "too_few_records",
    }
    rejection_reasons |= {"small.csv": "too_few_bytes", "good": None, "page.json": None}
    assert {
        manifest[name].delivery: manifest[name].refusal for name in MULTIPART_FILES
    } == rejection_reasons
    assert (manifest["half/1.csv"].verdict, manifest["good/_SUCCESS"].verdict) == (
        "sound",
        "ignored",
    )
    assert sorted(
        spark.read.parquet(str(folder / "records"))
        .select("file", "record_no", "fields")
        .collect()
    ) == [
        ("good/1.csv", 1, {"k": "1", "v": "a"}),
        ("good/1.csv", 2, {"k": "2", "v": "b"}),
        ("good/2.csv.gz", 1, {"k": "3", "v": None}),
        ("good/2.csv.gz", 2, {"k": "4", "v": '5" pipe'}),
        ("page.json", 1, {"k": "1.50", "v": None}),
        ("page.json", 2, {"k": "true", "more": '{"a": "b"}'}),
    ]
    assert report(folder)["records"] == 6 and len(
        read_csv(folder / "manifest")[1]
    ) == len(manifest)


def test_cli_fails_if_delivery_is_rejected(spark, tmp_path):
    args = [
        "gate",
        "--data",
        write_files(tmp_path / "in", {"a.json": b"{}"}),
        "--output",
        str(tmp_path / "out"),
    ]
    assert cli.main(args) == 0
    write_files(tmp_path / "in", {"b.csv": b""})
    assert cli.main(args) == 1


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_multiline_csv_is_read_in_parallel_preserving_order(
    spark, tmp_path, configure, line_end
):
    configure({"spark.sql.files.maxPartitionBytes": "1500"})
    rng = random.Random(line_end)
    values = [*EDGE_CASE_VALUES, '\n"', '";\n;"', "\n\n", 'looks;like\n"a";record\n']
    records = [rng.choices(values, k=2) for _ in range(1200)]
    records[600][0] = "longer;than\n" * 400
    content = (
        to_csv_bytes(["a;\nA", "b"], records, line_end)
        + f'5" pipe;x{line_end}'.encode() * 201
    )
    df = read_delivery(spark, Delivery(write_files(tmp_path, {"ledger.csv": content})))
    assert bag(df) == bag(
        (row_id, *record)
        for row_id, record in enumerate(records + [['5" pipe', "x"]] * 201, 1)
    )
    assert len(df.inputFiles()) > 15


def test_errors_in_split_file_use_file_level_record_numbers(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1500"})
    lines = [b'%d;"two\nlines"' % i for i in range(1, 501)]
    lines[249], lines[399], lines[499] = b"250;a;b", b"400;\xc3", b'500;"open'
    result = ingest_files(
        spark, Delivery(write_files(tmp_path, {"a.csv": b"\n".join([b"k;v", *lines])}))
    )
    expected = [
        (250, "surplus_fields", "250;a;b"),
        (400, "bad_encoding", "400;�"),
        (500, "malformed", '500;"open'),
    ]
    assert bag(result.faults.select("record_no", "fault", "detail")) == bag(expected)
    assert result.records.isEmpty()


@pytest.mark.parametrize("encoding", ["ISO-8859-1", "UTF-16"])
def test_custom_encoding_and_separator(spark, tmp_path, configure, encoding):
    configure({"spark.sql.files.maxPartitionBytes": "1500"})
    content = ("ação|n\n" + '"JOÃO\n|"|1\n' * 300).encode(encoding)
    folder = write_files(
        tmp_path, {"a.csv": content, "b.zip": make_zip({"b.csv": content})}
    )
    df = read_delivery(spark, Delivery(folder, encoding=encoding, separator="|"))
    assert df.columns == ["row_id", "ação", "n"] and bag(df) == bag(
        (row_id, "JOÃO\n|", "1") for row_id in range(1, 601)
    )


def test_header_only_file_is_rejected_unless_min_records_is_zero(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": b"k;v\n"})
    with pytest.raises(DeliveryRefused, match="a.csv: no_records"):
        read_delivery(spark, Delivery(folder))
    df = read_delivery(spark, Delivery(folder, min_records=0))
    assert (df.columns, df.collect()) == (["row_id", "k", "v"], [])
    with pytest.raises(ConfigError):
        Delivery(separator=";;")


def scan_records(path, file_type: str):
    scanner = FileScanner(LocalFileSystem(), FileFormat())
    file_info = {"path": str(path), "kind": file_type, "bytes": 1}
    (text_info,) = scanner.texts(file_info)
    return scanner.records(file_info | text_info | {"has_header": True})


def test_unclosed_quote_does_not_consume_entire_large_file(tmp_path, monkeypatch):
    monkeypatch.setattr(scanning, "_CHUNK_BYTES", 100)
    monkeypatch.setattr(scanning, "_LONGEST_RECORD_BYTES", 1000)
    write_files(tmp_path, {"a.csv": VALID_CSV + b'3;"open\n' + b"4;d\n" * 10_000})
    records, errors = scan_records(tmp_path / "a.csv", "csv")
    assert len(records) == 2 and errors["fault"].to_pylist() == ["malformed"]


def test_zip_member_is_streamed_with_bounded_memory(tmp_path):
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as archive:
        archive.writestr("a.csv", b"k;v\n" + (b"1;" + b"x" * 997 + b"\n") * 100_000)
    tracemalloc.start()
    record_count, (_, peak_bytes) = (
        sum(map(len, scan_records(tmp_path / "a.zip", "zip"))),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert record_count == 100_000 and peak_bytes < 40 * 2**20


def test_archive_over_4gb_uses_range_reads_with_one_task_per_member(spark, tmp_path):
    # Use a sparse file so the 4 GiB before the archive takes no disk space.
    with open(tmp_path / "large.zip", "wb") as file:
        file.seek(2**32 + 1)
        with zipfile.ZipFile(file, "w") as archive:
            for i in range(1, 5):
                archive.writestr(f"{i}.csv", f"k\n{i}\n")
    result = ingest_files(spark, Delivery(str(tmp_path / "large.zip"), member="*"))
    assert bag(result.records.select("number", "member", "_0")) == bag(
        (i, f"{i}.csv", str(i)) for i in range(1, 5)
    )
    assert (
        result.manifest.first().bytes > 2**32 and len(result.records.inputFiles()) > 4
    )


@pytest.mark.parametrize("name", ["a.zip", "a.csv.gz"])
def test_compressed_csv_is_parsed_in_parallel_preserving_order(
    spark, tmp_path, configure, monkeypatch, name
):
    configure({"spark.sql.files.maxPartitionBytes": "1500"})
    monkeypatch.setattr(scanning, "_CHUNK_BYTES", 500)
    rng = random.Random(name)
    records = [
        [str(rng.random()), rng.choice([*EDGE_CASE_VALUES, '";\n;"'])]
        for _ in range(500)
    ]
    content = b"\n" * 600 + to_csv_bytes(["a", "b"], records).removeprefix(
        b"\xef\xbb\xbf"
    )
    compressed = (
        make_zip({"a.csv": content}) if name == "a.zip" else gzip.compress(content)
    )
    df = read_delivery(spark, Delivery(write_files(tmp_path, {name: compressed})))
    assert bag(df) == bag((row_id, *record) for row_id, record in enumerate(records, 1))
    assert len(df.inputFiles()) > 8


def test_errors_in_large_zip_member_use_member_level_record_numbers(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.files.maxPartitionBytes": "100k"})
    monkeypatch.setattr(scanning, "_CHUNK_BYTES", 20_000)
    lines = [b"%d;%s" % (i, b"x" * 100) for i in range(1, 5001)]
    lines[2499], lines[4999] = b"2500;a;b", b"5000;last"
    archive = make_zip(
        {"a.csv": b"\n".join([b"k;v", *lines])}, zipfile.ZIP_STORED
    ).replace(b"last", b"lost")
    result = ingest_files(spark, Delivery(write_files(tmp_path, {"a.zip": archive})))
    assert bag(result.faults.select("record_no", "fault")) == bag(
        [(2500, "surplus_fields"), (None, "unreadable")]
    )
    assert result.records.isEmpty()


@settings(max_examples=500, deadline=None, database=None)
@given(st.text('"";\n\ra', max_size=30), st.booleans(), st.integers(0, 12))
def test_last_record_boundary_from_tail_scan_matches_full_scan(
    text, starts_in_quotes, tail_bytes
):
    full_scan = Quoting(text.encode(), ";", starts_in_quotes)
    assert find_last_record_boundary(
        text.encode(), ";", starts_in_quotes, tail_bytes
    ) == (full_scan.record_ends().max(initial=0), full_scan.ends_inside)


def test_boundary_search_scans_only_tail_of_fully_quoted_csv(monkeypatch):
    scanned_sizes = []
    content = b'"1";"two\nlines"\n' * 50_000
    monkeypatch.setattr(
        quoting,
        "Quoting",
        lambda chunk, *args: scanned_sizes.append(len(chunk)) or Quoting(chunk, *args),
    )
    assert (
        find_last_record_boundary(content + b'"open\n', ";") == (len(content), True)
        and sum(scanned_sizes) < len(content) / 10
    )


def test_compressed_files_are_partitioned_by_uncompressed_size(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "200k"})
    content = b"k;v\n" + b"".join(b"%d;%d\n" % (i, i**3) for i in range(8000))
    files = {f"{file_no}.zip": make_zip({"a.csv": content}) for file_no in range(8)}
    df = read_delivery(spark, Delivery(write_files(tmp_path, files)))
    assert df.count() == 8 * 8000 and len(df.inputFiles()) > 8


def test_records_from_small_files_are_coalesced_into_batches():
    scan_results = [
        (
            {"file_no": i},
            pa.table({"_0": ["a", "b"]} if i % 2 else {"fault": ["empty"]}),
        )
        for i in range(100)
    ]
    tables = list(scanning.coalesce_tables(scan_results, ["file_no"], 60))
    assert list(map(len, tables)) == [60, 60, 30]
    expected = [
        {"_0": None, "fault": None} | metadata | row
        for metadata, table in scan_results
        for row in table.to_pylist()
    ]
    assert [row for table in tables for row in table.to_pylist()] == expected


def test_large_file_among_many_small_files_is_joined_separately(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tieout.sources.intake._MANY_TEXTS", 3)
    row_ids_by_file = {
        "a.csv": range(1, 3),
        "b.csv": range(3, 2000),
        "c.csv": range(2000, 2002),
    }
    files = {
        name: b"k\n" + b"".join(b"%d\n" % row_id for row_id in row_ids)
        for name, row_ids in row_ids_by_file.items()
    }
    df = read_delivery(spark, Delivery(write_files(tmp_path, files)))
    assert bag(df) == bag((row_id, str(row_id)) for row_id in range(1, 2002))
