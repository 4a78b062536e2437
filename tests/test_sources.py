"""Tests for readers and parsers. The malformed archives, payloads and lines are synthetic."""

import csv
import os
import random
import zipfile
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.helpers import bag, make_df, make_zip
from tieout.errors import InputError
from tieout.sources import archives, files, notary_files
from tieout.sources.delivered import read_delivery
from tieout.sources.intake import Delivery
from tieout.sources.tables import read_table

NOON = datetime(2025, 12, 31, 12)
ARCHIVE_SCHEMA = "archive_id long, feed string, file_name string, sent_at timestamp_ntz, content binary"
LINE_SCHEMA = (
    "line_id long, file_name string, received_at timestamp_ntz, raw_line string"
)
HEADER = "CPF/CNPJ;Número Contrato;parcela;VENCIMENTO;*Valor;Status"


def test_archive_members_are_read_verbatim(spark):
    messy_csv = f'﻿{HEADER};Valor;Notes\r\n 1 ;"a;""b""\r\nc";;x;5;ok;6;n;surplus\r\n\r\nNULL;2\r\n'
    stored_zip = make_zip(
        {"a.csv": f"{HEADER}\n1;2;3;4;5;6\n", "b.csv": f"{HEADER}\nflawless"},
        zipfile.ZIP_STORED,
    )
    contents = [
        make_zip(
            {
                "readme.txt": "hello",
                "odd.CSV": messy_csv,
                "short.csv": "Parcela\n1",
                "latin.csv": b"\xe7\xe3o",
            }
        ),
        make_zip({"a.csv": HEADER})[:-30],
        stored_zip.replace(b"flawless", b"tampered"),
    ]
    df = make_df(
        spark,
        ARCHIVE_SCHEMA,
        [(i, "f", "a.zip", NOON, content) for i, content in enumerate(contents)],
    )
    unpacked_df = archives.unpack_archives(df.coalesce(1))
    assert bag(archives.records(unpacked_df)) == bag(
        [
            (
                0,
                "f",
                NOON,
                "odd.CSV",
                1,
                " 1 ",
                None,
                'a;"b"\r\nc',
                None,
                "x",
                "5",
                "ok",
                None,
                None,
            ),
            (
                0,
                "f",
                NOON,
                "odd.CSV",
                2,
                "NULL",
                None,
                "2",
                None,
                None,
                None,
                None,
                None,
                None,
            ),
        ]
    )
    faults = {
        (row.archive_id, row.member_name): row.fault.split(":")[0]
        for row in archives.faults(unpacked_df).collect()
    }
    assert faults == {
        (0, "short.csv"): "missing columns",
        (0, "latin.csv"): "not utf-8-sig text",
        (1, None): "unreadable archive",
        (2, None): "unreadable archive",
    }


def test_reads_multi_batch_member_with_oversized_field(spark):
    content = make_zip(
        {"a.csv": HEADER + "\n1;2;3;4;5;6" * 25_000 + "\n" + "x" * 300_000}
    )
    df = archives.records(
        archives.unpack_archives(
            make_df(spark, ARCHIVE_SCHEMA, [(1, "f", "a.zip", NOON, content)])
        )
    )
    stats = df.selectExpr(
        "count(*)", "max(record_no)", "max(length(cpfcnpj_cliente))"
    ).first()
    assert stats == (25_001, 25_001, 300_000)


def test_reads_folder_of_zip_and_csv_files(spark, tmp_path):
    (tmp_path / "north").mkdir()
    (tmp_path / "north/a.ZIP").write_bytes(
        make_zip({"in.csv": f"{HEADER}\n1;2;3;4;5;6"})
    )
    (tmp_path / "north/b.csv").write_text(f"{HEADER}\n7;8;9;4;5;6", encoding="utf-8")
    (tmp_path / "north/notes.txt").write_text("not a delivery")
    records_df = archives.records(
        archives.unpack_archives(archives.read_archive_folder(spark, str(tmp_path)))
    )
    expected = [("north", "in.csv", "3"), ("north", "b.csv", "9")]
    assert bag(records_df.select("feed", "member_name", "parcela")) == bag(expected)


def test_corrupt_lzma_member_is_reported_as_unreadable(spark, tmp_path):
    # The archive is corrupted on purpose.
    content = bytearray(make_zip({"a.csv": "x;y\n" * 500}, zipfile.ZIP_LZMA))
    content[44:60] = b"\xff" * 16
    (tmp_path / "damaged.zip").write_bytes(content)
    [row] = archives.unpack_archives(
        archives.read_archive_folder(spark, str(tmp_path))
    ).collect()
    assert row.fault.startswith("unreadable archive")


def test_new_file_with_same_name_gets_new_archive_id(spark, tmp_path):
    def write_and_get_id(text, mtime):
        (tmp_path / "snapshot.csv").write_text(text)
        os.utime(tmp_path / "snapshot.csv", (mtime, mtime))
        return archives.read_archive_folder(spark, str(tmp_path)).first().archive_id

    assert (
        write_and_get_id("a", 1000)
        == write_and_get_id("a", 1000)
        != write_and_get_id("b", 2000)
    )


def test_latest_delivery_is_selected_by_sent_time(spark):
    valid = make_zip({"x.txt": "", "a.csv": 'h\n"two\nlines"\n\nb\n', "b.csv": "h\n1"})
    empty = make_zip({"a.csv": "h\n"})
    data = [
        (1, "a", "a.zip", datetime(2025, 2, 1), valid),
        (2, "a", "a.zip", datetime(2025, 2, 1), empty),
        (3, "a", "a.zip", datetime(2025, 1, 1), valid),
        (4, "b", "b.zip", NOON, valid),
        (5, "c", "c.zip", NOON, b"x" * 500),
    ]
    assert bag(
        archives.get_latest_deliveries(
            make_df(spark, ARCHIVE_SCHEMA, data).coalesce(1), len(valid)
        )
    ) == bag(
        [
            ("a", 2, len(empty), 0, False, 1),
            ("b", 4, len(valid), 2, True, 4),
            ("c", 5, 500, None, False, None),
        ]
    )


def parse(spark, **files_by_name):
    lines = [
        (name, line) for name, content in files_by_name.items() for line in content
    ]
    rows = [(line_id, name, NOON, line) for line_id, (name, line) in enumerate(lines)]
    return notary_files.parse_lines(make_df(spark, LINE_SCHEMA, rows))


def test_column_layout_is_inferred_from_each_file_header(spark):
    def to_fixed_width(values, width):
        return "".join(value.ljust(width) for value in values)

    headers = notary_files.FIELDS.values()
    values = ["1", "São  Zé", *"cdefghij", "Banco"]
    parsed_df = parse(
        spark,
        narrow=[
            to_fixed_width(headers, 11),
            to_fixed_width(values, 11) + "overlong",
            " \xa0",
            "2",
            to_fixed_width(["", "x"], 11),
        ],
        wide=[
            to_fixed_width(headers, 15),
            to_fixed_width(values, 15),
            ";".join(values),
            "a;b",
        ],
        bare=[";".join(values), to_fixed_width(values, 11), ";".join(headers)],
    )
    sorted_df = parsed_df.orderBy("line_id").select(
        "reason", "protocolo", "vr_titulo", "credor"
    )
    actual = list(map(tuple, sorted_df.collect()))
    complete_row = (None, "1", "São Zé", "Banco")
    null_fields = (None, None, None)
    assert actual == [
        complete_row,
        (None, "2", None, None),
        ("protocolo_vazio", *null_fields),
        complete_row,
        complete_row,
        ("colunas_incompletas", *null_fields),
        complete_row,
        ("formato_nao_reconhecido", *null_fields),
        (None, "Protocolo", "VrTitulo", "Credor"),
    ]


def test_quote_handling_matches_python_csv_reader(spark):
    rng = random.Random(8)
    suffixes = {
        "".join(rng.choices(['"', '""', ";", "a", " "], k=rng.randint(2, 9)))
        for _ in range(1500)
    }
    lines = ["1;;;;;;;;" + suffix for suffix in suffixes]
    expected = []
    for line in lines:
        fields = [
            " ".join(field.split()) or None
            for field in next(csv.reader([line], delimiter=";"))
        ]
        parsed = (
            (None, *fields[8:])
            if len(fields) == 11
            else ("colunas_incompletas", None, None, None)
        )
        expected.append((line, *parsed))
    assert bag(
        parse(spark, only=lines).select(
            "raw_line", "reason", "intimado", "custas", "credor"
        )
    ) == bag(expected)


def test_misplaced_fields_are_extracted_from_creditor_column(spark):
    lines = [
        "1;;01/02/2020;;;;00.123-456;;;;Falsos R$ 1.234,50 FALSO 123.456.789-00 SA true R$2",
        "2;;01/02/2020 10:30;;;;123;9;verdadeiro;r$ 5,00;Banco false 123.456.789-00",
        "3;;;;;;;;;R$;12.345.678/0001-00",
    ]
    columns = (
        "dt_anuencia",
        "cep",
        "cpf_cnpj",
        "intimado",
        "custas",
        "credor",
        "repaired",
    )
    assert bag(
        notary_files.repair_fields(parse(spark, only=lines)).select(*columns)
    ) == bag(
        [
            (
                "01/02/2020 00:00:00",
                "00123456",
                "123.456.789-00",
                "False",
                "1.234,50",
                "Falsos SA true R$2",
                3,
            ),
            (
                "01/02/2020 10:30:00",
                "123",
                "9",
                "True",
                "5,00",
                "Banco false 123.456.789-00",
                0,
            ),
            (None, None, "12.345.678/0001-00", None, None, None, 1),
        ]
    )


def test_fee_columns_are_matched_by_keyword(spark):
    schema = "Protocolo string, `Vr. Custas` string, `Vr. Pago Custas` string, `Cancelamento (pago)` string"
    fees_df = make_df(spark, schema, [("1.002", "9", "R$ 2.500", "1,999")])
    expected = (
        "1002",
        Decimal("2500.00"),
        Decimal("1.99"),
        Decimal("2501.99"),
        date(2025, 1, 2),
    )
    assert (
        notary_files.parse_fee_payments(fees_df, date(2025, 1, 2)).first() == expected
    )
    with pytest.raises(InputError):
        notary_files.parse_fee_payments(fees_df, None)


def test_line_order_is_preserved_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    expected = [
        (name, f"line {number}") for name in ("a.txt", "b.txt") for number in range(700)
    ]
    for name in ("a.txt", "b.txt"):
        (tmp_path / name).write_text(
            "\r\n".join(line for file, line in expected if file == name)
        )
    lines = sorted(files.read_lines(spark, str(tmp_path)).collect())
    assert [(line.file_name, line.raw_line) for line in lines] == expected
    assert len({line.line_id for line in lines}) == len(expected)


def test_empty_file_and_unclosed_quote_in_archive_folder_are_reported(spark, tmp_path):
    header = ";".join(archives.SNAPSHOT_FORMAT.columns)
    # Both files are malformed on purpose.
    (tmp_path / "empty.zip").touch()
    (tmp_path / "open.zip").write_bytes(make_zip({"a.csv": header + '\n"1;2\n3;4\n'}))
    unpacked_df = archives.unpack_archives(
        archives.read_archive_folder(spark, str(tmp_path))
    )
    expected = [("empty.zip", "unreadable archive"), ("open.zip", "malformed quoting")]
    assert bag(
        (row.file_name, row.fault.split(":")[0]) for row in unpacked_df.collect()
    ) == bag(expected)
    with pytest.raises(InputError, match="empty.zip"):
        files.read_lines(spark, str(tmp_path))


def test_latest_csv_meeting_min_size_is_read_as_strings(spark, tmp_path):
    contents = {
        "z.csv": "id;note\r\n1;old old old\r\n",
        "m.csv": '﻿id;note\r\n007;"a\nb"\r\n',
        "a.csv": "id",
    }
    for offset, (name, content) in enumerate(contents.items()):
        (tmp_path / name).write_bytes(content.encode())
        os.utime(tmp_path / name, (1e9 + offset, 1e9 + offset))
    latest_file = files.find_latest_file(spark, f"{tmp_path}/*.csv", min_bytes=10)
    assert [
        row.asDict() for row in files.read_delimited(spark, latest_file).collect()
    ] == [{"id": "007", "note": "a\nb"}]
    with pytest.raises(InputError):
        files.find_latest_file(spark, f"{tmp_path}/*.csv", min_bytes=1000)


@pytest.mark.parametrize(
    "content, path",
    [
        ('[{"id": 7}]', None),
        ('{"a": {"b": [{"id": 7}]}}', "a.b"),
        ('{"a": {"b": {"id": 7}}}', "a.b"),
    ],
)
def test_reads_json_records(spark, tmp_path, content, path):
    (tmp_path / "page.json").write_text(content)
    df = read_delivery(spark, Delivery(str(tmp_path), records_at=path))
    assert [row.asDict() for row in df.collect()] == [{"row_id": 1, "ID": "7"}]


def test_error_names_missing_table_or_column(spark, tmp_path):
    with pytest.raises(InputError, match="persons"):
        read_table(spark, str(tmp_path), "persons")
    make_df(spark, "person_id long", [1]).write.parquet(
        str(tmp_path / "persons.parquet")
    )
    with pytest.raises(InputError, match="cpfcnpj_cliente"):
        read_table(spark, str(tmp_path), "persons")
