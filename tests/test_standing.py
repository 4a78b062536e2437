"""Tests for bucketing the standing ledger and backfilling it month by month. All titles are synthetic."""

import calendar
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests import snapshots
from tests.helpers import (
    bag,
    connect_duckdb,
    make_df,
    sample_dir,
    operators_between_scan_and_join,
    write_tables,
    make_zip,
)
from tests.scenario import ANA, BRUNO, TABLES, movement
from tieout import storage
from tieout.jobs import erp, instalment, instalment_sql
from tieout.jobs.backfill import BucketedLedger, reconciliation_backfill
from tieout.jobs.staging import Run
from tieout.plans import standing
from tieout.sinks.buckets import Buckets
from tieout.sinks.tables import CompactingLog

JULY = date(2025, 7, 31)
AUGUST = date(2025, 8, 31)
OCTOBER = date(2025, 10, 31)


def make_archive(feed: str, sent_at: str, **statuses: str) -> dict:
    lines = [
        f"{BRUNO};1;{number[1:]};01/01/2025;5,00;{status};ITBI"
        for number, status in statuses.items()
    ]
    header = "cpf_cnpj;numero_contrato;parcela;vencimento;valor;status;tipo"
    content = make_zip({"a.csv": "\n".join([header, *lines])})
    return dict(
        feed=feed,
        file_name="a.zip",
        sent_at=datetime.fromisoformat(sent_at),
        content=content,
    )


ARCHIVES = [
    make_archive("north", "2025-07-01", n7="EM ABERTO"),
    make_archive("north", "2025-07-31 23:59", n1="EM ABERTO", n4="EM ABERTO"),
    make_archive("south", "2025-07-15", n2="BAIXADO", n5="EM ABERTO"),
    make_archive("north", "2025-08-01", n4="BAIXADO"),
    make_archive("south", "2025-08-20"),
    make_archive("north", "2025-10-05", n1="EM ABERTO", n4="EM ABERTO"),
]


def reference_backfill(
    archives: list[dict], ledger: dict[str, tuple], blocklist: set[str]
):
    """Yield the expected actions of each run. ``ledger`` maps title keys to (status, document, due date, amount)."""
    seen_keys = set()
    sorted_archives = sorted(
        archives, key=lambda row: (row["sent_at"], row["archive_id"])
    )
    unpacked = [
        (row, records) for row in sorted_archives if (records := snapshots.records(row))
    ]
    for year, month in sorted({row["sent_at"].timetuple()[:2] for row in archives}):
        run_date, valid_titles = (
            date(year, month, calendar.monthrange(year, month)[1]),
            {},
        )
        latest = {
            row["feed"]: (row["archive_id"], records)
            for row, records in unpacked
            if row["sent_at"].date() <= run_date
        }
        for record in (
            record for _, records in sorted(latest.values()) for record in records
        ):
            debtor, due_date = snapshots.tidy(record["cpfcnpj_cliente"]), snapshots.day(
                record["vencimento"]
            )
            in_scope = (record["tipo_parcela"] or "").strip().upper() in (
                "PROSOLUTO",
                "ITBI",
                "EVOLUCAO DE OBRA",
            )
            status = (
                snapshots.status(record)
                if in_scope and snapshots.digits(debtor) not in blocklist
                else None
            )
            if debtor and due_date:
                valid_titles.setdefault(
                    snapshots.key(record),
                    (status, debtor, due_date, snapshots.amount(record["valor"])),
                )
        seen_keys |= valid_titles.keys()
        open_titles = [
            title for status, *title in valid_titles.values() if status == "EM ABERTO"
        ]
        overdue_debtors = {
            debtor
            for debtor, due_date, _ in open_titles
            if (run_date - due_date).days >= 90
        }
        for key in sorted(seen_keys):
            status, debtor, *values = valid_titles.get(key, (None, None))
            if status == "EM ABERTO" and debtor in overdue_debtors:
                if key not in ledger:
                    ledger[key] = ("Aberto", debtor, *values)
                    yield run_date, key, "included", *ledger[key][1:]
            elif ledger.get(key, [None])[0] == "Aberto" and status == "BAIXADO":
                ledger[key] = ("Liquidado", *ledger[key][1:])
                yield run_date, key, "settled", *ledger[key][1:]
            elif ledger.get(key, [None])[0] == "Aberto":
                yield run_date, key, "handed_back", *ledger.pop(key)[1:]


def test_backfill_carries_state_forward_and_skips_committed_months(
    spark, tmp_path, monkeypatch
):
    tables = dict(persons=TABLES["persons"], campaigns=TABLES["campaigns"])
    tables["movements"] = [
        movement("INSTALMENT", f"1-{number}") for number in (1, 2, 3)
    ]
    system_values = (ANA, date(2025, 1, 2), Decimal(10))
    delivery_values = (BRUNO, date(2025, 1, 1), Decimal(5))
    expected = [
        (JULY, "1-2", "settled", *system_values),
        (JULY, "1-4", "included", *delivery_values),
        (JULY, "1-5", "included", *delivery_values),
        (AUGUST, "1-1", "handed_back", *system_values),
        (AUGUST, "1-4", "settled", *delivery_values),
        (OCTOBER, "1-1", "included", *delivery_values),
    ]
    data_dir = write_tables(tmp_path / "data", **tables)
    output_dir = str(tmp_path / "o'ut put")
    assert reconciliation_backfill(spark, data_dir, output_dir).collect() == []

    # Fail the August run after all its files are written, just before it commits.
    write_tables(tmp_path / "data", **tables, mail_archives=ARCHIVES[:-1])
    publish_once = iter([storage.publish_json])
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(storage, "publish_json", lambda *args: next(publish_once)(*args))
        reconciliation_backfill(spark, data_dir, output_dir)
    ledger = BucketedLedger(spark, f"{output_dir}/backfill")
    assert bag(ledger.actions()) == bag(expected[:3])

    july_files = sorted(tmp_path.glob("*/backfill/*/run_date=2025-07-31/part-*"))
    write_tables(tmp_path / "data", **tables, mail_archives=ARCHIVES)
    assert bag(reconciliation_backfill(spark, data_dir, output_dir)) == bag(expected)
    assert (
        july_files
        and sorted(tmp_path.glob("*/backfill/*/run_date=2025-07-31/part-*"))
        == july_files
    )
    statuses = dict(ledger.titles(OCTOBER).select("parcela", "status_titulo").collect())
    assert statuses == {
        "1-1": "Aberto",
        "1-2": "Liquidado",
        "1-3": "Aberto",
        "1-4": "Liquidado",
        "1-5": "Aberto",
    }


def test_backfill_matches_python_reference(spark, rough_dir, tmp_path):
    conn = connect_duckdb(rough_dir)
    columns = "parcela, status_titulo, cpfcnpj_cliente, vencimento, valor"
    valid_titles = conn.sql(
        f"SELECT {columns} FROM ({instalment_sql.INSTALMENT_SYSTEM_CLEAN}) WHERE reason IS NULL"
    )
    ledger = {key: tuple(title) for key, *title in valid_titles.fetchall()}
    blocklist = {
        snapshots.digits(document)
        for (document,) in conn.sql("SELECT cpf_cnpj FROM blocklist").fetchall()
    }
    archives = conn.sql("FROM mail_archives").to_arrow_table().to_pylist()
    expected = list(reference_backfill(archives, ledger, blocklist - {None}))
    assert {row[2] for row in expected} == {"included", "settled", "handed_back"}
    assert bag(reconciliation_backfill(spark, rough_dir, str(tmp_path))) == bag(
        expected
    )
    for folder in tmp_path.glob("backfill/ledger/*"):
        assert len(list(folder.glob("part-*"))) == 8


@pytest.mark.parametrize(
    "creditor, differences",
    [
        (instalment, [instalment.INCLUSION, instalment.PAID, instalment.UNCOLLECTABLE]),
        (erp, [erp.MISSING, erp.DEPARTED, erp.WITHDRAWN]),
    ],
)
def test_full_run_diff_stages_do_not_shuffle_system_side(
    spark, configure, creditor, differences
):
    # At this threshold, only the campaign names are small enough to be broadcast.
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "2k",
            "spark.sql.shuffle.partitions": "13",
        }
    )
    run = Run(spark, creditor.NAME, str(sample_dir()), rules=creditor.RULES)
    run.execute(
        next(
            stage
            for stage in creditor.RECONCILIATION.stages
            if stage.name == "system_clean"
        )
    )
    for diff_stage in differences:
        scans = operators_between_scan_and_join(run.result(diff_stage))
        assert scans and not any(
            "Exchange" in operators for operators in scans
        ), diff_stage.name


def test_monthly_run_does_not_shuffle_ledger(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    buckets = Buckets.for_rows(spark, "parcela", 2)
    df = make_df(spark, standing.LEDGER_SCHEMA, ["1-1", "1-2"])
    assert buckets.write(df, str(tmp_path)) == 2
    ledger_df = buckets.read(spark, str(tmp_path), df.schema)
    assert bag(ledger_df) == bag(df) and not spark.catalog.listTables(
        pattern="tieout_*"
    )

    titles_df = df.selectExpr(
        "parcela AS title_key",
        "'1' AS document",
        "'ITBI' AS tipo_parcela",
        *df.columns[1:-2],
    )
    updated_df = standing.reconcile_ledger(
        ledger_df,
        titles_df,
        make_df(spark, "document string", ["2"]),
        JULY,
        instalment.RULES,
    )
    assert [
        "Exchange" in operators
        for operators in operators_between_scan_and_join(updated_df)
    ] == [False]


def test_bucket_count_doubles_as_table_grows(spark):
    assert [
        Buckets.for_rows(spark, "key", n).count for n in (0, 10**7, 10**8, 10**13)
    ] == [8, 8, 32, 100_000]


def test_log_compaction_reduces_folders_read(spark, tmp_path):
    log = CompactingLog(
        spark, str(tmp_path), "part int, value long", ["part"], ["value"], fan_in=2
    )
    for batch_id in [*range(6), 5, 6]:
        log.write(
            make_df(spark, "part int, value long", [(0, batch_id), (1, batch_id)]),
            batch_id,
        )
    history_df = log.before(7)
    assert bag(history_df) == bag(
        (part, batch_id) for part in (0, 1) for batch_id in range(7)
    )
    assert len({path.rsplit("/part=", 1)[0] for path in history_df.inputFiles()}) == 3
