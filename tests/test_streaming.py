"""Each stream matches its batch result despite out-of-order input, multiple micro-batches and a crash between them."""

import os
import random
from functools import partial
from itertools import pairwise

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests import snapshots
from tests.helpers import (
    TABLES,
    bag,
    read_csv_column,
    connect_duckdb,
    sample_dir,
    read_sample_table,
    run_concurrently,
)
from tieout.errors import InputError
from tieout.jobs import extraction_sql, instalment_sql
from tieout.sinks.tables import CompactingLog
from tieout.streaming import archives, notary, notary_sql, receipts, receipts_sql
from tieout.streaming.runner import TriggerConfig, read_table_stream


def sql_oracle(query: str):
    return lambda: connect_duckdb(sample_dir()).sql(query).fetchall()


def expected_inclusions():
    def fetch_set(query):
        return {value for (value,) in sql_oracle(query)()}

    return snapshots.expected_inclusion_rows(
        read_sample_table("mail_archives").to_pylist(),
        held=fetch_set(
            f"SELECT parcela FROM ({instalment_sql.INSTALMENT_SYSTEM_CLEAN}) WHERE reason IS NULL"
        ),
        blocked=set(map(snapshots.digits, fetch_set("SELECT cpf_cnpj FROM blocklist")))
        - {None},
        sued=fetch_set(
            f"SELECT document FROM ({extraction_sql.LITIGATION_LIST_QUERY}) WHERE usable AND credor = 'INSTALMENT'"
        ),
    )


def expected_states():
    return snapshots.expected_latest_states(
        read_sample_table("mail_archives").to_pylist()
    )


# Case name -> (streaming job, streamed input tables, function returning the expected rows).
CASES = {
    "inclusion": (
        archives.stream_delivery_inclusion,
        ["mail_archives"],
        expected_inclusions,
    ),
    "titles": (archives.stream_title_upsert, ["mail_archives"], expected_states),
    "daily": (
        receipts.stream_receipts_daily,
        ["receipt_pages"],
        sql_oracle(receipts_sql.DAILY_RECEIPTS),
    ),
    "matches": (
        receipts.stream_receipt_matching,
        ["receipt_pages", "movements"],
        sql_oracle(receipts_sql.RECEIPT_MATCHES),
    ),
    "intake": (
        notary.stream_notary_intake,
        ["notary_lines"],
        sql_oracle(notary_sql.FILE_QUALITY),
    ),
    "protocols": (
        notary.stream_protocol_campaigns,
        ["notary_ledger"],
        sql_oracle(notary_sql.PROTOCOL_CAMPAIGNS),
    ),
}


def split_table(name: str):
    """Split a sample table into two random parts, keeping the lines of each text file together."""
    table = read_sample_table(name)
    rng = random.Random(name)
    if name == "notary_lines":
        in_first_part = pc.is_in(
            table["file_name"], pc.unique(table["file_name"])[1::2]
        )
    else:
        in_first_part = [rng.random() < 0.5 for _ in range(len(table))]
    return table.filter(in_first_part), table.filter(pc.invert(in_first_part))


def run_in_pieces(spark, folder, job, streamed):
    data_dir = folder / "data"
    output_dir = folder / "output"
    data_dir.mkdir()
    for name in TABLES:
        if name in streamed:
            (data_dir / f"{name}.parquet").mkdir()
        else:
            pq.write_table(read_sample_table(name), data_dir / f"{name}.parquet")
    for part in (0, 1):
        for name in streamed:
            pq.write_table(
                split_table(name)[part],
                data_dir / f"{name}.parquet/part-{part}.parquet",
            )
        result_df = job(spark, str(data_dir), str(output_dir))
        if part == 0:
            # Delete the checkpoint commit files to simulate a crash after the write, so the batch is replayed.
            [commits_dir] = output_dir.glob("*/checkpoint/commits")
            for commit_file in commits_dir.iterdir():
                commit_file.unlink()
    return bag(result_df), output_dir


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    return run_concurrently(
        {
            name: partial(
                run_in_pieces, spark, tmp_path_factory.mktemp(name), job, streamed
            )
            for name, (job, streamed, _) in CASES.items()
        }
    )


@pytest.mark.parametrize("name", CASES)
def test_stream_output_has_no_missing_or_duplicate_rows(results, name):
    actual = results[name].result()[0]
    expected = bag(CASES[name][2]())
    assert expected
    assert (actual - expected, expected - actual) == ({}, {})


def test_counted_lines_are_stored_or_quarantined_exactly_once(spark, results):
    quality_log, output_dir = results["intake"].result()
    valid_df, rejected_df = (
        spark.read.parquet(str(output_dir / "notary_intake" / name))
        for name in ("lines", "quarantine")
    )
    assert valid_df.count() == sum(row[1] for row in quality_log)
    assert rejected_df.count() == sum(sum(row[2:5]) for row in quality_log) > 0


def test_unreadable_archives_are_quarantined(spark, results):
    rejected_df = spark.read.parquet(
        str(results["titles"].result()[1] / "title_states/refused")
    )
    assert (
        0
        < rejected_df.filter("fault LIKE 'unreadable%'").count()
        <= rejected_df.distinct().count()
        == rejected_df.count()
    )


def test_import_files_are_partitioned_by_delivery(results):
    rows, output_dir = results["inclusion"].result()
    folders = output_dir.glob("delivery_inclusion/import/batch=*/archive_id=*/route=*")
    written = [
        (path.parent.name, key, path.name)
        for path in folders
        for key in read_csv_column(path, "PARCELA")
    ]
    assert bag(written) == bag(
        (f"archive_id={row[0]}", row[1], f"route={row[2]}") for row in rows
    )


def test_intake_log_is_unchanged_when_files_span_micro_batches(spark, tmp_path):
    lines = read_sample_table("notary_lines", "sf0.001").sort_by("line_id")
    (tmp_path / "notary_lines.parquet").mkdir()
    is_first_line = [
        previous != current
        for previous, current in pairwise([None, *lines["file_name"].to_pylist()])
    ]
    # The headers arrive in the second of three micro-batches.
    batch_ids = [1 if is_first else i % 3 for i, is_first in enumerate(is_first_line)]
    for part in range(3):
        path = tmp_path / f"notary_lines.parquet/part-{part}.parquet"
        pq.write_table(lines.filter([batch_id == part for batch_id in batch_ids]), path)
        os.utime(path, (1000 + part, 1000 + part))
    quality_log = bag(
        notary.stream_notary_intake(
            spark, str(tmp_path), str(tmp_path), TriggerConfig(max_files=1)
        )
    )
    assert quality_log == bag(
        connect_duckdb(sample_dir("sf0.001")).sql(notary_sql.FILE_QUALITY).fetchall()
    )
    assert spark.read.parquet(str(tmp_path / "notary_intake/lines")).count() == sum(
        row[1] for row in quality_log
    )


def test_backlog_is_processed_in_batches_limited_by_max_files(spark, tmp_path):
    (tmp_path / "notary_ledger.parquet").mkdir()
    for part, table in enumerate(split_table("notary_ledger")):
        pq.write_table(table, tmp_path / f"notary_ledger.parquet/part-{part}.parquet")
    result_df = notary.stream_protocol_campaigns(
        spark, str(tmp_path), str(tmp_path), TriggerConfig(max_files=1)
    )
    assert bag(result_df) == bag(CASES["protocols"][2]())
    assert len(list(tmp_path.glob("protocol_campaigns/protocols/changes/batch=*"))) == 2


def test_missing_table_raises_instead_of_returning_empty_stream(spark, tmp_path):
    with pytest.raises(InputError):
        read_table_stream(spark, str(tmp_path), "receipt_pages")


def test_micro_batch_prunes_history_that_cannot_match(spark, tmp_path):
    def make_events(kind: str, num_keys: int, period: int):
        event_time = f"timestamp_ntz'1970-01-01' + INTERVAL {180 * period} DAYS"
        ids = (
            "id AS page_id",
            "1 AS record_no",
            "id AS movement_id",
            "string(id) AS title_key",
            "id % 1024 AS bucket",
        )
        timestamps = (
            f"{event_time} AS {name}"
            for name in ("criado_em", "fetched_at", "data_recebimento")
        )
        df = spark.range(num_keys, numPartitions=1)
        return df.selectExpr(
            f"'{kind}' AS kind",
            f"{period} AS period",
            *ids,
            *timestamps,
            "1 AS valor_recebido",
        )

    def count_scanned_rows(node) -> int:
        plan_getters = {"AdaptiveSparkPlan": "executedPlan", "QueryStage": "plan"}
        children = [
            getattr(node, getter)()
            for name, getter in plan_getters.items()
            if node.nodeName().endswith(name)
        ]
        children += [node.children().apply(i) for i in range(node.children().size())]
        node_rows = (
            node.metrics().apply("numOutputRows").value()
            if node.nodeName().startswith("Scan parquet")
            else 0
        )
        return node_rows + sum(map(count_scanned_rows, children))

    log = CompactingLog(
        spark,
        str(tmp_path),
        make_events("title", 0, 0).schema,
        ["kind", "period"],
        ["bucket"],
    )
    for batch_id, period in enumerate([90, 99, 105]):
        log.write(make_events("title", 300_000, period), batch_id)
    matches_df = receipts.find_new_matches(
        log.write(make_events("receipt", 3, 100), 3), log.before(3), 180
    )
    assert sorted(row.movement_id for row in matches_df.collect()) == [0, 1, 2]
    assert (
        0 < count_scanned_rows(matches_df._jdf.queryExecution().executedPlan()) < 30_000
    )
