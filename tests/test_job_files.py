"""Tests for the output files and reports of the extraction, routing and validation jobs."""

import pytest

from tests.helpers import (
    bag,
    read_csv_column,
    read_csv,
    report,
    sample_dir,
    read_stage_counts,
    write_tables,
)
from tieout.jobs import comparisons, exports, extraction, instalment, validation
from tieout.sinks.tables import BatchLog, KeyedTable


@pytest.mark.parametrize("open_files", ["0", "8"])
def test_extract_is_sorted_across_files_within_each_creditor_partition(
    spark, tmp_path, configure, open_files
):
    configure(
        {
            "spark.sql.maxConcurrentOutputFileWriters": open_files,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    creditor_counts = bag(
        extraction.system_extract(spark, str(sample_dir()), str(tmp_path)).select(
            "credor"
        )
    )
    for (creditor,), count in creditor_counts.items():
        records = read_csv(
            tmp_path / f"extraction/system_extract/extract/credor={creditor}"
        )[1]
        sort_keys = [
            (record["cpfcnpj_cliente"], record["vencimento"])
            for record in records
            if record["cpfcnpj_cliente"]
        ]
        assert len(records) == count and sort_keys == sorted(sort_keys)


def test_rerun_overwrites_extract(spark, tmp_path):
    full_count = extraction.erp_system_extract(
        spark, str(sample_dir()), str(tmp_path)
    ).count()
    current_count = extraction.erp_current_extract(
        spark, str(sample_dir()), str(tmp_path)
    ).count()
    due_dates = read_csv_column(
        tmp_path / "extraction/erp_system_extract/extract", "vencimento"
    )
    assert len(due_dates) == current_count < full_count and due_dates == sorted(
        due_dates
    )


def test_litigation_list_reports_row_counts_per_source(spark, tmp_path):
    cases = [("1", "1.1"), ("2", "11"), ("none", "22")]
    data_dir = write_tables(
        tmp_path / "data",
        lawsuits=[
            dict(grupo_empresarial=" erp", numero_cnj=number, cpf_cnpj=document)
            for number, document in cases
        ],
        persons=[dict(cpfcnpj_cliente="1-1")],
        movements=[dict(person_id=1, campanha_cod="004")] * 2,
    )
    result_df = extraction.litigation_list(spark, data_dir, str(tmp_path))
    assert bag(result_df) == bag(
        [
            ("ERP", "11", "1.1", "LEGAL", False),
            ("INSTALMENT", "11", "1-1", "SYSTEM", False),
        ]
    )
    counts = read_stage_counts(tmp_path / "extraction")["litigation_list"]
    assert counts == {
        "rows": 2,
        "legal_rows": 2,
        "system_rows": 2,
        "duplicates_removed": 2,
    }


def test_output_is_partitioned_by_route_or_requested_side(
    spark, scenario_dir, tmp_path
):
    def list_partitions(job):
        return {path.name for path in (tmp_path / job / "rows").glob("*=*")}

    exports.route_by_campaign(
        spark, scenario_dir, str(tmp_path), routes={"sales": "ERP"}, default="rest"
    )
    assert list_partitions("titles_by_campaign") == {"folder=sales", "folder=rest"}
    comparisons.generic_diff(
        spark, scenario_dir, str(tmp_path), sides=["client_only", "both"]
    )
    assert list_partitions("key_differences") == {"side=client_only", "side=both"}


def test_validator_chain_reports_counts_per_step(spark, scenario_dir, tmp_path):
    validation.validator_chain(spark, scenario_dir, str(tmp_path))
    steps = [
        tuple(step.values()) for step in report(tmp_path / "validator_chain")["steps"]
    ]
    assert steps == [("required", 9, 0, 9), ("status", 9, 2, 7), ("aging", 7, 2, 5)]


def test_reconciliation_upsert_is_idempotent(spark, scenario_dir, tmp_path):
    merged_df = instalment.apply_reconciliation(spark, scenario_dir, str(tmp_path))
    assert dict(map(tuple, merged_df.select("parcela", "action").collect())) == {
        "1-1": "unchanged",
        "1-2": "included",
        "2-1": "included",
        "1-3": "settled",
        "1-4": "handed_back",
        "9-9": "handed_back",
    }
    table = KeyedTable(
        spark, str(tmp_path / "instalment/system_ledger"), merged_df.schema, ["parcela"]
    )
    table.upsert(merged_df.filter("action != 'unchanged'"))
    assert bag(table.read()) == bag(merged_df)


def test_interrupted_rerun_leaves_merged_table_intact(
    spark, scenario_dir, tmp_path, monkeypatch
):
    merged_df = instalment.apply_reconciliation(spark, scenario_dir, str(tmp_path))
    table = KeyedTable(
        spark, str(tmp_path / "instalment/system_ledger"), merged_df.schema, ["parcela"]
    )
    snapshots = []
    original_write = BatchLog.write

    def write_and_snapshot(log, rows, batch):
        original_write(log, rows, batch)
        snapshots.append(bag(table.read()))

    monkeypatch.setattr(BatchLog, "write", write_and_snapshot)
    instalment.apply_reconciliation(spark, scenario_dir, str(tmp_path))
    assert snapshots == [bag(merged_df)]


def test_rows_beyond_max_groups_are_written_to_overflow_and_counted(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        instalment_ledger=[dict(empreendimento=name) for name in "abcacd"],
    )
    routed_df = exports.route_by_distinct_value(
        spark, data_dir, str(tmp_path), max_groups=2
    )
    assert bag(routed_df) == bag([(1, "obra_A"), (2, "obra_B"), (4, "obra_A")])
    overflow_df = spark.read.parquet(
        str(tmp_path / "titles_by_project/rows/folder=overflow")
    )
    assert bag(overflow_df.select("row_id")) == bag([3, 5, 6])
    assert report(tmp_path / "titles_by_project") == {"rows": 6, "overflow_rows": 3}
