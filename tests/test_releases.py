"""Tests for releasing import files: only a completed, audited run becomes current, and stale output is not reused."""

import os
from dataclasses import replace
from pathlib import Path

import pytest

from tests import scenario
from tests.helpers import bag, make_df, read_csv, read_sample_table, write_tables
from tests.test_delivered_files import to_csv_bytes
from tieout import cli
from tieout.jobs import instalment
from tieout.operators.quality import fingerprints

LEDGER = scenario.TABLES["instalment_ledger"]
# An earlier ledger of the same size in bytes, in which title 1-3 is not paid.
PREVIOUS_LEDGER = [
    row | {"status_titulo": "ANULADO"} if row["parcela"] == "3" else row
    for row in LEDGER
]

INCLUDED = [
    ("inclusion", "1-2"),
    ("inclusion", "2-1"),
    ("handback", "1-4"),
    ("handback", "9-9"),
]
EARLIER_TITLES = bag([*INCLUDED, ("handback", "1-3")])
TITLES = bag([*INCLUDED, ("settlement", "1-3")])


def overwrite_delivery(path: Path, rows: list[dict]) -> None:
    """Overwrite a delivered file and pin its mtime, so the change cannot be detected from the timestamp."""
    headers = read_sample_table("instalment_ledger", "sf0.001").column_names[1:]
    path.write_bytes(to_csv_bytes(headers, (map(row.get, headers) for row in rows)))
    os.utime(path, (1e9, 1e9))


def test_fingerprint_depends_only_on_content(spark):
    rows = [("a", None), ("b", "c"), ("b", "c")]
    variants = {
        "same": rows,
        "moved": [(None, "a"), *rows[1:]],
        "twins": [rows[0], ("d", "c"), ("d", "c")],
        "none": [],
    }
    datasets = {
        name: make_df(spark, "x string, y string", data)
        for name, data in variants.items()
    }
    datasets |= {
        "renamed": datasets["same"].toDF("y", "x"),
        "shuffled": datasets["same"].repartition(3),
    }
    hashes = fingerprints(datasets)
    assert hashes.pop("shuffled") == hashes["same"] and len(
        set(hashes.values())
    ) == len(hashes)


def test_cli_releases_and_lists_files_but_fails_below_min_records(
    spark, scenario_dir, tmp_path, capsys
):
    (tmp_path / "floor.json").write_text('{"delivery": {"min_records": 7}}')
    output_args = ["--output", str(tmp_path / "out")]
    args = [
        "release",
        "erp",
        "--data",
        scenario_dir,
        *output_args,
        "--run-date",
        "2025-12-31",
    ]
    assert (
        cli.main([*args, "--rules", str(tmp_path / "floor.json")])
        == cli.main(["current", "erp", *output_args])
        == 1
    )
    assert cli.main(args) == cli.main(["current", "erp", *output_args]) == 0
    listing = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert sum(int(count) for count, _ in listing) == 2 + 3 + 3 + 2 and all(
        Path(path).exists() for _, path in listing
    )


def test_handback_does_not_reuse_stale_settlement_after_data_or_rules_change(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data", **scenario.TABLES | {"instalment_ledger": PREVIOUS_LEDGER}
    )
    output_dir = tmp_path
    assert instalment.instalment_settlement(spark, data_dir, str(output_dir)).isEmpty()
    write_tables(tmp_path / "data", **scenario.TABLES)
    assert bag(
        instalment.instalment_handback(spark, data_dir, str(output_dir)).select(
            "parcela"
        )
    ) == bag(["1-4", "9-9"])
    assert len(read_csv(output_dir / "instalment/settlement/import_all")[1]) == 1

    changed_rules = replace(instalment.RULES, settled_statuses=("QUITADO",))
    handback_df = instalment.instalment_handback(
        spark, data_dir, str(output_dir), rules=changed_rules
    )
    assert bag(handback_df.select("parcela")) == bag(["1-3", "1-4", "9-9"])
