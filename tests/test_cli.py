"""Tests for job discovery and creditor rule overrides in the CLI."""

from datetime import date
from pathlib import Path

import pytest

from tests.helpers import bag
from tests.scenario import DELTA
from tieout import cli
from tieout.errors import ConfigError
from tieout.plans.erp import ErpRules
from tieout.settings import load_config, apply_overrides


def test_lists_jobs_with_descriptions(capsys):
    assert cli.main(["jobs"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert {
        "instalment_full_run",
        "ageing_report",
        "stream_title_upsert",
    } <= descriptions.keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_applies_rule_overrides_from_config_file():
    rules = apply_overrides(
        ErpRules(),
        load_config(Path(__file__).parent.parent / "examples/erp_rules.json"),
    )
    assert (rules.due_from, rules.excluded_types, rules.sum_receipts) == (
        date(2024, 1, 1),
        ("PERMUTA",),
        True,
    )
    assert (rules.contacts.phone_digits, rules.contacts.phone_columns) == (
        (10, 11),
        ("telefone",),
    )
    with pytest.raises(ConfigError, match="sum_reciepts"):
        apply_overrides(rules, {"sum_reciepts": False})


def test_runs_job_by_name_with_rule_overrides(spark, scenario_dir, tmp_path):
    (tmp_path / "rules.json").write_text('{"min_age_days": 89}')
    options = [
        "--data",
        scenario_dir,
        "--output",
        str(tmp_path),
        "--run-date",
        "2025-12-31",
    ]
    options += ["--rules", str(tmp_path / "rules.json")]
    assert cli.main(["job", "debtor_ageing", *options]) == 0
    debtors_df = spark.read.parquet(str(tmp_path / "results/debtor_ageing/rows"))
    assert bag(
        debtors_df.filter("oldest_age = 89").select("cpfcnpj_cliente", "critical")
    ) == bag([(DELTA, True)])
    assert (
        cli.main(["job", "ageing_report", *options])
        == cli.main(["job", "unheard_of", *options])
        == 1
    )
