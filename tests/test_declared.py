"""Tests for config-driven pipelines: config validation, built-in components and custom components."""

import json
import os
from copy import deepcopy
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.helpers import bag, read_csv_column, make_df, read_csv, report, make_zip
from tieout import cli
from tieout.errors import ConfigError, InputError
from tieout.jobs.declared import ERP_DIFFERENCES
from tieout.plans.declared import PipelineHooks, validate_config, run_from_config
from tieout.plans.parts import ComponentRegistry
from tieout.settings import load_config

EXAMPLES = Path(__file__).parent.parent / "examples"


@pytest.mark.parametrize(
    "spoil",
    [
        lambda config: config.update(procesors=[]),
        lambda config: config.update(name="../elsewhere"),
        lambda config: config["client"].pop("key"),
        lambda config: config["client"]["key"].pop("columns"),
        lambda config: config["system"]["validators"].append(
            {"type": "aging", "column": "x", "min_days": 90}
        ),
        lambda config: config["processors"].append(
            {"type": "unheard_of", "enabled": False}
        ),
        lambda config: config["processors"].append(
            {"type": "split", "splitter": {"type": "unheard_of"}}
        ),
    ],
)
def test_invalid_config_is_rejected(spoil):
    config = deepcopy(ERP_DIFFERENCES)
    validate_config(config)
    spoil(config)
    with pytest.raises(ConfigError):
        validate_config(config)


def test_secrets_are_read_from_environment_variables(monkeypatch):
    pytest.importorskip("yaml")
    assert cli.main(["check", str(EXAMPLES / "notary.yaml")]) == 1
    # Dummy JDBC URL.
    monkeypatch.setenv("COLLECTION_DB_URL", "jdbc:example://host")
    assert (
        load_config(EXAMPLES / "notary.yaml")["system"]["loader"]["url"]
        == "jdbc:example://host"
    )
    assert cli.main(["check", str(EXAMPLES / "notary.yaml")]) == 0


def test_example_config_runs_from_cli(spark, scenario_dir, tmp_path):
    path_args = ["--data", scenario_dir, "--output", str(tmp_path)]
    assert (
        cli.main(
            [
                "declared",
                str(EXAMPLES / "instalment.json"),
                *path_args,
                "--run-date",
                "2025-12-31",
            ]
        )
        == 0
    )
    [record] = read_csv(tmp_path / "instalment_overdue/outputs/novos/folder=judicial")[
        1
    ]
    assert (record["title_key"], record["valor"], record["data_carga"]) == (
        "2-1",
        "1000.50",
        "31/12/2025",
    )
    run_report = report(tmp_path / "instalment_overdue")
    assert [step["removed"] for step in run_report["client"]["steps"]] == [0, 2, 2, 1]
    assert (run_report["succeeded"], run_report["outputs"]) == (True, {"novos": 2})


def test_files_are_loaded_deduplicated_and_compared(spark, tmp_path):
    (tmp_path / "client.zip").write_bytes(
        make_zip({"a.csv": "Número;Pago\n1;01/01/2020\n1;02/01/2020\n1;\n2;\n;\n"})
    )
    (tmp_path / "system.csv").write_text("doc\n1\n3\n")
    config = {
        "name": "files",
        "client": {
            "loader": {"type": "zip", "path": "*.zip", "columns": ["numero", "pago"]},
            "key": {"type": "column", "column": "numero"},
            "validators": [
                {"type": "required", "columns": ["numero"]},
                {"type": "required", "columns": ["pago"], "enabled": False},
            ],
        },
        "system": {
            "loader": {"type": "csv", "path": "*.csv"},
            "renames": {"DOC": "numero"},
            "key": {"type": "fallback", "preferred": "chave", "groups": [["numero"]]},
        },
        "processors": [
            {"type": "deduplicate", "latest_by": "pago"},
            {"type": "difference", "both": "both"},
            {
                "type": "filter",
                "validators": [{"type": "required", "columns": ["absent"]}],
                "enabled": False,
            },
            {
                "type": "select",
                "columns": {"title_key": "NUMERO DOC", "pago": "DT. PAGAMENTO"},
            },
        ],
    }
    result = run_from_config(
        spark, json.loads(json.dumps(config)), str(tmp_path), str(tmp_path)
    ).raise_if_failed()
    outputs = {name: bag(df) for name, df in result.outputs.items()}
    expected = {
        "client_only": ("2", None),
        "system_only": ("3", None),
        "both": ("1", "02/01/2020"),
    }
    assert outputs == {name: bag([row]) for name, row in expected.items()}
    assert read_csv(tmp_path / "files/outputs/both")[0] == "NUMERO DOC;DT. PAGAMENTO"
    assert read_csv_column(tmp_path / "files/invalid/client", "failed_validator") == [
        "required"
    ]


def run_with_file_loader(spark, folder, loader, *processors):
    config = {
        "name": "files",
        "client": {"loader": loader, "key": {"type": "column", "column": "K"}},
    }
    return run_from_config(
        spark, config | {"processors": processors}, str(folder), str(folder)
    )


@pytest.mark.parametrize(
    "options", [{"columns": ["K", "absent"]}, {"member": "absent.csv"}]
)
def test_zip_missing_configured_column_or_member_fails_run(spark, tmp_path, options):
    (tmp_path / "client.zip").write_bytes(make_zip({"a.csv": "K;V\n1;x\n"}))
    result = run_with_file_loader(
        spark, tmp_path, {"type": "zip", "path": "*.zip", **options}
    )
    with pytest.raises(InputError, match="absent"):
        result.raise_if_failed()
    assert not (tmp_path / "files/outputs").exists()


def test_zip_loader_accepts_raw_header_names(spark, tmp_path):
    (tmp_path / "client.zip").write_bytes(make_zip({"a.csv": "K;Razão Social\n1;x\n"}))
    result = run_with_file_loader(
        spark,
        tmp_path,
        {"type": "zip", "path": "*.zip", "columns": ["K", "Razão Social"]},
    )
    assert bag(
        result.raise_if_failed().outputs["client"].select("title_key", "Razão Social")
    ) == bag([("1", "x")])


def test_csv_directory_deduplication_keeps_first_row_per_key(spark, tmp_path):
    (tmp_path / "parts").mkdir()
    for name in ("first", "second"):
        (tmp_path / f"parts/{name}.csv").write_text(
            "K;V\n" + "".join(f"{i % 50};{name} {i}\n" for i in range(100))
        )
    result = run_with_file_loader(
        spark, tmp_path, {"type": "csv", "path": "parts"}, {"type": "deduplicate"}
    )
    assert bag(result.raise_if_failed().outputs["client"].select("V")) == bag(
        f"first {i}" for i in range(50)
    )


def test_json_deduplication_keeps_first_record_and_truncated_file_fails_run(
    spark, tmp_path
):
    for name in ("first", "second"):
        records = [
            {"k" if i % 2 else "K ": i % 50, "v": f"{name} {i}"} for i in range(100)
        ]
        (tmp_path / f"{name}.json").write_text(json.dumps({"data": records}))
    loader = {"type": "json", "path": "*.json", "records_at": "data"}
    result = run_with_file_loader(spark, tmp_path, loader, {"type": "deduplicate"})
    assert bag(result.raise_if_failed().outputs["client"].select("V")) == bag(
        f"first {i}" for i in range(50)
    )

    # This file is intentionally truncated.
    (tmp_path / "third.json").write_text('{"data": [{"k": 1')
    assert "third.json: malformed" in str(
        run_with_file_loader(spark, tmp_path, loader).errors["client"]
    )


def test_empty_latest_file_is_rejected_without_fallback_to_older_file(spark, tmp_path):
    for mtime_offset, (name, content) in enumerate(
        {"old.csv": "K\n1\n", "new.csv": ""}.items()
    ):
        (tmp_path / name).write_text(content)
        os.utime(tmp_path / name, (1e9 + mtime_offset, 1e9 + mtime_offset))
    assert "new.csv: empty" in str(
        run_with_file_loader(spark, tmp_path, {"type": "csv", "path": "*.csv"}).errors[
            "client"
        ]
    )
    assert not (tmp_path / "files/outputs").exists()


def run_with_custom_processor(spark, tmp_path, processor, **client_options):
    calls, registry = [], ComponentRegistry()
    registry.register(
        "loader", "numbers", lambda spark, count: make_df(spark, "n int", range(count))
    )
    registry.register("key", "doubled", lambda: (col("n") * 2).cast("string"))
    registry.register(
        "processor", "own", lambda datasets: calls.append("own") or processor(datasets)
    )
    hooks = PipelineHooks(
        before=lambda name, df: calls.append(f"before {name}") or df,
        after=lambda name, df: calls.append(f"after {name}") or df,
        on_error=lambda step, error: calls.append(f"{type(error).__name__} in {step}"),
    )
    client_config = {
        "loader": {"type": "numbers", "count": 2},
        "key": {"type": "doubled"},
        **client_options,
    }
    config = {"name": "own", "client": client_config, "processors": [{"type": "own"}]}
    with pytest.raises(ConfigError, match="numbers"):
        validate_config(config)
    return (
        run_from_config(
            spark, config, "", str(tmp_path), registry=registry, hooks=hooks
        ),
        calls,
    )


def test_hooks_run_around_registered_processors(spark, tmp_path):
    result, calls = run_with_custom_processor(
        spark,
        tmp_path,
        lambda datasets: {"keys": datasets["client"].select("title_key")},
    )
    assert calls == ["before client", "own", "after keys"]
    assert result.succeeded and bag(result.outputs["keys"]) == bag(["0", "2"])


def test_component_failure_calls_error_hook_and_is_reported(spark, tmp_path):
    result, calls = run_with_custom_processor(spark, tmp_path, lambda datasets: 1 / 0)
    assert calls[-1] == "ZeroDivisionError in own"
    assert not result.succeeded and not result.outputs
    assert report(tmp_path / "own")["errors"] == {"own": "division by zero"}


def test_missing_required_column_fails_run(spark, tmp_path):
    result, calls = run_with_custom_processor(
        spark, tmp_path, dict, required_columns=["valor"]
    )
    assert calls == ["before client", "InputError in client"]
    with pytest.raises(InputError, match="valor"):
        result.raise_if_failed()
