"""Config-driven reconciliation pipeline for creditors without a custom implementation.

A config has a ``name``, a ``client`` side, and optionally a ``system`` side, ``processors`` and ``export`` options.
Each side goes through these steps, of which only the loader and the key are required:

1. Load with ``loader``, filter on the SQL condition ``where``, then call the ``before`` hook.
2. Clean string columns (unless ``tidy`` is false), apply ``renames`` and check ``required_columns``.
3. Derive ``title_key`` from ``key``, and ``source_id`` from ``id_column`` (else the file's record number, else a hash).
4. Quarantine invalid rows with ``validators`` and route the valid rows with a ``splitter``.

The processors then run in order on the valid rows, and each resulting dataset is passed to the ``after`` hook and
exported. See ``tieout.plans.parts`` for the available components.
"""

import logging
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tieout.errors import ConfigError
from tieout.functions.text import quoted
from tieout.operators.rejects import move_reason_to_front
from tieout.operators.schema import find_column, require_columns, clean_string_columns
from tieout.operators.screening import ValidationResult, apply_validators
from tieout.plans.parts import (
    RECORD_NUMBER,
    ComponentConfig,
    ComponentRegistry,
    validate_options,
    enabled,
)
from tieout.settings import DEFAULT_RUN_DATE
from tieout.sinks.output import Output
from tieout.storage import observe_metrics, store

log = logging.getLogger(__name__)

SIDES = ("client", "system")

_SIDE_OPTIONS = (
    "loader",
    "where",
    "tidy",
    "renames",
    "required_columns",
    "key",
    "id_column",
    "validators",
    "splitter",
)
# Maps export option names to Spark CSV writer options.
_EXPORT_OPTIONS = {
    "separator": "sep",
    "encoding": "encoding",
    "compression": "compression",
}


@dataclass(frozen=True)
class PipelineHooks:
    """User-defined callbacks. Each receives the name of the relevant side, output or failed step."""

    before: Callable[[str, DataFrame], DataFrame] = lambda side, df: df
    after: Callable[[str, DataFrame], DataFrame] = lambda output, df: df
    on_error: Callable[[str, Exception], None] = lambda step, error: None


@dataclass
class RunResult:
    """The result of a pipeline run: outputs, invalid rows per side, row counts and errors by step."""

    folder: str
    outputs: dict[str, DataFrame] = field(default_factory=dict)
    invalid: dict[str, DataFrame] = field(default_factory=dict)
    counts: dict[str, Any] = field(default_factory=dict)
    errors: dict[str, Exception] = field(default_factory=dict)

    @property
    def succeeded(self) -> bool:
        """Whether every step completed without error."""
        return not self.errors

    def raise_if_failed(self) -> "RunResult":
        """Raise the error that stopped the run, if any."""
        for error in self.errors.values():
            raise error
        return self


def validate_config(
    config: ComponentConfig, registry: ComponentRegistry | None = None
) -> None:
    """Reject a config with unknown options or unregistered components. Disabled components are checked too."""
    registry = registry or ComponentRegistry()
    validate_options(
        "the run", config, ("name", *SIDES, "processors", "export"), ("name", "client")
    )
    if not re.fullmatch(r"\w[\w-]*", config["name"]):
        raise ConfigError(
            "a run's name must be a plain word, as it names the run's folder"
        )
    validate_options("the export", config.get("export", {}), tuple(_EXPORT_OPTIONS))
    for name, side_config in _get_side_configs(config).items():
        validate_options(
            f"the {name} side", side_config, _SIDE_OPTIONS, ("loader", "key")
        )
        for kind in ("loader", "key", "splitter"):
            if kind in side_config:
                registry.check(kind, side_config[kind])
        for validator in side_config.get("validators", ()):
            registry.check("validator", validator)
    for processor in config.get("processors", ()):
        registry.check("processor", processor)


def run_from_config(
    spark: SparkSession,
    config: ComponentConfig,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    registry: ComponentRegistry | None = None,
    hooks: PipelineHooks = PipelineHooks(),
) -> RunResult:
    """Validate a config and run it. A step failure aborts the run, is passed to ``on_error`` and is reported."""
    registry = registry or ComponentRegistry()
    validate_config(config, registry)
    writer = Output(spark, output_dir, config["name"])
    result = RunResult(writer.folder)
    context = {"spark": spark, "data_dir": data_dir, "run_date": run_date}
    csv_options = {
        _EXPORT_OPTIONS[option]: value
        for option, value in config.get("export", {}).items()
    }
    datasets, step = {}, "start"
    try:
        for name, side_config in _get_side_configs(config).items():
            step = name
            validation = _validate_side(name, side_config, registry, hooks, context)
            valid_df, result.invalid[name], result.counts[name] = _materialize_side(
                validation, f"{writer.folder}/sides/{name}"
            )
            writer.csv(
                move_reason_to_front(result.invalid[name], "failed_validator"),
                f"invalid/{name}",
                **csv_options,
            )
            for splitter in registry.build_all(
                "splitter", filter(None, [side_config.get("splitter")]), **context
            ):
                valid_df = splitter(valid_df)
            datasets[name] = valid_df
        for processor in enabled(config.get("processors", ())):
            step = processor["type"]
            datasets = registry.build(
                "processor", processor, datasets=datasets, **context
            )
        for name, df in datasets.items():
            step = f"export of {name}"
            result.outputs[name] = hooks.after(name, df)
            result.counts.setdefault("outputs", {})[name] = _export_dataset(
                writer, name, result.outputs[name], csv_options
            )
    except Exception as error:
        log.error("%s failed at %s: %s", config["name"], step, error)
        result.errors[step] = error
        hooks.on_error(step, error)
    error_messages = {step: str(error) for step, error in result.errors.items()}
    writer.report(succeeded=result.succeeded, errors=error_messages, **result.counts)
    return result


def _get_side_configs(config: ComponentConfig) -> dict[str, ComponentConfig]:
    return {name: config[name] for name in SIDES if name in config}


def _validate_side(
    name: str,
    side_config: ComponentConfig,
    registry: ComponentRegistry,
    hooks: PipelineHooks,
    context: dict,
) -> ValidationResult:
    df = registry.build("loader", side_config["loader"], **context)
    df = hooks.before(
        name, df.filter(side_config["where"]) if "where" in side_config else df
    )
    if side_config.get("tidy", True):
        df = clean_string_columns(df)
    df = df.withColumnsRenamed(dict(side_config.get("renames", {})))
    require_columns(df, side_config.get("required_columns", ()), f"the {name} side")
    id_column = side_config.get("id_column") or find_column(df, RECORD_NUMBER)
    source_id = (
        col(quoted(id_column)) if id_column else xxhash64(*map(quoted, df.columns))
    )
    title_key = registry.build("key", side_config["key"], rows=df, **context)
    validators = registry.build_all(
        "validator", side_config.get("validators", ()), **context
    )
    return apply_validators(
        df.withColumns({"title_key": title_key, "source_id": source_id}), validators
    )


def _materialize_side(
    validation: ValidationResult, path: str
) -> tuple[DataFrame, DataFrame, dict]:
    """Materialize a side so it is loaded and validated only once. Return its valid rows, invalid rows and counts."""
    df, counts = store(
        validation.verdicts, path, ["valid"], validation.verdict_measures()
    )
    valid_df = df.filter("valid").drop("valid", "failed_step", "failed_validator")
    return (
        valid_df,
        df.filter("NOT valid").drop("valid"),
        {"rows": counts["rows"], "steps": validation.step_counts(counts)},
    )


def _export_dataset(
    writer: Output, name: str, df: DataFrame, options: Mapping[str, str]
) -> int:
    if not re.fullmatch(r"\w[\w-]*", name):
        raise ConfigError(
            f"the output name {name!r} must be a plain word, as it names a folder"
        )
    observed_df, observation = observe_metrics(df, {"rows": "count(*)"})
    write = writer.csv_routes if "route" in df.columns else writer.csv
    write(observed_df, f"outputs/{name}", **options)
    return observation.get["rows"]
