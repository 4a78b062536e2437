"""Pipeline components for config-driven runs, and the registry that resolves them by name.

A component is configured as ``{"type": name, ...options}`` and disabled with ``"enabled": false``. Its factory is a
plain function whose parameters are the options. The return type depends on the component kind:

* a loader returns a DataFrame;
* a key returns a Column;
* a validator returns a ``Validator``, or a boolean Column that is true for valid rows;
* a splitter returns a function that adds ``route`` to a DataFrame, or the route Column itself;
* a processor returns the run's updated datasets.

Parameters named ``spark``, ``data_dir`` and ``run_date`` are injected at runtime, as are ``rows`` for keys and
``datasets`` for processors. The ``source``, ``validators`` and ``splitter`` options hold nested component configs.
"""

import inspect
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from tieout.errors import ConfigError, require_choice
from tieout.functions import keys
from tieout.functions.headings import heading_name
from tieout.functions.text import quoted
from tieout.operators import routing, validators
from tieout.operators.schema import (
    canonicalise_headers,
    fallback_key,
    require_columns,
    uppercase_headers,
)
from tieout.operators.screening import Validator
from tieout.plans import processors
from tieout.sources import files
from tieout.sources.database import read_database
from tieout.sources.delivered import read_delivery
from tieout.sources.intake import Delivery
from tieout.sources.tables import read_table
from tieout.storage import is_folder

ComponentConfig = Mapping[str, Any]

# Name of the record number column added by the file loaders.
RECORD_NUMBER = "record_no"

_INJECTED_PARAMS = ("spark", "data_dir", "run_date", "rows", "datasets")
_NESTED_COMPONENT_KINDS = {
    "source": "loader",
    "validators": "validator",
    "splitter": "splitter",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a Parquet table from the data directory."""
    return read_table(spark, data_dir, name)


def load_csv(
    spark: SparkSession,
    data_dir: str,
    path: str,
    separator: str = ";",
    encoding: str = "UTF-8",
    min_bytes: int = 0,
    min_records: int = 1,
    control_file: str | None = None,
) -> DataFrame:
    """Load a directory of CSV files, or the latest file matching a glob pattern, from the data directory."""
    input_path = _resolve_input_path(spark, data_dir, path)
    config = Delivery(
        input_path,
        min_bytes,
        min_records,
        control_file,
        separator=separator,
        encoding=encoding,
    )
    return uppercase_headers(read_delivery(spark, config, RECORD_NUMBER))


def load_zip(
    spark: SparkSession,
    data_dir: str,
    path: str,
    columns: Sequence[str] = (),
    member: str | None = None,
    preferred_member: str | None = None,
    separator: str = ";",
    encoding: str = "UTF-8",
    password: str | None = None,
    min_bytes: int = 0,
    min_records: int = 1,
    control_file: str | None = None,
) -> DataFrame:
    """Load a directory of ZIP files or the latest match (see ``Delivery``). All listed ``columns`` must exist."""
    input_path = _resolve_input_path(spark, data_dir, path)
    read_options = {
        "member": member,
        "preferred_member": preferred_member,
        "password": password,
        "encoding": encoding,
    }
    config = Delivery(
        input_path,
        min_bytes,
        min_records,
        control_file,
        separator=separator,
        **read_options,
    )
    df = read_delivery(spark, config, RECORD_NUMBER)
    if not columns:
        return uppercase_headers(df)
    canonical_names = [heading_name(column) for column in columns]
    df = require_columns(canonicalise_headers(df), canonical_names, input_path)
    return df.select(RECORD_NUMBER, *map(quoted, canonical_names)).toDF(
        RECORD_NUMBER, *columns
    )


def load_json(
    spark: SparkSession,
    data_dir: str,
    path: str,
    records_at: str | None = None,
    encoding: str = "UTF-8",
    min_bytes: int = 0,
    min_records: int = 1,
    control_file: str | None = None,
) -> DataFrame:
    """Load records from all JSON files matching a glob pattern in the data directory."""
    input_path = f"{data_dir}/{path}"
    config = Delivery(
        input_path,
        min_bytes,
        min_records,
        control_file,
        encoding=encoding,
        records_at=records_at,
    )
    return uppercase_headers(read_delivery(spark, config, RECORD_NUMBER))


def _resolve_input_path(spark: SparkSession, data_dir: str, path: str) -> str:
    input_path = f"{data_dir}/{path}"
    return (
        input_path
        if is_folder(spark, input_path)
        else files.find_latest_file(spark, input_path)
    )


_BUILT_IN_COMPONENTS: dict[str, dict[str, Callable]] = {
    "loader": {
        "table": load_table,
        "csv": load_csv,
        "zip": load_zip,
        "json": load_json,
        "database": read_database,
    },
    "key": {
        "plain": keys.plain_key,
        "composite": keys.composite_key,
        "column": keys.column_key,
        "fallback": fallback_key,
    },
    "validator": {
        "required": validators.required,
        "status": partial(validators.terms, name="status"),
        "type": partial(validators.terms, name="type"),
        "campaign": partial(validators.terms, mode="contains", name="campaign"),
        "pattern": validators.pattern,
        "aging": partial(validators.dates, name="aging"),
        "date_range": partial(validators.dates, name="date_range"),
        "blocklist": partial(validators.listed, mode="exclude"),
        "allowlist": partial(validators.listed, mode="include"),
        "critical_debtors": validators.critical_debtors,
        "line_breaks": validators.line_breaks,
    },
    "splitter": {
        "litigation": routing.by_list,
        "campaign": partial(routing.first_matching_rule, mode="contains"),
        "field_value": routing.first_matching_rule,
        "distinct_value": routing.by_distinct_value,
    },
    "processor": {
        "clean": processors.clean,
        "deduplicate": processors.deduplicate,
        "filter": processors.keep_valid,
        "difference": processors.difference,
        "split": processors.split,
        "computed_fields": processors.computed_fields,
        "select": processors.select,
    },
}


class ComponentRegistry:
    """Registry of built-in and custom component factories. Instances are independent of each other."""

    def __init__(self):
        self._factories = {
            kind: dict(factories) for kind, factories in _BUILT_IN_COMPONENTS.items()
        }

    def register(self, kind: str, name: str, factory: Callable) -> None:
        """Register a loader, key, validator, splitter or processor factory under ``name``."""
        require_choice("kind of part", kind, self._factories)
        self._factories[kind][name] = factory

    def check(self, kind: str, config: ComponentConfig) -> None:
        """Validate a config without building it. Raises on an unregistered type or an unknown or missing option."""
        if not isinstance(config, Mapping):
            raise ConfigError(f"a {kind} is declared as a mapping, not as {config!r}")
        parameters = self._parameters(kind, config)
        options = [name for name in parameters if name not in _INJECTED_PARAMS]
        required = [
            name
            for name in options
            if parameters[name].default is inspect.Parameter.empty
        ]
        validate_options(
            f"{kind} {config['type']}", config, ["type", "enabled", *options], required
        )
        for option, nested_kind in _NESTED_COMPONENT_KINDS.items():
            nested = config.get(option, ())
            for nested_config in [nested] if isinstance(nested, Mapping) else nested:
                self.check(nested_kind, nested_config)

    def build(self, kind: str, config: ComponentConfig, **context: Any) -> Any:
        """Build a component from its config."""
        self.check(kind, config)
        options = {
            name: value
            for name, value in config.items()
            if name not in ("type", "enabled")
        }
        for option in _NESTED_COMPONENT_KINDS.keys() & options.keys():
            build = (
                self.build if isinstance(options[option], Mapping) else self.build_all
            )
            options[option] = build(
                _NESTED_COMPONENT_KINDS[option], options[option], **context
            )
        injected_args = {
            name: context[name]
            for name in self._parameters(kind, config)
            if name in context
        }
        component = self._factories[kind][config["type"]](**injected_args, **options)
        if isinstance(component, Column) and kind == "validator":
            return Validator.of(config["type"], component)
        if isinstance(component, Column) and kind == "splitter":
            return lambda df: df.withColumn("route", component)
        return component

    def build_all(
        self, kind: str, configs: Iterable[ComponentConfig], **context: Any
    ) -> list:
        """Build all enabled components, in order."""
        return [self.build(kind, config, **context) for config in enabled(configs)]

    def _parameters(
        self, kind: str, config: ComponentConfig
    ) -> Mapping[str, inspect.Parameter]:
        require_choice(kind, config.get("type"), self._factories[kind])
        return inspect.signature(self._factories[kind][config["type"]]).parameters


def enabled(configs: Iterable[ComponentConfig]) -> list[ComponentConfig]:
    """Return the component configs that are not disabled."""
    return [config for config in configs if config.get("enabled", True)]


def validate_options(
    label: str,
    config: ComponentConfig,
    allowed: Sequence[str],
    required: Sequence[str] = (),
) -> None:
    """Raise on unknown or missing options. A misspelt option would otherwise silently disable a rule."""
    for option in config:
        require_choice(f"option of {label}:", option, allowed)
    if missing := [option for option in required if option not in config]:
        raise ConfigError(f"{label} needs the options {', '.join(missing)}")
