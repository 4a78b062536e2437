"""Built-in processors for config-driven runs.

A processor takes the run's named datasets and returns the updated ones. Each dataset has ``title_key`` and
``source_id`` columns. The ``on`` option, where supported, selects the datasets to process and defaults to all of them.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_format, expr, lit

from tieout.errors import ConfigError, require_choice
from tieout.functions.dates import parse_date
from tieout.functions.text import quoted
from tieout.operators.cleaning import ColumnRoles, normalise_by_role
from tieout.operators.dedup import first_per_key
from tieout.operators.joins import select_distinct_keys, with_keys, without_keys
from tieout.operators.routing import Splitter
from tieout.operators.schema import find_column, first_existing_column
from tieout.operators.screening import Validator, apply_validators

Datasets = dict[str, DataFrame]
DatasetNames = Sequence[str] | None


def clean(datasets: Datasets, roles: ColumnRoles, on: DatasetNames = None) -> Datasets:
    """Normalise columns according to their configured roles."""
    return _transform_datasets(datasets, on, lambda df: normalise_by_role(df, roles))


def deduplicate(
    datasets: Datasets, latest_by: str | None = None, on: DatasetNames = None
) -> Datasets:
    """Keep one row per key, preferring the latest ``latest_by`` date (if present), then the lowest ``source_id``."""

    def deduplicate_dataset(df: DataFrame) -> DataFrame:
        has_date_column = latest_by and find_column(df, latest_by)
        date_order = (
            [parse_date(quoted(latest_by)).desc_nulls_last()] if has_date_column else []
        )
        return first_per_key(df, ["title_key"], [*date_order, "source_id"])

    return _transform_datasets(datasets, on, deduplicate_dataset)


def keep_valid(
    datasets: Datasets, validators: Sequence[Validator], on: DatasetNames = None
) -> Datasets:
    """Keep the rows that pass all the validators."""
    return _transform_datasets(
        datasets, on, lambda df: apply_validators(df, validators).survivors
    )


def difference(
    datasets: Datasets,
    client_only: str | None = "client_only",
    system_only: str | None = "system_only",
    both: str | None = None,
) -> Datasets:
    """Replace the client and system datasets with each side's unmatched rows and the matched client rows.

    Each option sets the name of its output dataset; None omits that output.
    """
    remaining = dict(datasets)
    client_df = remaining.pop("client", None)
    system_df = remaining.pop("system", None)
    if client_df is None or system_df is None:
        raise ConfigError("a difference needs both a client and a system side")
    client_keys, system_keys = (
        select_distinct_keys(df, "title_key", keep_null=True)
        for df in (client_df, system_df)
    )
    outputs = [
        (client_only, without_keys(client_df, "title_key", system_keys)),
        (system_only, without_keys(system_df, "title_key", client_keys)),
        (both, with_keys(client_df, "title_key", system_keys)),
    ]
    return remaining | {name: df for name, df in outputs if name}


def split(datasets: Datasets, splitter: Splitter, on: DatasetNames = None) -> Datasets:
    """Assign a route to each row. Routed datasets are partitioned by route on export."""
    return _transform_datasets(datasets, on, splitter)


def computed_fields(
    datasets: Datasets,
    run_date: date,
    fields: Mapping[str, Mapping],
    on: DatasetNames = None,
) -> Datasets:
    """Add columns, each defined as ``{"constant": value}``, ``{"run_date": format}`` or ``{"expression": sql}``."""
    builders = {
        "constant": lit,
        "run_date": lambda fmt: date_format(lit(run_date), fmt),
        "expression": expr,
    }

    def build_column(config: Mapping) -> Column:
        kind = " and ".join(config)
        require_choice("kind of computed field", kind, builders)
        return builders[kind](config[kind])

    columns = {name: build_column(config) for name, config in fields.items()}
    return _transform_datasets(datasets, on, lambda df: df.withColumns(columns))


def select(
    datasets: Datasets,
    columns: Sequence[str] | Mapping[str, str],
    on: DatasetNames = None,
) -> Datasets:
    """Select the given columns, renaming them if ``columns`` is a mapping. Missing columns are left blank."""
    aliases = (
        dict(columns) if isinstance(columns, Mapping) else dict(zip(columns, columns))
    )

    def project(df: DataFrame) -> DataFrame:
        return df.select(*(first_existing_column(df, name) for name in aliases)).toDF(
            *aliases.values()
        )

    return _transform_datasets(datasets, on, project)


def _transform_datasets(
    datasets: Datasets, on: DatasetNames, transform: Callable[[DataFrame], DataFrame]
) -> Datasets:
    for name in on or ():
        require_choice("dataset", name, datasets)
    return {
        name: transform(df) if on is None or name in on else df
        for name, df in datasets.items()
    }
