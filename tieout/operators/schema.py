"""DataFrame schema utilities. Column names are matched case-insensitively, as in Spark."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from tieout.errors import InputError
from tieout.functions.headings import heading_name, resolve_column_positions
from tieout.functions.keys import plain_key
from tieout.functions.text import quoted, tidy


def find_column(rows: DataFrame, *candidates: str) -> str | None:
    """Return the name of the first candidate column that exists, or None if none do."""
    columns_by_lower_name = {name.lower(): name for name in rows.columns}
    return next(
        (
            columns_by_lower_name[name.lower()]
            for name in candidates
            if name.lower() in columns_by_lower_name
        ),
        None,
    )


def find_existing_columns(rows: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the given columns that exist, using the DataFrame's casing."""
    return [column for name in names if (column := find_column(rows, name))]


def require_columns(
    rows: DataFrame, names: Iterable[str], dataset_name: str
) -> DataFrame:
    """Return the DataFrame unchanged, or fail fast with ``InputError`` if a required column is missing."""
    missing = [name for name in names if not find_column(rows, name)]
    if missing:
        raise InputError(
            f"{dataset_name} lacks the required columns {', '.join(missing)}"
        )
    return rows


def first_existing_column(rows: DataFrame, *candidates: str) -> Column:
    """Return the first candidate column that exists, or a null string column if none do."""
    name = find_column(rows, *candidates)
    return F.expr(quoted(name) if name else "CAST(NULL AS STRING)")


def find_column_by_keywords(rows: DataFrame, *keywords: str) -> str:
    """Return the quoted name of the first column whose normalised header contains all the keywords."""
    for header in rows.columns:
        if all(keyword in heading_name(header) for keyword in keywords):
            return quoted(header)
    raise InputError(f"no heading holds the words {', '.join(keywords)}")


def add_missing_columns(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add a null string column for each name missing from the DataFrame."""
    missing = {
        name: lit(None).cast("string") for name in names if not find_column(rows, name)
    }
    return rows.withColumns(missing) if missing else rows


def get_string_columns(rows: DataFrame) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [name for name, dtype in rows.dtypes if dtype == "string"]


def clean_string_columns(rows: DataFrame, leave: Sequence[str] = ()) -> DataFrame:
    """Apply ``tidy`` to every string column except those in ``leave``."""
    return rows.withColumns(
        {
            name: tidy(quoted(name))
            for name in get_string_columns(rows)
            if name not in leave
        }
    )


def with_pushdown_barrier(rows: DataFrame, **expressions: Column) -> DataFrame:
    """Add columns behind a predicate pushdown barrier, so each is evaluated only once per row.

    Spark pushes a filter through a plain projection by inlining the expression at every reference to the column. It
    does not do this through a generator, so the expressions are wrapped in a single-row generator.
    """
    temp_names = {name: f"_once_{name}" for name in expressions}
    values = struct(
        *(expr.alias(temp_names[name]) for name, expr in expressions.items())
    )
    generated_df = rows.select("*", inline(array(values)))
    return generated_df.withColumns(
        {name: col(temp_names[name]) for name in expressions}
    ).drop(*temp_names.values())


def uppercase_headers(rows: DataFrame) -> DataFrame:
    """Trim and uppercase the column names."""
    return rows.toDF(*(header.strip().upper() for header in rows.columns))


def canonicalise_headers(
    rows: DataFrame, synonyms: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename columns to their canonical names, applying synonyms. If names collide, keep only the first column."""
    positions = resolve_column_positions(rows.columns, synonyms or {})
    if list(positions) == rows.columns:
        return rows
    positional_df = rows.toDF(
        *(f"_{position}" for position in range(len(rows.columns)))
    )
    return positional_df.select(
        *(f"_{position}" for position in positions.values())
    ).toDF(*positions)


def union_with_source_tag(
    dfs_by_source: Mapping[str, DataFrame], tag_column: str
) -> DataFrame:
    """Union DataFrames by name, filling missing columns with null and recording each source in ``tag_column``."""
    tagged_dfs = (
        df.select(lit(name).alias(tag_column), "*")
        for name, df in dfs_by_source.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def fallback_key(
    rows: DataFrame,
    preferred: str,
    groups: Sequence[Sequence[str]],
    separator: str = "||",
) -> Column:
    """Return the preferred key if any row populates it, else a composite of each group's first existing column."""
    composite_key = plain_key(
        [first_existing_column(rows, *group) for group in groups], separator
    )
    if not find_column(rows, preferred):
        return composite_key
    is_populated = rows.agg(count(tidy(quoted(preferred))) > 0).scalar()
    return when(is_populated, plain_key([quoted(preferred)])).otherwise(composite_key)
