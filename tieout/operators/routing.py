"""Route rows to named groups. A splitter adds a ``route`` column, so all groups are assigned in one pass."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, when

from tieout.functions.text import ColumnOrName, digits, quoted
from tieout.operators import validators
from tieout.operators.joins import flag_keys
from tieout.operators.schema import find_column, first_existing_column, require_columns
from tieout.operators.validators import Terms, normalise_for_comparison, has_term

Splitter = Callable[[DataFrame], DataFrame]

JUDICIAL = "judicial"
EXTRAJUDICIAL = "extrajudicial"

# Column values are upper-cased in route names, so they cannot collide with this one.
OVERFLOW_ROUTE = "overflow"

# Values treated as true in a creditor's litigation flag column.
_LITIGATION_FLAG_VALUES = ("1", "SIM", "TRUE", "JUDICIAL")


def first_matching_rule(
    column: str,
    rules: Mapping[str, Terms],
    default: str = "outros",
    mode: str = "exact",
    compare: str = "any_case",
) -> Column:
    """Return the name of the first rule with a term matching the column, or ``default`` if none matches."""
    matches = [
        when(has_term(quoted(column), terms, mode, compare), route)
        for route, terms in rules.items()
    ]
    return coalesce(*matches, lit(default))


def either(
    condition: ColumnOrName, matched: str = JUDICIAL, default: str = EXTRAJUDICIAL
) -> Column:
    """Return ``matched`` if the condition (a Column or SQL string) is true, or ``default`` if it is false or null."""
    return when(
        expr(condition) if isinstance(condition, str) else condition, matched
    ).otherwise(default)


def by_list(
    column: str,
    source: DataFrame,
    source_column: str | None = None,
    compare: str = "any_case",
    matched: str = JUDICIAL,
    default: str = EXTRAJUDICIAL,
) -> Splitter:
    """Return a splitter that routes rows by whether a column's value appears in a lookup dataset."""
    list_validator = validators.listed(
        column, source, source_column, "include", compare
    )

    def assign_routes(df: DataFrame) -> DataFrame:
        flagged_df = list_validator.flag(
            require_columns(df, [column], "the dataset to split"), "route"
        )
        return flagged_df.withColumn("route", either("route", matched, default))

    return assign_routes


def by_distinct_value(
    column: str, order_by: str, prefix: str = "", max_groups: int | None = None
) -> Splitter:
    """Return a splitter that assigns one route per distinct column value. Null maps to ``NAN``.

    ``max_groups`` protects the output folder from high-cardinality columns: only that many values, in order of
    first appearance, get their own route. All remaining rows go to ``OVERFLOW_ROUTE``.
    """

    def assign_routes(df: DataFrame) -> DataFrame:
        routed_df = df.withColumn(
            "route",
            concat(
                lit(prefix),
                coalesce(normalise_for_comparison(quoted(column)), lit("NAN")),
            ),
        )
        if max_groups is None:
            return routed_df
        first_seen_df = routed_df.groupBy("route").agg(
            F.min(quoted(order_by)).alias("first_seen")
        )
        allowed_routes_df = (
            first_seen_df.orderBy("first_seen", "route")
            .limit(max_groups)
            .select("route")
        )
        final_route = when(col("_has_own"), col("route")).otherwise(OVERFLOW_ROUTE)
        return (
            flag_keys(routed_df, "route", _has_own=allowed_routes_df)
            .withColumn("route", final_route)
            .drop("_has_own")
        )

    return assign_routes


def route_by_litigation(
    df: DataFrame, litigation_documents_df: DataFrame | None
) -> DataFrame:
    """Route titles to the judicial or extrajudicial portfolio.

    The ledger's own flag takes precedence: ``is_judicial`` first, then ``tipo_fluxo``. If neither column exists, the
    digits of the debtor's CPF/CNPJ are looked up in the single-column ``litigation_documents_df``. If that is None,
    all titles are extrajudicial.
    """
    if find_column(df, "is_judicial"):
        return df.withColumn(
            "route", either(has_term("is_judicial", _LITIGATION_FLAG_VALUES))
        )
    if find_column(df, "tipo_fluxo"):
        return df.withColumn("route", either(has_term("tipo_fluxo", JUDICIAL)))
    if litigation_documents_df is None:
        return df.withColumn("route", lit(EXTRAJUDICIAL))
    flagged_df = flag_keys(
        df,
        digits(first_existing_column(df, "cpfcnpj_cliente", "cpf_cnpj")),
        _sued=litigation_documents_df,
    )
    return flagged_df.withColumn("route", either("_sued")).drop("_sued")


def has_litigation_flag(df: DataFrame) -> bool:
    """Return whether the ledger has its own litigation flag column."""
    return find_column(df, "is_judicial", "tipo_fluxo") is not None
