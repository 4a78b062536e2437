"""Jobs that partition a table by route and write each route's files."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tieout.functions.amounts import render_amount
from tieout.functions.dates import render_date
from tieout.operators.routing import (
    OVERFLOW_ROUTE,
    by_distinct_value,
    either,
    first_matching_rule,
)
from tieout.operators.validators import Terms
from tieout.settings import DEFAULT_RUN_DATE
from tieout.sinks.delimited import write_dated_export
from tieout.sinks.exports import read_current_export, publish_export
from tieout.sinks.output import Output
from tieout.sinks.releases import Releases
from tieout.sources.collection_system import LITIGATION_CAMPAIGN
from tieout.sources.files import read_export
from tieout.sources.tables import read_table
from tieout.storage import new_scratch_path

# Routes and their match terms, in evaluation order.
CAMPAIGN_RULES = {
    "cobranca": ("COBRANCA", "COB"),
    "recuperacao": ("RECUPERACAO", "REC"),
}
CITY_RULES = {
    "sao_paulo": ("SAO PAULO", "SP"),
    "rio_janeiro": ("RIO DE JANEIRO", "RJ"),
    "belo_horizonte": ("BELO HORIZONTE", "BH"),
    "interior": ("VILA", "SUL"),
}

_EXPORT_COLUMNS = (
    "movement_id",
    "numero_contrato",
    "parcela",
    "vencimento",
    "valor",
    "observacao",
)


def route_by_campaign(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    routes: Mapping[str, Terms] = CAMPAIGN_RULES,
    default: str = "outros",
) -> DataFrame:
    """Route the collection system's titles by terms in the campaign name, using the first matching rule."""
    route = first_matching_rule("campanha", routes, default, "contains")
    campaigns = read_table(spark, data_dir, "campaigns").withColumn("route", route)
    routed_df = (
        read_table(spark, data_dir, "movements")
        .join(campaigns, "campanha_cod", "left")
        .fillna({"route": default})
    )
    return (
        Output(spark, output_dir, "titles_by_campaign")
        .store_routes(routed_df)
        .select("movement_id", "route")
    )


def route_by_field(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    column: str = "cidade",
    routes: Mapping[str, Terms] = CITY_RULES,
    default: str = "outras_cidades",
) -> DataFrame:
    """Route protests by ``column`` (city by default) in each match mode, and write them per exact-match route."""
    modes = ("exact", "contains", "prefix", "suffix")
    route_columns = {
        f"route_{mode}": first_matching_rule(column, routes, default, mode)
        for mode in modes
    }
    routed_df = read_table(spark, data_dir, "notary_ledger").withColumns(route_columns)
    return (
        Output(spark, output_dir, "protests_by_field")
        .store_routes(routed_df, "route_exact")
        .select("row_id", *route_columns)
    )


def route_by_distinct_value(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_groups: int | None = 100,
) -> DataFrame:
    """Partition the instalment ledger by building project, for the first ``max_groups`` projects.

    Rows of the remaining projects are not returned, but written to an overflow folder and counted in the report.
    """
    assign_routes = by_distinct_value("empreendimento", "row_id", "obra_", max_groups)
    # Rebalance by route; otherwise every task writes a small file for each of the many routes.
    routed_df = assign_routes(read_table(spark, data_dir, "instalment_ledger")).hint(
        "rebalance", "route"
    )
    output = Output(spark, output_dir, "titles_by_project")
    stored_df = output.store_routes(
        routed_df, count={"overflow_rows": f"count_if(route = '{OVERFLOW_ROUTE}')"}
    )
    output.report()
    return stored_df.filter(col("route") != OVERFLOW_ROUTE).select("row_id", "route")


def export_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dates: Sequence[date] = (
        DEFAULT_RUN_DATE - timedelta(days=1),
        DEFAULT_RUN_DATE,
        DEFAULT_RUN_DATE,
    ),
) -> DataFrame:
    """Export the collection system's titles for each run date in order, then read back the export folder.

    The default dates simulate two consecutive daily runs and a rerun of the second, which must leave only one export.
    """
    routed_df = _load_export_titles(spark, data_dir)
    folder = Output(spark, output_dir, "movements").folder
    paths = [write_dated_export(routed_df, folder, run_date) for run_date in run_dates]
    return _cast_exported_columns(
        read_export(spark, paths[-1], _EXPORT_COLUMNS, folders=("run_date", "route"))
    )


def audited_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    keep_earlier_runs: bool = False,
) -> DataFrame:
    """Export the collection system's titles as a new version (write-audit-publish), then read the current version."""
    releases = Releases(
        spark, output_dir or new_scratch_path(spark, "output"), "movements"
    )
    publish_export(
        releases, _load_export_titles(spark, data_dir), run_date, keep_earlier_runs
    )
    return _cast_exported_columns(read_current_export(releases))


def _load_export_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    column_exprs = {
        "route": either(col("campanha_cod") == LITIGATION_CAMPAIGN),
        "vencimento": render_date("vencimento"),
        "valor": render_amount("valor"),
    }
    return (
        read_table(spark, data_dir, "movements")
        .withColumns(column_exprs)
        .select("route", *_EXPORT_COLUMNS)
    )


def _cast_exported_columns(export_df: DataFrame) -> DataFrame:
    return export_df.selectExpr(
        "bigint(movement_id)", "date(run_date)", "route", *_EXPORT_COLUMNS[1:]
    )
