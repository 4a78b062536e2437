"""Jobs that apply validators to a table and return row-level results."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tieout.functions.dates import parse_date
from tieout.functions.keys import NUMERIC_KEY_PATTERN, PROTOCOL_KEY_PATTERN
from tieout.operators.screening import add_validation_flags, apply_validators
from tieout.operators.validators import dates, line_breaks, pattern, terms
from tieout.plans import erp
from tieout.plans.parts import ComponentConfig, ComponentRegistry
from tieout.settings import DEFAULT_RUN_DATE
from tieout.sinks.output import Output
from tieout.sources.collection_system import join_debtor
from tieout.sources.tables import read_table

OVERDUE_VALIDATORS = (
    {"type": "required", "columns": ["cpfcnpj_cliente", "numero_contrato", "parcela"]},
    {"type": "status", "column": "status_titulo", "include": ["ABERTO", "EM ABERTO"]},
    {"type": "aging", "column": "vencimento", "min_age_days": 90, "nulls": "include"},
)


def _list_rule_config(kind: str, table: str, source_column: str) -> ComponentConfig:
    return {
        "type": kind,
        "column": "cpf",
        "source": {"type": "table", "name": table},
        "source_column": source_column,
    }


LIST_CHECKS = {
    "passes_blocklist": _list_rule_config("blocklist", "blocklist", "cpf_cnpj"),
    "passes_allowlist": _list_rule_config("allowlist", "persons", "cpfcnpj_cliente"),
}
LITIGATION_SPLIT = _list_rule_config("litigation", "lawsuits", "cpf_cnpj")


def validator_chain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    table: str = "instalment_ledger",
    chain: Sequence[ComponentConfig] = OVERDUE_VALIDATORS,
) -> DataFrame:
    """Run the configured validators in order, each on the remaining valid rows, and report each row's first failure."""
    validators = ComponentRegistry().build_all(
        "validator", chain, spark=spark, data_dir=data_dir, run_date=run_date
    )
    validation = apply_validators(read_table(spark, data_dir, table), validators)
    writer = Output(spark, output_dir, "validator_chain")
    results_df = validation.verdicts.select(
        "row_id", "valid", "failed_step", "failed_validator"
    )
    stored_df = writer.store(results_df, count=validation.verdict_measures())
    writer.report(steps=validation.step_counts(writer.counts))
    return stored_df


def validate_dates(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Check due dates against an age window, absolute bounds and a range of years."""
    flagged_df = add_validation_flags(
        read_table(spark, data_dir, "instalment_ledger").select("row_id", "vencimento"),
        in_age_window=dates(
            "vencimento", run_date, min_age_days=90, max_age_days=1800, nulls="include"
        ),
        in_bounds=dates(
            "vencimento",
            run_date,
            min_date="01/01/2023",
            max_date="TODAY",
            nulls="exclude",
        ),
        in_years=dates(
            "vencimento", run_date, min_year=1900, max_year=2100, nulls="exclude"
        ),
    )
    return flagged_df.withColumn("vencimento", parse_date("vencimento"))


def validate_lists(
    spark: SparkSession,
    data_dir: str,
    table: str = "erp_ledger",
    checks: Mapping[str, ComponentConfig] = LIST_CHECKS,
    splitter: ComponentConfig = LITIGATION_SPLIT,
) -> DataFrame:
    """Validate and route titles using lookup tables: a blocklist, an allowlist and a litigation list."""
    registry = ComponentRegistry()
    context = {"spark": spark, "data_dir": data_dir}
    validators = {
        flag: registry.build("validator", config, **context)
        for flag, config in checks.items()
    }
    split = registry.build("splitter", splitter, **context)
    return split(
        add_validation_flags(read_table(spark, data_dir, table), **validators)
    ).select("row_id", *checks, "route")


def validate_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the system's keys and document numbers against regexes, using prefix, full and substring matching."""
    checks = {
        "starts_ok": pattern("parcela", NUMERIC_KEY_PATTERN, "start"),
        "whole_ok": pattern("parcela", NUMERIC_KEY_PATTERN, "whole"),
        "contains_ok": pattern("parcela", NUMERIC_KEY_PATTERN, "anywhere"),
        "protocol_ok": pattern("parcela", PROTOCOL_KEY_PATTERN, reject_dates=True),
        "document_ok": pattern("cpfcnpj_cliente", r"\d{11}|\d{14}", digits_only=True),
    }
    titles_df = join_debtor(
        read_table(spark, data_dir, "movements"), read_table(spark, data_dir, "persons")
    )
    return add_validation_flags(titles_df, **checks).select("movement_id", *checks)


def validate_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the system's titles by campaign name, using substring, accent-insensitive and exact matching.

    The checks run once per campaign, and the resulting flags are joined to the titles.
    """
    checks = {
        "passes_terms": terms(
            "campanha",
            ("COB.", "COBRANCA", "ERP"),
            ("RECUPERA", "000041-"),
            mode="contains",
        ),
        "has_term": terms("campanha", "Cobrança", mode="contains", compare="folded"),
        "in_set": terms("campanha", erp.RULES.settlement_campaigns),
    }
    campaigns_df = add_validation_flags(
        read_table(spark, data_dir, "campaigns"), **checks
    )
    titles_df = read_table(spark, data_dir, "movements").join(
        campaigns_df, "campanha_cod", "left"
    )
    return titles_df.select("movement_id", *checks).fillna(False)


def validate_status_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each title's status and payment type against include and exclude sets, using several match modes."""
    checks = {
        "status_open": terms("dsc_sit_venda", erp.RULES.open_statuses),
        "status_open_cased": terms(
            "dsc_sit_venda", erp.RULES.open_statuses, compare="exact_case"
        ),
        "status_not_excluded": terms(
            "dsc_sit_venda",
            exclude=("DISTRATADO", "SUSPENSAO JUDICIAL"),
            compare="folded",
        ),
        "type_not_excluded": terms("tipo_pagto", exclude=erp.RULES.excluded_types),
        "type_contains": terms("tipo_pagto", "MEN", "FIXO", mode="contains"),
        "type_starts": terms("tipo_pagto", ("ENT", "INTER"), mode="prefix"),
    }
    return add_validation_flags(
        read_table(spark, data_dir, "erp_ledger"), **checks
    ).select("row_id", *checks)


def validate_line_breaks(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Flag rows with line breaks in ``columns`` (default: all text columns), and clean the name and notes columns."""
    free_text_columns = ("nome_razao_social", "observacao")
    validators = [line_breaks(columns, "flag"), line_breaks(free_text_columns, "clean")]
    cleaned_df = apply_validators(
        read_table(spark, data_dir, "instalment_ledger"), validators
    ).survivors
    return cleaned_df.select(
        "row_id", "has_linebreak", "broken_columns", *free_text_columns
    )
