"""Config-driven jobs that are defined declaratively instead of with job-specific code."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tieout.functions.dates import LOCAL_FORMAT
from tieout.functions.keys import NUMERIC_KEY_PATTERN, composite_key, concat_key
from tieout.functions.parties import COMPANY_DIGITS, is_plausible_document
from tieout.functions.text import digits, quoted
from tieout.operators.cleaning import ColumnRoles, normalise_by_role, drop_empty_rows
from tieout.operators.dedup import first_per_key
from tieout.operators.routing import either
from tieout.operators.schema import (
    find_existing_columns,
    union_with_source_tag,
    clean_string_columns,
)
from tieout.plans.declared import PipelineHooks, run_from_config
from tieout.plans.parts import ComponentConfig, ComponentRegistry
from tieout.settings import DEFAULT_RUN_DATE
from tieout.sources.collection_system import NOTARY
from tieout.sources.tables import read_table

ERP_DIFFERENCES = {
    "name": "erp_differences",
    "client": {
        "loader": {"type": "table", "name": "erp_ledger"},
        "renames": {
            "cpf": "cpfcnpj_cliente",
            "num_venda": "contrato",
            "id_parcela": "parcela",
            "valor_atualizado": "valor",
        },
        "required_columns": [
            "cpfcnpj_cliente",
            "contrato",
            "parcela",
            "vencimento",
            "valor",
        ],
        "key": {"type": "composite", "columns": ["contrato", "parcela"]},
        "id_column": "row_id",
        "validators": [
            {
                "type": "required",
                "columns": [
                    "cpfcnpj_cliente",
                    "contrato",
                    "parcela",
                    "vencimento",
                    "valor",
                ],
            },
            {
                "type": "type",
                "column": "tipo_pagto",
                "exclude": ["PERMUTA", "FINANCIAMENTO FIXO"],
            },
        ],
    },
    "system": {
        "loader": {"type": "table", "name": "movements"},
        "where": "credor = 'ERP' AND status IN (0, 1)",
        "required_columns": ["parcela"],
        "key": {"type": "plain", "columns": ["parcela"]},
        "id_column": "movement_id",
        "validators": [
            {"type": "pattern", "column": "parcela", "regex": NUMERIC_KEY_PATTERN}
        ],
    },
    "processors": [
        {"type": "deduplicate"},
        {"type": "difference", "client_only": "novos", "system_only": "baixas"},
        {
            "type": "computed_fields",
            "fields": {
                "data_carga": {"run_date": LOCAL_FORMAT},
                "credor": {"constant": "ERP"},
            },
        },
    ],
}

NOTARY_DEBTORS = {
    "name": "notary_debtors",
    "client": {
        "loader": {"type": "protests"},
        "tidy": False,
        "key": {"type": "protest_and_debtor", "document": "cpf_cnpj"},
        "id_column": "row_id",
        "validators": [{"type": "plausible_document", "document": "cpf_cnpj"}],
        "splitter": {"type": "kind_of_debtor", "document": "cpf_cnpj"},
    },
}

ERP_RENAMES = {
    "cliente": "nome_razao_social",
    "nome_empreendimento": "empreendimento",
    "cpf": "cpfcnpj_cliente",
    "valor_atualizado": "valor",
}
ERP_ROLES = {
    "text": ("nome_razao_social", "empreendimento"),
    "document": ("cpfcnpj_cliente",),
    "phone": ("telefone",),
    "amount": ("valor",),
    "date": ("vencimento",),
}


def declarative_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    config: ComponentConfig = ERP_DIFFERENCES,
) -> DataFrame:
    """Run the configured comparison of the ERP ledger with the system and return titles found on only one side."""
    result = run_from_config(
        spark, config, data_dir, output_dir, run_date
    ).raise_if_failed()
    columns = ("source_id", "data_carga", "credor")
    outputs = {
        name: df.select("title_key", *columns) for name, df in result.outputs.items()
    }
    return union_with_source_tag(outputs, "output_name").select(
        "title_key", "output_name", *columns
    )


def declarative_extensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Key, validate and route notary debtors with a config-driven pipeline built from custom components and hooks."""
    registry = ComponentRegistry()
    registry.register("loader", "protests", _load_protests)
    registry.register("key", "protest_and_debtor", _protest_debtor_key)
    registry.register("validator", "plausible_document", _has_plausible_document)
    registry.register("splitter", "kind_of_debtor", _debtor_type)
    hooks = PipelineHooks(
        before=lambda side, df: clean_string_columns(df).filter(
            "protocolo IS NOT NULL"
        ),
        after=lambda name, df: df.withColumn("origem", lit(NOTARY)),
    )
    result = run_from_config(
        spark, NOTARY_DEBTORS, data_dir, output_dir, registry=registry, hooks=hooks
    ).raise_if_failed()
    valid_df = result.outputs["client"].selectExpr(
        "row_id", "title_key", "true AS valid", "route", "origem"
    )
    invalid_df = result.invalid["client"].selectExpr(
        "row_id", "title_key", "false AS valid"
    )
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)


def generic_clean(
    spark: SparkSession,
    data_dir: str,
    table: str = "erp_ledger",
    key_columns: Sequence[str] = ("num_venda", "id_parcela"),
    renames: Mapping[str, str] = ERP_RENAMES,
    roles: ColumnRoles = ERP_ROLES,
) -> DataFrame:
    """Clean any ledger: drop empty rows, deduplicate by key (keeping the first row) and normalise columns by role."""
    df = drop_empty_rows(
        clean_string_columns(read_table(spark, data_dir, table)), ignore=["row_id"]
    )
    keyed_df = df.withColumn(
        "title_key", composite_key(find_existing_columns(df, key_columns))
    )
    cleaned_df = normalise_by_role(
        first_per_key(keyed_df, ["title_key"], ["row_id"]).withColumnsRenamed(
            dict(renames)
        ),
        roles,
    )
    role_columns = find_existing_columns(
        cleaned_df, [name for names in roles.values() for name in names]
    )
    return cleaned_df.selectExpr("title_key", "row_id", *map(quoted, role_columns))


def _load_protests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "notary_ledger")


def _protest_debtor_key(document: str) -> Column:
    return concat_key(["protocolo", digits(document)], "/")


def _has_plausible_document(document: str) -> Column:
    return is_plausible_document(digits(document))


def _debtor_type(document: str) -> Column:
    return either(length(digits(document)) == COMPANY_DIGITS, "company", "person")
