"""Jobs that normalise the keys, amounts, dates and debtor details in raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tieout.functions.amounts import null_to_zero, parse_amount, render_amount
from tieout.functions.dates import age_days, parse_date, render_date
from tieout.functions.keys import column_key, composite_key, plain_key
from tieout.functions.parties import (
    PHONE_LENGTHS,
    display_name,
    mask_document,
    match_name,
    national_phone,
)
from tieout.functions.text import digits, is_true, quoted, tidy
from tieout.operators.contacts import first_phone, phone_columns
from tieout.operators.layouts import select_text_fields
from tieout.operators.schema import (
    fallback_key,
    find_existing_columns,
    union_with_source_tag,
)
from tieout.settings import DEFAULT_RUN_DATE
from tieout.sources.ledgers import LEDGER_SPECS, LedgerSpec
from tieout.sources.tables import read_table


def build_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each title's join key with every supported strategy, to find the one that matches the system's format."""
    ledger_df = read_table(spark, data_dir, "instalment_ledger")
    key_columns = ["numero_contrato", "parcela"]
    return ledger_df.select(
        "row_id",
        plain_key(key_columns).alias("plain_key"),
        composite_key(key_columns).alias("composite_key"),
        column_key("numero_contrato").alias("column_key"),
        fallback_key(
            ledger_df, "chave", [("numero_contrato", "contrato"), ("parcela",)]
        ).alias("fallback_key"),
    )


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse amounts in mixed locale formats as exact decimals, and format them with a decimal comma."""
    df = read_table(spark, data_dir, "instalment_ledger").select(
        "row_id", parse_amount("valor").alias("amount")
    )
    return df.withColumns(
        {
            "amount_or_zero": null_to_zero("amount"),
            "amount_text": render_amount("amount"),
        }
    )


def parse_dates(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Parse due dates in mixed formats, render them in the local format, and compute their age in days."""
    df = read_table(spark, data_dir, "instalment_ledger").select(
        "row_id", parse_date("vencimento").alias("due_date")
    )
    return df.withColumns(
        {
            "due_text": render_date("due_date"),
            "age_days": age_days("due_date", run_date),
        }
    )


def normalise_debtors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise debtor names and document numbers (CPF/CNPJ) for display and matching."""
    return select_text_fields(
        read_table(spark, data_dir, "persons"),
        "person_id",
        display_name=display_name("nome_razao_social"),
        match_name=match_name("nome_razao_social"),
        document=digits("cpfcnpj_cliente"),
        masked_document=mask_document(tidy("cpfcnpj_cliente")),
    )


def clean_contact_columns(
    spark: SparkSession, data_dir: str, table: str = "instalment_ledger"
) -> DataFrame:
    """Detect a ledger's phone columns by name, strip non-digits, and select each row's first phone number to dial."""
    ledger_df = read_table(spark, data_dir, table)
    cleaned_columns = [
        digits(quoted(name)).alias(name) for name in phone_columns(ledger_df)
    ]
    phones_df = ledger_df.select(
        "row_id", *cleaned_columns, first_phone(ledger_df).alias("first_phone")
    )
    return phones_df.withColumn(
        "dialable", is_true(length(national_phone("first_phone")).isin(*PHONE_LENGTHS))
    )


def union_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the three creditors' ledgers to a common schema and union them, tagging each row with its creditor."""
    ledgers = {
        name: _to_common_schema(spec, spec.read(spark, data_dir))
        for name, spec in LEDGER_SPECS.items()
    }
    return union_with_source_tag(ledgers, "credor")


def _to_common_schema(spec: LedgerSpec, df: DataFrame) -> DataFrame:
    return df.select(
        "row_id",
        spec.title_key().alias("title_key"),
        digits(spec.document).alias("document"),
        tidy(spec.name).alias("nome"),
        parse_date(spec.due).alias("vencimento"),
        parse_amount(spec.amount).alias("valor"),
        *(
            tidy(name).alias(name)
            for name in find_existing_columns(df, ["email", "cidade"])
        ),
    )
