"""Extract titles, open agreements and debtors in litigation from the collection system's tables."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    lit,
    to_date,
    upper,
    when,
)

from tieout.functions.parties import is_full_document
from tieout.functions.text import digits, tidy
from tieout.operators.joins import select_distinct_keys
from tieout.operators.quality import labels
from tieout.operators.schema import union_with_source_tag

INSTALMENT = "INSTALMENT"
ERP = "ERP"
NOTARY = "NOTARY"
CREDITORS = (INSTALMENT, ERP, NOTARY)

# Movement status codes in the source system, and the labels used in extracts.
OPEN_CODE, SETTLED_CODE = 0, 1
OPEN = "Aberto"
SETTLED = "Liquidado"
HANDED_BACK = "Devolvido"

# Original titles are entered manually (C) or imported (I); all others are derived from them.
ORIGINAL_SOURCES = ("C", "I")
AGREEMENT_PREFIX = "AC"
LITIGATION_CAMPAIGN = "004"

# Campaign codes to extract for each creditor; an empty tuple selects all campaigns.
PORTFOLIOS = {INSTALMENT: (), NOTARY: ("058", "078", "094")}

_TITLE_COLUMNS = (
    "campanha",
    "cpfcnpj_cliente",
    "nome_razao_social",
    "numero_contrato",
    "empreendimento",
    "data_cadastro",
    "parcela",
    "vencimento",
    "valor",
    "status_titulo",
    "tipo_parcela",
)
_AGREEMENT_COLUMNS = (
    "campanha",
    "cpfcnpj_cliente",
    "nome_razao_social",
    "numero_contrato",
    "observacao",
    "data_cadastro",
    "parcela",
    "vencimento",
    "valor",
    "tipo_parcela",
)


def is_open() -> Column:
    """Return whether a movement is still open for collection."""
    return col("status") == OPEN_CODE


def is_open_or_settled() -> Column:
    """Return whether a movement is open or settled, rather than returned to the creditor or cancelled."""
    return col("status").isin(OPEN_CODE, SETTLED_CODE)


def status_name() -> Column:
    """Return the status label of an open or settled movement."""
    return when(is_open(), OPEN).otherwise(SETTLED)


def filter_by_creditor(df: DataFrame, *creditors: str) -> DataFrame:
    """Filter rows to the given creditors."""
    return df.filter(col("credor").isin(*creditors))


def join_campaign(movements: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add the campaign name, or null if the campaign is unknown."""
    return movements.join(
        campaigns.select("campanha_cod", "campanha"), "campanha_cod", "left"
    )


def join_debtor(
    movements: DataFrame, persons: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the debtor's document number (CPF/CNPJ) and name."""
    return movements.join(
        persons.select("person_id", "cpfcnpj_cliente", "nome_razao_social"),
        "person_id",
        how,
    )


def titles(
    movements: DataFrame,
    persons: DataFrame,
    campaigns: DataFrame,
    portfolios: Mapping[str, Sequence[str]] = PORTFOLIOS,
) -> DataFrame:
    """Extract original open and settled titles with a known debtor in the given portfolios, one row per movement."""
    conditions = []
    for creditor, codes in portfolios.items():
        is_creditor = col("credor") == creditor
        conditions.append(
            is_creditor & col("campanha_cod").isin(*codes) if codes else is_creditor
        )
    enriched = _enrich_movements(
        _filter_original_titles(movements).filter(reduce(or_, conditions)),
        persons,
        campaigns,
        "inner",
    )
    return enriched.selectExpr("movement_id", "credor", *_TITLE_COLUMNS)


def extract_erp_titles(
    movements: DataFrame,
    persons: DataFrame,
    campaigns: DataFrame,
    due_from: date | None = None,
    due_until: date | None = None,
) -> DataFrame:
    """Extract distinct original ERP titles, with or without a known debtor, within an optional due-date range."""
    erp_titles = filter_by_creditor(_filter_original_titles(movements), ERP)
    if due_from:
        erp_titles = erp_titles.filter(col("vencimento") >= due_from)
    if due_until:
        erp_titles = erp_titles.filter(col("vencimento") <= due_until)
    return (
        _enrich_movements(erp_titles, persons, campaigns, "left")
        .selectExpr(*_TITLE_COLUMNS)
        .distinct()
    )


def open_agreements(
    movements: DataFrame, persons: DataFrame, campaigns: DataFrame, creditor: str = ERP
) -> DataFrame:
    """Extract a creditor's distinct open agreement instalments."""
    agreements = filter_by_creditor(movements, creditor).filter(
        is_open() & col("parcela").startswith(AGREEMENT_PREFIX)
    )
    return (
        _enrich_movements(agreements, persons, campaigns, "inner")
        .selectExpr(*_AGREEMENT_COLUMNS)
        .distinct()
    )


def litigation(
    lawsuits: DataFrame,
    movements: DataFrame,
    persons: DataFrame,
    creditors: Sequence[str],
) -> DataFrame:
    """Return one row per creditor and document in litigation, with source counts ``legal_rows`` and ``system_rows``.

    A filed lawsuit applies only to its own creditor and takes precedence. A debtor in the system's litigation campaign
    is listed for every creditor.
    """
    filed_lawsuits = lawsuits.filter(isnotnull(tidy("numero_cnj")))
    legal_df = filter_by_creditor(
        filed_lawsuits.select(
            upper(tidy("grupo_empresarial")).alias("credor"), "cpf_cnpj"
        ),
        *creditors
    )
    campaign_person_ids = (
        movements.filter(col("campanha_cod") == LITIGATION_CAMPAIGN)
        .select("person_id")
        .distinct()
    )
    system_df = persons.join(campaign_person_ids, "person_id", "left_semi").select(
        explode(lit(list(creditors))).alias("credor"),
        col("cpfcnpj_cliente").alias("cpf_cnpj"),
    )
    entries = union_with_source_tag(
        {"LEGAL": legal_df, "SYSTEM": system_df}, "origem"
    ).withColumn("document", digits("cpf_cnpj"))
    deduplicated = (
        entries.filter("document IS NOT NULL")
        .groupBy("credor", "document")
        .agg(
            expr("min(struct(origem, cpf_cnpj)) AS first"),
            expr("count_if(origem = 'LEGAL') AS legal_rows"),
            expr("count_if(origem = 'SYSTEM') AS system_rows"),
        )
    )
    is_usable = is_full_document("document").alias("usable")
    return deduplicated.select(
        "credor",
        "document",
        "first.cpf_cnpj",
        "first.origem",
        is_usable,
        "legal_rows",
        "system_rows",
    )


def get_litigation_documents(litigation_df: DataFrame, creditor: str) -> DataFrame:
    """Return the document numbers that route a creditor's titles to the judicial portfolio."""
    return (
        filter_by_creditor(litigation_df, creditor).filter("usable").select("document")
    )


def blocked_documents(
    blocklist: DataFrame, configured_documents: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct document numbers from the blocklist and the job config, normalised to digits only."""
    entries = blocklist.select("cpf_cnpj")
    if configured_documents:
        entries = entries.union(
            labels(blocklist.sparkSession, "cpf_cnpj", configured_documents)
        )
    return select_distinct_keys(entries, digits("cpf_cnpj")).toDF("document")


def _filter_original_titles(movements: DataFrame) -> DataFrame:
    return movements.filter(
        is_open_or_settled() & col("origem").isin(*ORIGINAL_SOURCES)
    )


def _enrich_movements(
    movements: DataFrame, persons: DataFrame, campaigns: DataFrame, how: str
) -> DataFrame:
    joined = join_campaign(join_debtor(movements, persons, how), campaigns)
    return joined.withColumns(
        {"data_cadastro": to_date("criado_em"), "status_titulo": status_name()}
    )
