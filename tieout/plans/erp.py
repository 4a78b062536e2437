"""Reconciliation for the ERP creditor. Its ledger lists only unpaid titles, so a removed title was paid or withdrawn."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, upper

from tieout.functions.amounts import render_amount
from tieout.functions.dates import render_date
from tieout.functions.keys import NUMERIC_KEY_PATTERN, concat_key
from tieout.functions.text import digits, matches_pattern, quoted
from tieout.operators import contacts, layouts
from tieout.operators.contacts import ContactRules
from tieout.operators.dedup import flag_repeats
from tieout.operators.joins import flag_keys, flag_unique_keys, with_payments
from tieout.operators.routing import route_by_litigation, either
from tieout.operators.schema import (
    first_existing_column,
    require_columns,
    clean_string_columns,
)
from tieout.operators.screening import ValidationResult, Validator, apply_validators
from tieout.operators.validators import terms
from tieout.sources.collection_system import OPEN
from tieout.sources.intake import Delivery

WITH_RECEIPT = "com_recebimento"
WITHOUT_RECEIPT = "sem_recebimento"

# Maps the export's column names to their canonical names.
COLUMN_RENAMES = {
    "num_venda": "contrato",
    "id_parcela": "parcela",
    "cpf": "cpf_cnpj",
    "cliente": "nome_razao_social",
    "vencimento": "data_vencimento",
    "valor_original": "valor_parcela",
}


@dataclass(frozen=True)
class ErpRules:
    """Export schema and business rules for the ERP creditor.

    ``due_from`` and ``due_until`` set the due date range of the system extract. ``sum_receipts`` aggregates receipts
    into one settlement row per title instead of one per receipt. Contacts are deduplicated per ``contacts_once_per``.
    """

    creditor_document: str = "22.222.222/2222-22"
    renames: Mapping[str, str] = field(default_factory=COLUMN_RENAMES.copy)
    key_columns: tuple[str, ...] = ("contrato", "parcela")
    required_values: tuple[str, ...] = ("contrato", "parcela", "cpf_cnpj")
    required_columns: tuple[str, ...] = (
        "nome_razao_social",
        "data_vencimento",
        "valor_parcela",
    )
    due_from: date | None = None
    due_until: date | None = None
    system_key_columns: tuple[str, ...] = ("parcela",)
    system_key_pattern: str = NUMERIC_KEY_PATTERN
    system_required_values: tuple[str, ...] = (
        "numero_contrato",
        "vencimento",
        "valor",
        "cpfcnpj_cliente",
    )
    excluded_types: tuple[str, ...] = ("PERMUTA", "FINANCIAMENTO FIXO")
    open_statuses: tuple[str, ...] = ("ABERTO", "EM ABERTO", "VENCIDO", "A VENCER")
    settlement_campaigns: tuple[str, ...] = ("000041 - ERP", "000041-ERP", "ERP 41")
    sum_receipts: bool = False
    handback_campaign_terms: tuple[str, ...] = ("ERP",)
    contacts: ContactRules = ContactRules(
        phone_columns=("telefone",), phone_digits=None
    )
    contacts_once_per: tuple[str, ...] = ("cpf_cnpj",)
    delivery: Delivery = Delivery()
    byte_order_mark: bool = True


RULES = ErpRules()


def clean_ledger(ledger: DataFrame, rules: ErpRules = RULES) -> DataFrame:
    """Normalise the export and add ``title_key``. Rows with all required values and a unique key are ``accepted``."""
    renamed = ledger.withColumnsRenamed(dict(rules.renames))
    require_columns(
        renamed,
        (*rules.key_columns, *rules.required_values, *rules.required_columns),
        "the ledger",
    )
    keyed = clean_string_columns(renamed).withColumn(
        "title_key", concat_key(rules.key_columns)
    )
    return _flag_valid_unique_rows(keyed, _all_not_null(rules.required_values))


def clean_system(extract: DataFrame, rules: ErpRules = RULES) -> DataFrame:
    """Clean the system extract and add ``title_key``. Complete rows with a well-formed, unique key are ``accepted``."""
    require_columns(
        extract,
        (*rules.system_key_columns, *rules.system_required_values),
        "the system extract",
    )
    columns = rules.system_key_columns
    keyed = clean_string_columns(extract).withColumn(
        "title_key", concat_key(columns) if len(columns) > 1 else col(columns[0])
    )
    is_valid = matches_pattern("title_key", rules.system_key_pattern) & _all_not_null(
        rules.system_required_values
    )
    return _flag_valid_unique_rows(keyed, is_valid)


def validate_for_inclusion(
    ledger: DataFrame, system: DataFrame, rules: ErpRules = RULES
) -> ValidationResult:
    """Validate that accepted ledger rows have a collectable payment type and are not yet in the system."""
    validators = [
        terms("tipo_pagto", exclude=rules.excluded_types, name="types"),
        Validator.absent(
            "not_in_system", "title_key", system.select("title_key"), unique=True
        ),
    ]
    return apply_validators(ledger, validators)


def to_inclusion_layout(
    missing_titles: DataFrame,
    litigation_documents: DataFrame | None,
    rules: ErpRules = RULES,
) -> DataFrame:
    """Map missing titles to the system's import layout. Dates and amounts keep their source formatting."""
    return layouts.select_text_fields(
        route_by_litigation(missing_titles, litigation_documents),
        route="route",
        cpfcnpj_cliente="cpf_cnpj",
        nome_razao_social="nome_razao_social",
        numero_contrato="contrato",
        parcela="title_key",
        observacao_parcela="parcela",
        vencimento="data_vencimento",
        valor="valor_parcela",
        empreendimento=first_existing_column(
            missing_titles, "nome_empreendimento", "empreendimento"
        ),
        cnpj_empreendimento=first_existing_column(
            missing_titles, "cnpj_empreendimento"
        ),
        tipo_parcela=upper(first_existing_column(missing_titles, "tipo_pagto")),
        cnpj_credor=lit(rules.creditor_document),
    )


def validate_for_settlement(
    system: DataFrame, ledger: DataFrame, agreements: DataFrame, rules: ErpRules = RULES
) -> ValidationResult:
    """Validate that system titles are open, in the main campaign, and no longer in the ledger.

    Renegotiated titles are also removed from the ledger, unpaid, so debtors with an open agreement are excluded.
    """
    agreement_documents = agreements.select(digits("cpfcnpj_cliente"))
    validators = [
        terms("status_titulo", OPEN, name="open"),
        terms("campanha", rules.settlement_campaigns, name="campaign"),
        Validator.absent(
            "not_in_ledger", "title_key", ledger.select("title_key"), unique=True
        ),
        Validator.absent(
            "no_agreement", digits("cpfcnpj_cliente"), agreement_documents
        ),
    ]
    return apply_validators(system, validators, selective=True)


def to_settlement_layout(
    settlement_titles: DataFrame, receipts: DataFrame, rules: ErpRules = RULES
) -> DataFrame:
    """Map titles to the settlement layout, by default one row per receipt, routed by whether payment data exists."""
    columns = ("title_key", "data_recebimento", "valor_recebido")
    payments = require_columns(receipts, columns, "the receipts").select(*columns)
    if rules.sum_receipts:
        payments = (
            payments.groupBy("title_key")
            .agg(F.max("data_recebimento"), F.sum("valor_recebido"))
            .toDF(*columns)
        )
    return layouts.select_text_fields(
        with_payments(settlement_titles, payments, "title_key"),
        route=either(
            "data_recebimento IS NOT NULL AND valor_recebido IS NOT NULL",
            WITH_RECEIPT,
            WITHOUT_RECEIPT,
        ),
        cnpj_credor=lit(rules.creditor_document),
        cpfcnpj_cliente="cpfcnpj_cliente",
        nome_razao_social="nome_razao_social",
        numero_doc="title_key",
        vencimento=render_date("vencimento"),
        valor=render_amount("valor"),
        status_acordo=lit(layouts.SETTLED_CODE),
        dt_pagamento=render_date("data_recebimento"),
        valor_recebido=render_amount("valor_recebido"),
    )


def validate_for_handback(
    system: DataFrame, ledger: DataFrame, receipts: DataFrame, rules: ErpRules = RULES
) -> ValidationResult:
    """Validate that system titles are open in one of the creditor's campaigns, but neither outstanding nor paid."""
    outstanding = terms("dsc_sit_venda", rules.open_statuses).keep(ledger)
    keys_by_flag = {
        "is_owed": outstanding.select("title_key"),
        "is_paid": receipts.select("title_key"),
    }
    campaign_validator = terms(
        "campanha",
        rules.handback_campaign_terms,
        mode="contains",
        compare="folded",
        name="campaign",
    )
    validators = [
        terms("status_titulo", OPEN, name="open"),
        campaign_validator.once_per_value("campanha"),
        Validator(
            "not_owed",
            lambda df: ~col("is_owed"),
            partial(flag_unique_keys, key="title_key", **keys_by_flag),
        ),
        Validator.of("not_paid", ~col("is_paid")),
    ]
    return apply_validators(system, validators, selective=True)


def to_erp_handback_layout(
    handback_titles: DataFrame,
    litigation_documents: DataFrame | None,
    run_date: date,
    rules: ErpRules = RULES,
) -> DataFrame:
    """Map withdrawn titles to the hand-back layout."""
    routed = route_by_litigation(
        handback_titles.withColumn("parcela", col("title_key")), litigation_documents
    )
    return layouts.to_handback_layout(routed, rules.creditor_document, run_date)


def find_handback_conflicts(
    handback_titles: DataFrame,
    settlement_titles: DataFrame,
    agreements: DataFrame,
    rejected: DataFrame,
) -> DataFrame:
    """Return hand-back titles that are also settled, under agreement or rejected in the ledger, with a flag for each."""
    keys_by_flag = {
        "also_settled": settlement_titles.select("title_key"),
        "rejected_in_ledger": rejected.select("title_key"),
    }
    flagged = flag_keys(handback_titles, "title_key", **keys_by_flag)
    document = digits("cpfcnpj_cliente")
    flagged = flag_keys(flagged, document, under_agreement=agreements.select(document))
    flags = ("also_settled", "under_agreement", "rejected_in_ledger")
    return flagged.filter(" OR ".join(flags)).select(
        "title_key", "cpfcnpj_cliente", "valor", *flags
    )


def validate_contacts(
    missing_titles: DataFrame, rules: ErpRules = RULES
) -> ValidationResult:
    """Extract and validate phones and emails from the titles being included, ignoring a debtor's other titles."""
    passthrough_columns = list(
        dict.fromkeys(
            ["row_id", "cpf_cnpj", "nome_razao_social", *rules.contacts_once_per]
        )
    )
    return contacts.extract_contacts(
        require_columns(missing_titles, passthrough_columns, "the ledger"),
        passthrough_columns,
        rules.contacts,
    )


def to_erp_contact_layout(
    valid_contacts: DataFrame, run_date: date, rules: ErpRules = RULES
) -> DataFrame:
    """Deduplicate contacts, by default per CPF/CNPJ as formatted in the source, and map them to the contact layout."""
    deduplicated = contacts.deduplicate_contacts(
        valid_contacts, rules.contacts_once_per, "row_id"
    )
    return contacts.to_contact_layout(
        deduplicated.withColumnRenamed("cpf_cnpj", "cpfcnpj_cliente"),
        run_date,
        rules.contacts,
    )


def _all_not_null(columns: Sequence[str]) -> Column:
    return expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"
    )


def _flag_valid_unique_rows(df: DataFrame, is_valid: Column) -> DataFrame:
    return (
        flag_repeats(df, ["title_key"])
        .withColumn("accepted", is_valid & ~col("repeated"))
        .drop("repeated")
    )
