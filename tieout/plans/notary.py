"""Reconciliation for the notary. Its base lists unpaid protests, one row per debtor, whose fees the agency collects."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    struct,
    unix_date,
    when,
)

from tieout.errors import InputError
from tieout.functions.amounts import parse_amount, render_amount, total
from tieout.functions.dates import (
    ISO_FORMAT,
    LOCAL_DATE_PATTERN,
    age_days,
    parse_date,
    render_date,
    written_year,
)
from tieout.functions.parties import (
    COMPANY_MASK_LENGTH,
    PERSON_MASK_LENGTH,
    is_full_document,
    mask_document,
)
from tieout.functions.text import (
    digits,
    has_inner_line_break,
    matches_pattern,
    quoted,
    tidy,
)
from tieout.operators import layouts
from tieout.operators.dedup import first_per_key
from tieout.operators.joins import flag_keys, lookup_join, with_payments
from tieout.operators.quality import first_non_null
from tieout.operators.rejects import concat_reject_reasons
from tieout.operators.routing import either
from tieout.operators.schema import (
    with_pushdown_barrier,
    first_existing_column,
    require_columns,
    get_string_columns,
    clean_string_columns,
    add_missing_columns,
)
from tieout.operators.screening import ValidationResult, Validator, apply_validators
from tieout.operators.validators import has_term, terms
from tieout.sources.intake import Delivery

# Campaigns for recent protests, old protests, and debtors already in the special portfolio.
RECENT_CAMPAIGN = "Campanha 58"
OLD_CAMPAIGN = "Campanha 94"
SPECIAL_CAMPAIGN = "Campanha 78"

# Settlement routes, and the reason recorded for titles routed to review.
PAID, TO_CHECK = "baixa", "checagem"
NO_PAYMENT_REASON = "Sem match na base custas"

# Co-debtor types, in order: company, individual, other.
CODEBTOR_KINDS = ("CNPJ_DUPLICADO", "CPF_ADICIONAL", "DOCUMENTO_ADICIONAL")

# Base columns required for cleaning, and the additional columns required by the inclusion layout.
BASE_COLUMNS = ("row_id", "protocolo", "dt_anuencia", "cpf_cnpj")
LAYOUT_COLUMNS = ("devedor", "custas", "credor")

SYSTEM_COLUMNS = (
    "parcela",
    "cpfcnpj_cliente",
    "nome_razao_social",
    "campanha",
    "vencimento",
    "valor",
    "status_titulo",
)


@dataclass(frozen=True)
class NotaryRules:
    """Business rules for the notary.

    ``base_from_text`` reads the base from the latest text files instead of the table. ``sum_payments`` aggregates
    payments into one settlement row per title instead of one per payment.
    """

    creditor_document: str = "33.333.333/3333-33"
    base_from_text: bool = False
    earliest_year: int = 1900
    recent_days: int = 1800
    special_campaign_term: str = "78"
    system_open_statuses: tuple[str, ...] = ("ABERTO", "EM ABERTO", "A", "0")
    sum_payments: bool = False
    delivery: Delivery = Delivery()
    byte_order_mark: bool = True

    @property
    def reads_text(self) -> bool:
        """Whether the base is read from the text files. A ``delivery`` of CSV or ZIP files takes precedence."""
        return self.base_from_text and not self.delivery.path


RULES = NotaryRules()


def require_base_columns(base: DataFrame) -> DataFrame:
    """Return the base unchanged, or raise if a column required for cleaning is missing."""
    return require_columns(base, BASE_COLUMNS, "the notary's base")


def parse_base(
    base: DataFrame, run_date: date, rules: NotaryRules = RULES
) -> DataFrame:
    """Clean and parse the base, setting ``reasons`` on rejected rows and ``aging`` on accepted rows.

    The transformation is stateless, so it also works on streaming DataFrames.
    """
    consent_date = col("_consent")
    consent_text = tidy("dt_anuencia")
    reject_conditions = {
        "DtAnuencia vazia/nula": isnull(consent_date) & isnull(consent_text),
        "DtAnuencia com formato invalido": isnull(consent_date)
        & isnotnull(consent_text),
        f"DtAnuencia anterior a {rules.earliest_year}": F.year(consent_date)
        < rules.earliest_year,
        **{
            f"Quebra de linha na coluna '{name}'": has_inner_line_break(quoted(name))
            for name in get_string_columns(base)
        },
    }
    parsed_columns = {
        "dt_anuencia": consent_date,
        "dt_anuencia_unreadable": when(isnull(consent_date), consent_text),
        "cpf_cnpj": mask_document("cpf_cnpj"),
        "aging": when(isnull("reasons"), age_days(consent_date, run_date)),
    }
    with_consent_date = require_base_columns(base).withColumn(
        "_consent", parse_date("dt_anuencia")
    )
    validated = with_pushdown_barrier(
        with_consent_date, reasons=concat_reject_reasons(reject_conditions)
    )
    return (
        clean_string_columns(validated, leave=("dt_anuencia", "reasons"))
        .withColumns(parsed_columns)
        .drop("_consent")
    )


def campaign_for_age(min_age: Column, rules: NotaryRules = RULES) -> Column:
    """Return a protocol's campaign from the minimum age of its rows, so all its debtors share one campaign."""
    return either(min_age <= rules.recent_days, RECENT_CAMPAIGN, OLD_CAMPAIGN)


def clean_base(parsed: DataFrame, rules: NotaryRules = RULES) -> DataFrame:
    """Assign each accepted row its protocol's ``campanha``. Only protocols with recent and old rows are joined back."""
    mixed_age_protocols = (
        _aggregate_protocol_ages(parsed, rules)
        .filter("is_mixed")
        .select("protocolo", "youngest")
    )
    campaign = when(
        isnull("reasons"), campaign_for_age(least("aging", "youngest"), rules)
    )
    return (
        lookup_join(parsed, mixed_age_protocols, ["protocolo"])
        .withColumn("campanha", campaign)
        .drop("youngest")
    )


def summarise_campaigns(parsed: DataFrame, rules: NotaryRules = RULES) -> DataFrame:
    """Aggregate total fees and row and protocol counts per campaign, including counts for mixed-age protocols."""
    protocols = _aggregate_protocol_ages(
        parsed,
        rules,
        count("*").alias("debtors"),
        F.sum(parse_amount("custas")).alias("fees"),
    )
    return protocols.groupBy(
        campaign_for_age(col("youngest"), rules).alias("campanha")
    ).agg(
        F.sum("debtors").alias("row_count"),
        count("*").alias("protocols"),
        count_if("is_mixed").alias("mixed_protocols"),
        expr("sum(if(is_mixed, debtors, 0)) AS mixed_rows"),
        total("fees").alias("total_custas"),
    )


def clean_system(extract: DataFrame, rules: NotaryRules = RULES) -> DataFrame:
    """Clean the system extract and list all reject ``reasons`` for an invalid key or due date.

    The due date may be a date or a string, and keeps its input type.
    """
    cleaned = clean_string_columns(add_missing_columns(extract, SYSTEM_COLUMNS))
    key = col("parcela")
    due_date = col("vencimento")
    is_string = cleaned.select(due_date).dtypes[0][1] == "string"
    year = written_year(due_date) if is_string else F.year(due_date)
    reject_conditions = {
        "PARCELA vazia": key.isNull(),
        "PARCELA contem virgula": key.contains(","),
        "PARCELA parece data": matches_pattern(key, LOCAL_DATE_PATTERN, "start"),
        "PARCELA contem hifen": key.contains("-"),
        "PARCELA muito curta": matches_pattern(key, "[0-9]"),
        "VENCIMENTO vazio": due_date.isNull(),
        "VENCIMENTO ano inconsistente": year < rules.earliest_year,
    }
    if is_string:
        reject_conditions["VENCIMENTO formato invalido"] = (
            due_date.isNotNull() & parse_date(due_date).isNull()
        )
    return cleaned.withColumn("reasons", concat_reject_reasons(reject_conditions))


def find_pending_rows(base: DataFrame, system: DataFrame) -> DataFrame:
    """Return the accepted rows whose protocol is not in the system under any status."""
    # Avoid an anti-join: Spark would push it into the stage of the cleaning join on this key and could split neither.
    return Validator.absent("pending", "protocolo", system.select("parcela")).keep(
        base.filter("protocolo IS NOT NULL")
    )


def principal_sort_key() -> Column:
    """Return the ascending sort key for principals: companies, then individuals; latest consent date; lowest row ID."""
    consent_date_desc = -unix_date("dt_anuencia")
    return struct(
        _document_type_rank().alias("kind"),
        consent_date_desc.alias("recency"),
        "row_id",
        "cpf_cnpj",
    )


def select_principal_rows(
    pending: DataFrame, extract: DataFrame, rules: NotaryRules = RULES
) -> DataFrame:
    """Select each pending protocol's principal row. Debtors with an open title in the special campaign stay in it."""
    is_special = has_term("status_titulo", rules.system_open_statuses) & col(
        "campanha"
    ).contains(rules.special_campaign_term)
    document = digits("cpfcnpj_cliente")
    special_documents = extract.filter(is_special & is_full_document(document)).select(
        document
    )
    principal_rows = first_per_key(pending, ["protocolo"], [principal_sort_key()])
    principal_rows = flag_keys(
        principal_rows, digits("cpf_cnpj"), is_special=special_documents
    )
    return principal_rows.withColumn(
        "campanha", when(col("is_special"), SPECIAL_CAMPAIGN).otherwise(col("campanha"))
    )


def to_inclusion_layout(
    principal_rows: DataFrame, rules: NotaryRules = RULES
) -> DataFrame:
    """Map principal rows to the system's import layout, using the notary's fees as the amount to collect."""
    return layouts.select_text_fields(
        require_columns(principal_rows, LAYOUT_COLUMNS, "the notary's base"),
        campanha="campanha",
        cpfcnpj_cliente="cpf_cnpj",
        nome_razao_social="devedor",
        valor=render_amount(parse_amount("custas")),
        id_negociador=lit(""),
        cnpj_credor=lit(rules.creditor_document),
        parcela="protocolo",
        vencimento=render_date("dt_anuencia"),
        observacao_contrato="credor",
        numero_contrato="protocolo",
    )


def codebtors(pending: DataFrame) -> DataFrame:
    """Return the non-principal pending rows, with their co-debtor type and the principal's CPF/CNPJ."""
    multi_debtor_protocols = (
        pending.groupBy("protocolo")
        .agg(
            F.min(principal_sort_key()).alias("principal"), count("*").alias("debtors")
        )
        .filter("debtors > 1")
        .selectExpr(
            "protocolo",
            "principal.row_id AS principal_id",
            "principal.cpf_cnpj AS documento_referencia",
        )
    )
    codebtor_rows = (
        lookup_join(pending, multi_debtor_protocols, ["protocolo"], "inner")
        .filter("row_id != principal_id")
        .drop("principal_id")
    )
    return codebtor_rows.withColumn(
        "tipo_enriquecimento", get(lit(list(CODEBTOR_KINDS)), _document_type_rank())
    )


def open_title_validator(rules: NotaryRules = RULES) -> Validator:
    """Return a validator that accepts the system's open titles."""
    return terms("status_titulo", rules.system_open_statuses, name="open")


def validate_for_settlement(
    system: DataFrame, base: DataFrame, rules: NotaryRules = RULES
) -> ValidationResult:
    """Validate that system titles are open and no longer in the notary's base."""
    return apply_validators(
        system,
        [
            open_title_validator(rules),
            Validator.absent("not_in_base", "parcela", base.select("protocolo")),
        ],
    )


def get_extraction_date(base: DataFrame) -> date:
    """Return the base's extraction date from the first accepted row with a parseable value."""
    extraction_date = base.agg(
        first_non_null(
            parse_date(first_existing_column(base, "data_extracao").cast("string")),
            "row_id",
        )
    ).first()[0]
    if extraction_date is None:
        raise InputError("the notary's base has no readable extraction date")
    return extraction_date


def join_fee_payments(
    settlement_titles: DataFrame, fees: DataFrame, rules: NotaryRules = RULES
) -> DataFrame:
    """Join titles to fee payments, by default one row per payment. ``route`` marks unmatched titles for review."""
    payments = fees.selectExpr(
        "protocolo AS parcela", "coalesce(valor_total_pago, 0) AS paid"
    )
    if rules.sum_payments:
        payments = payments.groupBy("parcela").agg(F.sum("paid").alias("paid"))
    return with_payments(settlement_titles, payments, "parcela").withColumn(
        "route", either("paid IS NOT NULL", PAID, TO_CHECK)
    )


def to_settlement_layout(
    routed: DataFrame, payment_date: date, rules: NotaryRules = RULES
) -> DataFrame:
    """Map routed titles and their fee payments to the settlement layout."""
    return layouts.select_text_fields(
        routed,
        "route",
        "movement_id",
        nome_razao_social="nome_razao_social",
        cpfcnpj_cliente="cpfcnpj_cliente",
        cnpj_credor=lit(rules.creditor_document),
        numero_doc="parcela",
        valor=render_amount("valor"),
        vencimento=render_date("vencimento", ISO_FORMAT),
        status_acordo=lit(layouts.SETTLED_CODE),
        dt_pagamento=lit(payment_date.isoformat()),
        valor_recebido=render_amount("paid"),
    )


def _aggregate_protocol_ages(
    parsed: DataFrame, rules: NotaryRules, *extra_aggs: Column
) -> DataFrame:
    is_mixed = (F.min("aging") <= rules.recent_days) & (
        F.max("aging") > rules.recent_days
    )
    protocols = parsed.filter("reasons IS NULL").groupBy("protocolo")
    return protocols.agg(
        F.min("aging").alias("youngest"), is_mixed.alias("is_mixed"), *extra_aggs
    )


def _document_type_rank() -> Column:
    document_length = length("cpf_cnpj")
    return (
        when(document_length == COMPANY_MASK_LENGTH, 0)
        .when(document_length == PERSON_MASK_LENGTH, 1)
        .otherwise(2)
    )
