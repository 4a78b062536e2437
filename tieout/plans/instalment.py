"""Reconciliation for the instalment creditor. It sends its full ledger, paid titles included; only part is collected."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    upper,
    when,
    xxhash64,
)

from tieout.errors import require_choice
from tieout.functions.amounts import parse_amount, render_amount
from tieout.functions.dates import ISO_FORMAT, age_days, parse_date, render_date
from tieout.functions.keys import HYPHENATED_KEY_PATTERN, concat_key, plain_key
from tieout.functions.text import digits, matches_pattern, quoted, tidy
from tieout.operators import contacts, layouts
from tieout.operators.contacts import ContactRules
from tieout.operators.dedup import (
    all_copies,
    first_per_key,
    flag_repeats,
    find_duplicate_keys,
)
from tieout.operators.joins import (
    flag_keys,
    flag_unique_keys,
    select_distinct_keys,
    lookup_join,
    with_keys,
)
from tieout.operators.rejects import concat_reject_reasons, first_reject_reason
from tieout.operators.routing import route_by_litigation
from tieout.operators.schema import (
    canonicalise_headers,
    with_pushdown_barrier,
    find_existing_columns,
    require_columns,
    clean_string_columns,
    add_missing_columns,
)
from tieout.operators.screening import (
    ValidationResult,
    Validator,
    apply_validators,
    filter_passing_rows,
)
from tieout.operators.sieve import Sieve
from tieout.operators.validators import terms
from tieout.sources.archives import SNAPSHOT_FORMAT
from tieout.sources.collection_system import HANDED_BACK, OPEN, SETTLED
from tieout.sources.intake import Delivery
from tieout.storage import materialize

ELIGIBILITY_FILTERS = ("status", "types", "ageing", "blocklist")

# Reject reasons for ledger rows.
BAD_DUE_DATE = "VENCIMENTO_INVALIDO"
NO_DOCUMENT = "CPF/CNPJ nulo ou vazio"
# Reject reasons for system titles.
BLANK_KEY = "CHAVE_VAZIA"
MALFORMED_KEY = "CHAVE_FORMATO_INVALIDO"
REPEATED_KEY = "PARCELA_DUPLICADA"
BLANK_TYPE_REASON = "TIPO_PARCELA_VAZIO"

_KEY_COLUMNS = ("numero_contrato", "parcela")
_OPTIONAL_COLUMNS = (
    "nome_razao_social",
    "tipo_parcela",
    "empreendimento",
    "cnpj_credor",
    "dt_baixa",
    "valor_recebido",
)
SYSTEM_COLUMNS = (
    "parcela",
    "cpfcnpj_cliente",
    "nome_razao_social",
    "vencimento",
    "valor",
    "status_titulo",
    "tipo_parcela",
)
# The only columns of a valid title that the filters read.
DECISION_COLUMNS = (
    "title_key",
    "cpfcnpj_cliente",
    "document",
    "vencimento",
    "status_titulo",
    "tipo_parcela",
)
_SHARED_COLUMNS = (*DECISION_COLUMNS, "parcela", "nome_razao_social", "valor")
INCLUSION_COLUMNS = (
    *_SHARED_COLUMNS,
    "numero_contrato",
    "valor_unreadable",
    "empreendimento",
)
SETTLEMENT_COLUMNS = (
    *_SHARED_COLUMNS,
    "cnpj_credor",
    "dt_baixa",
    "valor_recebido",
    "is_judicial",
    "tipo_fluxo",
)


@dataclass(frozen=True)
class InstalmentRules:
    """Business rules for the instalment creditor. ``filters`` lists the enabled eligibility filters."""

    creditor_document: str = "11.111.111/1111-11"
    filters: tuple[str, ...] = ELIGIBILITY_FILTERS
    open_statuses: tuple[str, ...] = ("EM ABERTO",)
    settled_statuses: tuple[str, ...] = ("BAIXADO",)
    collectable_types: tuple[str, ...] = ("PROSOLUTO", "ITBI", "EVOLUCAO DE OBRA")
    min_age_days: int = 90
    blocked_documents: tuple[str, ...] = ()
    reject_blank_type: bool = False
    system_open_statuses: tuple[str, ...] = (OPEN,)
    handback_campaign_terms: tuple[str, ...] = ()
    handback_excluded_statuses: tuple[str, ...] = ()
    contacts: ContactRules = ContactRules(
        phone_columns=("tel_residencial", "tel_comercial", "tel_celular")
    )
    delivery: Delivery = Delivery()
    byte_order_mark: bool = True

    def __post_init__(self):
        for name in self.filters:
            require_choice("filter", name, ELIGIBILITY_FILTERS)


RULES = InstalmentRules()


def parse_ledger(ledger: DataFrame, rules: InstalmentRules = RULES) -> DataFrame:
    """Normalise and parse an export, adding ``title_key`` and reject ``reasons`` without dropping any rows.

    An unparseable due date or amount becomes null, and its text is kept in ``<column>_unreadable``. The type column
    is required when its filter is enabled, as every title would otherwise fail the filter and be handed back.
    """
    renamed = canonicalise_headers(ledger, SNAPSHOT_FORMAT.synonyms)
    filter_columns = (
        ["tipo_parcela"] if "types" in rules.filters and rules.collectable_types else []
    )
    require_columns(renamed, [*SNAPSHOT_FORMAT.required, *filter_columns], "the ledger")
    cleaned = clean_string_columns(
        add_missing_columns(renamed, _OPTIONAL_COLUMNS), leave=("vencimento", "valor")
    )
    amount = parse_amount("valor")
    parsed_columns = {
        "vencimento": col("_due"),
        "valor": amount,
        "vencimento_unreadable": when(isnull("_due"), tidy("vencimento")),
        "valor_unreadable": when(isnull(amount), tidy("valor")),
        "document": digits("cpfcnpj_cliente"),
        "phone": contacts.first_phone(renamed, rules.contacts),
        "title_key": concat_key(_KEY_COLUMNS),
        "reasons": concat_reject_reasons(
            {BAD_DUE_DATE: isnull("_due"), NO_DOCUMENT: isnull("cpfcnpj_cliente")}, ";"
        ),
    }
    return (
        with_pushdown_barrier(cleaned, _due=parse_date("vencimento"))
        .withColumns(parsed_columns)
        .drop("_due")
    )


def clean_ledger(parsed: DataFrame, run_date: date) -> DataFrame:
    """Set each row's ``outcome``: rejected, valid for the first non-rejected row per key, otherwise duplicate.

    Non-rejected rows with a duplicate key get their group size in ``dup_count``. Only duplicate keys are joined back.
    """
    duplicate_keys = find_duplicate_keys(
        parsed.filter("reasons IS NULL"),
        ["title_key"],
        F.min("row_id").alias("first_id"),
    )
    outcome = "CASE WHEN reasons IS NOT NULL THEN 'rejected' WHEN row_id > first_id THEN 'duplicate' ELSE 'valid' END"
    outcome_columns = {
        "outcome": expr(outcome),
        "dup_count": expr("if(reasons IS NULL, dup_count, NULL)"),
        "data_base": lit(run_date),
    }
    return (
        lookup_join(parsed, duplicate_keys, ["title_key"])
        .withColumns(outcome_columns)
        .drop("first_id")
    )


def parse_and_split_ledger(
    ledger: DataFrame,
    rules: InstalmentRules = RULES,
    odd: str = "false",
    folder: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the parsed rows whose key may be duplicated or have a row matching the ``odd`` predicate, and the rest.

    Rows sharing a key go to the same DataFrame. Only hashes are shuffled, and the ledger is split before parsing.
    """
    prefilter = Sieve.of_repeats(
        parse_ledger(ledger, rules), xxhash64("title_key"), odd, folder
    )
    renamed = canonicalise_headers(ledger, SNAPSHOT_FORMAT.synonyms)
    key_hash = xxhash64(plain_key(_KEY_COLUMNS))
    return parse_ledger(prefilter.caught(renamed, key_hash), rules), parse_ledger(
        prefilter.rest(renamed, key_hash), rules
    )


def clean_and_split_ledger(
    ledger: DataFrame, run_date: date, rules: InstalmentRules, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return the ``clean_ledger`` rows as two DataFrames. The second holds valid, unique rows and avoids a shuffle.

    The first holds rejected and duplicate rows, plus a few false positives. Both read staging tables in ``folder``.
    """
    candidates, unique_rows = parse_and_split_ledger(
        ledger, rules, "reasons IS NOT NULL", folder
    )
    outcome_columns = {
        "dup_count": lit(None).cast("long"),
        "outcome": lit("valid"),
        "data_base": lit(run_date),
    }
    return clean_ledger(
        materialize(candidates, folder), run_date
    ), unique_rows.withColumns(outcome_columns)


def get_valid_titles(
    parsed: DataFrame, order_by: Sequence[str] = ("row_id",), per: Sequence[str] = ()
) -> DataFrame:
    """Drop rejected rows and deduplicate by key in one pass. ``per`` lists the columns that identify a delivery."""
    return first_per_key(
        parsed.filter("reasons IS NULL"), [*per, "title_key"], order_by
    )


def get_valid_titles_prefiltered(
    ledger: DataFrame, rules: InstalmentRules = RULES
) -> DataFrame:
    """Return an export's valid rows, scanning the keys first so that only potential duplicates are sorted."""
    candidates, unique_rows = parse_and_split_ledger(ledger, rules)
    return unique_rows.filter("reasons IS NULL").unionByName(
        get_valid_titles(candidates)
    )


def blank_ineligible_details(
    parsed: DataFrame, statuses: Sequence[str], rules: InstalmentRules = RULES
) -> DataFrame:
    """Null out the detail columns of rows whose status is not in ``statuses`` or whose type is not collectable.

    These rows cannot be dropped yet, as they take precedence over later duplicates and are included in counts.
    Nulling their details avoids parsing them in full and reduces shuffle size.
    """
    types = rules.collectable_types if "types" in rules.filters else ()
    is_eligible = terms("status_titulo", statuses).passes(parsed) & terms(
        "tipo_parcela", types
    ).passes(parsed)
    preserved_columns = (
        "row_id",
        "reasons",
        "title_key",
        "status_titulo",
        "tipo_parcela",
    )
    detail_columns = {
        name: when(col("_wanted"), col(quoted(name)))
        for name in parsed.columns
        if name not in preserved_columns
    }
    return (
        parsed.withColumn("_wanted", is_eligible)
        .withColumns(detail_columns)
        .drop("_wanted")
    )


def duplicate_audit(parsed: DataFrame) -> DataFrame:
    """Return all non-rejected rows with a duplicate key, along with their group size."""
    return select_audit_columns(
        all_copies(parsed.filter("reasons IS NULL"), ["title_key"])
    )


def select_audit_columns(duplicates: DataFrame) -> DataFrame:
    """Select the columns a reviewer needs to distinguish a title's duplicate rows."""
    id_columns = (
        "row_id",
        "title_key",
        "parcela",
        "numero_contrato",
        "cpfcnpj_cliente",
        "nome_razao_social",
    )
    return duplicates.selectExpr(*id_columns, "valor", "status_titulo", "dup_count")


def clean_system(extract: DataFrame, rules: InstalmentRules = RULES) -> DataFrame:
    """Clean the system extract and add each row's first reject ``reason``, if any. Accepted keys are unique."""
    require_columns(extract, SYSTEM_COLUMNS, "the system extract")
    flagged = flag_repeats(clean_string_columns(extract), ["parcela"])
    reject_conditions = {
        BLANK_KEY: isnull("parcela"),
        MALFORMED_KEY: ~matches_pattern("parcela", HYPHENATED_KEY_PATTERN),
        REPEATED_KEY: col("repeated"),
    }
    if rules.reject_blank_type:
        reject_conditions[BLANK_TYPE_REASON] = isnull("tipo_parcela")
    return flagged.withColumn("reason", first_reject_reason(reject_conditions))


def validate_eligibility(
    titles: DataFrame,
    blocked: DataFrame,
    as_of: date | Column,
    rules: InstalmentRules = RULES,
    per: Sequence[str] = (),
    then: Sequence[Validator] = (),
) -> ValidationResult:
    """Check that valid titles are open, have a collectable type, and belong to an overdue debtor who is not blocked.

    If a debtor's oldest such title has reached the minimum age, all of them pass the ageing filter. Ageing and
    blocklist status are both computed per debtor first, so the titles are joined only once.
    """
    debtor_keys = [*per, "cpfcnpj_cliente"]

    def add_debtor_attributes(df: DataFrame) -> DataFrame:
        if "earliest_due" in df.columns:
            return df
        debtors = (
            filter_passing_rows(df)
            .groupBy(*debtor_keys)
            .agg(F.min("vencimento").alias("earliest_due"))
        )
        return lookup_join(
            df,
            flag_keys(debtors, digits("cpfcnpj_cliente"), is_blocked=blocked),
            debtor_keys,
        )

    validators = [
        terms("status_titulo", rules.open_statuses, name="status"),
        terms("tipo_parcela", rules.collectable_types, name="types"),
        Validator(
            "ageing",
            lambda df: age_days("earliest_due", as_of) >= rules.min_age_days,
            add_debtor_attributes,
        ),
        Validator("blocklist", lambda df: ~col("is_blocked"), add_debtor_attributes),
    ]
    enabled_validators = [
        validator for validator in validators if validator.name in rules.filters
    ]
    projected = titles.selectExpr(
        *per, *find_existing_columns(titles, INCLUSION_COLUMNS)
    )
    return apply_validators(projected, [*enabled_validators, *then], selective=True)


def find_missing_titles(
    eligible: DataFrame, system: DataFrame, sued: DataFrame | None
) -> DataFrame:
    """Return eligible titles that are not in the system under any status, routed by litigation status."""
    system_keys = system.selectExpr("parcela AS _held")
    return route_by_litigation(
        eligible.join(system_keys, expr("title_key = _held"), "left_anti"), sued
    )


def to_inclusion_layout(
    missing_titles: DataFrame, rules: InstalmentRules = RULES, *passthrough_columns: str
) -> DataFrame:
    """Map missing titles to the system's import layout. Unparseable amounts keep their source text."""
    return layouts.select_text_fields(
        missing_titles,
        *passthrough_columns,
        route="route",
        cpfcnpj_cliente="cpfcnpj_cliente",
        nome_razao_social="nome_razao_social",
        numero_contrato="numero_contrato",
        parcela="title_key",
        observacao_parcela="parcela",
        vencimento=render_date("vencimento", ISO_FORMAT),
        valor=coalesce("valor_unreadable", render_amount("valor")),
        empreendimento="empreendimento",
        tipo_parcela=upper("tipo_parcela"),
        cnpj_credor=lit(rules.creditor_document),
    )


def get_debtor_contacts(
    included: DataFrame,
    titles: DataFrame,
    run_date: date,
    rules: InstalmentRules = RULES,
) -> DataFrame:
    """Return the deduplicated phones and emails from all valid titles of the debtors being included."""
    document_variants = (
        included.select("cpfcnpj_cliente")
        .distinct()
        .withColumn("document", digits("cpfcnpj_cliente"))
    )
    debtor_titles = with_keys(
        titles, "document", select_distinct_keys(document_variants, "document")
    )
    contact_result = contacts.extract_contacts(
        debtor_titles, ["row_id", "document", "nome_razao_social"], rules.contacts
    )
    # Deduplicate contacts before joining the CPF/CNPJ format variants to avoid fan-out across a debtor's titles.
    deduplicated = contacts.deduplicate_contacts(
        contact_result.survivors, "document", "row_id"
    )
    return contacts.to_contact_layout(
        lookup_join(deduplicated, document_variants, ["document"], "inner"),
        run_date,
        rules.contacts,
    )


def build_paid_validators(
    blocked: DataFrame, rules: InstalmentRules = RULES
) -> list[Validator]:
    """Build the paid status validator, plus the collectable type and blocklist validators if enabled."""
    optional_validators = [
        terms("tipo_parcela", rules.collectable_types, name="types"),
        Validator.absent("blocklist", "document", blocked),
    ]
    status_validator = terms("status_titulo", rules.settled_statuses, name="status")
    return [
        status_validator,
        *(
            validator
            for validator in optional_validators
            if validator.name in rules.filters
        ),
    ]


def validate_for_settlement(
    titles: DataFrame,
    system: DataFrame,
    blocked: DataFrame,
    rules: InstalmentRules = RULES,
) -> ValidationResult:
    """Check valid titles against ``build_paid_validators`` and require that they are still open in the system."""
    open_keys = (
        terms("status_titulo", rules.system_open_statuses)
        .keep(system)
        .select("parcela")
    )
    validators = [
        *build_paid_validators(blocked, rules),
        Validator.present("result", "title_key", open_keys, unique=True),
    ]
    return apply_validators(
        titles.selectExpr(*find_existing_columns(titles, SETTLEMENT_COLUMNS)),
        validators,
        selective=True,
    )


def to_settlement_layout(
    paid_titles: DataFrame, sued: DataFrame | None, rules: InstalmentRules = RULES
) -> DataFrame:
    """Map paid titles to the settlement layout. The ledger's own litigation flag takes precedence over ``sued``."""
    return layouts.select_text_fields(
        route_by_litigation(paid_titles, sued),
        route="route",
        nome_razao_social="nome_razao_social",
        cpfcnpj_cliente="cpfcnpj_cliente",
        cnpj_credor=coalesce("cnpj_credor", lit(rules.creditor_document)),
        numero_doc="title_key",
        valor=render_amount("valor"),
        vencimento=render_date("vencimento"),
        status_acordo=lit(layouts.SETTLED_CODE),
        dt_pagamento=render_date(parse_date("dt_baixa")),
        valor_recebido=render_amount(parse_amount("valor_recebido")),
    )


def validate_for_handback(
    system: DataFrame,
    eligible: DataFrame,
    settled_keys: DataFrame,
    rules: InstalmentRules = RULES,
) -> ValidationResult:
    """Validate that system titles are open, no longer eligible, and not being settled."""
    keys_by_flag = {
        "is_eligible": eligible.select("title_key"),
        "is_settled": settled_keys,
    }
    add_flags = partial(flag_unique_keys, key="parcela", **keys_by_flag)
    validators = [terms("status_titulo", rules.system_open_statuses, name="open")]
    if rules.handback_campaign_terms:
        campaign_validator = terms(
            "campanha",
            rules.handback_campaign_terms,
            (),
            "contains",
            "folded",
            "campaign",
        )
        validators.append(campaign_validator.once_per_value("campanha"))
    if rules.handback_excluded_statuses:
        status_validator = terms(
            "status_titulo",
            (),
            rules.handback_excluded_statuses,
            "exact",
            "folded",
            "status",
        )
        validators.append(status_validator.once_per_value("status_titulo"))
    validators.append(
        Validator("not_eligible", lambda df: ~col("is_eligible"), add_flags)
    )
    return apply_validators(
        system,
        [*validators, Validator.of("not_settled", ~col("is_settled"))],
        selective=True,
    )


def build_funnels(
    titles: DataFrame,
    system: DataFrame,
    blocked: DataFrame,
    run_date: date,
    rules: InstalmentRules = RULES,
) -> dict[str, ValidationResult]:
    """Build the inclusion and settlement funnels, each a chain of filters ending in the job's result."""
    not_in_system = Validator.absent("result", "title_key", system.select("parcela"))
    return {
        "inclusion": validate_eligibility(
            titles, blocked, run_date, rules, then=[not_in_system]
        ),
        "settlement": validate_for_settlement(titles, system, blocked, rules),
    }


def build_ledger_upserts(
    system: DataFrame,
    missing_titles: DataFrame,
    paid_titles: DataFrame,
    handback_titles: DataFrame,
) -> DataFrame:
    """Build the rows to upsert into the system's ledger for a run's inclusions, settlements and hand-backs."""

    def to_change_records(
        df: DataFrame, key: str, status: str, action: str, *columns: str
    ) -> DataFrame:
        return df.selectExpr(
            f"{key} AS parcela",
            *columns,
            f"'{status}' AS status_titulo",
            f"'{action}' AS action",
        )

    status_changes = to_change_records(
        paid_titles, "title_key", SETTLED, "settled"
    ).union(to_change_records(handback_titles, "parcela", HANDED_BACK, "handed_back"))
    value_columns = ("cpfcnpj_cliente", "vencimento", "valor")
    updates = system.select("parcela", *value_columns).join(status_changes, "parcela")
    return updates.unionByName(
        to_change_records(missing_titles, "title_key", OPEN, "included", *value_columns)
    )
