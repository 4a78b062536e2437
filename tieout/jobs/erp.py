"""Reconciliation jobs for the ERP creditor, runnable individually or as a full pipeline."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tieout.jobs import publishing
from tieout.jobs.extraction import AGREEMENTS, ERP_TITLES, RECEIPTS, litigation_stage
from tieout.jobs.staging import Reconciliation, Run, Stage
from tieout.operators import layouts
from tieout.operators.schema import union_with_source_tag
from tieout.operators.screening import ValidationResult
from tieout.plans import erp
from tieout.plans.erp import RULES, ErpRules
from tieout.settings import DEFAULT_RUN_DATE
from tieout.sinks.output import Output
from tieout.sources.collection_system import ERP, get_litigation_documents

NAME = "erp"


def erp_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: ErpRules = RULES,
) -> DataFrame:
    """Map the creditor's export to canonical columns, and reject incomplete rows and all rows with a duplicate key."""
    cleaned_df = Run(spark, NAME, data_dir, output_dir, rules=rules).execute(CLEAN)
    return cleaned_df.selectExpr(
        "row_id", "accepted", "title_key", *erp.COLUMN_RENAMES.values(), "tipo_pagto"
    )


def erp_system_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: ErpRules = RULES,
) -> DataFrame:
    """Clean the creditor's titles from the collection system, checking key format, uniqueness and required values."""
    cleaned_df = _run_with_stored_extract(spark, data_dir, output_dir, rules).execute(
        SYSTEM_CLEAN
    )
    id_columns = (
        "title_key",
        "numero_contrato",
        "cpfcnpj_cliente AS cpf_cnpj",
        "nome_razao_social",
    )
    return cleaned_df.selectExpr(
        "accepted",
        *id_columns,
        "campanha",
        "vencimento",
        "valor",
        "status_titulo",
        "tipo_parcela",
    )


def erp_inclusion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: ErpRules = RULES,
) -> DataFrame:
    """Find the creditor's titles missing from the collection system, and write an import file per portfolio."""
    return _run_with_stored_extract(spark, data_dir, output_dir, rules).execute(
        MISSING, INCLUSION
    )


def erp_settlement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: ErpRules = RULES,
) -> DataFrame:
    """Settle open titles no longer in the ledger, excluding debtors under an agreement and joining any receipts."""
    return _run_with_stored_extract(spark, data_dir, output_dir, rules).execute(
        (RECEIPTS, DEPARTED), SETTLEMENT
    )


def erp_handback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: ErpRules = RULES,
) -> DataFrame:
    """Hand back the open titles that are neither open in the creditor's ledger nor paid."""
    return _run_with_stored_extract(
        spark, data_dir, output_dir, rules, run_date
    ).execute(WITHDRAWN, HANDBACK)


def erp_contacts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: ErpRules = RULES,
) -> DataFrame:
    """Build one contact row per phone number or email address on the newly included titles."""
    return _run_with_stored_extract(
        spark, data_dir, output_dir, rules, run_date
    ).execute(USABLE_CONTACTS, CONTACTS)


def erp_funnels(
    spark: SparkSession, data_dir: str, rules: ErpRules = RULES
) -> DataFrame:
    """Report how many titles remain after each inclusion, settlement and handback filter."""
    run = _run_with_cleaned_inputs(spark, data_dir, rules)
    stages = {"inclusion": MISSING, "settlement": DEPARTED, "handback": WITHDRAWN}
    return union_with_source_tag(
        {name: stage.plan(run).funnel("cleaned") for name, stage in stages.items()},
        "funnel",
    )


def erp_handback_conflicts(
    spark: SparkSession, data_dir: str, rules: ErpRules = RULES
) -> DataFrame:
    """List the handbacks that need review before import.

    Settlement and handback are computed independently, so a title can appear in both. A title is also handed back if
    an agreement removed it from the ledger, or if its ledger row only failed validation.
    """
    run = _run_with_cleaned_inputs(spark, data_dir, rules)
    rejected_df = run.result(CLEAN).filter("NOT accepted")
    return erp.find_handback_conflicts(
        run.result(WITHDRAWN), run.result(DEPARTED), run.result(AGREEMENTS), rejected_df
    )


def erp_full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: ErpRules = RULES,
    stage: str | None = None,
    resume: bool = False,
    skip_extraction: bool = False,
) -> DataFrame:
    """Run the creditor's full reconciliation or a single stage, and count the rows written per stage and bucket."""
    run = Run(spark, NAME, data_dir, output_dir, run_date, rules)
    return RECONCILIATION.execute(run, stage, resume, skip_extraction)


def ledger_titles(run: Run) -> DataFrame:
    """Return the ledger rows that passed validation."""
    return publishing.accepted(run.result(CLEAN), "accepted")


def system_titles(run: Run) -> DataFrame:
    """Return the collection system titles that passed validation."""
    return publishing.get_accepted_titles(run, SYSTEM_CLEAN, "accepted")


def _run_with_stored_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    rules: ErpRules,
    run_date: date = DEFAULT_RUN_DATE,
) -> Run:
    """Create a run with the system extract materialized, so the duplicate key check does not recompute it."""
    run = Run(spark, NAME, data_dir, output_dir, run_date, rules)
    run.keep(ERP_TITLES)
    return run


def _run_with_cleaned_inputs(
    spark: SparkSession, data_dir: str, rules: ErpRules
) -> Run:
    run = _run_with_stored_extract(spark, data_dir, None, rules)
    run.keep(CLEAN, only=("accepted", "title_key", "tipo_pagto", "dsc_sit_venda"))
    run.keep(
        SYSTEM_CLEAN,
        only=(
            "accepted",
            "title_key",
            "cpfcnpj_cliente",
            "valor",
            "status_titulo",
            "campanha",
        ),
    )
    return run


def _sued(run: Run) -> DataFrame:
    return get_litigation_documents(run.result(LITIGATION), ERP)


def _filter_departed(run: Run) -> ValidationResult:
    return erp.validate_for_settlement(
        system_titles(run), ledger_titles(run), run.result(AGREEMENTS), run.rules
    )


def _filter_withdrawn(run: Run) -> ValidationResult:
    return erp.validate_for_handback(
        system_titles(run), ledger_titles(run), run.result(RECEIPTS), run.rules
    )


def _filter_usable_contacts(run: Run) -> ValidationResult:
    return erp.validate_contacts(run.result(MISSING), run.rules)


def _publish_cleaned(run: Run, output: Output, cleaned: DataFrame) -> DataFrame:
    return publishing.publish_cleaned(output, cleaned)


def _publish_contacts(run: Run, output: Output, contacts: DataFrame) -> DataFrame:
    stored_df = publishing.publish_contacts(output, contacts)
    for step in run.counts(USABLE_CONTACTS).get("steps", ()):
        output.counts["discarded"] = step["removed"]
        output.counts["deduplicated"] = step["leaving"] - output.counts["rows"]
    return stored_df


def _route_publisher(layout: layouts.Layout, **count: str):
    def publish(run: Run, output: Output, routed_df: DataFrame) -> DataFrame:
        stored_df = output.store(routed_df, count=count)
        output.layout(stored_df, layout, per=["route"])
        return stored_df

    return publish


LITIGATION = litigation_stage(ERP)
CLEAN = Stage(
    "clean",
    lambda run: erp.clean_ledger(run.ledger("erp_ledger"), run.rules),
    _publish_cleaned,
    reads_inputs=True,
    bucket="outcome",
)
SYSTEM_CLEAN = Stage(
    "system_clean",
    lambda run: erp.clean_system(run.result(ERP_TITLES), run.rules),
    _publish_cleaned,
    bucket="outcome",
)
BUCKETED_SYSTEM = publishing.standing(SYSTEM_CLEAN, "title_key")
MISSING = Stage(
    "missing",
    lambda run: erp.validate_for_inclusion(
        ledger_titles(run), system_titles(run), run.rules
    ),
)
INCLUSION = Stage(
    "inclusion",
    lambda run: erp.to_inclusion_layout(run.result(MISSING), _sued(run), run.rules),
    _route_publisher(
        layouts.ERP_INCLUSION_LAYOUT, judicial="count_if(route = 'judicial')"
    ),
    bucket="route",
)
DEPARTED = Stage("departed", _filter_departed)
SETTLEMENT = Stage(
    "settlement",
    lambda run: erp.to_settlement_layout(
        run.result(DEPARTED), run.result(RECEIPTS), run.rules
    ),
    _route_publisher(
        layouts.ERP_SETTLEMENT_LAYOUT,
        receipts_found=f"count_if(route = '{erp.WITH_RECEIPT}')",
    ),
    bucket="route",
)
WITHDRAWN = Stage("withdrawn", _filter_withdrawn)
HANDBACK = Stage(
    "handback",
    lambda run: erp.to_erp_handback_layout(
        run.result(WITHDRAWN), _sued(run), run.run_date, run.rules
    ),
    _route_publisher(layouts.HANDBACK_LAYOUT, judicial="count_if(route = 'judicial')"),
    bucket="route",
)
USABLE_CONTACTS = Stage("usable_contacts", _filter_usable_contacts)
CONTACTS = Stage(
    "contacts",
    lambda run: erp.to_erp_contact_layout(
        run.result(USABLE_CONTACTS), run.run_date, run.rules
    ),
    _publish_contacts,
    bucket=publishing.CONTACT_KIND,
)

RECONCILIATION = Reconciliation(
    extraction=(ERP_TITLES, LITIGATION, AGREEMENTS, RECEIPTS),
    phases=(
        (CLEAN, BUCKETED_SYSTEM),
        (MISSING, DEPARTED, WITHDRAWN),
        (INCLUSION, SETTLEMENT, HANDBACK, USABLE_CONTACTS),
        (CONTACTS,),
    ),
)
