"""Jobs for the instalment creditor: individual stages and the full reconciliation run."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tieout.functions.text import tidy
from tieout.jobs import publishing
from tieout.jobs.extraction import litigation_stage, titles_stage
from tieout.jobs.staging import Reconciliation, Run, Stage
from tieout.operators import layouts
from tieout.operators.contacts import phone_columns
from tieout.operators.dedup import first_per_key
from tieout.operators.quality import enforce_key_constraints
from tieout.operators.rejects import move_reason_to_front
from tieout.operators.routing import route_by_litigation, has_litigation_flag
from tieout.operators.schema import union_with_source_tag
from tieout.operators.screening import ValidationResult
from tieout.plans import instalment
from tieout.plans.instalment import RULES, InstalmentRules
from tieout.settings import DEFAULT_RUN_DATE
from tieout.sinks.output import Output
from tieout.sinks.tables import KeyedTable
from tieout.sources.collection_system import (
    INSTALMENT,
    blocked_documents,
    get_litigation_documents,
)
from tieout.storage import scratch_folder

NAME = "instalment"


def instalment_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: InstalmentRules = RULES,
) -> DataFrame:
    """Clean the creditor's export: cast types, build title keys, reject invalid rows and keep the first row per key."""
    cleaned_df = Run(spark, NAME, data_dir, output_dir, run_date, rules).execute(CLEAN)
    audit_columns = ("row_id", "outcome", "reasons", "title_key")
    return cleaned_df.selectExpr(
        *audit_columns,
        "cpfcnpj_cliente",
        "document",
        "vencimento",
        "valor",
        "phone",
        "data_base",
    )


def instalment_system_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: InstalmentRules = RULES,
) -> DataFrame:
    """Clean the creditor's collection system titles, rejecting every row with a blank, malformed or non-unique key."""
    run = Run(spark, NAME, data_dir, output_dir, rules=rules)
    run.keep(EXTRACT)
    return run.execute(SYSTEM_CLEAN).selectExpr(
        "movement_id", "reason", *instalment.SYSTEM_COLUMNS
    )


def instalment_inclusion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: InstalmentRules = RULES,
) -> DataFrame:
    """Find eligible titles missing from the collection system and write one import file per portfolio."""
    return Run(spark, NAME, data_dir, output_dir, run_date, rules).execute(
        (ELIGIBLE, SYSTEM_KEYS), INCLUSION
    )


def instalment_contacts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: InstalmentRules = RULES,
) -> DataFrame:
    """Return deduplicated phone numbers and email addresses for debtors with titles pending inclusion."""
    run = Run(spark, NAME, data_dir, output_dir, run_date, rules)
    contact_columns = (
        *phone_columns(run.result(TYPED), rules.contacts),
        *rules.contacts.mail_columns,
    )
    run.keep(
        VALID,
        only=(
            *instalment.DECISION_COLUMNS,
            "row_id",
            "nome_razao_social",
            *contact_columns,
        ),
    )
    run.keep(_INCLUDED_DEBTORS)
    return run.execute(CONTACTS)


def instalment_settlement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: InstalmentRules = RULES,
) -> DataFrame:
    """Write settlements for titles that the creditor reports as paid but are still open in the collection system."""
    return Run(spark, NAME, data_dir, output_dir, rules=rules).execute(PAID, SETTLEMENT)


def instalment_handback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: InstalmentRules = RULES,
) -> DataFrame:
    """Write handbacks for open titles that are no longer collectable, excluding those closed by the settlement.

    Settled titles are read from the settlement files in the output directory. If no existing files match the current
    inputs and rules, the settlement stage runs first.
    """
    run = Run(spark, NAME, data_dir, output_dir, run_date, rules)
    reusable_settlement = run.reusable_stages(any_date=True).get(SETTLEMENT.name)
    run.keep(
        VALID,
        only=(
            instalment.DECISION_COLUMNS
            if reusable_settlement
            else instalment.SETTLEMENT_COLUMNS
        ),
    )
    run.keep(SYSTEM_CLEAN, only=("reason", "campanha", *instalment.SYSTEM_COLUMNS))
    if reusable_settlement:
        run.adopt({SETTLEMENT.name: reusable_settlement})
    return run.execute(SETTLEMENT, UNCOLLECTABLE, HANDBACK)


def instalment_funnels(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    rules: InstalmentRules = RULES,
) -> DataFrame:
    """Count the titles remaining after each inclusion and settlement filter."""
    run = Run(spark, NAME, data_dir, run_date=run_date, rules=rules)
    run.keep(VALID, only=instalment.DECISION_COLUMNS)
    funnels = instalment.build_funnels(
        run.result(VALID), system_titles(run), run.result(BLOCKLIST), run_date, rules
    )
    return union_with_source_tag(
        {name: result.funnel("cleaned") for name, result in funnels.items()}, "funnel"
    )


def instalment_full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: InstalmentRules = RULES,
    stage: str | None = None,
    resume: bool = False,
    skip_extraction: bool = False,
) -> DataFrame:
    """Run the creditor's full reconciliation, or a single stage, and return output row counts per stage and bucket."""
    run = Run(spark, NAME, data_dir, output_dir, run_date, rules)
    return RECONCILIATION.execute(run, stage, resume, skip_extraction)


def apply_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: InstalmentRules = RULES,
) -> DataFrame:
    """Upsert a run's inclusions, settlements and handbacks into a stored copy of the collection system's ledger.

    The first run seeds the table. Later runs refresh it and apply the changes in a single commit, never deleting rows.
    """
    run = Run(spark, NAME, data_dir, output_dir, run_date, rules)
    run.keep(VALID, only=(*instalment.DECISION_COLUMNS, "valor"))
    run.keep(SYSTEM_CLEAN, only=("reason", "campanha", *instalment.SYSTEM_COLUMNS))
    run.keep(ELIGIBLE)
    run.keep(PAID, only=["title_key"])
    ledger_df = system_titles(run).selectExpr(
        "parcela",
        "cpfcnpj_cliente",
        "vencimento",
        "valor",
        "status_titulo",
        "'unchanged' AS action",
    )
    table = KeyedTable(
        spark, f"{run.folder}/system_ledger", ledger_df.schema, ["parcela"]
    )
    missing_df = instalment.find_missing_titles(
        run.result(ELIGIBLE), ledger_df, sued=None
    )
    upserts_df = instalment.build_ledger_upserts(
        ledger_df, missing_df, run.result(PAID), run.result(UNCOLLECTABLE)
    )
    if table.next_version() == 0:
        table.replace(ledger_df)
    else:
        upserts_df = first_per_key(
            upserts_df.unionByName(ledger_df),
            ["parcela"],
            [col("action") == "unchanged"],
        )
    table.upsert(upserts_df)
    return table.read()


def duplicate_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every row with a non-unique title key in the creditor's export, along with the row count for that key."""
    typed_df = Run(spark, NAME, data_dir, rules=RULES).result(TYPED)
    output = Output(spark, output_dir, "duplicate_audit")
    duplicates_df = output.store(instalment.duplicate_audit(typed_df))
    _write_duplicate_audit(output, duplicates_df)
    return duplicates_df


def system_titles(run: Run) -> DataFrame:
    """Return the collection system titles that passed validation."""
    return publishing.get_accepted_titles(run, SYSTEM_CLEAN, "reason IS NULL")


def litigation_documents(run: Run) -> DataFrame:
    """Return the document numbers (CPF/CNPJ) of debtors in litigation."""
    return get_litigation_documents(run.result(LITIGATION), INSTALMENT)


def _get_valid_rows(run: Run) -> DataFrame:
    """Return valid ledger rows from the cleaning stage if it has run, otherwise directly from the parsed export."""
    if run.is_finished(CLEAN):
        return run.result(CLEAN).filter("outcome = 'valid'")
    return instalment.get_valid_titles(run.result(TYPED))


def _get_valid_rows_for_statuses(run: Run, statuses: Sequence[str]) -> DataFrame:
    """Return valid rows for a stage that then filters on ``statuses``. An empty sequence means no status filter."""
    if run.is_finished(CLEAN) or run.is_kept(VALID):
        return run.result(VALID)
    return instalment.get_valid_titles(
        instalment.blank_ineligible_details(run.result(TYPED), statuses, run.rules)
    )


def _publish_clean(run: Run, output: Output, _: DataFrame) -> DataFrame:
    """Store the cleaned ledger and write the rejected rows and duplicate audit as CSV.

    The stage's own plan is optimised for reading a few columns. To store them all, the ledger is cleaned in two parts.
    """
    outcome_metrics = {
        outcome: f"count_if(outcome = '{outcome}')"
        for outcome in ("valid", "duplicate", "rejected")
    }
    with scratch_folder(run.spark) as scratch_dir:
        ledger_df = run.ledger("instalment_ledger")
        suspect_df, unique_df = instalment.clean_and_split_ledger(
            ledger_df, run.run_date, run.rules, scratch_dir
        )
        flagged_df = suspect_df.selectExpr("*", "dup_count IS NOT NULL AS repeated")
        stored_df = output.store_with_bulk(
            flagged_df,
            unique_df,
            {"outcome": "valid", "repeated": "false"},
            outcome_metrics,
        )
    rejected_df = stored_df.filter("outcome = 'rejected'").drop(
        "outcome", "repeated", "dup_count"
    )
    output.csv(move_reason_to_front(rejected_df, "reasons"), "rejected")
    _write_duplicate_audit(
        output, instalment.select_audit_columns(stored_df.filter("repeated"))
    )
    return stored_df


def _write_duplicate_audit(output: Output, duplicates_df: DataFrame) -> None:
    output.csv(duplicates_df, "duplicates", order_by=["title_key", "row_id"])


def _filter_eligible(run: Run) -> ValidationResult:
    titles_df = _get_valid_rows_for_statuses(
        run, run.rules.open_statuses if "status" in run.rules.filters else ()
    )
    return instalment.validate_eligibility(
        titles_df, run.result(BLOCKLIST), run.run_date, run.rules
    )


def _build_inclusion(run: Run) -> DataFrame:
    missing_df = instalment.find_missing_titles(
        run.result(ELIGIBLE), run.result(SYSTEM_KEYS), litigation_documents(run)
    )
    return instalment.to_inclusion_layout(missing_df, run.rules)


def _publish_inclusion(run: Run, output: Output, included: DataFrame) -> DataFrame:
    stored_df = output.store(
        included, count={"judicial": "count_if(route = 'judicial')"}
    )
    keys_by_source = {
        "eligible": run.result(ELIGIBLE).select("title_key"),
        "held": run.result(SYSTEM_KEYS),
        "included": stored_df.select("parcela"),
    }
    violation_conditions = {
        "eligible keys repeat": "eligible > 1",
        "the result is not the eligible keys minus the system's": "included != if(held = 0, eligible, 0)",
    }
    enforce_key_constraints(keys_by_source, violation_conditions)
    output.layout(stored_df, layouts.INSTALMENT_INCLUSION_LAYOUT, per=["route"])
    return stored_df


def _get_included_debtors(run: Run) -> DataFrame:
    if run.is_finished(INCLUSION):
        return run.result(INCLUSION).select("cpfcnpj_cliente")
    return instalment.find_missing_titles(
        run.result(ELIGIBLE), system_titles(run), sued=None
    ).select("cpfcnpj_cliente")


def _build_contacts(run: Run) -> DataFrame:
    return instalment.get_debtor_contacts(
        run.result(_INCLUDED_DEBTORS), run.result(VALID), run.run_date, run.rules
    )


def _filter_paid(run: Run) -> ValidationResult:
    titles_df = _get_valid_rows_for_statuses(run, run.rules.settled_statuses)
    return instalment.validate_for_settlement(
        titles_df, system_titles(run), run.result(BLOCKLIST), run.rules
    )


def _build_settlement(run: Run) -> DataFrame:
    paid_df = run.result(PAID)
    return instalment.to_settlement_layout(
        paid_df,
        None if has_litigation_flag(paid_df) else litigation_documents(run),
        run.rules,
    )


def _filter_uncollectable(run: Run) -> ValidationResult:
    if run.is_finished(SETTLEMENT):
        settled_keys_df = publishing.written(
            run, SETTLEMENT, layouts.SETTLEMENT_LAYOUT
        ).select(tidy("numero_doc"))
    else:
        settled_keys_df = run.result(PAID).select("title_key")
    return instalment.validate_for_handback(
        system_titles(run), run.result(ELIGIBLE), settled_keys_df, run.rules
    )


def _build_handback(run: Run) -> DataFrame:
    routed_df = route_by_litigation(
        run.result(UNCOLLECTABLE), litigation_documents(run)
    )
    return layouts.to_handback_layout(
        routed_df, run.rules.creditor_document, run.run_date
    )


def _make_route_publisher(layout: layouts.Layout):
    def publish(run: Run, output: Output, routed_df: DataFrame) -> DataFrame:
        stored_df = output.store(
            routed_df, count={"judicial": "count_if(route = 'judicial')"}
        )
        output.layout(stored_df, layout, per=["route"])
        output.layout(stored_df, layout, "import_all")
        return stored_df

    return publish


# Intermediate stages that publish no output.
TYPED = Stage(
    "typed",
    lambda run: instalment.parse_ledger(run.ledger("instalment_ledger"), run.rules),
    reads_inputs=True,
)
VALID = Stage("valid", _get_valid_rows)
# Variant of VALID for use with Run.keep. Building its plan eagerly reads the ledger's keys.
PREFILTERED_VALID = Stage(
    VALID.name,
    lambda run: instalment.get_valid_titles_prefiltered(
        run.ledger("instalment_ledger"), run.rules
    ),
)
SYSTEM_KEYS = Stage("held_keys", lambda run: system_titles(run).select("parcela"))
_INCLUDED_DEBTORS = Stage("included_debtors", _get_included_debtors)

EXTRACT = titles_stage(INSTALMENT)
LITIGATION = litigation_stage(INSTALMENT)
BLOCKLIST = Stage(
    "blocklist",
    lambda run: blocked_documents(run.table("blocklist"), run.rules.blocked_documents),
    reads_inputs=True,
)
CLEAN = Stage(
    "clean",
    lambda run: instalment.clean_ledger(run.result(TYPED), run.run_date),
    _publish_clean,
    reads_inputs=True,
    bucket="outcome",
)
SYSTEM_CLEAN = Stage(
    "system_clean",
    lambda run: instalment.clean_system(run.result(EXTRACT), run.rules),
    lambda run, output, df: publishing.publish_cleaned(output, df, "reason"),
    bucket="outcome",
)
ACCEPTED_SYSTEM = publishing.standing(SYSTEM_CLEAN, "parcela")
ELIGIBLE = Stage("eligible", _filter_eligible)
INCLUSION = Stage("inclusion", _build_inclusion, _publish_inclusion, bucket="route")
CONTACTS = Stage(
    "contacts",
    _build_contacts,
    lambda run, output, df: publishing.publish_contacts(output, df),
    bucket=publishing.CONTACT_KIND,
)
PAID = Stage("paid", _filter_paid)
SETTLEMENT = Stage(
    "settlement",
    _build_settlement,
    _make_route_publisher(layouts.SETTLEMENT_LAYOUT),
    bucket="route",
)
UNCOLLECTABLE = Stage("uncollectable", _filter_uncollectable)
HANDBACK = Stage(
    "handback",
    _build_handback,
    _make_route_publisher(layouts.HANDBACK_LAYOUT),
    bucket="route",
)

RECONCILIATION = Reconciliation(
    extraction=(EXTRACT, LITIGATION),
    phases=(
        (BLOCKLIST, CLEAN, ACCEPTED_SYSTEM),
        (ELIGIBLE, PAID),
        (INCLUSION, SETTLEMENT),
        (CONTACTS, UNCOLLECTABLE),
        (HANDBACK,),
    ),
)
