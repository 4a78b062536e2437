"""Notary jobs. Individual jobs read the notary's base from a table; the full run reads the latest text files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tieout.jobs import publishing
from tieout.jobs.extraction import FEES, titles_stage
from tieout.jobs.staging import Reconciliation, Run, Stage
from tieout.operators import layouts
from tieout.operators.quality import enforce_key_constraints
from tieout.operators.schema import find_existing_columns
from tieout.plans import notary
from tieout.plans.notary import RULES, NotaryRules
from tieout.settings import DEFAULT_RUN_DATE
from tieout.sinks.output import Output
from tieout.sources import notary_files
from tieout.sources.collection_system import NOTARY
from tieout.sources.files import read_lines
from tieout.sources.tables import read_table

NAME = "notary"
TEXT_BASE_RULES = NotaryRules(base_from_text=True)


def notary_text_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_dir: str | None = None,
) -> DataFrame:
    """Parse the notary's text lines, or the files in ``text_dir``, into fields and quarantine malformed lines."""
    output = Output(spark, output_dir, "notary_text")
    parsed_df = _publish_lines(
        output, notary_files.parse_lines(_load_lines(spark, data_dir, text_dir))
    )
    output.report()
    return parsed_df.selectExpr("line_id", "file_name", "reason", *notary_files.FIELDS)


def notary_field_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_dir: str | None = None,
) -> DataFrame:
    """Recover values misplaced in the creditor field of parsed lines and write the repaired base."""
    output = Output(spark, output_dir, "notary_repaired")
    parsed_df = notary_files.parse_lines(_load_lines(spark, data_dir, text_dir))
    repaired_df = output.store(
        notary_files.repair_fields(parsed_df),
        count={"repaired": "count_if(repaired > 0)"},
    )
    output.layout(
        repaired_df, {**notary_files.FIELDS, "data_extracao": "DataExtracao"}, "base"
    )
    output.report()
    return repaired_df.drop("vr_titulo", "endereco", "cidade")


def notary_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: NotaryRules = RULES,
) -> DataFrame:
    """Clean the notary's base: format CPF/CNPJ, reject invalid dates and malformed rows, assign campaigns by age."""
    cleaned_df = Run(spark, NAME, data_dir, output_dir, run_date, rules).execute(CLEAN)
    return cleaned_df.selectExpr(
        "row_id", "reasons", "protocolo", "cpf_cnpj", "dt_anuencia", "aging", "campanha"
    )


def notary_system_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: NotaryRules = RULES,
) -> DataFrame:
    """Clean the notary's collection system titles, recording every key and due date validation failure."""
    cleaned_df = Run(spark, NAME, data_dir, output_dir, rules=rules).execute(
        SYSTEM_CLEAN
    )
    return cleaned_df.selectExpr("movement_id", "reasons", *notary.SYSTEM_COLUMNS)


def notary_inclusion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: NotaryRules = RULES,
) -> DataFrame:
    """Find protests missing from the system, select their principal debtors and write one file per campaign."""
    run = Run(spark, NAME, data_dir, output_dir, run_date, rules)
    run.keep(
        TYPED, only=(*notary.BASE_COLUMNS, *notary.LAYOUT_COLUMNS, "reasons", "aging")
    )
    return run.execute(INCLUSION)


def notary_codebtors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: NotaryRules = RULES,
) -> DataFrame:
    """Return the co-debtors of each newly included protest, linked to its principal debtor."""
    codebtors_df = Run(spark, NAME, data_dir, output_dir, run_date, rules).execute(
        PENDING, CODEBTORS
    )
    return codebtors_df.selectExpr(
        "row_id",
        "protocolo",
        "cpf_cnpj",
        "devedor",
        "dt_anuencia",
        "documento_referencia",
        "tipo_enriquecimento",
    )


def notary_settlement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: NotaryRules = RULES,
) -> DataFrame:
    """Settle open titles removed from the notary's base using their fee payments, flagging unpaid ones for review."""
    run = Run(spark, NAME, data_dir, output_dir, rules=rules)
    run.keep(_SETTLEMENT_BASE)
    return run.execute(REMOVED_FROM_BASE, SETTLEMENT)


def campaign_summary(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    rules: NotaryRules = RULES,
) -> DataFrame:
    """Summarise the notary's base per campaign, including the rows and protocols affected by the mixed-age rule."""
    return notary.summarise_campaigns(
        Run(spark, NAME, data_dir, run_date=run_date, rules=rules).result(TYPED), rules
    )


def notary_full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: NotaryRules = TEXT_BASE_RULES,
    stage: str | None = None,
    resume: bool = False,
    skip_extraction: bool = False,
) -> DataFrame:
    """Run the notary's full reconciliation, or a single stage, and return output row counts per stage and bucket."""
    job = Reconciliation(
        extraction=(EXTRACT, FEES, DELIVERY if rules.reads_text else BASE_TABLE),
        phases=(
            (SYSTEM_CLEAN, CLEAN),
            (PENDING, REMOVED_FROM_BASE),
            (INCLUSION, CODEBTORS, SETTLEMENT),
        ),
    )
    return job.execute(
        Run(spark, NAME, data_dir, output_dir, run_date, rules),
        stage,
        resume,
        skip_extraction,
    )


def get_accepted_base_rows(run: Run) -> DataFrame:
    """Return the base rows that passed validation, with their assigned campaigns."""
    return publishing.accepted(run.result(CLEAN), "reasons IS NULL")


def system_titles(run: Run) -> DataFrame:
    """Return the collection system titles that passed validation."""
    return publishing.accepted(run.result(SYSTEM_CLEAN), "reasons IS NULL")


def _load_lines(spark: SparkSession, data_dir: str, text_dir: str | None) -> DataFrame:
    return (
        read_lines(spark, text_dir)
        if text_dir
        else read_table(spark, data_dir, "notary_lines")
    )


def _publish_lines(output: Output, parsed_df: DataFrame) -> DataFrame:
    stored_df = output.store_apart(
        notary_files.clear_parsed_raw_text(parsed_df), "reason IS NULL"
    )
    output.csv(
        notary_files.get_rejected_lines(stored_df.filter("outcome = 'rejected'")),
        "quarantine",
    )
    return stored_df


def _get_latest_delivery(run: Run) -> DataFrame:
    parsed_df = notary_files.parse_lines(run.table("notary_lines"))
    return notary_files.filter_latest_delivery(parsed_df, run.table("notary_lines"))


def _build_typed_rows(run: Run) -> DataFrame:
    base_df = (
        notary_files.to_base_schema(run.result(DELIVERY))
        if run.rules.reads_text
        else run.result(BASE_TABLE)
    )
    return notary.parse_base(base_df, run.run_date, run.rules)


def _get_settlement_base(run: Run) -> DataFrame:
    """Select the columns needed for settlement from the accepted base rows. Campaign assignment is not required."""
    accepted_df = (
        get_accepted_base_rows(run)
        if run.is_finished(CLEAN)
        else run.result(TYPED).filter("reasons IS NULL")
    )
    return accepted_df.select(
        "row_id", "protocolo", *find_existing_columns(accepted_df, ["data_extracao"])
    )


def _publish_clean(run: Run, output: Output, cleaned: DataFrame) -> DataFrame:
    campaign_metrics = {
        name: f"count_if(campanha = '{name}')"
        for name in (notary.RECENT_CAMPAIGN, notary.OLD_CAMPAIGN)
    }
    return publishing.publish_cleaned(output, cleaned, "reasons", campaign_metrics)


def _publish_system_clean(run: Run, output: Output, cleaned: DataFrame) -> DataFrame:
    rejection_metrics = {
        "key_faults": "count_if(reasons LIKE '%PARCELA%')",
        "date_faults": "count_if(reasons LIKE '%VENCIMENTO%')",
    }
    return publishing.publish_cleaned(output, cleaned, "reasons", rejection_metrics)


def _build_inclusion(run: Run) -> DataFrame:
    return notary.to_inclusion_layout(
        notary.select_principal_rows(
            run.result(PENDING), run.result(EXTRACT), run.rules
        ),
        run.rules,
    )


def _publish_inclusion(run: Run, output: Output, included: DataFrame) -> DataFrame:
    stored_df = output.store(
        included,
        count={"moved_to_special": f"count_if(campanha = '{notary.SPECIAL_CAMPAIGN}')"},
    )
    keys_by_source = {
        "included": stored_df.select("parcela"),
        "listed": run.result(_SETTLEMENT_BASE).select("protocolo"),
        "held": system_titles(run).select("parcela"),
    }
    violation_conditions = {
        "included keys are absent from the cleaned base": "included > 0 AND listed = 0",
        "included keys are in the system already": "included > 0 AND held > 0",
    }
    enforce_key_constraints(keys_by_source, violation_conditions)
    output.layout(stored_df, layouts.NOTARY_INCLUSION_LAYOUT, per=["campanha"])
    return stored_df


def _publish_codebtors(run: Run, output: Output, codebtors: DataFrame) -> DataFrame:
    stored_df = output.store(codebtors.drop("reasons", "dt_anuencia_unreadable"))
    output.csv(stored_df, "codebtors")
    return stored_df


def _build_settlement(run: Run) -> DataFrame:
    routed_df = notary.join_fee_payments(
        run.result(REMOVED_FROM_BASE), run.result(FEES), run.rules
    )
    return notary.to_settlement_layout(
        routed_df, notary.get_extraction_date(run.result(_SETTLEMENT_BASE)), run.rules
    )


def _publish_settlement(run: Run, output: Output, settlement: DataFrame) -> DataFrame:
    stored_df = output.store(
        settlement,
        ["route"],
        {"without_payment": f"count_if(route = '{notary.TO_CHECK}')"},
    )
    keys_by_source = {
        "settled": stored_df.select("numero_doc"),
        "listed": run.result(_SETTLEMENT_BASE).select("protocolo"),
        "held_open": notary.open_title_validator(run.rules)
        .keep(system_titles(run))
        .select("parcela"),
    }
    violation_conditions = {
        "settled keys are not open in the system": "settled > 0 AND held_open = 0",
        "settled keys are still in the cleaned base": "settled > 0 AND listed > 0",
    }
    enforce_key_constraints(keys_by_source, violation_conditions)
    is_paid = col("route") == notary.PAID
    output.layout(stored_df.filter(is_paid), layouts.SETTLEMENT_LAYOUT)
    output.csv(
        stored_df.filter(~is_paid)
        .select(lit(notary.NO_PAYMENT_REASON).alias("reason"), "*")
        .drop("route"),
        "to_check",
    )
    return stored_df


# Intermediate stages that publish no output.
TYPED = Stage("typed", _build_typed_rows)
_SETTLEMENT_BASE = Stage("listed", _get_settlement_base)

EXTRACT = titles_stage(NOTARY)
BASE_TABLE = Stage(
    "base",
    lambda run: notary.require_base_columns(run.ledger("notary_ledger")),
    reads_inputs=True,
)
DELIVERY = Stage(
    "delivery",
    _get_latest_delivery,
    lambda run, output, df: _publish_lines(output, df),
    reads_inputs=True,
)
SYSTEM_CLEAN = Stage(
    "system_clean",
    lambda run: notary.clean_system(run.result(EXTRACT), run.rules),
    _publish_system_clean,
    bucket="outcome",
)
CLEAN = Stage(
    "clean",
    lambda run: notary.clean_base(run.result(TYPED), run.rules),
    _publish_clean,
    bucket="outcome",
)
PENDING = Stage(
    "pending",
    lambda run: notary.find_pending_rows(
        get_accepted_base_rows(run), system_titles(run)
    ),
)
INCLUSION = Stage("inclusion", _build_inclusion, _publish_inclusion, bucket="campanha")
CODEBTORS = Stage(
    "codebtors",
    lambda run: notary.codebtors(run.result(PENDING)),
    _publish_codebtors,
    bucket="tipo_enriquecimento",
)
REMOVED_FROM_BASE = Stage(
    "departed",
    lambda run: notary.validate_for_settlement(
        system_titles(run), run.result(_SETTLEMENT_BASE), run.rules
    ),
)
SETTLEMENT = Stage("settlement", _build_settlement, _publish_settlement, bucket="route")
