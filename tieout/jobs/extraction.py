"""Jobs that extract the inputs of a reconciliation. Each also serves as a stage of the creditors' full runs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tieout.jobs.staging import Run, Stage
from tieout.plans.erp import ErpRules
from tieout.settings import DEFAULT_RUN_DATE
from tieout.sinks.output import Output
from tieout.sources import collection_system as system
from tieout.sources import notary_files, receipts
from tieout.storage import scratch_folder, store

_DEBTOR_SORT_COLUMNS = ("cpfcnpj_cliente", "vencimento")


def system_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the instalment and notary creditors' original open and settled titles, as one CSV dataset each."""
    return Run(spark, "extraction", data_dir, output_dir).execute(
        titles_stage(*system.PORTFOLIOS)
    )


def erp_system_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: ErpRules = ErpRules(),
) -> DataFrame:
    """Extract the ERP creditor's distinct titles, filtered by due date if ``rules`` sets a range."""
    return Run(spark, "extraction", data_dir, output_dir, rules=rules).execute(
        ERP_TITLES
    )


def erp_current_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Extract the ERP creditor's titles due from January 1 of last year to June 30 of next year, as of ``run_date``."""
    rules = ErpRules(
        due_from=date(run_date.year - 1, 1, 1), due_until=date(run_date.year + 1, 6, 30)
    )
    return erp_system_extract(spark, data_dir, output_dir, rules)


def litigation_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    creditors: Sequence[str] = (system.INSTALMENT, system.ERP),
) -> DataFrame:
    """Merge the debtors in litigation from the legal system and the collection system into one list per creditor."""
    litigation_df = Run(spark, "extraction", data_dir, output_dir).execute(
        litigation_stage(*creditors)
    )
    return litigation_df.drop("legal_rows", "system_rows")


def open_agreements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the ERP creditor's open agreement instalments, whose debtors are excluded from settlement."""
    return Run(spark, "extraction", data_dir, output_dir).execute(AGREEMENTS)


def receipts_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the ERP creditor's payment responses into typed receipts, and report the pages that fail to parse."""
    return Run(spark, "extraction", data_dir, output_dir).execute(RECEIPTS)


def notary_fees_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Load the notary's fee payments, adding each row's exact total and the run date as its extraction date."""
    return Run(spark, "extraction", data_dir, output_dir, run_date).execute(FEES)


def titles_stage(*creditors: str) -> Stage:
    """Build the stage that extracts the given creditors' titles."""
    portfolios = {creditor: system.PORTFOLIOS[creditor] for creditor in creditors}
    return Stage(
        "system_extract",
        lambda run: system.titles(*_load_system_tables(run), portfolios),
        _csv_publisher(partition_by=["credor"], order_by=_DEBTOR_SORT_COLUMNS),
        reads_inputs=True,
    )


def litigation_stage(*creditors: str) -> Stage:
    """Build the stage that lists the given creditors' debtors in litigation."""

    def plan(run: Run) -> DataFrame:
        return system.litigation(
            run.table("lawsuits"),
            run.table("movements"),
            run.table("persons"),
            creditors,
        )

    return Stage("litigation_list", plan, _publish_litigation, reads_inputs=True)


def _load_system_tables(run: Run) -> tuple[DataFrame, DataFrame, DataFrame]:
    return run.table("movements"), run.table("persons"), run.table("campaigns")


def _csv_publisher(**options):
    def publish(run: Run, output: Output, planned: DataFrame) -> DataFrame:
        stored_df = output.store(planned)
        output.csv(stored_df, "extract", **options)
        return stored_df

    return publish


def _publish_litigation(run: Run, output: Output, planned: DataFrame) -> DataFrame:
    metric_exprs = {name: name for name in ("legal_rows", "system_rows")}
    metric_exprs["duplicates_removed"] = "legal_rows + system_rows - 1"
    stored_df = output.store(
        planned,
        count={
            name: f"coalesce(sum({expr}), 0)" for name, expr in metric_exprs.items()
        },
    )
    output.csv(
        stored_df.drop("legal_rows", "system_rows"), "extract", partition_by=["credor"]
    )
    return stored_df


def _publish_receipts(run: Run, output: Output, planned: DataFrame) -> DataFrame:
    """Write the receipts and unreadable pages, materializing the parsed pages temporarily to avoid parsing twice."""
    with scratch_folder(run.spark) as folder:
        pages = run.result(_PAGES).selectExpr("*", "records IS NOT NULL AS readable")
        stored_pages = store(
            pages,
            f"{folder}/pages",
            ["readable"],
            {"unreadable": "count_if(NOT readable)"},
        )
        output.csv(
            stored_pages.rows.filter("NOT readable").select("page_id", "fetched_at"),
            "unreadable_pages",
        )
        stored_df = output.store(_extract_receipts(stored_pages.rows))
    output.counts.update(
        pages=stored_pages.counts["rows"],
        unreadable_pages=stored_pages.counts["unreadable"],
    )
    output.csv(stored_df, "extract")
    return stored_df


def _extract_receipts(parsed_pages: DataFrame) -> DataFrame:
    return receipts.receipts(parsed_pages).drop("fetched_at")


_PAGES = Stage(
    "pages",
    lambda run: receipts.parse_pages(run.table("receipt_pages")),
    reads_inputs=True,
)

RECEIPTS = Stage(
    "receipts",
    lambda run: _extract_receipts(run.result(_PAGES)),
    _publish_receipts,
    reads_inputs=True,
)
ERP_TITLES = Stage(
    "erp_system_extract",
    lambda run: system.extract_erp_titles(
        *_load_system_tables(run), run.rules.due_from, run.rules.due_until
    ),
    _csv_publisher(order_by=["vencimento"]),
    reads_inputs=True,
)
AGREEMENTS = Stage(
    "open_agreements",
    lambda run: system.open_agreements(*_load_system_tables(run)),
    _csv_publisher(order_by=_DEBTOR_SORT_COLUMNS),
    reads_inputs=True,
)
FEES = Stage(
    "fees",
    lambda run: notary_files.parse_fee_payments(run.table("notary_fees"), run.run_date),
    _csv_publisher(),
    reads_inputs=True,
)
