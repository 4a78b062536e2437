"""Reconciliation of open balances between each creditor's ledger and the collection system."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when

from tieout.errors import ConsistencyCheckError
from tieout.functions.amounts import null_to_zero, parse_amount, total
from tieout.functions.text import ColumnOrName, is_true
from tieout.jobs import erp, instalment, notary
from tieout.jobs.all_creditors import AgencyRules
from tieout.jobs.staging import Run
from tieout.operators.dedup import first_per_key
from tieout.operators.joins import lookup_join
from tieout.operators.schema import union_with_source_tag
from tieout.operators.validators import has_term
from tieout.plans.notary import principal_sort_key
from tieout.sinks.output import Output
from tieout.sources.collection_system import ERP, INSTALMENT, NOTARY, OPEN
from tieout.storage import materialize, scratch_folder

_SIDES = ("ledger", "system")

# ledger_open and system_open are null when that side has no open title for the key.
_CAUSE_EXPR = """CASE
    WHEN NOT is_accepted THEN 'system_rejected'
    WHEN ledger_open = system_open THEN 'agreed'
    WHEN ledger_open != system_open THEN 'amount_differs'
    WHEN side = 'ledger' THEN if(in_system, 'closed_in_system', 'missing_in_system')
    ELSE if(in_ledger, 'closed_in_ledger', 'missing_in_ledger') END"""


def balance_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: AgencyRules = AgencyRules(),
) -> DataFrame:
    """Break down the open balance difference between each creditor and the collection system by cause.

    Each open title on either side gets one cause: the amounts for its key match or differ, it is closed or missing
    on the other side, or the system row was rejected. Titles are written partitioned by creditor and cause. The job
    fails if the per-cause totals do not add up to each side's open balance.
    """
    with scratch_folder(spark) as folder:
        titles = materialize(_titles(spark, data_dir, rules), folder)
        output = Output(spark, output_dir, "balance_reconciliation")
        classified = output.store(classify_open_titles(titles), ["credor", "cause"])
        cause_totals = materialize(
            classified.groupBy("credor", "cause").agg(*_balance_aggregates())
        )
        expected = (
            titles.filter("is_open").groupBy("credor").agg(*_balance_aggregates())
        )
        actual = cause_totals.groupBy("credor").agg(
            *(F.sum(name).alias(name) for name in expected.columns[1:])
        )
        if sorted(actual.collect()) != sorted(expected.collect()):
            raise ConsistencyCheckError("the causes do not add up to the open balances")
    return cause_totals.withColumn(
        "difference", expr("CAST(ledger_amount - system_amount AS DECIMAL(28, 2))")
    )


def classify_open_titles(titles: DataFrame) -> DataFrame:
    """Assign a ``cause`` to each open title by comparing the ledger and system aggregates for its key."""
    aggregates = []
    for side in _SIDES:
        aggregates.append(expr(f"bool_or(side = '{side}') AS in_{side}"))
        aggregates.append(
            expr(
                f"sum(amount) FILTER (WHERE side = '{side}' AND is_open) AS {side}_open"
            )
        )
    key_summary = (
        titles.filter("is_accepted").groupBy("credor", "title_key").agg(*aggregates)
    )
    enriched = lookup_join(
        titles.filter("is_open"), key_summary, ["credor", "title_key"]
    )
    return enriched.selectExpr(
        "credor", f"{_CAUSE_EXPR} AS cause", "title_key", "side", "amount"
    )


def _balance_aggregates() -> list[Column]:
    counts = [count_if(col("side") == side).alias(f"{side}_titles") for side in _SIDES]
    return counts + [
        total(when(col("side") == side, col("amount"))).alias(f"{side}_amount")
        for side in _SIDES
    ]


def _titles(spark: SparkSession, data_dir: str, rules: AgencyRules) -> DataFrame:
    """Union valid ledger titles with all extracted system rows, open or not. Ledger protests are deduplicated."""

    def normalise(
        df: DataFrame,
        key: str,
        amount: ColumnOrName,
        is_open: Column,
        is_accepted: str = "true",
    ) -> DataFrame:
        columns = (
            key,
            null_to_zero(amount),
            is_true(is_open),
            is_true(expr(is_accepted)),
        )
        return df.select(*columns).toDF("title_key", "amount", "is_open", "is_accepted")

    instalment_run = Run(spark, instalment.NAME, data_dir, rules=rules.instalment)
    erp_run = Run(spark, erp.NAME, data_dir, rules=rules.erp)
    notary_run = Run(spark, notary.NAME, data_dir, rules=rules.notary)
    valid_protests = notary_run.result(notary.TYPED).filter(
        "reasons IS NULL AND protocolo IS NOT NULL"
    )
    principals = first_per_key(valid_protests, ["protocolo"], [principal_sort_key()])
    is_instalment_open = has_term("status_titulo", rules.instalment.open_statuses)
    is_erp_open = has_term("dsc_sit_venda", rules.erp.open_statuses)
    ledgers = {
        INSTALMENT: normalise(
            instalment_run.result(instalment.VALID),
            "title_key",
            "valor",
            is_instalment_open,
        ),
        ERP: normalise(
            erp.ledger_titles(erp_run),
            "title_key",
            parse_amount("valor_parcela"),
            is_erp_open,
        ),
        NOTARY: normalise(principals, "protocolo", parse_amount("custas"), lit(True)),
    }
    is_open = col("status_titulo") == OPEN
    system = {
        INSTALMENT: normalise(
            instalment_run.result(instalment.SYSTEM_CLEAN),
            "parcela",
            "valor",
            is_open,
            "reason IS NULL",
        ),
        ERP: normalise(
            erp_run.result(erp.SYSTEM_CLEAN), "title_key", "valor", is_open, "accepted"
        ),
        NOTARY: normalise(
            notary_run.result(notary.SYSTEM_CLEAN),
            "parcela",
            "valor",
            is_open,
            "reasons IS NULL",
        ),
    }
    return union_with_source_tag(
        {
            "ledger": union_with_source_tag(ledgers, "credor"),
            "system": union_with_source_tag(system, "credor"),
        },
        "side",
    )
