"""Portfolio reports on outstanding debt, ageing and recovery."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    months_between,
    sequence,
    to_date,
    trunc,
    when,
)

from tieout.functions.amounts import MONEY_TOTAL_TYPE, null_to_zero, total
from tieout.functions.dates import age_days, parse_date
from tieout.functions.parties import is_full_document
from tieout.functions.text import digits, tidy
from tieout.jobs import erp
from tieout.jobs.extraction import RECEIPTS
from tieout.jobs.staging import Run
from tieout.operators.ageing import age_band, summarise_debtor_ageing
from tieout.operators.dedup import top_n_per_key
from tieout.operators.joins import flag_keys, lookup_join
from tieout.operators.validators import terms
from tieout.plans.erp import ErpRules
from tieout.plans.instalment import InstalmentRules
from tieout.settings import DEFAULT_RUN_DATE
from tieout.sources.collection_system import SETTLED_CODE, is_open
from tieout.sources.tables import read_table


def debtor_ageing(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    rules: InstalmentRules = InstalmentRules(),
) -> DataFrame:
    """Report each debtor's oldest open debt in the instalment ledger and the outcome of the ageing filter."""
    unpaid = terms("status_titulo", rules.open_statuses).keep(
        read_table(spark, data_dir, "instalment_ledger")
    )
    titles = unpaid.select(
        tidy("cpfcnpj_cliente").alias("cpfcnpj_cliente"),
        parse_date("vencimento").alias("due"),
    )
    titles = titles.filter("cpfcnpj_cliente IS NOT NULL")
    return summarise_debtor_ageing(
        titles, "cpfcnpj_cliente", "due", rules.min_age_days, run_date
    )


def debtor_exposure(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report each debtor's open debt across all creditors, with its age and blocklist and lawsuit flags."""
    open_balances = (
        read_table(spark, data_dir, "movements")
        .filter(is_open())
        .groupBy("person_id", "credor")
        .agg(
            count("*").alias("titles"),
            F.sum("valor").alias("owed"),
            F.sum(when(col("vencimento") < run_date, col("valor"))).alias("overdue"),
            F.min("vencimento").alias("earliest_due"),
        )
    )
    debtors = (
        open_balances.join(_person_documents(spark, data_dir), "person_id")
        .groupBy("document")
        .agg(
            F.sum("titles").alias("titles"),
            count_distinct("credor").alias("creditors"),
            total("owed").alias("open_amount"),
            total("overdue").alias("overdue_amount"),
            age_days(F.min("earliest_due"), run_date).alias("oldest_age"),
        )
    )
    blocked, sued = (
        read_table(spark, data_dir, name).select(digits("cpf_cnpj"))
        for name in ("blocklist", "lawsuits")
    )
    return flag_keys(debtors, "document", blocked=blocked, sued=sued)


def ageing_report(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report open titles, distinct debtors and amounts by creditor and age band, with subtotals and a grand total."""
    creditor = coalesce("credor", lit("UNKNOWN"))
    band = age_band("vencimento", run_date)
    # Pre-aggregate by debtor so the cube does not expand every title into four rows.
    debtors = (
        read_table(spark, data_dir, "movements")
        .filter(is_open())
        .groupBy(creditor.alias("credor"), band.alias("band"), "person_id")
        .agg(count("*").alias("titles"), F.sum("valor").alias("amount"))
    )
    cells = debtors.cube("credor", "band").agg(
        F.sum("titles").alias("titles"),
        count_distinct("person_id").alias("debtors"),
        total("amount").alias("amount"),
    )
    # A cube over empty input has no grand total row, so union in a row of zeros.
    cells = cells.unionByName(
        spark.sql("SELECT 0L AS titles, 0L AS debtors"), allowMissingColumns=True
    )
    report = cells.groupBy("credor", "band").agg(
        F.sum("titles"), F.sum("debtors"), total("amount")
    )
    report = report.toDF(*cells.columns)
    grain = "if(credor IS NULL, if(band IS NULL, 'total', 'band'), if(band IS NULL, 'credor', 'cell')) AS grain"
    return report.selectExpr(grain, "*").fillna("ALL")


def top_debtors(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    top_n: int = 20,
) -> DataFrame:
    """Rank each campaign's top debtors by overdue amount, with their share of the campaign's overdue total."""
    movements = read_table(spark, data_dir, "movements").filter(
        "campanha_cod IS NOT NULL AND valor > 0"
    )
    debtors = (
        movements.filter(is_open() & (col("vencimento") < run_date))
        .groupBy("campanha_cod", "person_id")
        .agg(count("*").alias("titles"), F.sum("valor").alias("amount"))
        .join(_person_documents(spark, data_dir), "person_id")
    )
    # The campaign total is a row with a null document. It sorts first, so one ranking keeps it and the top debtors.
    totals = debtors.groupingSets(
        [["campanha_cod", "document"], ["campanha_cod"]], "campanha_cod", "document"
    ).agg(F.sum("titles").alias("titles"), total("amount").alias("amount"))
    ranked = top_n_per_key(
        totals,
        ["campanha_cod"],
        [desc("amount"), asc_nulls_first("document")],
        top_n + 1,
    )
    share = (
        "double(amount) / double(max(amount) OVER (PARTITION BY campanha_cod)) AS share"
    )
    report = ranked.selectExpr(
        "campanha_cod", "place - 1 AS place", "document", "titles", "amount", share
    )
    return report.filter("place > 0")


def recovery_cohorts(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    months: int = 12,
) -> DataFrame:
    """Report cumulative month-end recovery for each monthly cohort of newly placed debt."""
    cohort_month = trunc(to_date("criado_em"), "month")
    delay = months_between(trunc("dt_baixa", "month"), cohort_month).cast("int")
    totals_by_delay = (
        read_table(spark, data_dir, "movements")
        .filter("credor IS NOT NULL AND criado_em IS NOT NULL AND valor > 0")
        .withColumns(
            {
                "cohort_month": cohort_month,
                "delay": when(col("status") == SETTLED_CODE, delay),
            }
        )
        .groupBy("credor", "cohort_month", "delay")
        .agg(count("*").alias("titles"), F.sum("valor").alias("amount"))
    )
    cohorts = (
        totals_by_delay.withColumn(
            "months_after", explode(sequence(lit(0), lit(months)))
        )
        .filter(add_months("cohort_month", "months_after") <= run_date)
        .groupBy("credor", "cohort_month", "months_after")
        .agg(
            F.sum("titles").alias("titles"),
            total("amount").alias("placed_amount"),
            expr("sum(if(delay <= months_after, titles, 0)) AS settled_titles"),
            total(expr("if(delay <= months_after, amount, NULL)")).alias(
                "settled_amount"
            ),
        )
    )
    return cohorts.selectExpr(
        "*", "double(settled_amount) / double(placed_amount) AS recovery_rate"
    )


def receipt_balances(
    spark: SparkSession, data_dir: str, rules: ErpRules = ErpRules()
) -> DataFrame:
    """Sum receipts per ERP creditor title and classify each title as unpaid, partially paid, paid or overpaid."""
    run = Run(spark, erp.NAME, data_dir, rules=rules)
    payments = (
        run.result(RECEIPTS)
        .filter("valor_recebido IS NOT NULL")
        .groupBy("title_key")
        .agg(
            count("*").alias("receipts"),
            total("valor_recebido").alias("received"),
            F.max("data_recebimento").alias("last_received"),
        )
    )
    titles = lookup_join(
        erp.system_titles(run).select("title_key", "valor"), payments, ["title_key"]
    )
    balances = titles.fillna({"receipts": 0}).withColumns(
        {
            "received": null_to_zero("received"),
            "balance": (col("valor") - null_to_zero("received")).cast(MONEY_TOTAL_TYPE),
        }
    )
    state = "CASE WHEN receipts = 0 THEN 'unpaid' WHEN balance > 0 THEN 'partial' WHEN balance = 0 THEN 'paid'"
    return balances.selectExpr("*", f"{state} ELSE 'overpaid' END AS payment_state")


def _person_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the persons that have a full-length tax number. One debtor may have several person IDs."""
    persons = read_table(spark, data_dir, "persons").select(
        "person_id", digits("cpfcnpj_cliente").alias("document")
    )
    return persons.filter(is_full_document("document"))
