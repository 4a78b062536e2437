"""Approximate aggregations using sketches: mergeable, bounded-size summaries built in a single pass."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_estimate,
    year,
)

from tieout.functions.dates import age_days
from tieout.functions.text import digits, tidy
from tieout.operators.quality import labels
from tieout.operators.schema import union_with_source_tag
from tieout.settings import DEFAULT_RUN_DATE
from tieout.sinks.output import Output
from tieout.sources.collection_system import CREDITORS, is_open, filter_by_creditor
from tieout.sources.ledgers import LEDGER_SPECS
from tieout.sources.tables import read_table

# Log2 of the sketch size. 2**14 entries give a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def approx_portfolio_debtors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct debtors per creditor and year, rolling up totals from the stored yearly HLL sketches."""
    movements = read_table(spark, data_dir, "movements").filter(
        "credor IS NOT NULL AND criado_em IS NOT NULL"
    )
    persons = read_table(spark, data_dir, "persons").select(
        "person_id", digits("cpfcnpj_cliente").alias("document")
    )
    yearly_sketches = (
        movements.groupBy(
            "credor", year("criado_em").alias("created_year"), "person_id"
        )
        .agg(count("*").alias("titles"))
        .join(persons.filter("document IS NOT NULL"), "person_id")
        .groupBy("credor", "created_year")
        .agg(
            F.sum("titles").alias("titles"),
            hll_sketch_agg("document", _SKETCH_BITS).alias("sketch"),
        )
    )
    return rollup_debtor_sketches(
        Output(spark, output_dir, "debtor_sketches").store(yearly_sketches)
    )


def rollup_debtor_sketches(yearly_sketches: DataFrame) -> DataFrame:
    """Roll up the yearly sketches into title counts and debtor estimates at year, creditor and total grain."""
    debtor_count = hll_sketch_estimate(hll_union_agg("sketch"))
    grains = {"year": ["credor", "created_year"], "credor": ["credor"], "total": []}
    rollups = {
        grain: yearly_sketches.groupBy(*keys).agg(
            F.sum("titles").alias("titles"), debtor_count.alias("debtors")
        )
        for grain, keys in grains.items()
    }
    return union_with_source_tag(rollups, "grain").fillna("ALL").fillna(0)


def approx_overdue_quantiles(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    levels: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of the age and amount of overdue titles per campaign, to help set ageing limits."""
    movements = read_table(spark, data_dir, "movements").filter(
        "campanha_cod IS NOT NULL AND valor IS NOT NULL"
    )
    fractions = [level / 100 for level in levels]
    campaigns = (
        movements.filter(is_open() & (col("vencimento") < run_date))
        .groupBy("campanha_cod")
        .agg(
            lit(list(levels)).alias("level_percent"),
            count("*").alias("titles"),
            percentile_approx(
                age_days("vencimento", run_date), fractions, _QUANTILE_ACCURACY
            ).alias("age_days"),
            percentile_approx("valor", fractions, _QUANTILE_ACCURACY).alias("valor"),
        )
    )
    quantiles = campaigns.select(
        "campanha_cod",
        "titles",
        inline(arrays_zip("level_percent", "age_days", "valor")),
    )
    return quantiles.select(*campaigns.columns)


def approx_ledger_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate key overlap between each ledger and the system, to detect a wrong or partial delivery before a run."""
    ledger_keys = {
        name: ledger.keys(ledger.read(spark, data_dir))
        for name, ledger in LEDGER_SPECS.items()
    }
    movements = filter_by_creditor(read_table(spark, data_dir, "movements"), *CREDITORS)
    sides = {
        "client": union_with_source_tag(ledger_keys, "credor"),
        "system": movements.select("credor", tidy("parcela").alias("key")),
        "label": labels(spark, "credor", CREDITORS),
    }
    sketches = (
        union_with_source_tag(sides, "side")
        .groupBy("credor")
        .agg(
            expr("count_if(side = 'client') AS client_rows"),
            expr(
                f"theta_sketch_agg(if(side = 'client', key, NULL), {_SKETCH_BITS}) AS client"
            ),
            expr(
                f"theta_sketch_agg(if(side = 'system', key, NULL), {_SKETCH_BITS}) AS held"
            ),
        )
    )
    client_keys = theta_sketch_estimate("client")
    system_keys = theta_sketch_estimate("held")
    shared_keys = least(
        theta_sketch_estimate(theta_intersection("client", "held")),
        client_keys,
        system_keys,
    )
    estimates = {
        "client_keys": client_keys,
        "system_keys": system_keys,
        "shared_keys": shared_keys,
    }
    return sketches.withColumns(estimates).drop("client", "held")
