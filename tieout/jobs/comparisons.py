"""Jobs that compare the creditors' raw ledgers with the collection system, before any cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc_nulls_last, isnotnull, lower

from tieout.errors import require_choice
from tieout.functions.keys import HYPHENATED_KEY_PATTERN
from tieout.functions.text import digits, matches_pattern, tidy
from tieout.operators.dedup import first_per_key
from tieout.operators.joins import (
    count_keys_by_side,
    select_distinct_keys,
    lookup_join,
    without_keys,
)
from tieout.operators.quality import (
    summarise_key_integrity,
    count_presence_mismatches,
    random_sample,
)
from tieout.operators.routing import either
from tieout.operators.schema import require_columns, union_with_source_tag
from tieout.operators.validators import normalise_for_comparison, terms
from tieout.plans import erp
from tieout.settings import DEFAULT_SEED
from tieout.sinks.output import Output
from tieout.sources import collection_system as system
from tieout.sources.collection_system import (
    CREDITORS,
    ERP,
    INSTALMENT,
    NOTARY,
    filter_by_creditor,
)
from tieout.sources.ledgers import LEDGER_SPECS
from tieout.sources.tables import read_table

SIDES = ("client_only", "system_only", "both")

# Outcomes of the row count comparison between a ledger and the system.
SAME_SIZE = "TAMANHOS_IGUAIS"
OTHER_SIZE = "TAMANHOS_DIFERENTES"


def generic_diff(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sides: Sequence[str] = SIDES,
) -> DataFrame:
    """Classify each creditor's keys (case-insensitive) as ledger-only, system-only or both, with counts per side."""
    for side in sides:
        require_choice("side", side, SIDES)
    ledgers = {
        creditor: spec.read(spark, data_dir) for creditor, spec in LEDGER_SPECS.items()
    }
    ledgers[ERP] = terms("tipo_pagto", exclude=erp.RULES.excluded_types).keep(
        ledgers[ERP]
    )
    client_df = union_with_source_tag(
        {name: LEDGER_SPECS[name].keys(df) for name, df in ledgers.items()}, "credor"
    )
    client_df = client_df.select("credor", lower("key"))
    system_df = filter_by_creditor(
        read_table(spark, data_dir, "movements"), *CREDITORS
    ).select("credor", lower(tidy("parcela")))
    key_counts = count_keys_by_side(
        {"client_rows": client_df, "system_rows": system_df}, ["credor", "title_key"]
    )
    side = "if(system_rows = 0, 'client_only', if(client_rows = 0, 'system_only', 'both')) AS side"
    diff_df = key_counts.selectExpr(
        "credor", "title_key", side, "client_rows", "system_rows"
    )
    filtered_df = diff_df.filter(isnotnull("title_key") & col("side").isin(*sides))
    return Output(spark, output_dir, "key_differences").store(filtered_df, ["side"])


def null_safe_difference(
    spark: SparkSession, data_dir: str, creditor: str = NOTARY
) -> DataFrame:
    """Return the raw rows on each side with no matching key on the other. Null keys match each other."""
    spec = LEDGER_SPECS[creditor]
    client_df = require_columns(
        spec.read(spark, data_dir), spec.key_columns, "the ledger"
    )
    client_df = client_df.select(
        col("row_id").alias("source_id"), spec.title_key().alias("title_key")
    )
    system_df = filter_by_creditor(read_table(spark, data_dir, "movements"), creditor)
    system_df = system_df.select(
        col("movement_id").alias("source_id"), tidy("parcela").alias("title_key")
    )

    def anti_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return without_keys(
            left_df,
            "title_key",
            select_distinct_keys(right_df, "title_key", keep_null=True),
        )

    return union_with_source_tag(
        {
            "client": anti_join(client_df, system_df),
            "system": anti_join(system_df, client_df),
        },
        "side",
    )


def latest_status_lookup(
    spark: SparkSession, data_dir: str, creditor: str = INSTALMENT
) -> DataFrame:
    """Join each ledger row to its system status, using the most recently settled record when a key has duplicates."""
    system_df = filter_by_creditor(
        read_table(spark, data_dir, "movements"), creditor
    ).filter(system.is_open_or_settled())
    system_df = system_df.withColumns(
        {"title_key": tidy("parcela"), "system_status": system.status_name()}
    )
    system_df = system_df.select(
        "title_key", "movement_id", "system_status", "dt_baixa"
    )
    latest = first_per_key(
        system_df, ["title_key"], [desc_nulls_last("dt_baixa"), "movement_id"]
    )
    spec = LEDGER_SPECS[creditor]
    titles = spec.read(spark, data_dir).select(
        "row_id", spec.title_key().alias("title_key")
    )
    return lookup_join(
        titles, latest.filter("title_key IS NOT NULL"), ["title_key"]
    ).fillna({"system_status": ""})


def integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw ledger's rows, duplicate keys and null keys, and compare its row count with the system's."""
    summaries = {
        creditor: summarise_key_integrity(spec.read(spark, data_dir), spec.key_columns)
        for creditor, spec in LEDGER_SPECS.items()
    }
    system_df = filter_by_creditor(
        read_table(spark, data_dir, "movements"), *CREDITORS
    ).filter(system.is_open_or_settled())
    system_counts = system_df.groupBy("credor").agg(count("*").alias("system_rows"))
    metrics = (
        union_with_source_tag(summaries, "credor")
        .unionByName(system_counts, allowMissingColumns=True)
        .fillna(0)
    )
    totals = metrics.groupBy("credor").sum().toDF(*metrics.columns)
    return totals.withColumn(
        "size_check", either("row_count = system_rows", SAME_SIZE, OTHER_SIZE)
    )


def presence_checklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count presence mismatches for the system's notary titles: open belong in the ledger, settled in the fees."""
    expected_presence = filter_by_creditor(
        read_table(spark, data_dir, "movements"), NOTARY
    ).select(
        normalise_for_comparison("parcela").alias("key"),
        system.is_open().alias("in_a"),
        (col("status") == system.SETTLED_CODE).alias("in_b"),
    )
    ledger_keys = read_table(spark, data_dir, "notary_ledger").select(
        normalise_for_comparison("protocolo")
    )
    fee_keys = read_table(spark, data_dir, "notary_fees").select(digits("protocolo"))
    return count_presence_mismatches(expected_presence, ledger_keys, fee_keys)


def key_quality_sample(
    spark: SparkSession, data_dir: str, size: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly sample the instalment creditor's system titles and validate their key format."""
    titles = filter_by_creditor(read_table(spark, data_dir, "movements"), INSTALMENT)
    sample_df = random_sample(
        titles.select("movement_id", "parcela", "vencimento"), "movement_id", size, seed
    )
    key = tidy("parcela")
    return sample_df.withColumns(
        {
            "parcela": key,
            "key_ok": matches_pattern(key, HYPHENATED_KEY_PATTERN),
            "total": titles.agg(count("*")).scalar(),
        }
    )
