"""Debtor master records, built from the collection system and all three ledgers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    isnotnull,
    shiftright,
    struct,
    when,
)

from tieout.functions.parties import is_plausible_document, match_name
from tieout.functions.text import digits
from tieout.operators.joins import lookup_join
from tieout.operators.schema import with_pushdown_barrier, union_with_source_tag
from tieout.sinks.output import Output
from tieout.sources.ledgers import LEDGER_SPECS
from tieout.sources.tables import read_table
from tieout.storage import store


def debtor_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate debtors by tax ID, reporting duplicate registrations and debtors missing from the system.

    The master name is the one found in the most source tables, with ties broken by highest row count and then
    alphabetically. Writes the master table and ``merges``, which maps each duplicate registration to the surviving one.
    """
    persons = read_table(spark, data_dir, "persons")
    # Source tables are tracked in a bitmask, with the collection system as the lowest bit.
    sources = [
        persons.select("cpfcnpj_cliente", "nome_razao_social", "person_id").toDF(
            "document", "name", "person_id"
        )
    ]
    for ledger in LEDGER_SPECS.values():
        sources.append(
            ledger.read(spark, data_dir)
            .select(ledger.document, ledger.name)
            .toDF("document", "name")
        )
    records = union_with_source_tag(
        {2**bit: df for bit, df in enumerate(sources)}, "tables"
    )

    output = Output(spark, output_dir, "debtor_master")
    masters = output.store(
        _build_master_records(records),
        count={"unregistered": "count_if(registrations = 0)"},
    )
    merge_targets = masters.filter("registrations > 1").select(
        "document", col("person_id").alias("merged_into")
    )
    registered = persons.select(
        "person_id", digits("cpfcnpj_cliente").alias("document")
    )
    duplicates = lookup_join(registered, merge_targets, ["document"], "inner").filter(
        "person_id != merged_into"
    )
    merges = store(duplicates.drop("document"), f"{output.folder}/merges")
    output.report(merges=merges.counts["rows"])
    return masters


def _build_master_records(records: DataFrame) -> DataFrame:
    merge_aggs = [
        F.min("person_id").alias("person_id"),
        bit_or("tables").alias("tables"),
    ]
    # The same raw document and name repeat on each of a debtor's titles, so aggregate before parsing.
    count_aggs = count("person_id").alias("registrations"), count("*").alias("mentions")
    variants = records.groupBy("document", "name").agg(*merge_aggs, *count_aggs)
    variants = with_pushdown_barrier(variants, document=digits("document")).filter(
        is_plausible_document("document")
    )

    merge_aggs.append(F.sum("registrations").alias("registrations"))
    names = variants.withColumn("name", match_name("name")).groupBy("document", "name")
    names = names.agg(*merge_aggs, F.sum("mentions").alias("mentions"))
    name_sort_key = when(
        isnotnull("name"), struct(-bit_count("tables"), -col("mentions"), "name")
    )
    name_aggs = F.min(name_sort_key)["name"].alias("master_name"), count("name").alias(
        "name_variants"
    )
    creditor_count = bit_count(shiftright("tables", 1)).alias("creditors")
    debtors = names.groupBy("document").agg(*merge_aggs, *name_aggs)
    return debtors.select(
        "document",
        "person_id",
        "registrations",
        creditor_count,
        "master_name",
        "name_variants",
    )
