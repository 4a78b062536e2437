"""Graph analysis of debtors connected by shared protests or shared contacts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lower

from tieout.functions.parties import is_full_document, is_plausible_document
from tieout.functions.text import digits, tidy
from tieout.operators.contacts import extract_contacts, phone_columns
from tieout.operators.graph import find_connected_components, find_nearest_sources
from tieout.operators.joins import select_distinct_keys, with_keys
from tieout.operators.schema import (
    with_pushdown_barrier,
    union_with_source_tag,
    clean_string_columns,
)
from tieout.sources.collection_system import ERP, INSTALMENT
from tieout.sources.ledgers import LEDGER_SPECS, LedgerSpec
from tieout.sources.tables import read_table
from tieout.storage import materialize, scratch_folder


def codebtor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of debtors linked, directly or transitively, by shared protests."""
    protests = read_table(spark, data_dir, "notary_ledger").select(
        digits("cpf_cnpj"), tidy("protocolo")
    )
    edges = (
        protests.toDF("member", "tie")
        .filter(is_plausible_document("member") & isnotnull("tie"))
        .distinct()
    )
    return find_connected_components(edges).toDF(
        "document", "group_id", "group_size", "group_protocols"
    )


def litigation_reach(
    spark: SparkSession, data_dir: str, max_holders: int = 10
) -> DataFrame:
    """Find debtors reachable from a sued debtor through shared phones or emails, with the shortest hop count.

    Contacts shared by more than ``max_holders`` debtors are treated as placeholders (e.g. a sales office) and ignored.
    """
    with scratch_folder(spark) as folder:
        ledger_contacts = {
            name: _debtor_contacts(spark, data_dir, LEDGER_SPECS[name])
            for name in (INSTALMENT, ERP)
        }
        debtors = materialize(union_with_source_tag(ledger_contacts, "credor"), folder)
        valid_contacts = extract_contacts(debtors, ["member"]).survivors
        edges = valid_contacts.select(
            "member", lower("contact").alias("tie")
        ).distinct()
        shared_contacts = (
            edges.groupBy("tie")
            .count()
            .filter(col("count").between(2, max_holders))
            .select("tie")
        )

        defendants = select_distinct_keys(
            read_table(spark, data_dir, "lawsuits"), digits("cpf_cnpj")
        )
        sued_debtors = with_keys(
            debtors.select("member").distinct(), "member", defendants
        )
        reachable = find_nearest_sources(
            materialize(with_keys(edges, "tie", shared_contacts), folder), sued_debtors
        )
    return reachable.toDF("document", "hops", "nearest_sued")


def _debtor_contacts(
    spark: SparkSession, data_dir: str, ledger: LedgerSpec
) -> DataFrame:
    """Return contact columns per debtor (``member``), deduplicated before parsing as they repeat on every title."""
    df = ledger.read(spark, data_dir)
    contacts = df.select(
        col(ledger.document).alias("member"), *phone_columns(df), "email"
    ).distinct()
    debtors = with_pushdown_barrier(
        clean_string_columns(contacts, leave=["member"]), member=digits("member")
    )
    return debtors.filter(is_full_document("member"))
