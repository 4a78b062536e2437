"""Field comparison of key-matched titles, and fuzzy matching of rows with an invalid key or document."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, struct, unix_date

from tieout.functions.amounts import to_cents
from tieout.functions.parties import is_full_document, match_name
from tieout.functions.text import digits
from tieout.jobs import instalment
from tieout.jobs.staging import Run
from tieout.operators.joins import lookup_join, without_keys
from tieout.operators.proximity import find_nearest_within_tolerance
from tieout.operators.similarity import find_similar_names
from tieout.plans.instalment import BLANK_KEY, MALFORMED_KEY, RULES
from tieout.sources.tables import read_table
from tieout.storage import materialize


def field_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles present in both the ledger and the system whose debtor, due date or amount differs."""
    run = Run(spark, instalment.NAME, data_dir, rules=RULES)
    fields = struct(digits("cpfcnpj_cliente").alias("document"), "vencimento", "valor")
    ledger = run.result(instalment.VALID).select(
        "title_key", "row_id", fields.alias("stated")
    )
    system = instalment.system_titles(run).select(
        expr("parcela AS title_key"), "movement_id", fields.alias("held")
    )
    return (
        lookup_join(ledger, system, ["title_key"], "inner")
        .filter("NOT stated <=> held")
        .selectExpr(
            "title_key",
            "row_id",
            "movement_id",
            "NOT stated.document <=> held.document AS document_differs",
            "NOT stated.vencimento <=> held.vencimento AS due_differs",
            "NOT stated.valor <=> held.valor AS amount_differs",
            "datediff(held.vencimento, stated.vencimento) AS day_gap",
            "held.valor - stated.valor AS amount_gap",
        )
    )


def rejected_key_rematch(
    spark: SparkSession,
    data_dir: str,
    max_days: int = 31,
    max_amount: Decimal = Decimal("50.00"),
) -> DataFrame:
    """Suggest a key for system titles with a blank or malformed one, to avoid inserting duplicates.

    Candidates are the same debtor's ledger titles missing from the system, within the due date and amount tolerances.
    """
    run = Run(spark, instalment.NAME, data_dir, rules=RULES)
    run.keep(
        instalment.SYSTEM_CLEAN,
        ("movement_id", "reason", "parcela", "cpfcnpj_cliente", "vencimento", "valor"),
    )
    rejected = run.result(instalment.SYSTEM_CLEAN).filter(
        col("reason").isin(BLANK_KEY, MALFORMED_KEY)
    )
    unmatched = without_keys(
        run.result(instalment.VALID), "title_key", run.result(instalment.SYSTEM_KEYS)
    )
    candidates = materialize(
        unmatched.select(*_position(), struct("row_id", "title_key").alias("choice"))
    )
    probes = rejected.select("movement_id", *_position())
    return find_nearest_within_tolerance(
        probes, candidates, max_days, int(max_amount * 100)
    ).selectExpr(
        "movement_id",
        "candidates",
        "nearest.choice.title_key AS proposed_key",
        "nearest.day_gap + nearest.cents_gap <=> 0 AS exact_match",
    )


def approx_name_match(
    spark: SparkSession, data_dir: str, min_length: int = 12
) -> DataFrame:
    """Suggest system debtors for ledger rows without a valid document, matching names within an edit distance of 2."""

    def prepare_names(df: DataFrame, id_column: str, name_alias: str) -> DataFrame:
        names = df.select(id_column, match_name("nome_razao_social").alias(name_alias))
        return materialize(names.filter(length(name_alias) >= min_length))

    ledger = read_table(spark, data_dir, "instalment_ledger")
    unidentified = prepare_names(
        ledger.filter(~is_full_document(digits("cpfcnpj_cliente"))), "row_id", "probe"
    )
    persons = prepare_names(
        read_table(spark, data_dir, "persons"), "person_id", "indexed"
    )
    pairs = find_similar_names(unidentified.select("probe"), persons.select("indexed"))
    matches = lookup_join(
        lookup_join(unidentified, pairs, ["probe"], "inner"),
        persons,
        ["indexed"],
        "inner",
    )
    return matches.select("row_id", "person_id", "distance")


def _position() -> list[Column]:
    day = unix_date("vencimento")
    cents = to_cents("valor")
    return [
        digits("cpfcnpj_cliente").alias("group"),
        day.alias("day"),
        cents.alias("cents"),
    ]
