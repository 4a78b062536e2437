"""A persistent copy of the system ledger that each run reconciles against and then updates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from tieout.operators.joins import lookup_join
from tieout.operators.screening import apply_validators
from tieout.operators.validators import terms
from tieout.plans import instalment
from tieout.plans.deliveries import RECORD_ORDER
from tieout.plans.instalment import InstalmentRules
from tieout.sources.archives import SNAPSHOT_FORMAT
from tieout.sources.collection_system import OPEN, SETTLED

KEY_COLUMN = "parcela"
TITLE_SCHEMA = (
    "parcela string, cpfcnpj_cliente string, vencimento date, valor decimal(18,2)"
)
# ``delivered`` is true once the title has appeared in any delivery; ``action`` is the last run's action on it.
LEDGER_SCHEMA = (
    f"{TITLE_SCHEMA}, status_titulo string, delivered boolean, action string"
)

_VALUE_COLUMNS = ("cpfcnpj_cliente", "vencimento", "valor")
_RECENCY_EXPR = "struct(sent_at, archive_id)"


def build_initial_ledger(system_df: DataFrame) -> DataFrame:
    """Build the initial ledger from the system's accepted titles."""
    return system_df.selectExpr(
        KEY_COLUMN,
        *_VALUE_COLUMNS,
        "status_titulo",
        "false AS delivered",
        "string(NULL) AS action",
    )


def filter_newer_archives(archives_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return the archives that are newer than their feed's latest archive in ``records_df``."""
    return (
        lookup_join(archives_df, _latest_archive_per_feed(records_df), ["feed"])
        .filter(f"newest IS NULL OR {_RECENCY_EXPR} > newest")
        .drop("newest")
    )


def get_latest_snapshots(records_df: DataFrame) -> DataFrame:
    """Return the records from each feed's latest archive."""
    return (
        lookup_join(records_df, _latest_archive_per_feed(records_df), ["feed"])
        .filter(f"{_RECENCY_EXPR} = newest")
        .drop("newest")
    )


def get_delivered_titles(records_df: DataFrame, rules: InstalmentRules) -> DataFrame:
    """Parse all feed snapshots as a single ledger and return its valid titles."""
    ledger_df = records_df.select(
        struct("archive_id", *RECORD_ORDER).alias("row_id"), *SNAPSHOT_FORMAT.columns
    )
    return instalment.get_valid_titles(
        instalment.parse_ledger(ledger_df, rules)
    ).select(*instalment.DECISION_COLUMNS, "valor")


def reconcile_ledger(
    ledger_df: DataFrame,
    titles_df: DataFrame,
    blocked_df: DataFrame,
    run_date: date,
    rules: InstalmentRules,
) -> DataFrame:
    """Return the updated ledger with this run's ``action`` for each title, including ``handed_back`` titles.

    A single full outer join computes all three actions without shuffling the bucketed ledger. The feeds cover only a
    subset of titles, so a title that has never appeared in a delivery is not marked ``handed_back``.
    """
    validated_df = instalment.validate_eligibility(
        titles_df, blocked_df, run_date, rules
    ).verdicts
    validated_df = apply_validators(
        validated_df.withColumnRenamed("valid", "eligible"),
        instalment.build_paid_validators(blocked_df, rules),
    ).verdicts
    incoming_values = struct("eligible", col("valid").alias("paid"), *_VALUE_COLUMNS)
    current_df = terms("status_titulo", rules.system_open_statuses).flag(
        ledger_df, "is_open"
    )
    action_expr = """CASE WHEN is_open IS NULL THEN if(stated.eligible, 'included', NULL)
        WHEN is_open AND stated.paid THEN 'settled'
        WHEN is_open AND delivered AND stated.eligible IS NOT TRUE THEN 'handed_back' END"""
    return (
        current_df.join(
            validated_df.select("title_key", incoming_values).toDF(
                KEY_COLUMN, "stated"
            ),
            KEY_COLUMN,
            "full",
        )
        .withColumn("delivered", expr("delivered IS TRUE OR stated IS NOT NULL"))
        .withColumn("action", expr(action_expr))
        .filter("is_open IS NOT NULL OR action IS NOT NULL")
        .selectExpr(
            KEY_COLUMN,
            *(
                f"if(action = 'included', stated.{name}, {name}) AS {name}"
                for name in _VALUE_COLUMNS
            ),
            f"decode(action, 'included', '{OPEN}', 'settled', '{SETTLED}', status_titulo) AS status_titulo",
            "delivered",
            "action",
        )
    )


def _latest_archive_per_feed(records_df: DataFrame) -> DataFrame:
    return records_df.groupBy("feed").agg(expr(f"max({_RECENCY_EXPR}) AS newest"))
