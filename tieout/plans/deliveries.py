"""Change data capture and SCD Type 2 history for titles across the snapshots mailed by each branch (feed)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, upper

from tieout.functions.amounts import parse_amount
from tieout.functions.dates import parse_date
from tieout.functions.keys import plain_key
from tieout.functions.text import tidy
from tieout.operators.dedup import first_per_key, number_within
from tieout.operators.joins import select_distinct_keys, lookup_join, with_keys
from tieout.storage import materialize

# Columns that order the records within an archive.
RECORD_ORDER = ("member_name", "record_no")

STATE_SCHEMA = (
    "feed string, title_key string, archive_id long, sent_at timestamp_ntz, "
    "status_titulo string, vencimento date, valor decimal(18,2)"
)
HISTORY_SCHEMA = (
    "feed string, title_key string, version_no int, status_titulo string, valor decimal(18,2), "
    "valid_from date, valid_to date, snapshots int, first_seq long"
)

_TITLE_KEYS = ["feed", "title_key"]


def stated_titles(records_df: DataFrame) -> DataFrame:
    """Parse each archive record into a title key and typed title attributes."""
    return records_df.select(
        "feed",
        plain_key(["numero_contrato", "parcela"]).alias("title_key"),
        "archive_id",
        "sent_at",
        upper(tidy("status_titulo")).alias("status_titulo"),
        parse_date("vencimento").alias("vencimento"),
        parse_amount("valor").alias("valor"),
        *RECORD_ORDER,
    )


def title_states(records_df: DataFrame) -> DataFrame:
    """Deduplicate to one state per title per archive, keeping the first record."""
    return first_per_key(
        stated_titles(records_df), ["archive_id", "title_key"], RECORD_ORDER
    ).drop(*RECORD_ORDER)


def detect_snapshot_changes(states_df: DataFrame) -> DataFrame:
    """Return titles added, removed or changed in each snapshot after a feed's first. Scans ``states_df`` twice."""
    changes_df = _find_state_transitions(
        states_df, _number_snapshots(states_df)
    ).filter("seq > 1 AND archive_id IS NOT NULL")
    return changes_df.selectExpr(
        "archive_id",
        "title_key",
        "feed",
        "CASE WHEN old IS NULL THEN 'new' WHEN new IS NULL THEN 'gone' ELSE 'changed' END AS change_type",
        "old.status_titulo AS old_status",
        "new.status_titulo AS new_status",
        "old.valor AS old_valor",
        "new.valor AS new_valor",
    )


def build_history_upserts(
    history_df: DataFrame, states_df: DataFrame, added_df: DataFrame, folder: str
) -> DataFrame:
    """Return the history versions to upsert once the snapshots in ``added_df`` have been added to ``states_df``.

    Each feed is recomputed only from its anchor, the last snapshot before the earliest added one, continuing from
    each title's version at that point. Adding a snapshot can split a version but never merges two, so stored
    versions never need to be deleted. Intermediate tables are written to ``folder``.
    """
    snapshots_df = _number_snapshots(states_df, folder)
    new_snapshots_df = with_keys(
        snapshots_df, "archive_id", select_distinct_keys(added_df, "archive_id")
    )
    anchors_df = new_snapshots_df.groupBy("feed").agg(
        (F.min("seq") - 1).alias("anchor")
    )
    affected_snapshots_df = materialize(
        lookup_join(snapshots_df, anchors_df, ["feed"], "inner").filter(
            "seq >= anchor"
        ),
        folder,
    )

    prior_versions_df = lookup_join(
        history_df,
        affected_snapshots_df.select("feed", "anchor").distinct(),
        ["feed"],
        "inner",
    ).filter("first_seq <= anchor")
    anchor_versions_df = first_per_key(
        prior_versions_df, _TITLE_KEYS, [desc("version_no")]
    ).selectExpr(
        *_TITLE_KEYS,
        "version_no AS stored_versions",
        "if(first_seq + snapshots > anchor, struct(valid_from AS day, first_seq AS seq), NULL) AS running",
    )
    versions_df = lookup_join(
        _build_versions(
            _find_state_transitions(states_df, affected_snapshots_df.drop("anchor")),
            folder,
        ),
        anchor_versions_df,
        _TITLE_KEYS,
    )
    return versions_df.withColumn(
        "opened", expr("if(number = 1, coalesce(running, opened), opened)")
    ).selectExpr(
        *_TITLE_KEYS,
        "int(coalesce(stored_versions, 0) + number - int(running IS NOT NULL)) AS version_no",
        "state.*",
        "opened.day AS valid_from",
        "closed.day AS valid_to",
        "int(closed.seq - opened.seq) AS snapshots",
        "opened.seq AS first_seq",
    )


def _number_snapshots(states_df: DataFrame, folder: str | None = None) -> DataFrame:
    snapshots_df = states_df.select("feed", "sent_at", "archive_id").distinct()
    return number_within(
        snapshots_df, ["feed"], ["sent_at", "archive_id"], "seq", folder
    )


def _find_state_transitions(states_df: DataFrame, snapshots_df: DataFrame) -> DataFrame:
    """Return the transitions where a title's ``old`` and ``new`` states differ.

    ``archive_id`` is null past a feed's last snapshot. Each state is emitted for its own snapshot and the next, so a
    group has at most two rows.
    """
    sequenced_df = lookup_join(
        states_df, snapshots_df.select("archive_id", "seq"), ["archive_id"], "inner"
    )
    exploded_df = sequenced_df.selectExpr(
        *_TITLE_KEYS,
        "seq",
        "struct(status_titulo, valor) AS state",
        "explode(array(0, 1)) AS ahead",
    )
    state_pairs_df = exploded_df.groupBy(*_TITLE_KEYS, expr("seq + ahead AS seq")).agg(
        expr("max(if(ahead = 1, state, NULL)) AS old"),
        expr("max(if(ahead = 0, state, NULL)) AS new"),
    )
    return lookup_join(
        state_pairs_df.filter("NOT old <=> new"), snapshots_df, ["feed", "seq"]
    )


def _build_versions(transitions_df: DataFrame, folder: str) -> DataFrame:
    """Build version intervals by pairing each title's n-th open event with its n-th close event."""
    events_df = transitions_df.selectExpr(
        *_TITLE_KEYS,
        "seq",
        "to_date(sent_at) AS day",
        "stack(2, true, new, false, old) AS (opens, state)",
    ).filter("state IS NOT NULL")
    return (
        number_within(events_df, [*_TITLE_KEYS, "opens"], ["seq"], "number", folder)
        .groupBy(*_TITLE_KEYS, "number")
        .agg(
            F.max("state").alias("state"),
            expr("max(if(opens, struct(day, seq), NULL)) AS opened"),
            expr("max(if(opens, NULL, struct(day, seq))) AS closed"),
        )
    )
