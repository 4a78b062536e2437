"""Jobs that process the snapshots branches send by email as ZIP archives.

Each job reads the ``mail_archives`` table or, if ``archive_dir`` is set, the ZIP and CSV files under that directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tieout.operators.joins import select_distinct_keys, without_keys
from tieout.plans import deliveries
from tieout.sinks.output import Output
from tieout.sinks.tables import BatchLog, KeyedTable
from tieout.sources.archives import (
    faults,
    get_latest_deliveries,
    read_archive_folder,
    records,
    unpack_archives,
)
from tieout.sources.tables import read_table
from tieout.storage import materialize, scratch_folder


class TitleHistory:
    """Persistent history of each title's states that supports merging deliveries in any order."""

    def __init__(self, spark: SparkSession, folder: str):
        self._states = BatchLog(spark, f"{folder}/states", deliveries.STATE_SCHEMA)
        self._history = KeyedTable(
            spark,
            f"{folder}/history",
            deliveries.HISTORY_SCHEMA,
            ["feed", "title_key", "version_no"],
        )

    def load(self, archives: DataFrame) -> None:
        """Upsert new or late-arriving archives into the history. Already loaded archives are not unpacked."""
        # Use the history's next version as the batch ID, so a retry overwrites the states of an interrupted load.
        version = self._history.next_version()
        existing_states = self._states.read(
            [batch for batch in self._states.batches() if batch < version]
        )
        new_archives = (
            without_keys(
                archives,
                "archive_id",
                select_distinct_keys(existing_states, "archive_id"),
            )
            if version
            else archives
        )
        self._states.write(
            deliveries.title_states(records(unpack_archives(new_archives))), version
        )
        new_states = self._states.read([version])
        with scratch_folder(archives.sparkSession) as folder:
            self._history.upsert(
                deliveries.build_history_upserts(
                    self._history.read(),
                    existing_states.union(new_states),
                    new_states,
                    folder,
                )
            )

    def read(self) -> DataFrame:
        """Return one row per feed, title and run of consecutive snapshots in which the title's state is unchanged."""
        return self._history.read().drop("first_seq")


def archive_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Load the archives' CSV members into a common schema, and report unreadable or rejected input with the reason."""
    output = Output(spark, output_dir, "archive_records")
    count_exprs = {
        "unreadable_archives": "count_if(fault IS NOT NULL AND member_name IS NULL)"
    }
    stored_df = output.store_apart(
        unpack_archives(_load_archives(spark, data_dir, archive_dir)),
        "fault IS NULL",
        count_exprs,
    )
    output.csv(faults(stored_df.filter("outcome = 'rejected'")), "refused")
    output.report()
    accepted_df = records(stored_df.filter("outcome = 'accepted'")).drop(
        "outcome", "sent_at"
    )
    leading_columns = ["archive_id", "member_name", "record_no"]
    return accepted_df.selectExpr(
        *leading_columns,
        *(name for name in accepted_df.columns if name not in leading_columns),
    )


def latest_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
    min_bytes: int = 500,
) -> DataFrame:
    """Select the latest delivery for each feed, and report those that are too small or contain no records."""
    output = Output(spark, output_dir, "latest_delivery")
    latest_df = get_latest_deliveries(
        _load_archives(spark, data_dir, archive_dir), min_bytes
    )
    stored_df = output.store(latest_df, count={"refused": "count_if(NOT sound)"})
    output.csv(stored_df.filter("NOT sound"), "refused")
    output.report()
    return stored_df


def delivery_changes(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """List the titles that were added, removed or changed between consecutive deliveries of each feed."""
    states = deliveries.title_states(
        records(unpack_archives(_load_archives(spark, data_dir, archive_dir)))
    )
    return deliveries.detect_snapshot_changes(materialize(states.drop("vencimento")))


def title_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Update and return the stored history of each title's states, with the validity period of each state."""
    history = TitleHistory(spark, Output(spark, output_dir, "title_history").folder)
    history.load(_load_archives(spark, data_dir, archive_dir))
    return history.read()


def _load_archives(
    spark: SparkSession, data_dir: str, archive_dir: str | None
) -> DataFrame:
    if archive_dir:
        return read_archive_folder(spark, archive_dir)
    return read_table(spark, data_dir, "mail_archives")
