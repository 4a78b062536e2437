"""Backfill emailed deliveries month by month, reconciling each against the ledger state from the previous run."""

import logging
import re
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import last_day, to_date
from pyspark.sql.types import StructType

from tieout import storage
from tieout.jobs import instalment
from tieout.jobs.staging import Run
from tieout.plans import standing
from tieout.plans.instalment import RULES, InstalmentRules
from tieout.sinks.buckets import Buckets
from tieout.sinks.output import Output
from tieout.sources.archives import read_archive_folder, records, unpack_archives

log = logging.getLogger(__name__)

_ACTIONS = ("included", "settled", "handed_back")


class BucketedLedger:
    """The system's titles as of each run date, bucketed by key to avoid shuffling them on each run.

    Each run writes ``ledger``, ``actions`` and feed ``snapshots`` to its own date partition, and depends only on the
    previous run's. A run is committed once its entry in ``runs`` exists, so an interrupted run is simply rerun.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def run_dates(self) -> list[date]:
        """Return the dates of committed runs in ascending order."""
        paths = storage.glob(self.spark, f"{self.folder}/runs/run_date=*.json")
        return sorted(
            date.fromisoformat(re.search(r"([\d-]+)\.json$", path)[1]) for path in paths
        )

    def is_open(self) -> bool:
        """Check whether the ledger has been initialised."""
        return self._entry(None) is not None

    def open(self, system_df: DataFrame) -> None:
        """Initialise the ledger from the system's accepted titles."""
        with storage.scratch_folder(self.spark) as scratch_dir:
            titles, counts = storage.store(
                standing.build_initial_ledger(system_df), f"{scratch_dir}/titles"
            )
            buckets = Buckets.for_rows(self.spark, standing.KEY_COLUMN, counts["rows"])
            self._finish(
                None,
                titles=buckets.write(titles, self._path("ledger", None)),
                buckets=buckets.count,
            )

    def titles(self, run_date: date | None) -> DataFrame:
        """Return the ledger after the given run, or the initial ledger if ``run_date`` is None."""
        buckets = Buckets(standing.KEY_COLUMN, self._entry(run_date)["buckets"])
        df = buckets.read(
            self.spark,
            self._path("ledger", run_date),
            StructType.fromDDL(standing.LEDGER_SCHEMA),
        )
        return df.filter("action IS DISTINCT FROM 'handed_back'")

    def actions(self) -> DataFrame:
        """Return the actions recorded by all committed runs."""
        schema = StructType.fromDDL(
            f"run_date date, action string, {standing.TITLE_SCHEMA}"
        )
        paths = [self._path("actions", run_date) for run_date in self.run_dates()]
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.folder}/actions"
        )
        df = reader.parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        return df.select(
            "run_date", "parcela", "action", "cpfcnpj_cliente", "vencimento", "valor"
        )

    def reconcile(
        self,
        archives: DataFrame,
        blocklist: DataFrame,
        run_date: date,
        rules: InstalmentRules,
    ) -> None:
        """Run the next reconciliation from each feed's latest non-empty archive, skipping those already superseded."""
        last_date = max(self.run_dates(), default=None)
        ledger = self.titles(last_date)
        metadata = self._entry(last_date)
        available = archives.filter(to_date("sent_at") <= run_date)
        delivered = records(unpack_archives(available))
        if last_date:
            previous = storage.read_stored(
                self.spark, self._path("snapshots", last_date), delivered.schema
            )
            delivered = records(
                unpack_archives(standing.filter_newer_archives(available, previous))
            ).union(standing.get_latest_snapshots(previous))
        snapshots = standing.get_latest_snapshots(
            storage.store(delivered, self._path("snapshots", run_date)).rows
        )

        current_buckets = Buckets(standing.KEY_COLUMN, metadata["buckets"])
        buckets = max(
            current_buckets,
            Buckets.for_rows(self.spark, standing.KEY_COLUMN, metadata["titles"]),
        )
        with storage.scratch_folder(self.spark) as scratch_dir:
            titles = storage.materialize(
                standing.get_delivered_titles(snapshots, rules), scratch_dir
            )
            updated = standing.reconcile_ledger(
                ledger, titles, blocklist, run_date, rules
            )
            row_count = buckets.write(
                updated,
                self._path("ledger", run_date),
                in_place=buckets == current_buckets,
            )

        stored_df = storage.read_stored(
            self.spark, self._path("ledger", run_date), updated.schema
        )
        actions_df = stored_df.filter("action IS NOT NULL").drop(
            "status_titulo", "delivered"
        )
        metrics = {action: f"count_if(action = '{action}')" for action in _ACTIONS}
        counts = storage.store(
            actions_df, self._path("actions", run_date), measures=metrics
        ).counts
        self._finish(
            run_date,
            titles=row_count - counts["handed_back"],
            buckets=buckets.count,
            actions=counts,
        )

    def _finish(self, run_date: date | None, **metadata: Any) -> None:
        storage.publish_json(
            self.spark, f"{self._path('runs', run_date)}.json", metadata
        )
        log.info("%s: %s", run_date or "opening", metadata)

    def _entry(self, run_date: date | None) -> dict | None:
        return storage.read_json(self.spark, f"{self._path('runs', run_date)}.json")

    def _path(self, dataset: str, run_date: date | None) -> str:
        return f"{self.folder}/{dataset}/{f'run_date={run_date}' if run_date else 'opening'}"


def reconciliation_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = date.max,
    rules: InstalmentRules = RULES,
    archive_dir: str | None = None,
) -> DataFrame:
    """Reconcile emailed archives month by month against a persistent ledger and return all resulting actions.

    Each month with an archive gets a run dated at month end, up to and including ``run_date``. Included titles are
    inserted, settled titles are closed, and handed-back titles are removed but may be included again. Rerunning with
    the same ``output_dir`` resumes after the last committed run; late-arriving archives only affect subsequent runs.
    """
    inputs = Run(spark, instalment.NAME, data_dir, rules=rules)
    archives = (
        read_archive_folder(spark, archive_dir)
        if archive_dir
        else inputs.table("mail_archives")
    )
    ledger = BucketedLedger(spark, Output(spark, output_dir, "backfill").folder)
    if not ledger.is_open():
        ledger.open(instalment.system_titles(inputs))

    last_date = max(ledger.run_dates(), default=date.min)
    month_ends = archives.select(last_day("sent_at")).distinct()
    if pending_dates := sorted(
        month_end
        for (month_end,) in month_ends.collect()
        if last_date < month_end <= run_date
    ):
        inputs.keep(instalment.BLOCKLIST)
    for month_end in pending_dates:
        ledger.reconcile(
            archives, inputs.result(instalment.BLOCKLIST), month_end, rules
        )
    return ledger.actions()
