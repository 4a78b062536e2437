"""Run a reconciliation in checkpointed stages, so that it can stop after any stage and resume from there.

Each stage has a folder holding its result as a Parquet table (``rows``) alongside the files it publishes. The
``run.json`` manifest lists the finished stages and their counts. A stage is listed only once all its files are written.

The manifest also records a hash of the rules and a content fingerprint of each direct or transitive input of a stage.
A later run reuses the stage only if these are unchanged, so a table or delivery that was replaced under the same name
is detected. Fingerprinting is skipped only for runs without an output folder, which no other run can find.

Single jobs and full runs can share a folder. Rerunning a stage invalidates its downstream stages: they are removed
from the manifest, and their import files get an ``_OUTDATED`` marker. All other stages stay finished.
"""

import hashlib
import logging
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from itertools import chain, takewhile
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tieout import storage
from tieout.errors import ConfigError, InputError, require_choice
from tieout.functions.text import quoted
from tieout.operators.quality import fingerprints
from tieout.operators.schema import (
    canonicalise_headers,
    find_existing_columns,
    union_with_source_tag,
)
from tieout.operators.screening import ValidationResult
from tieout.settings import DEFAULT_RUN_DATE
from tieout.sinks.output import Output
from tieout.sources.delivered import read_delivery
from tieout.sources.tables import read_table

log = logging.getLogger(__name__)

# The prefix that identifies an input in a stage's lineage, and the input name used for delivered files.
_INPUT, _DELIVERY = "input:", "delivered_files"


@dataclass(frozen=True)
class Stage:
    """One step of a job.

    ``plan`` builds the stage's DataFrame from the run's tables and upstream results. ``publish`` stores and validates
    it, writes its output files and returns the stored DataFrame; if omitted, the result is only stored. For a
    ``ValidationResult``, the valid rows are stored and each filter's counts are reported. A stage with ``reads_inputs``
    has no upstream stages. ``bucket`` is the SQL expression by which the run summary groups the stage's row counts.
    """

    name: str
    plan: Callable[["Run"], DataFrame | ValidationResult]
    publish: Callable[["Run", Output, DataFrame], DataFrame] | None = None
    reads_inputs: bool = False
    bucket: str | None = None


class Run:
    """An execution of stages for one run date, writing to ``output_dir/name``.

    A stage that has not been executed is inlined into the plans of its downstream stages. A single job therefore runs
    from the raw tables as one Spark plan, while a full run passes data between stages through stored results.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        output_dir: str | None = None,
        run_date: date = DEFAULT_RUN_DATE,
        rules: Any = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = (
            f"{output_dir or storage.new_scratch_path(spark, 'output')}/{name}"
        )
        self.run_date = run_date
        self.rules = rules
        self._rules_hash = (
            hashlib.sha256(repr(rules).encode()).hexdigest() if output_dir else None
        )
        self._fingerprints: dict[str, str] = {}
        self._reading = threading.RLock()
        self._finished: dict[str, dict] = {}
        self._untouched: dict[str, dict] = {}
        self._sources: dict[str, set[str]] = {}
        self._planning = threading.local()
        self._tables: dict[str, DataFrame] = {}
        self._results: dict[str, DataFrame] = {}
        self._plans: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return an input table and record it in the lineage of the stage being planned."""
        getattr(self._planning, "sources", set()).add(_INPUT + name)
        with self._reading:
            if name not in self._tables and name == _DELIVERY:
                self._tables[name] = canonicalise_headers(
                    read_delivery(self.spark, self.rules.delivery)
                )
            elif name not in self._tables:
                self._tables[name] = read_table(self.spark, self.data_dir, name)
        return self._tables[name]

    def ledger(self, name: str) -> DataFrame:
        """Return the creditor's ledger: the delivered files if the rules specify any, otherwise the input table."""
        return self.table(_DELIVERY if self.rules.delivery.path else name)

    def inputs(self) -> dict[str, str]:
        """Return the fingerprint of each input used by a finished stage."""
        return {
            name: digest
            for entry in self._finished.values()
            for name, digest in entry["inputs"].items()
        }

    def from_inputs(self) -> "Run":
        """Return a new run that shares this run's inputs but none of its results."""
        new_run = Run(
            self.spark,
            "inputs",
            self.data_dir,
            run_date=self.run_date,
            rules=self.rules,
        )
        new_run._tables = self._tables
        return new_run

    def result(self, stage: Stage) -> DataFrame:
        """Return a stage's stored result if it has finished, otherwise its lazy plan."""
        df = self._rows(stage)
        self._note_source(stage)
        return df

    def was_computed_from(self, stage: Stage, upstream: Stage) -> bool:
        """Return whether a finished stage depends on ``upstream``, directly or transitively."""
        return upstream.name in self._sources.get(stage.name, ())

    def is_finished(self, stage: Stage) -> bool:
        """Return whether a stage's result and output files are available."""
        return stage.name in self._finished

    def is_kept(self, stage: Stage) -> bool:
        """Return whether the stage is derived from other stages and has been materialized by this run."""
        return not stage.reads_inputs and stage.name in self._results

    def counts(self, stage: Stage) -> dict[str, Any]:
        """Return the counts a stage reported, or an empty dict if it has not finished."""
        return self._finished.get(stage.name, {}).get("counts", {})

    def path(self, stage: Stage, dataset: str) -> str:
        """Return the path of one of a stage's datasets and record the stage as a dependency."""
        self._note_source(stage)
        return f"{self.folder}/{stage.name}/{dataset}"

    def keep(self, stage: Stage, only: Sequence[str] = ()) -> None:
        """Materialize a stage, or ``only`` some of its columns, for repeated reads without publishing it."""
        df = self.result(stage)
        if only:
            df = df.selectExpr(*map(quoted, find_existing_columns(df, only)))
        storage.claim_folder(self.spark, self.folder)
        self._use(stage, storage.store(df, f"{self.folder}/work/{stage.name}").rows)

    def execute(
        self,
        *steps: Stage | Sequence[Stage],
        after_stage: Callable[["Run", Stage], None] | None = None,
    ) -> DataFrame:
        """Run the unfinished stages in order, stopping at the first failed step. Return the last stage's result.

        A step is a stage or a phase of independent stages, which run concurrently so that a small one does not leave
        the cluster idle. Input stages are planned first, so a missing table or column fails before any write.
        """
        phases = [[step] if isinstance(step, Stage) else step for step in steps]
        pending = [
            [stage for stage in phase if not self.is_finished(stage)]
            for phase in phases
        ]
        for stage in chain(*pending):
            if stage.reads_inputs:
                self.result(stage)
        storage.claim_folder(self.spark, self.folder)
        self._outdate({stage.name for stage in chain(*pending)})
        for phase in filter(None, pending):
            with ThreadPoolExecutor(len(phase)) as pool:
                futures = [
                    pool.submit(
                        inheritable_thread_target(self.spark)(self._produce), stage
                    )
                    for stage in phase
                ]
                self._current_fingerprints(
                    list(self._tables) if self._rules_hash else ()
                )
                for stage, future in zip(phase, futures):
                    self._finish(stage, *future.result())
                    if after_stage:
                        after_stage(self, stage)
        return self.result(phases[-1][-1])

    def earlier_stages(self) -> dict[str, dict]:
        """Return the manifest entries of all finished stages in this folder, regardless of inputs, rules or date."""
        return (storage.read_json(self.spark, f"{self.folder}/run.json") or {}).get(
            "stages", {}
        )

    def reusable_stages(self, any_date: bool = False) -> dict[str, dict]:
        """Return the earlier stages with the same input fingerprints, rules and (unless ``any_date``) run date."""
        return {
            name: entry
            for name, entry in self.earlier_stages().items()
            if entry.get("rules", "") == self._rules_hash
            and (any_date or entry["run_date"] == self.run_date.isoformat())
            and entry["inputs"] == self._current_fingerprints(entry["inputs"])
        }

    def adopt(self, stages: Mapping[str, dict]) -> None:
        """Mark earlier stages as finished in this run, inheriting their lineage and input fingerprints."""
        self._finished.update(stages)
        for name, entry in stages.items():
            self._sources[name] = set(entry.get("sources", ()))
            for source, digest in entry.get("inputs", {}).items():
                self._fingerprints[source] = (
                    digest
                    if self._fingerprints.get(source, digest) == digest
                    else "several"
                )

    def discard(self, *stages: Stage) -> None:
        """Remove stages with unreliable output from the manifest, and mark their import files as outdated."""
        for stage in stages:
            self._finished.pop(stage.name, None)
            self._results.pop(stage.name, None)
        self._outdate({stage.name for stage in stages})

    def _current_fingerprints(self, names: Iterable[str]) -> dict[str, str]:
        """Return cached input fingerprints. On a cache miss, hash all opened, unhashed inputs in a single pass."""
        if uncached := {
            name: self.table(name) for name in names if name not in self._fingerprints
        }:
            opened = {
                name: df
                for name, df in self._tables.copy().items()
                if name not in self._fingerprints
            }
            self._fingerprints.update(fingerprints(opened | uncached))
        return {name: self._fingerprints[name] for name in names}

    def _rows(self, stage: Stage) -> DataFrame:
        if stage.name in self._results:
            return self._results[stage.name]
        if self.is_finished(stage):
            return _read_stage_rows(
                self.spark, self.folder, stage.name, self._finished[stage.name]
            )
        # A plan that depends on other stages is only valid until one of them is materialized.
        cache = self._results if stage.reads_inputs else self._plans
        if stage.name not in cache:
            with self._noting_sources(stage):
                planned = stage.plan(self)
            cache[stage.name] = (
                planned.survivors if isinstance(planned, ValidationResult) else planned
            )
        return cache[stage.name]

    @contextmanager
    def _noting_sources(self, stage: Stage) -> Iterator[None]:
        """Record the stages and inputs this thread requests within the block as the stage's lineage."""
        outer_sources, self._planning.sources = (
            getattr(self._planning, "sources", set()),
            set(),
        )
        try:
            yield
        finally:
            self._sources[stage.name], self._planning.sources = (
                self._planning.sources,
                outer_sources,
            )

    def _note_source(self, stage: Stage) -> None:
        getattr(self._planning, "sources", set()).update(
            {stage.name, *self._sources.get(stage.name, ())}
        )

    def _outdate(self, rerun_names: set[str]) -> None:
        self._untouched = self.earlier_stages()
        for name, entry in list(self._untouched.items()):
            if name not in self._finished and rerun_names & {
                name,
                *entry.get("sources", ()),
            }:
                del self._untouched[name]
                for import_dir in storage.glob(
                    self.spark, f"{self.folder}/{name}/import*"
                ):
                    storage.write_bytes(self.spark, f"{import_dir}/_OUTDATED", b"")
        self._save_progress()

    def _produce(self, stage: Stage) -> tuple[DataFrame, dict[str, Any]]:
        writer = Output(
            self.spark,
            self.folder,
            stage.name,
            getattr(self.rules, "byte_order_mark", True),
        )
        if stage.reads_inputs:
            planned = self.result(stage)
        else:
            with self._noting_sources(stage):
                planned = stage.plan(self)
        if isinstance(planned, ValidationResult):
            stored_df = writer.store_survivors(planned)
        elif stage.publish:
            stored_df = stage.publish(self, writer, planned)
        else:
            stored_df = writer.store(planned)
        return stored_df, writer.counts

    def _finish(
        self, stage: Stage, stored_df: DataFrame, counts: dict[str, Any]
    ) -> None:
        log.info("%s: %s", stage.name, counts)
        self._use(stage, stored_df)
        sources = sorted(self._sources.get(stage.name, ()))
        inputs = [
            name.removeprefix(_INPUT)
            for name in sources
            if name.startswith(_INPUT) and self._rules_hash
        ]
        self._finished[stage.name] = {
            "run_date": self.run_date,
            "rules": self._rules_hash,
            "inputs": self._current_fingerprints(inputs),
            "sources": sources,
            "counts": counts,
            "schema": stored_df.schema.toDDL(),
        }
        self._save_progress()

    def _use(self, stage: Stage, stored_df: DataFrame) -> None:
        self._results[stage.name] = stored_df
        self._plans = {}

    def _save_progress(self) -> None:
        storage.write_json(
            self.spark,
            f"{self.folder}/run.json",
            {"stages": self._untouched | self._finished},
        )


@dataclass(frozen=True)
class Reconciliation:
    """A creditor's end-to-end pipeline: extraction stages followed by phases of reconciliation stages."""

    extraction: Sequence[Stage]
    phases: Sequence[Sequence[Stage]]

    @property
    def stages(self) -> list[Stage]:
        """All stages, in order."""
        return list(chain(self.extraction, *self.phases))

    def execute(
        self,
        run: Run,
        stage: str | None = None,
        resume: bool = False,
        skip_extraction: bool = False,
    ) -> DataFrame:
        """Run all stages, or a single ``stage`` on the results of those before it, and summarise the finished stages.

        ``resume`` continues after the last finished stage of a run with the same inputs, rules and date.
        ``skip_extraction`` reuses the extracts of any earlier run. Running a stage invalidates its downstream stages.
        """
        if stage and resume:
            raise ConfigError("either run a single stage or resume the whole run")
        if skip_extraction:
            self._reuse_extracts(run)
        pending = {s.name: s for s in self.stages if not run.is_finished(s)}
        if stage:
            require_choice("stage", stage, pending)
            reusable = run.reusable_stages()
            preceding = takewhile(lambda name: name != stage, pending)
            run.adopt({name: reusable[name] for name in preceding if name in reusable})
            run.execute(pending[stage])
        else:
            reusable = run.reusable_stages() if resume else {}
            run.adopt(
                {
                    name: reusable[name]
                    for name in takewhile(lambda name: name in reusable, pending)
                }
            )
            run.execute(self.extraction, *self.phases)
        return self.summary(run)

    def summary(self, run: Run) -> DataFrame:
        """Return the number of stored rows per finished stage and bucket."""
        bucketed = [
            stage for stage in self.stages if stage.bucket and run.is_finished(stage)
        ]
        if not bucketed:
            return run.spark.createDataFrame(
                [], "stage string, bucket string, row_count long"
            )
        buckets = {
            stage.name: run.result(stage).selectExpr(f"{stage.bucket} AS bucket")
            for stage in bucketed
        }
        return (
            union_with_source_tag(buckets, "stage")
            .groupBy("stage", "bucket")
            .agg(count("*").alias("row_count"))
        )

    def _reuse_extracts(self, run: Run) -> None:
        extracts = run.earlier_stages()
        if missing := [
            stage.name for stage in self.extraction if stage.name not in extracts
        ]:
            raise InputError(
                f"there is no earlier extract to reuse for {', '.join(missing)}"
            )
        run.adopt({stage.name: extracts[stage.name] for stage in self.extraction})


def load_stored_results(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Load the result of each finished stage in a run's folder, keyed by stage name."""
    manifest = storage.read_json(spark, f"{folder}/run.json") or {}
    return {
        name: _read_stage_rows(spark, folder, name, entry)
        for name, entry in manifest.get("stages", {}).items()
    }


def _read_stage_rows(
    spark: SparkSession, folder: str, stage: str, entry: Mapping[str, Any]
) -> DataFrame:
    return storage.read_stored(
        spark, f"{folder}/{stage}/rows", StructType.fromDDL(entry["schema"])
    )
