"""Tests for interrupting, resuming and rerunning a staged job."""

from datetime import date

import pytest

from tests.helpers import bag, read_stage_counts
from tieout.errors import ConfigError, InputError
from tieout.jobs.staging import Reconciliation, Run, Stage


class StubJob:
    """A three-stage job that records which stages ran and can be configured to fail at a given stage."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.size, self.failing, self.ran = 4, None, []
        extract = self._stage(
            "extract",
            lambda run: spark.range(self.size, numPartitions=1),
            reads_inputs=True,
        )
        even = self._stage(
            "even",
            lambda run: run.result(extract).filter("id % 2 = 0"),
            bucket="'even'",
        )
        last = self._stage(
            "last", lambda run: run.result(even).filter("id > 0"), bucket="'positive'"
        )
        self.job = Reconciliation([extract], [[even], [last]])

    def __call__(self, run_date=date(2025, 1, 1), **options):
        self.ran = []
        return self.job.execute(
            Run(self.spark, "toy", "data", str(self.folder), run_date), **options
        )

    def _stage(self, name, plan, **options):
        def publish(run, output, df):
            stored = output.store(df)
            if name == self.failing:
                raise RuntimeError("stopped")
            self.ran.append(name)
            return stored

        return Stage(name, plan, publish, **options)


@pytest.fixture
def toy(spark, tmp_path):
    return StubJob(spark, tmp_path)


@pytest.mark.parametrize(
    "failing, rest", [("even", ["even", "last"]), ("last", ["last"])]
)
def test_failed_rerun_resumes_without_reusing_stale_stages(toy, failing, rest):
    toy()
    toy.size, toy.failing = 10, failing
    with pytest.raises(RuntimeError, match="stopped"):
        toy()
    toy.failing = None
    assert bag(toy(resume=True)) == bag([("even", "even", 5), ("last", "positive", 4)])
    assert toy.ran == rest


def test_new_run_date_does_not_resume_but_can_reuse_extracts(toy):
    toy()
    toy(date(2025, 1, 2), resume=True)
    assert toy.ran == ["extract", "even", "last"]
    toy.size = 100
    assert bag(toy(date(2025, 1, 3), skip_extraction=True)) == bag(
        [("even", "even", 2), ("last", "positive", 1)]
    )
    assert toy.ran == ["even", "last"]


def test_single_stage_run_reuses_upstream_and_invalidates_downstream(toy):
    toy()
    toy.size = 100
    assert bag(toy(stage="even")) == bag([("even", "even", 2)])
    assert list(read_stage_counts(toy.folder / "toy")) == ["extract", "even"]


def test_folder_with_unrelated_files_is_not_overwritten(toy):
    unrelated_file = toy.folder / "toy/extract/rows/notes.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep me")
    with pytest.raises(ConfigError, match="no job wrote"):
        toy()
    assert unrelated_file.read_text() == "keep me"


def test_missing_extracts_or_unknown_stage_raise_errors(toy):
    with pytest.raises(InputError):
        toy(skip_extraction=True)
    with pytest.raises(ConfigError):
        toy(stage="odd")
    assert toy.ran == []
