"""Test that jobs are idempotent: retrying a task that fails after finishing its work must not change the result."""

from functools import partial, wraps

import pytest
from pyspark import TaskContext
from pyspark.sql import GroupedData
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from tests.helpers import bag, sample_dir, run_concurrently
from tieout.llm import jobs
from tieout.llm.line_dedup import remove_boilerplate
from tieout.sources.tables import read_table

# Line dedup has no Python UDF to inject a failure into, so a separate test injects one into its input instead.
JOBS = {job.__name__: job for job in jobs.JOBS if job is not jobs.cross_site_line_dedup}


def failing_once(function, marks):
    """Wrap a batch function so partition 0's first attempt writes a marker file and fails after its last batch."""

    @wraps(function)
    def wrapper(batches):
        yield from function(batches)
        context = TaskContext.get()
        if context.attemptNumber() == 0 and context.partitionId() == 0:
            (marks / context.getLocalProperty("job")).touch()
            raise RuntimeError("this attempt is lost")

    return wrapper


def failing_once_per_group(function, mark):
    """Wrap a grouped-map function so a task's first attempt writes a marker file and fails after processing a group."""

    def wrapper(group):
        result = function(group)
        if TaskContext.get().attemptNumber() == 0:
            mark.touch()
            raise RuntimeError("this attempt is lost")
        return result

    return wrapper


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    marks = tmp_path_factory.mktemp("lost")

    def run_job(name):
        spark.sparkContext.setLocalProperty("job", name)
        return bag(JOBS[name](spark, str(sample_dir("sf0.001"))))

    runs = {name: partial(run_job, name) for name in JOBS}
    baseline = run_concurrently(runs)
    map_in_arrow = DataFrame.mapInArrow
    arrow_udf = F.arrow_udf
    with pytest.MonkeyPatch.context() as patch:
        inject_failure = partial(failing_once, marks=marks)
        patch.setattr(
            DataFrame,
            "mapInArrow",
            lambda df, function, schema: map_in_arrow(
                df, inject_failure(function), schema
            ),
        )
        patch.setattr(
            F,
            "arrow_udf",
            lambda function, return_type: arrow_udf(
                inject_failure(function), return_type
            ),
        )
        return baseline, run_concurrently(runs), marks


@pytest.mark.parametrize("name", JOBS)
def test_task_retry_does_not_change_result(results, name):
    baseline, retried, marks = results
    assert retried[name].result() == baseline[name].result()
    assert baseline[name].result() and (marks / name).exists()


def test_retried_index_write_returns_same_documents(spark, tmp_path, monkeypatch):
    run_round_trip = partial(
        jobs.token_store_round_trip, spark, str(sample_dir("sf0.001"))
    )
    baseline = bag(run_round_trip())
    apply_in_arrow = GroupedData.applyInArrow
    inject_failure = partial(failing_once_per_group, mark=tmp_path / "lost")
    monkeypatch.setattr(
        GroupedData,
        "applyInArrow",
        lambda grouped, function, schema: apply_in_arrow(
            grouped, inject_failure(function), schema
        ),
    )
    assert bag(run_round_trip()) == baseline and (tmp_path / "lost").exists()


def test_retried_read_does_not_double_count_lines(spark, tmp_path):
    spark.sparkContext.setLocalProperty("job", "lines")
    docs = read_table(spark, str(sample_dir("sf0.001")), "documents")
    flaky_docs = docs.mapInArrow(
        failing_once(lambda batches: batches, tmp_path), docs.schema
    )
    assert (
        bag(remove_boilerplate(flaky_docs)) == bag(remove_boilerplate(docs))
        and (tmp_path / "lines").exists()
    )
