"""Helpers for publishing and reading stage output, shared by the creditors' jobs."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tieout.functions.text import quoted
from tieout.jobs.staging import Run, Stage
from tieout.operators import layouts
from tieout.operators.rejects import move_reason_to_front
from tieout.sinks.buckets import Buckets
from tieout.sinks.output import Output
from tieout.sources.files import read_export

# SQL expression for the contact type, used to group contact rows in the run summary.
CONTACT_KIND = "if(email = '', 'phone', 'mail')"


def accepted(cleaned_df: DataFrame, condition: str) -> DataFrame:
    """Return a cleaning stage's accepted rows. For stored output, only the accepted partition is read."""
    return cleaned_df.filter(
        "outcome = 'accepted'" if "outcome" in cleaned_df.columns else condition
    ).drop("outcome")


def standing(cleaning_stage: Stage, key: str) -> Stage:
    """Wrap a cleaning stage to also write its accepted rows bucketed by ``key``, for reuse by a full run's joins."""

    def publish(run: Run, output: Output, cleaned_df: DataFrame) -> DataFrame:
        stored_df = cleaning_stage.publish(run, output, cleaned_df)
        buckets = Buckets.for_rows(run.spark, key, output.counts["accepted"])
        buckets.write(
            stored_df.filter("outcome = 'accepted'").drop("outcome"),
            f"{output.folder}/standing",
        )
        output.counts["buckets"] = buckets._asdict()
        return stored_df

    return replace(cleaning_stage, publish=publish)


def get_accepted_titles(run: Run, cleaning_stage: Stage, condition: str) -> DataFrame:
    """Return a cleaning stage's accepted rows, reading the bucketed copy if there is one."""
    accepted_df = accepted(run.result(cleaning_stage), condition)
    bucket_spec = run.counts(cleaning_stage).get("buckets")
    return (
        Buckets(**bucket_spec).read(
            run.spark, run.path(cleaning_stage, "standing"), accepted_df.schema
        )
        if bucket_spec
        else accepted_df
    )


def written(
    run: Run, stage: Stage, layout: layouts.Layout, *partition_columns: str
) -> DataFrame:
    """Read back a stage's import files as the collection system will read them, including the partition columns."""
    return read_layout(run.spark, run.path(stage, "import"), layout, partition_columns)


def read_layout(
    spark: SparkSession,
    path: str | list[str],
    layout: layouts.Layout,
    partition_columns: Sequence[str],
    **options,
) -> DataFrame:
    """Read import files and map their headers to internal column names."""
    df = read_export(spark, path, list(layout.values()), partition_columns, **options)
    return df.select(
        *(col(quoted(header)).alias(name) for name, header in layout.items()),
        *partition_columns,
    )


def publish_cleaned(
    output: Output,
    cleaned_df: DataFrame,
    reason_column: str | None = None,
    metrics: dict[str, str] | None = None,
) -> DataFrame:
    """Store rows partitioned by outcome and write the rejected rows as CSV for the creditor to correct.

    A row is accepted if ``reason_column`` is null or, when no reason column is given, if its ``accepted`` flag is true.
    """
    stored_df = output.store_apart(
        cleaned_df, f"{reason_column} IS NULL" if reason_column else "accepted", metrics
    )
    rejected_df = stored_df.filter("outcome = 'rejected'").drop("outcome", "accepted")
    output.csv(
        (
            move_reason_to_front(rejected_df, reason_column)
            if reason_column
            else rejected_df
        ),
        "rejected",
    )
    return stored_df


def publish_contacts(output: Output, contacts_df: DataFrame) -> DataFrame:
    """Write the contact import file, sorted by contact type (phones first), document number and name."""
    stored_df = output.store(
        contacts_df,
        count={"phones": "count_if(email = '')", "mails": "count_if(email != '')"},
    )
    layout = layouts.CONTACT_LAYOUT
    sort_columns = [
        col(layout["email"]) != "",
        layout["cpfcnpj_cliente"],
        layout["nome"],
    ]
    output.layout(stored_df, layout, order_by=sort_columns)
    return stored_df
