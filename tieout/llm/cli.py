"""Command-line interface for the corpus jobs: run a job on a directory of tables and write its output."""

import argparse
from collections.abc import Callable, Mapping, Sequence
from inspect import getdoc, signature

from pyspark.sql import DataFrame, SparkSession

from tieout.session import build_session
from tieout.sinks.output import Output
from tieout.storage import temporary_tables


def run_command(
    jobs: Mapping[str, Callable[..., DataFrame]], argv: Sequence[str] | None = None
) -> int:
    """Run the job named in the arguments, write its rows to ``OUTPUT/NAME/rows`` and delete its temporary tables."""
    parser = argparse.ArgumentParser(description="Prepare a text corpus for training.")
    subparsers = parser.add_subparsers(dest="name", required=True)
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=getdoc(job).splitlines()[0].replace("%", "%%")
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="the folder under which the job writes"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(args.master)
    job = jobs[args.name]
    job_kwargs = (
        {"output_dir": args.output} if "output_dir" in signature(job).parameters else {}
    )
    writer = Output(spark, args.output, args.name)
    with temporary_tables(spark):
        writer.store(job(spark, args.data, **job_kwargs))
    print(f"{writer.counts['rows']} rows are in {writer.folder}/rows")
    return 0
