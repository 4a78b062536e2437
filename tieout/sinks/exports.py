"""Versioned, dated exports that stay readable while the next version is being written.

``tieout.sinks.delimited.write_dated_export`` overwrites in place, so a failed run leaves no export. Here each run
writes a new version (``tieout.sinks.releases``), whose manifest maps each run date to the version holding its files.
"""

from datetime import date

from pyspark.sql import DataFrame

from tieout.errors import ConsistencyCheckError, ConfigError, InputError
from tieout.functions.text import quoted
from tieout.operators.quality import fingerprints
from tieout.operators.schema import union_with_source_tag
from tieout.sinks.delimited import write_delimited
from tieout.sinks.releases import Releases, Version
from tieout.sources.files import read_export


def publish_export(
    releases: Releases,
    routed_df: DataFrame,
    run_date: date,
    keep_earlier_runs: bool = False,
) -> Version:
    """Write gzipped files partitioned by route, and publish them only if the data read back matches the input.

    A rerun supersedes the files for its own date. Unless ``keep_earlier_runs`` is set, the whole export is superseded,
    so a run date older than the current export raises ``ConfigError``.
    """
    spark = releases.spark
    data_columns = [name for name in routed_df.columns if name != "route"]
    all_columns = [*data_columns, "route"]
    text_df = routed_df.selectExpr(
        *(f"nvl(string({quoted(name)}), '')" for name in all_columns)
    ).toDF(*all_columns)
    with releases.attempt() as draft:
        existing_runs = (
            current.manifest["run_dates"] if (current := releases.current()) else {}
        )
        if (
            not keep_earlier_runs
            and max(existing_runs, default="") > run_date.isoformat()
        ):
            raise ConfigError(
                f"the export of {max(existing_runs)} is newer than that of {run_date}"
            )
        path = write_delimited(
            text_df, draft.folder, "export", ["route"], compression="gzip"
        )
        checksums = fingerprints(
            {
                "given": text_df,
                "written": read_export(spark, path, data_columns, ["route"]),
            }
        )
        if checksums["written"] != checksums["given"]:
            raise ConsistencyCheckError(
                f"the files in {path} do not hold the rows that were to be exported"
            )
        entry = {
            "version": draft.manifest["version"],
            "columns": data_columns,
            "fingerprint": checksums["written"],
        }
        draft.manifest["run_dates"] = (existing_runs if keep_earlier_runs else {}) | {
            run_date.isoformat(): entry
        }
    return draft


def read_current_export(releases: Releases) -> DataFrame:
    """Read all run dates in the current version as string columns, including ``run_date`` and ``route``."""
    if not (current := releases.current()):
        raise InputError(f"no export has been released in {releases.folder}")

    def read_run(entry: dict) -> DataFrame:
        folder = releases.version(entry["version"]).folder
        return read_export(
            releases.spark, f"{folder}/export", entry["columns"], ["route"]
        )

    return union_with_source_tag(
        {
            run_date: read_run(entry)
            for run_date, entry in current.manifest["run_dates"].items()
        },
        "run_date",
    )
