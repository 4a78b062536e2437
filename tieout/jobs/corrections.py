"""Generate correction files after the collection system has imported an incorrect release.

The corrected ledger is released against the same system extract as the incorrect one. Importing the corrected release
in full would add and close titles twice, so the two releases are compared by title and only the delta is written:
the imported rows to undo and their replacements to import.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, xxhash64

from tieout.errors import InputError
from tieout.jobs.releasing import import_files, released_files, verify_release
from tieout.operators.joins import with_keys
from tieout.sinks.output import Output
from tieout.sinks.releases import Version

# Excluded from the row hash because they only record the run date.
_RUN_DATE_COLUMNS = ("data_devolucao", "observacao")

_CORRECTION_EXPR = "CASE WHEN rows_after = 0 THEN 'undo' WHEN rows_before = 0 THEN 'import' ELSE 'amend' END AS correction"


def write_corrections(
    spark: SparkSession,
    imported: Version,
    corrected: Version,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the delta between the imported and corrected versions and return the affected titles.

    Returns one row per ``credor``, ``stage`` and ``key`` (title key, or debtor document for contacts) whose rows
    differ, with ``rows_before``, ``rows_after`` and the ``correction`` type: undo, import or amend (both).
    A title that changes stage is undone in the old stage and imported in the new one. Rows are written to ``undo/``
    and ``import/`` in their stage's layout. ``report.json`` is written last and serves as the completion marker.
    """
    stages = _common_stages(imported, corrected)
    versions = {"undo": imported, "import": corrected}
    for version in versions.values():
        verify_release(spark, version)
    writer = Output(
        spark,
        output_dir,
        f"{imported.manifest['version']}_to_{corrected.manifest['version']}",
    )
    datasets = {
        (side, *stage_key): released_files(spark, version, *stage_key)
        for side, version in versions.items()
        for stage_key in stages
    }

    count_exprs = {
        name: f"count_if(correction = '{name}')" for name in (*versions, "amend")
    }
    hashed_df = reduce(
        DataFrame.union,
        (_hash_rows(df, *dataset_key) for dataset_key, df in datasets.items()),
    )
    corrections = writer.store(_diff_row_hashes(hashed_df), count=count_exprs)
    for (side, creditor, stage), df in datasets.items():
        file_spec = import_files(creditor, stage)
        keys = corrections.filter(
            (col("credor") == creditor.upper()) & (col("stage") == stage)
        ).select("key")
        writer.layout(
            with_keys(df, file_spec.key, keys),
            file_spec.layout,
            f"{side}/{creditor}/{stage}",
            file_spec.per,
        )
    writer.report()
    return corrections


def _common_stages(imported: Version, corrected: Version) -> list[tuple[str, str]]:
    """Return the (creditor, stage) pairs. Rejects a version from a later extract, which would omit applied changes."""
    before = imported.manifest["creditors"]
    after = corrected.manifest["creditors"]
    stages_before, stages_after = (
        sorted(
            (name, stage) for name in creditors for stage in creditors[name]["files"]
        )
        for creditors in (before, after)
    )
    if stages_before != stages_after:
        raise InputError(
            "the two versions do not have files of the same creditors and stages"
        )
    if any(
        before[name]["inputs"]["movements"] != after[name]["inputs"]["movements"]
        for name in before
    ):
        raise InputError(
            "the two versions were not made from the same titles of the collection system"
        )
    return stages_before


def _hash_rows(df: DataFrame, side: str, creditor: str, stage: str) -> DataFrame:
    file_spec = import_files(creditor, stage)
    row_hash = xxhash64(
        *(
            name
            for name in (*file_spec.layout, *file_spec.per)
            if name not in _RUN_DATE_COLUMNS
        )
    )
    hashed_df = df.select(
        lit(creditor.upper()), lit(stage), file_spec.key, lit(side == "undo"), row_hash
    )
    return hashed_df.toDF("credor", "stage", "key", "is_before", "hash")


def _diff_row_hashes(hashed_df: DataFrame) -> DataFrame:
    """Find changed keys. Equal rows cancel in a map-side signed hash sum, avoiding a join of each title's payments."""
    hash_sums = hashed_df.groupBy("credor", "stage", "key").agg(
        expr("count_if(is_before) AS rows_before"),
        expr("count_if(NOT is_before) AS rows_after"),
        expr("sum(if(is_before, -1, 1) * CAST(hash AS DECIMAL(19))) AS balance"),
    )
    return hash_sums.filter("balance != 0").selectExpr(
        "credor", "stage", "key", _CORRECTION_EXPR, "rows_before", "rows_after"
    )
