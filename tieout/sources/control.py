"""Reconcile received files against the sender's control file.

Reading a delivery cannot detect a missing part file, a file truncated exactly at a record boundary, or a stale file
from a previous delivery. A control file catches these cases. It is a CSV file stored next to the data files, with the
columns ``file``, ``records`` and optionally ``bytes``. File names are relative to the control file's folder.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_replace,
    struct,
    to_json,
    transform,
    when,
)

from tieout.functions.text import null_to_blank, trim

# The ``kind`` value for control files, and the discrepancy types they can detect.
CONTROL_KIND = "control"
MISSING, UNLISTED, MISCOUNTED = DISCREPANCIES = ("missing", "unlisted", "miscounted")

_CONTROL_METRICS = ("records", "bytes")


def parse_control_totals(entries: DataFrame) -> DataFrame:
    """Return min (``least``) and max (``most``) totals per ``delivery`` and ``file``, as a file may be listed twice.

    ``entries`` holds the ``headings`` and ``values`` of each record in a control ``file``. A non-integer total
    becomes -1, so it never matches a file. Only ``bytes`` is optional.
    """

    def get_field(header: str) -> Column:
        position = array_position(
            transform("headings", lambda name: lower(name)), header
        ).cast("int")
        return trim(null_to_blank(get("values", position - 1)))

    def parse_total(header: str) -> Column:
        return coalesce(get_field(header).try_cast("long"), lit(-1))

    file_path = concat(regexp_replace("file", "[^/]+$", ""), get_field("file")).alias(
        "file"
    )
    totals = {
        "records": parse_total("records"),
        "bytes": when(get_field("bytes") != "", parse_total("bytes")),
    }
    bounds = {"least": F.min, "most": F.max}.items()
    return entries.groupBy("delivery", file_path).agg(
        *(
            struct(*(agg(value).alias(name) for name, value in totals.items())).alias(
                bound
            )
            for bound, agg in bounds
        )
    )


def with_discrepancies(
    files: DataFrame, control_totals: DataFrame, is_data_file: Column
) -> DataFrame:
    """Add ``discrepancy`` and ``detail`` columns, plus a row for each file that is listed but was not received.

    Only files matching ``is_data_file`` must be listed, and only in deliveries that have control totals.
    """
    controlled_deliveries = control_totals.select(
        "delivery", lit(True).alias("is_controlled")
    ).distinct()
    joined = files.join(control_totals, ["delivery", "file"], "full").join(
        controlled_deliveries, "delivery", "left"
    )
    has_mismatch = expr(
        " OR ".join(
            f"{bound}.{name} != {name}"
            for name in _CONTROL_METRICS
            for bound in ("least", "most")
        )
    )
    is_unlisted = is_data_file & col("is_controlled") & isnull("least")
    discrepancy = (
        when(isnull("bytes"), MISSING)
        .when(is_unlisted, UNLISTED)
        .when(has_mismatch, MISCOUNTED)
    )
    totals_message = when(
        col("least") == col("most"), concat(lit("stated as "), to_json("least"))
    )
    detail = when(
        isnotnull("least"),
        coalesce(totals_message, lit("stated twice, with different figures")),
    )
    reconciled = joined.withColumns({"discrepancy": discrepancy, "detail": detail})
    return reconciled.drop("least", "most", "is_controlled").fillna(
        0, list(_CONTROL_METRICS)
    )
