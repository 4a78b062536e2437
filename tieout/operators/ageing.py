"""Debt ageing: age bands and per-debtor summaries."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    isnull,
    lit,
    when,
)

from tieout.functions.dates import age_days
from tieout.functions.text import ColumnOrName, is_true

# Maximum days overdue (inclusive) for each age band.
AGE_BANDS = {"not_due": 0, "1-89": 89, "90-365": 365, "366-1800": 1800}
OLDEST_BAND, UNDATED_BAND = "over_1800", "undated"


def age_band(due_date_col: ColumnOrName, run_date: date) -> Column:
    """Return the age band of a due date as of ``run_date``."""
    days_overdue = datediff(lit(run_date), due_date_col)
    band_exprs = [
        when(days_overdue <= max_days, band) for band, max_days in AGE_BANDS.items()
    ]
    return coalesce(
        *band_exprs, when(days_overdue.isNull(), UNDATED_BAND), lit(OLDEST_BAND)
    )


def summarise_debtor_ageing(
    titles_df: DataFrame,
    debtor_col: str,
    due_date_col: str,
    min_age_days: int,
    run_date: date,
) -> DataFrame:
    """Summarise the effect of an ageing threshold on each debtor.

    A debtor whose oldest title is at least ``min_age_days`` old is flagged ``critical`` and retains all titles with
    a due date, even those not yet due. A debtor with any title filtered out is flagged ``reported_removed``.
    """
    ageing_df = titles_df.groupBy(debtor_col).agg(
        count("*").alias("titles"),
        count_if(isnull(due_date_col)).alias("undated_titles"),
        age_days(F.min(due_date_col), run_date).alias("oldest_age"),
    )
    return ageing_df.withColumn(
        "critical", is_true(col("oldest_age") >= min_age_days)
    ).withColumns(
        {
            "kept_titles": expr("if(critical, titles - undated_titles, 0)"),
            "reported_removed": expr("NOT critical OR undated_titles > 0"),
        }
    )
