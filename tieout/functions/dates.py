"""Helpers for the local and ISO date formats used in ledgers. Results never depend on other rows or system time."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit, regexp_replace, when

from tieout.errors import ConfigError
from tieout.functions.text import ColumnOrName, null_to_blank

LOCAL_FORMAT = "dd/MM/yyyy"
ISO_FORMAT = "yyyy-MM-dd"

# Matches the local date format without checking that the date is valid.
LOCAL_DATE_PATTERN = r"\d\d/\d\d/\d{4}"

# Matches the years 1678 to 2261. Years outside this range are treated as typos.
_YEAR_PATTERN = r"(167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"
_DATE_OR_FALLBACK_PATTERN = rf"(?s)^(?U:\s*+)(?:(\d\d)/(\d\d)/{_YEAR_PATTERN}|{_YEAR_PATTERN}-(\d\d)-(\d\d))(?:[ T].*|(?U:\s*+))\z|^.+"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a dd/MM/yyyy or yyyy-MM-dd date, ignoring surrounding whitespace and any time; return null if invalid."""
    # Unmatched capture groups are empty, so a single replacement converts both formats to ISO.
    return regexp_replace(text, _DATE_OR_FALLBACK_PATTERN, "$3$4-$2$5-$1$6").try_cast(
        "date"
    )


def render_date(day: ColumnOrName, date_format: str = LOCAL_FORMAT) -> Column:
    """Format a date; null becomes an empty string."""
    return null_to_blank(F.date_format(day, date_format))


def age_days(day: ColumnOrName, as_of: date | Column) -> Column:
    """Return the number of days from ``day`` to ``as_of``, or 0 if ``day`` is later. Nulls are preserved."""
    days = datediff(lit(as_of), day)
    return when(days < 0, 0).otherwise(days)


def written_year(text: ColumnOrName) -> Column:
    """Extract the year from a date string without range validation; return null if there is none."""
    return regexp_replace(
        text, r"(?s)^\s*(?:\d\d/\d\d/(\d{4})|(\d{4})-\d\d-\d\d).*|^.+", "$1$2"
    ).try_cast("int")


def complete_time(text: ColumnOrName) -> Column:
    """Zero-fill the missing time or seconds in a local date string; leave other text unchanged."""
    with_minutes = regexp_replace(text, rf"^({LOCAL_DATE_PATTERN})\z", "$1 00:00")
    return regexp_replace(
        with_minutes, rf"^({LOCAL_DATE_PATTERN} \d\d:\d\d)\z", "$1:00"
    )


def resolve_date(value: date | str, run_date: date) -> date:
    """Resolve a config value to a date. Strings may be TODAY (the run date), yyyy-MM-dd or dd/MM/yyyy."""
    if isinstance(value, date):
        return value
    if value.upper() == "TODAY":
        return run_date
    try:
        return datetime.strptime(
            value, "%d/%m/%Y" if "/" in value else "%Y-%m-%d"
        ).date()
    except ValueError:
        raise ConfigError(f"{value!r} is not TODAY, yyyy-MM-dd or dd/MM/yyyy") from None
