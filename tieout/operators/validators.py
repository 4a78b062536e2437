"""Built-in validators. Each factory returns a ``Validator`` that can filter rows, flag them or run in a chain.

Only ``required`` rejects rows when a column is missing from a ledger. The others log a warning and pass all rows, so
one config works for deliveries with different optional columns.
"""

import logging
import re
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, to_date, upper

from tieout.errors import require_choice
from tieout.functions import text
from tieout.functions.dates import (
    LOCAL_DATE_PATTERN,
    age_days,
    parse_date,
    resolve_date,
)
from tieout.functions.headings import remove_accents
from tieout.functions.text import quoted, tidy
from tieout.operators.joins import flag_keys
from tieout.operators.schema import (
    find_column,
    find_existing_columns,
    require_columns,
    get_string_columns,
)
from tieout.operators.screening import HELPER_COLUMN, Validator, filter_passing_rows

log = logging.getLogger(__name__)

Terms = str | Sequence[str]

# Normalisers for each comparison mode: one for the cleaned column value and one for the configured term.
_COMPARISONS: dict[str, tuple[Callable[[Column], Column], Callable[[str], str]]] = {
    "exact_case": (lambda value: value, lambda term: term),
    "any_case": (upper, str.upper),
    "folded": (text.fold, lambda term: remove_accents(term).upper()),
    "digits": (text.digits, lambda term: re.sub("[^0-9]", "", term)),
}


def required(columns: Sequence[str]) -> Validator:
    """Pass rows that have a value in all the given columns. A missing column rejects every row."""

    def build_predicate(df: DataFrame) -> Column:
        if len(find_existing_columns(df, columns)) < len(columns):
            return lit(False)
        return reduce(
            and_, (isnotnull(tidy(quoted(name))) for name in columns), lit(True)
        )

    return Validator("required", build_predicate)


def terms(
    column: str,
    include: Terms = (),
    exclude: Terms = (),
    mode: str = "exact",
    compare: str = "any_case",
    name: str = "terms",
) -> Validator:
    """Pass rows whose value matches an ``include`` term (if any are given) and no ``exclude`` term.

    Used for statuses, types and campaigns. ``mode`` is exact, contains, prefix or suffix; ``compare`` is
    exact_case, any_case, folded or digits. Nulls fail an include rule and pass an exclude rule.
    """
    conditions = []
    if include:
        conditions.append(has_term(quoted(column), include, mode, compare))
    if exclude:
        conditions.append(~has_term(quoted(column), exclude, mode, compare))
    return _make_column_validator(
        name, column, reduce(and_, conditions) if conditions else lit(True)
    )


def pattern(
    column: str,
    regex: str,
    mode: str = "whole",
    digits_only: bool = False,
    reject_dates: bool = False,
) -> Validator:
    """Pass rows whose value matches ``regex``. ``mode`` is start, whole or anywhere. Nulls fail.

    ``digits_only`` strips non-digits before matching. ``reject_dates`` rejects values that start with a date pattern,
    since spreadsheets auto-convert some keys to dates.
    """
    condition = text.matches_pattern(
        text.digits(quoted(column)) if digits_only else quoted(column), regex, mode
    )
    if reject_dates:
        condition &= ~text.matches_pattern(quoted(column), LOCAL_DATE_PATTERN, "start")
    return _make_column_validator("pattern", column, condition)


def dates(
    column: str,
    run_date: date,
    min_age_days: int | None = None,
    max_age_days: int | None = None,
    min_date: date | str | None = None,
    max_date: date | str | None = None,
    min_year: int | None = None,
    max_year: int | None = None,
    nulls: str = "include",
    name: str = "dates",
) -> Validator:
    """Pass rows whose date is within all the given bounds (inclusive).

    Ages are relative to the run date; date bounds are TODAY, yyyy-MM-dd or dd/MM/yyyy. Blank and unparseable dates
    pass if ``nulls`` is include, and fail if it is exclude.
    """
    require_choice("treatment of nulls", nulls, ("include", "exclude"))
    lower_bounds = [date(min_year or date.min.year, 1, 1)]
    upper_bounds = [date(max_year or date.max.year, 12, 31)]
    for bounds, age_limit, date_limit in (
        (lower_bounds, max_age_days, min_date),
        (upper_bounds, min_age_days, max_date),
    ):
        if age_limit is not None:
            bounds.append(run_date - timedelta(days=age_limit))
        if date_limit is not None:
            bounds.append(resolve_date(date_limit, run_date))
    start_date, end_date = (
        to_date(lit(bound.isoformat()))
        for bound in (max(lower_bounds), min(upper_bounds))
    )
    in_range = parse_date(quoted(column)).between(start_date, end_date)
    return _make_column_validator(
        name, column, coalesce(in_range, lit(nulls == "include"))
    )


def listed(
    column: str,
    source: DataFrame,
    source_column: str | None = None,
    mode: str = "exclude",
    compare: str = "any_case",
) -> Validator:
    """Check a column against a blocklist (``exclude``) or allowlist (``include``) from another dataset.

    ``source_column`` defaults to the column with the same name, then to the first column. Nulls never match a list.
    """
    require_choice("list mode", mode, ("exclude", "include"))
    if source_column:
        require_columns(source, [source_column], "the list")
    lookup_df = source.select(
        normalise_for_comparison(
            quoted(source_column or find_column(source, column, *source.columns)),
            compare,
        )
    )

    def prepare(df: DataFrame) -> DataFrame:
        if not find_column(df, column):
            return df
        return flag_keys(
            df,
            normalise_for_comparison(quoted(column), compare),
            **{HELPER_COLUMN: lookup_df}
        )

    name, condition = (
        ("allowlist", col(HELPER_COLUMN))
        if mode == "include"
        else ("blocklist", ~col(HELPER_COLUMN))
    )
    return _make_column_validator(name, column, condition, prepare)


def critical_debtors(
    debtor_column: str, date_column: str, min_age_days: int, run_date: date
) -> Validator:
    """Pass all dated rows of debtors whose oldest still-valid row is at least ``min_age_days`` old."""
    debtor = tidy(quoted(debtor_column))
    age = age_days(parse_date(quoted(date_column)), run_date)

    def prepare(df: DataFrame) -> DataFrame:
        require_columns(df, [debtor_column, date_column], "the ledger")
        return flag_keys(
            df,
            debtor,
            **{
                HELPER_COLUMN: filter_passing_rows(df)
                .filter(age >= min_age_days)
                .select(debtor)
            }
        )

    return Validator(
        "critical_debtors", lambda df: col(HELPER_COLUMN) & age.isNotNull(), prepare
    )


def line_breaks(
    columns: Sequence[str] | None = None, action: str = "exclude"
) -> Validator:
    """Handle line breaks in the given columns, or in all string columns by default.

    ``exclude`` rejects affected rows. ``flag`` passes them and adds ``has_linebreak`` and ``broken_columns``. ``clean``
    passes them and replaces each line break with a space.
    """
    require_choice("line break action", action, ("exclude", "flag", "clean"))

    def get_target_columns(df: DataFrame) -> list[str]:
        requested_columns = (
            df.columns if columns is None else find_existing_columns(df, columns)
        )
        return [name for name in get_string_columns(df) if name in requested_columns]

    def count_multiline_columns(df: DataFrame) -> Column:
        return reduce(
            add,
            (
                text.has_line_break(quoted(name)).cast("int")
                for name in get_target_columns(df)
            ),
            lit(0),
        )

    def flag_line_breaks(df: DataFrame) -> DataFrame:
        return df.withColumn("broken_columns", count_multiline_columns(df)).withColumn(
            "has_linebreak", expr("broken_columns > 0")
        )

    def replace_line_breaks(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: text.join_lines(quoted(name)) for name in get_target_columns(df)}
        )

    if action == "exclude":
        return Validator("line_breaks", lambda df: count_multiline_columns(df) == 0)
    return Validator(
        "line_breaks",
        lambda df: lit(True),
        flag_line_breaks if action == "flag" else replace_line_breaks,
    )


def normalise_for_comparison(
    value: text.ColumnOrName, compare: str = "any_case"
) -> Column:
    """Clean and normalise a value for the given comparison mode: exact_case, any_case, folded or digits."""
    require_choice("comparison", compare, _COMPARISONS)
    normalise_value, _ = _COMPARISONS[compare]
    return normalise_value(tidy(value))


def has_term(
    value: text.ColumnOrName,
    search_terms: Terms,
    mode: str = "exact",
    compare: str = "any_case",
) -> Column:
    """Return whether the value matches any search term after normalising both. Nulls return false."""
    normalised_value = normalise_for_comparison(value, compare)
    _, normalise_term = _COMPARISONS[compare]
    search_terms = [search_terms] if isinstance(search_terms, str) else search_terms
    return text.matches_term(
        normalised_value,
        [normalise_term(str(term).strip()) for term in search_terms],
        mode,
    )


def _make_column_validator(
    name: str,
    column: str,
    condition: Column,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> Validator:
    def build_predicate(df: DataFrame) -> Column:
        if find_column(df, column):
            return condition
        log.warning(
            "validator %s passes all rows, as there is no column %s", name, column
        )
        return lit(True)

    return Validator(name, build_predicate, prepare)
