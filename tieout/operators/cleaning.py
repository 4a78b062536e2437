"""Generic ledger cleaning driven by declared column roles."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import upper

from tieout.errors import require_choice
from tieout.functions.amounts import null_to_zero, parse_amount
from tieout.functions.dates import parse_date
from tieout.functions.parties import national_phone
from tieout.functions.text import digits, null_to_blank, quoted
from tieout.operators.schema import find_existing_columns

ColumnRoles = Mapping[str, Sequence[str]]

_ROLE_NORMALISERS: dict[str, Callable[[str], Column]] = {
    "text": upper,
    "document": lambda col_name: null_to_blank(digits(col_name)),
    "phone": lambda col_name: null_to_blank(national_phone(col_name)),
    "amount": lambda col_name: null_to_zero(parse_amount(col_name)),
    "date": parse_date,
}


def normalise_by_role(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Normalise pre-cleaned columns according to their role: text, document, phone, amount or date.

    Declared columns that are missing from ``df`` are ignored.
    """
    for role in roles:
        require_choice("column role", role, _ROLE_NORMALISERS)
    normalised_cols = {
        name: _ROLE_NORMALISERS[role](quoted(name))
        for role in roles
        for name in find_existing_columns(df, roles[role])
    }
    return df.withColumns(normalised_cols)


def drop_empty_rows(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Drop rows where every column not listed in ``ignore`` is null."""
    ignored_cols = find_existing_columns(df, ignore)
    return df.dropna(
        how="all",
        subset=[quoted(name) for name in df.columns if name not in ignored_cols],
    )
