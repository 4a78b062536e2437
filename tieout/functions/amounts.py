"""Column expressions for monetary amounts, using exact decimals and never floating point."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    regexp_replace,
    replace,
    substring,
    substring_index,
    upper,
    when,
)
from pyspark.sql.types import DecimalType

from tieout.functions.text import ColumnOrName, as_column, first_match, null_to_blank

MONEY_TYPE = DecimalType(18, 2).simpleString()
MONEY_TOTAL_TYPE = DecimalType(28, 2).simpleString()
ZERO = Decimal("0.00")


def parse_amount(text: ColumnOrName) -> Column:
    """Parse an amount such as 'R$ 1.234,56', '1,234.56' or '1234.56'; return null if invalid or out of range.

    The last comma or dot is the decimal separator, except that multiple dots with no comma are thousands separators.
    """
    cleaned = regexp_replace(text, "[^0-9,.-]+", "")
    without_dots = replace(cleaned, lit("."))
    number = (
        when(cleaned.rlike(r",[^.]*\z"), replace(without_dots, lit(","), lit(".")))
        .when(cleaned.contains(","), replace(cleaned, lit(",")))
        .when(cleaned.rlike(r"\..*\."), without_dots)
        .otherwise(cleaned)
    )
    return number.try_cast(MONEY_TYPE)


def parse_plain_amount(text: ColumnOrName) -> Column:
    """Parse a plain number with an optional sign and decimal point; return null for any other text."""
    return first_match(text, r"^[+-]?(?:\d+\.?\d*|\.\d+)\z").try_cast(MONEY_TYPE)


def parse_fee(text: ColumnOrName) -> Column:
    """Parse an amount in the notary's format: extra decimals are truncated, '2.500' is 2500 and invalid text is 0."""
    cleaned = regexp_replace(text, r"(?U)R\$|\s+", "")
    integer_part = replace(substring_index(cleaned, ",", 1), lit("."))
    cents = substring(substring_index(cleaned, ",", -1), 1, 2)
    number = (
        when(cleaned.rlike(r"^[^,]*,[^,]*\z"), concat_ws(".", integer_part, cents))
        .when(cleaned.rlike(r"^[^.,]*\.[^.,]{0,2}\z"), cleaned)
        .otherwise(regexp_replace(cleaned, "[.,]", ""))
    )
    return null_to_zero(parse_plain_amount(number))


def null_to_zero(amount: ColumnOrName) -> Column:
    """Replace null with 0.00."""
    return coalesce(amount, lit(ZERO))


def total(amount: ColumnOrName) -> Column:
    """Sum a group's amounts as an exact decimal; return 0.00 if there are no non-null values."""
    return null_to_zero(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents."""
    return (as_column(amount) * 100).cast("long")


def render_amount(amount: ColumnOrName) -> Column:
    """Format a two-place decimal with a decimal comma and no thousands separator; null becomes an empty string."""
    return null_to_blank(replace(as_column(amount).cast("string"), lit("."), lit(",")))


def strip_currency(text: ColumnOrName) -> Column:
    """Uppercase an amount string and remove the currency symbol and spaces."""
    return regexp_replace(upper(text), r"R\$| ", "")
