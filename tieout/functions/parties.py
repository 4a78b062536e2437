"""Validation and normalisation of debtor documents (CPF/CNPJ tax numbers), names, phone numbers and postcodes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_replace, rlike, when

from tieout.functions.text import (
    ColumnOrName,
    as_column,
    digits,
    remove_whitespace,
    fold,
    is_true,
    squeeze,
    tidy,
)

# Digit counts and formatted lengths of personal (CPF) and company (CNPJ) tax numbers.
PERSON_DIGITS, COMPANY_DIGITS = 11, 14
PERSON_MASK_LENGTH, COMPANY_MASK_LENGTH = 14, 18
FORMATTED_DOCUMENT_PATTERN = (
    r"\d{3}\.\d{3}\.\d{3}-\d{2}|\d{2}\.\d{3}\.\d{3}/\d{4}-\d{2}"
)

# Digit counts of landline and mobile numbers, including the area code.
PHONE_LENGTHS = (10, 11)


def is_full_document(document_digits: ColumnOrName) -> Column:
    """Check whether the digit count matches a CPF or CNPJ; return false for null."""
    return is_true(F.length(document_digits).isin(PERSON_DIGITS, COMPANY_DIGITS))


def is_plausible_document(document_digits: ColumnOrName) -> Column:
    """Check for a full-length CPF or CNPJ that is not a repeated-digit placeholder; return false for null."""
    return is_full_document(document_digits) & ~rlike(
        document_digits, lit(r"^(\d)\1*\z")
    )


def mask_document(text: ColumnOrName) -> Column:
    """Format a full-length CPF or CNPJ with its standard punctuation; for other text, only remove whitespace."""
    document_digits = regexp_replace(text, "[^0-9]+", "")
    cpf = regexp_replace(document_digits, "(...)(...)(...)(..)", "$1.$2.$3-$4")
    cnpj = regexp_replace(document_digits, "(..)(...)(...)(....)(..)", "$1.$2.$3/$4-$5")
    length = F.length(document_digits)
    return (
        when(length == PERSON_DIGITS, cpf)
        .when(length == COMPANY_DIGITS, cnpj)
        .otherwise(remove_whitespace(text))
    )


def display_name(text: ColumnOrName) -> Column:
    """Clean a name for display, collapsing repeated whitespace."""
    return squeeze(tidy(text))


def match_name(text: ColumnOrName) -> Column:
    """Normalise a name for matching by folding case and removing accents and extra whitespace."""
    return fold(display_name(text))


def national_phone(text: ColumnOrName) -> Column:
    """Extract phone digits without the country code 55 or trunk prefix 0; return null if there are no digits."""
    return regexp_replace(digits(text), r"^(?:55(?=\d{10}))?0?", "")


def postcode(text: ColumnOrName) -> Column:
    """Return a postcode's digits if there are exactly eight; leave other text unchanged."""
    postcode_digits = digits(text)
    return when(F.length(postcode_digits) == 8, postcode_digits).otherwise(
        as_column(text)
    )
