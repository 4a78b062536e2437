"""Join keys for matching titles between a creditor's ledger and the collection system.

Null parts are treated as empty strings, so keys are never null and separators are always preserved.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, upper

from tieout.functions.text import (
    ColumnOrName,
    null_to_blank,
    tidy,
    keep_word_characters,
)

# Valid key formats in the collection system.
HYPHENATED_KEY_PATTERN = "[A-Za-z0-9]++(?:-[A-Za-z0-9]++)++"
NUMERIC_KEY_PATTERN = "[0-9]{3,}-[0-9]{2,}"
PROTOCOL_KEY_PATTERN = "[^,-]{2,}"


def concat_key(parts: Sequence[ColumnOrName], separator: str = "-") -> Column:
    """Concatenate key parts that have already been cleaned."""
    return concat_ws(separator, *map(null_to_blank, parts))


def plain_key(columns: Sequence[ColumnOrName], separator: str = "-") -> Column:
    """Clean and concatenate the columns, preserving case, punctuation and leading zeros."""
    return concat_key([tidy(column) for column in columns], separator)


def composite_key(columns: Sequence[ColumnOrName], separator: str = "-") -> Column:
    """Concatenate the columns after removing punctuation and uppercasing."""
    return concat_key(
        [upper(keep_word_characters(tidy(column))) for column in columns], separator
    )


def column_key(column: ColumnOrName) -> Column:
    """Normalise a single-column key by uppercasing it and removing punctuation other than hyphens."""
    return null_to_blank(upper(keep_word_characters(tidy(column), keep_hyphens=True)))
