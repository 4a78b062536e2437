"""Column functions to clean, normalise and match text. Whitespace always means Unicode whitespace."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    contains,
    endswith,
    get,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rlike,
    startswith,
    try_reflect,
    upper,
    when,
)

from tieout.errors import require_choice

ColumnOrName = Column | str

# Placeholders that spreadsheets and scripts write for missing values.
NULL_TOKENS = ("nan", "nat", "none", "null", "na", "n/a")

# Boolean literals used in delivered files.
TRUE_TOKENS = ("true", "verdadeiro")
FALSE_TOKENS = ("false", "falso")

_CLEAN_TEXT_PATTERN = rf"(?isU)^\s*+(?!(?:{'|'.join(NULL_TOKENS)})\s*\z)(.*\S)"
_PARTIAL_MATCHERS = {"contains": contains, "prefix": startswith, "suffix": endswith}
_ANCHOR_TEMPLATES = {"start": "^(?:{})", "whole": r"^(?:{})\z", "anywhere": "{}"}


def quoted(name: str) -> str:
    """Quote a column name with backticks so it can safely contain dots, spaces or slashes."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def first_match(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Extract the first regex match, or null if there is none.

    The input is referenced only once, so a filter pushed down through this expression does not evaluate it twice.
    """
    return get(regexp_extract_all(text, lit(pattern), group), 0)


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace."""
    return regexp_extract(text, r"(?sU)^\s*+(.*\S)", 1)


def tidy(text: ColumnOrName) -> Column:
    """Trim the text and convert empty strings and ``NULL_TOKENS`` (case-insensitive) to null."""
    return first_match(text, _CLEAN_TEXT_PATTERN, 1)


def squeeze(text: ColumnOrName) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return F.trim(regexp_replace(text, r"(?U)\s+", " "))


def remove_whitespace(text: ColumnOrName) -> Column:
    """Remove all whitespace."""
    return regexp_replace(text, r"(?U)\s+", "")


def fold(text: ColumnOrName) -> Column:
    """Uppercase the text and strip accents, whether composed or decomposed.

    Only non-ASCII values are decomposed. This expression blocks predicate pushdown, so filter first, or normalise
    the distinct values and join them back.
    """
    # Spark has no built-in compatibility decomposition (NFKD), so call the static method in its bundled ICU library.
    decomposed = try_reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, lit(True)
    )
    is_ascii = octet_length(text) == length(text)
    return upper(
        when(is_ascii, as_column(text)).otherwise(
            regexp_replace(decomposed, r"\p{M}+", "")
        )
    )


def digits(text: ColumnOrName) -> Column:
    """Extract the digits 0-9, or return null if there are none."""
    return blank_to_null(regexp_replace(text, "[^0-9]+", ""))


def keep_word_characters(text: ColumnOrName, keep_hyphens: bool = False) -> Column:
    """Keep only Unicode letters and digits, underscores and, optionally, hyphens."""
    return regexp_replace(
        text, r"[^\p{L}\p{N}_-]+" if keep_hyphens else r"[^\p{L}\p{N}_]+", ""
    )


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def null_to_blank(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def has_line_break(text: ColumnOrName) -> Column:
    """Check whether the text contains CR or LF. Returns false for null input."""
    return is_true(rlike(text, lit(r"^[^\r\n]*+[\r\n]")))


def has_inner_line_break(text: ColumnOrName) -> Column:
    """Check whether the text contains CR or LF after trimming. Returns null for null input."""
    return rlike(text, lit(r"(?U)^\s*+[^\r\n]*+\s++\S"))


def join_lines(text: ColumnOrName) -> Column:
    """Replace each sequence of CR and LF characters with a single space."""
    return regexp_replace(text, r"[\r\n]+", " ")


def truth_text(text: ColumnOrName) -> Column:
    """Normalise boolean tokens (case-insensitive) to 'True' or 'False', leaving other values unchanged."""
    token = lower(text)
    return (
        when(token.isin(*TRUE_TOKENS), "True")
        .when(token.isin(*FALSE_TOKENS), "False")
        .otherwise(as_column(text))
    )


def matches_term(text: Column, terms: Iterable[str], mode: str = "exact") -> Column:
    """Check whether the text matches any term in the given mode: ``exact``, ``contains``, ``prefix`` or ``suffix``.

    Terms are literal strings, not regexes. Returns false for null input.
    """
    require_choice("match mode", mode, ("exact", *_PARTIAL_MATCHERS))
    if mode == "exact":
        return is_true(text.isin(*terms))
    return is_true(
        reduce(
            or_,
            (_PARTIAL_MATCHERS[mode](text, lit(term)) for term in terms),
            lit(False),
        )
    )


def matches_pattern(text: ColumnOrName, pattern: str, mode: str = "whole") -> Column:
    """Check whether a regex matches at the ``start``, the ``whole`` text or ``anywhere``. Returns false for null."""
    require_choice("pattern mode", mode, _ANCHOR_TEMPLATES)
    return is_true(rlike(text, lit(_ANCHOR_TEMPLATES[mode].format(pattern))))
