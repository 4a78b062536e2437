"""DuckDB SQL expression builders for text, digits, dates and amounts, used by the ``*_sql`` reference queries."""

RUN_DATE = "DATE '2025-12-31'"
WHITESPACE_PATTERN = r"[\t\n\v\f\r\x{85}\pZ]"


def trim(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def collapse_whitespace(text: str) -> str:
    return f"regexp_replace({trim(text)}, '{WHITESPACE_PATTERN}+', ' ', 'g')"


def tidy(text: str) -> str:
    return f"nullif(regexp_replace({trim(text)}, '(?i)^(nan|nat|none|null|na|n/a)$', ''), '')"


def clean_columns(*columns: str) -> str:
    return ", ".join(f"{tidy(column)} AS {column}" for column in columns)


def digits(text: str) -> str:
    return f"nullif(regexp_replace({text}, '[^0-9]', '', 'g'), '')"


def fold_case_and_accents(text: str) -> str:
    return f"upper(strip_accents({text}))"


def word(text: str, also: str = "") -> str:
    return rf"coalesce(upper(regexp_replace({tidy(text)}, '[^\pL\pN_{also}]', '', 'g')), '')"


def title_key(contract: str, instalment: str, separator: str = "-") -> str:
    return f"concat({tidy(contract)}, '{separator}', {tidy(instalment)})"


def _let(value: str, body: str) -> str:
    """Build an expression that evaluates ``body`` with ``x`` bound to ``value``."""
    return f"list_transform([{value}], lambda x: {body})[1]"


def date(text: str) -> str:
    parsed_date = "try_strptime(x, ['%d/%m/%Y', '%Y-%m-%d'])::DATE"
    matches_format = r"regexp_full_match(x, '\d\d/\d\d/\d{4}|\d{4}-\d\d-\d\d')"
    date_part = f"regexp_extract({trim(text)}, '^[^ T]*')"
    return _let(
        date_part,
        f"CASE WHEN {matches_format} AND year({parsed_date}) BETWEEN 1678 AND 2261 THEN {parsed_date} END",
    )


def parse_plain_amount(text: str) -> str:
    return rf"try_cast(regexp_extract({text}, '^[+-]?(\d+\.?\d*|\.\d+)$') AS DECIMAL(18,2))"


def amount(text: str) -> str:
    normalised = """CASE
        WHEN x LIKE '%,%' AND x LIKE '%.%' AND instr(reverse(x), '.') < instr(reverse(x), ',') THEN replace(x, ',', '')
        WHEN x LIKE '%,%' OR x LIKE '%.%.%' THEN replace(replace(x, '.', ''), ',', '.')
        ELSE x END"""
    return parse_plain_amount(
        _let(f"regexp_replace({text}, '[^0-9,.-]', '', 'g')", normalised)
    )


def mask(text: str) -> str:
    formatted = """CASE length(x)
        WHEN 11 THEN x[1:3] || '.' || x[4:6] || '.' || x[7:9] || '-' || x[10:11]
        WHEN 14 THEN x[1:2] || '.' || x[3:5] || '.' || x[6:8] || '/' || x[9:12] || '-' || x[13:14] END"""
    return f"coalesce({_let(digits(text), formatted)}, regexp_replace({tidy(text)}, '{WHITESPACE_PATTERN}', '', 'g'))"


def age_in_days(date_expr: str) -> str:
    return f"CASE WHEN {date_expr} IS NOT NULL THEN greatest({RUN_DATE} - {date_expr}, 0)::INTEGER END"


def format_date(date_expr: str, date_format: str = "%d/%m/%Y") -> str:
    return f"coalesce(strftime({date_expr}, '{date_format}'), '')"


def format_amount(value: str) -> str:
    return f"coalesce(replace(({value})::VARCHAR, '.', ','), '')"


def fill_null_columns(*columns: str) -> str:
    return ", ".join(f"coalesce({column}, '') AS {column}" for column in columns)


def total(value: str) -> str:
    return f"coalesce(sum({value}), 0)::DECIMAL(28,2)"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def null_safe_in(value: str, query: str) -> str:
    """Build an ``IN`` predicate that evaluates to false instead of null."""
    return f"coalesce({value} IN ({query}), false)"
