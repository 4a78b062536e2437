"""Tests for column functions, using explicit cases and random strings checked against pure-Python references."""

import random
import re
import unicodedata
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests import snapshots
from tests.helpers import bag, evaluate, make_df
from tieout.errors import ConfigError
from tieout.functions import amounts, dates, keys, parties, text
from tieout.functions.headings import heading_name, resolve_column_positions


def check(spark, function, expected, input_type="string"):
    assert evaluate(spark, function, expected, input_type) == expected


def random_texts(tokens, max_tokens, count=3000):
    rng = random.Random(1)
    return {
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    }


def to_money(number: str) -> Decimal | None:
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", number):
        return None
    value = Decimal(number).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return value if abs(value) < 10**16 else None


def test_tidy_trims_unicode_whitespace_and_converts_null_tokens(spark):
    values = random_texts(
        [" ", "\t", "\n", "\r", "\xa0", "\x85", " ", "　", "n", "A", "/", "NaN", "é"], 5
    )
    expected = {
        value: (
            None if value.strip().lower() in ("", *text.NULL_TOKENS) else value.strip()
        )
        for value in values
    }
    check(
        spark,
        text.tidy,
        expected
        | {
            None: None,
            "None": None,
            "nanny": "nanny",
            "x" * 200_000 + " ": "x" * 200_000,
        },
    )


def test_whitespace_collapsing_and_line_break_handling(spark):
    values = random_texts([" ", "\n", "\r", "\xa0", "a", "b"], 6)
    check(spark, text.squeeze, {value: " ".join(value.split()) for value in values})
    check(
        spark,
        text.has_inner_line_break,
        {value: bool(re.search("[\r\n]", value.strip())) for value in values},
    )
    check(
        spark,
        text.has_line_break,
        {"a\n": True, "\rb": True, "a b": False, None: False},
    )
    check(spark, text.join_lines, {"a\r\n\nb\n": "a b ", " a\tb": " a\tb", None: None})


def test_fold_strips_composed_and_decomposed_accents(spark):
    decomposed = unicodedata.normalize("NFD", "São Conceição")
    expected = {
        "São Conceição": "SAO CONCEICAO",
        decomposed: "SAO CONCEICAO",
        "1º ﬁlho": "1O FILHO",
        "Ø": "Ø",
    }
    check(spark, text.fold, expected | {"": "", None: None})


def test_digit_extraction_and_boolean_normalization(spark):
    check(
        spark,
        text.digits,
        {
            "(11) 9 9999-0000": "11999990000",
            "007": "007",
            "nan": None,
            "٣": None,
            None: None,
        },
    )
    check(
        spark,
        text.truth_text,
        {"VERDADEIRO": "True", "false": "False", "talvez": "talvez", None: None},
    )


@pytest.mark.parametrize(
    "mode, matching",
    [
        ("start", {"123-45", "123-45\n", "123-45x"}),
        ("whole", {"123-45"}),
        ("anywhere", None),
    ],
)
def test_patterns_are_anchored_by_mode(spark, mode, matching):
    values = {"123-45", "123-45\n", "123-45x", "x123-45"}
    expected = {value: value in (matching or values) for value in values} | {
        "12-3": False,
        None: False,
    }
    check(
        spark,
        lambda value: text.matches_pattern(value, keys.NUMERIC_KEY_PATTERN, mode),
        expected,
    )


def test_terms_are_matched_literally(spark):
    check(
        spark,
        lambda value: text.matches_term(col(value), ["COB."], "contains"),
        {"COB. X": True, "COBRA": False},
    )
    with pytest.raises(ConfigError):
        text.matches_term(lit("a"), ["a"], "sounds_like")


def test_parse_date_detects_format_per_row(spark):
    expected_date = date(2023, 12, 31)
    valid = [
        "31/12/2023",
        "2023-12-31",
        "\xa031/12/2023\t",
        "2023-12-31T23:00:00-03:00",
        "31/12/2023 ok\nthen",
    ]
    invalid = [
        "31/02/2024",
        "5/3/24",
        "45231",
        "2023-12",
        "31/12/2023x",
        "31/12/1677",
        "2262-01-01",
        "",
        None,
    ]
    edge_cases = {
        "01/01/1678": date(1678, 1, 1),
        "2261-12-31": date(2261, 12, 31),
        "29/02/2024": date(2024, 2, 29),
    }
    check(
        spark,
        dates.parse_date,
        dict.fromkeys(valid, expected_date) | dict.fromkeys(invalid) | edge_cases,
    )


def test_parse_date_matches_python_reference(spark):
    rng = random.Random(2)
    values = {
        f"{rng.randint(0, 32):02}/{rng.randint(0, 13):02}/{year}"
        for year in range(1500, 2400)
    }
    check(spark, dates.parse_date, {value: snapshots.day(value) for value in values})


def test_date_formatting_and_age_calculation(spark):
    # Midnight on 2018-11-04 does not exist in the session time zone (DST gap).
    check(
        spark,
        dates.render_date,
        {date(2018, 11, 4): "04/11/2018", date(1753, 1, 1): "01/01/1753", None: ""},
        "date",
    )
    ages = {date(2025, 10, 2): 90, date(2026, 1, 1): 0, None: None}
    check(
        spark,
        lambda date_col: dates.age_days(date_col, date(2025, 12, 31)),
        ages,
        "date",
    )
    check(
        spark,
        dates.written_year,
        {"01/02/0203": 203, "1899-12-30 10:00": 1899, "soon": None},
    )
    timestamps = {
        "01/02/2020": "01/02/2020 00:00:00",
        "01/02/2020 10:30": "01/02/2020 10:30:00",
        "2020-02-01": "2020-02-01",
    }
    check(spark, dates.complete_time, timestamps)


def test_resolve_date_parses_config_values():
    run_date = date(2025, 12, 31)
    assert dates.resolve_date("today", run_date) == run_date
    assert (
        dates.resolve_date("01/02/2023", run_date)
        == dates.resolve_date("2023-02-01", run_date)
        == date(2023, 2, 1)
    )
    with pytest.raises(ConfigError):
        dates.resolve_date("yesterday", run_date)


def test_parse_amount_handles_mixed_formats(spark):
    equivalent = dict.fromkeys(
        ["R$ 1.234,56", "1,234.56", "1234.56", "R$\xa01234,56"], Decimal("1234.56")
    )
    rounded = {
        "2,675": Decimal("2.68"),
        "-2,675": Decimal("-2.68"),
        "2.500": Decimal("2.50"),
        "0,01": Decimal("0.01"),
    }
    invalid = dict.fromkeys(["1,2,3", "isento", "12-34", "9" * 17, "9" * 60, "", None])
    check(
        spark,
        amounts.parse_amount,
        equivalent | rounded | invalid | {"1.234.567": Decimal("1234567.00")},
    )


def test_parse_amount_matches_python_reference(spark):
    values = random_texts(["1", "95", "005", ",", ".", "-", "R$ "], 6)
    check(
        spark,
        amounts.parse_amount,
        {value: snapshots.amount(value) for value in values},
    )


def test_parse_fee_matches_python_reference(spark):
    def expected_fee(value):
        cleaned = "".join(value.replace("R$", "").split())
        if cleaned.count(",") == 1:
            units, cents = cleaned.split(",")
            cleaned = f"{units.replace('.', '')}.{cents[:2]}"
        elif (
            "," in cleaned or cleaned.count(".") != 1 or len(cleaned.split(".")[1]) > 2
        ):
            cleaned = cleaned.replace(",", "").replace(".", "")
        return to_money(cleaned) or Decimal("0.00")

    values = random_texts(["1", "95", "005", ",", ".", "-", "R$ ", "e"], 6) | {
        "2.500",
        "1,999",
        "9" * 17,
    }
    check(
        spark,
        amounts.parse_fee,
        {value: expected_fee(value) for value in values} | {None: Decimal("0.00")},
    )


def test_formatted_amounts_round_trip(spark):
    formatted = {
        Decimal("1234.50"): "1234,50",
        Decimal("-0.05"): "-0,05",
        Decimal("0.00"): "0,00",
        None: "",
    }
    check(spark, amounts.render_amount, formatted, amounts.MONEY_TYPE)
    values = {value: value for value in [*formatted, Decimal("9999999999999999.99")]}
    check(
        spark,
        lambda value: amounts.parse_amount(amounts.render_amount(value)),
        values,
        amounts.MONEY_TYPE,
    )


def test_cpf_cnpj_formatting_and_validation(spark):
    formatted = {
        "12345678900": "123.456.789-00",
        "12 345 678/0001 00": "12.345.678/0001-00",
        "12 x 3": "12x3",
        None: None,
    }
    check(spark, parties.mask_document, formatted)
    plausible = {
        "12345678900": True,
        "11111111111": False,
        "0" * 14: False,
        "123": False,
        None: False,
    }
    check(spark, parties.is_plausible_document, plausible)


def test_phone_and_postcode_normalization(spark):
    phones = {
        "+55 (31) 99999-0000": "31999990000",
        "55999990000": "55999990000",
        "55 031 3333-0000": "3133330000",
    }
    check(spark, parties.national_phone, phones | {"none": None})
    check(
        spark,
        parties.postcode,
        {"00.123-456": "00123456", "123-456": "123-456", None: None},
    )


def test_join_keys_preserve_separators(spark):
    df = make_df(
        spark,
        "a string, b string",
        [(" São-1_a ", "007"), (None, "nan"), ("x.y", None)],
    )
    keys_df = df.select(
        keys.plain_key(["a", "b"]), keys.composite_key(["a", "b"]), keys.column_key("a")
    )
    assert bag(keys_df) == bag(
        [
            ("São-1_a-007", "SÃO1_A-007", "SÃO-1_A"),
            ("-", "-", ""),
            ("x.y-", "XY-", "XY"),
        ]
    )


def test_key_pattern_matches_very_long_key(spark):
    check(
        spark,
        lambda key: text.matches_pattern(key, keys.HYPHENATED_KEY_PATTERN),
        {"a-" * 50_000 + "b": True, "a--b": False},
    )


def test_header_normalization_and_column_positions():
    assert heading_name(" *Nome /\nRazão  Social ") == "nome_razao_social"
    positions = resolve_column_positions(
        ["Status", "Valor", "STATUS_TITULO"], {"status": "status_titulo"}
    )
    assert positions == {"status_titulo": 0, "valor": 1}
