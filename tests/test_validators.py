"""Tests for the built-in validators, individually and chained."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.helpers import bag, make_df
from tieout.errors import ConfigError
from tieout.operators import validators
from tieout.operators.screening import Validator, apply_validators

RUN_DATE = date(2025, 12, 31)


def kept(spark, validator, values):
    return {
        row.value
        for row in validator.keep(make_df(spark, "value string", values)).collect()
    }


def test_missing_column_fails_required_but_passes_other_validators(spark):
    assert kept(spark, validators.required(["value"]), ["a", " ", "nan", None]) == {"a"}
    assert kept(spark, validators.required(["value", "other"]), ["a"]) == set()
    assert kept(spark, validators.terms("other", "x"), ["a"]) == {"a"}


@pytest.mark.parametrize(
    "options, expected",
    [
        ({"include": "mensal"}, {" Mensal", "MENSAL"}),
        ({"include": "MENSAL", "compare": "exact_case"}, {"MENSAL"}),
        ({"exclude": "CESSAO"}, {" Mensal", "MENSAL", "Cessão", "Mensal fixo", None}),
        ({"exclude": ["Cessao", "mensal"], "compare": "folded"}, {"Mensal fixo", None}),
        (
            {"include": "ENS", "exclude": "FIXO", "mode": "contains"},
            {" Mensal", "MENSAL"},
        ),
        ({"include": "ão", "mode": "suffix"}, {"Cessão"}),
    ],
)
def test_terms_include_and_exclude_values(spark, options, expected):
    values = [" Mensal", "MENSAL", "Cessão", "Mensal fixo", None]
    assert kept(spark, validators.terms("value", **options), values) == expected


def test_pattern_supports_digits_only_and_reject_dates(spark):
    assert kept(
        spark,
        validators.pattern("value", r"\d{4}", digits_only=True),
        ["1.2-34", "123", None],
    ) == {"1.2-34"}
    assert kept(
        spark,
        validators.pattern("value", ".+", reject_dates=True),
        ["01/02/2020 x", "1/2"],
    ) == {"1/2"}


@pytest.mark.parametrize(
    "options, expected",
    [
        (
            {"min_age_days": 90, "max_age_days": 91},
            {"01/10/2025", "2025-10-02", "never"},
        ),
        (
            {"min_date": "02/10/2025", "max_date": "TODAY", "nulls": "exclude"},
            {"2025-10-02", "03/10/2025"},
        ),
        ({"min_year": 2026, "nulls": "exclude"}, {"01/01/2026"}),
    ],
)
def test_date_bounds_are_inclusive(spark, options, expected):
    values = [
        "30/09/2025",
        "01/10/2025",
        "2025-10-02",
        "03/10/2025",
        "01/01/2026",
        "never",
    ]
    assert (
        kept(spark, validators.dates("value", RUN_DATE, **options), values) == expected
    )


def test_lookup_lists_compare_as_text_or_digits(spark):
    lookup_df = make_df(spark, "doc string, note string", [(" 1.2x", "a"), (None, "b")])
    values = ["1.2X", "12", None]
    assert kept(spark, validators.listed("value", lookup_df), values) == {"12", None}
    assert kept(
        spark, validators.listed("value", lookup_df, "doc", "include", "digits"), values
    ) == {"1.2X", "12"}


def test_line_break_actions(spark):
    df = make_df(
        spark,
        "a string, b string, n int",
        [("x\r\ny", "z\n", 1), ("x", "z\n", 2), (None, "z", 3)],
    )
    assert bag(validators.line_breaks().keep(df).select("n")) == bag([3])
    assert bag(validators.line_breaks(["A"]).keep(df).select("n")) == bag([2, 3])
    flagged_df = (
        validators.line_breaks(action="flag")
        .keep(df)
        .select("n", "has_linebreak", "broken_columns")
    )
    assert bag(flagged_df) == bag([(1, True, 2), (2, True, 1), (3, False, 0)])
    assert validators.line_breaks(action="clean").keep(df).first() == ("x y", "z ", 1)


def test_debtor_aging_uses_only_rows_that_passed_earlier_validators(spark):
    data = [
        (1, "a", "open", "01/01/2020"),
        (2, "a", "open", "01/01/2030"),
        (3, "a", "open", None),
        (4, "b", "paid", "01/01/2020"),
        (5, "b", "open", "01/12/2025"),
    ]
    chain = [
        validators.terms("state", "open", name="status"),
        validators.critical_debtors("who", "due", 90, RUN_DATE),
    ]
    result = apply_validators(
        make_df(spark, "id int, who string, state string, due string", data), chain
    )
    invalid_rows = result.verdicts.filter("NOT valid").collect()
    failures = {row.id: (row.failed_step, row.failed_validator) for row in invalid_rows}
    assert failures == {
        3: (2, "critical_debtors"),
        4: (1, "status"),
        5: (2, "critical_debtors"),
    }
    expected_funnel = [
        (0, "read", 5, None),
        (1, "status", 4, 80.0),
        (2, "critical_debtors", 2, 50.0),
    ]
    assert bag(result.funnel("read")) == bag(expected_funnel)


def test_validation_short_circuits_on_first_failure(spark):
    chain = [
        validators.pattern("value", r"\d+"),
        Validator.of("large", col("value").cast("int") > 5),
    ]
    results_df = apply_validators(
        make_df(spark, "value string", ["7", "3", "not a number"]), chain
    ).verdicts
    assert bag(results_df.select("value", "failed_step")) == bag(
        [("7", None), ("3", 2), ("not a number", 1)]
    )


def test_handles_empty_input_and_empty_validator_list(spark):
    empty_result = apply_validators(
        make_df(spark, "value string", []), [validators.required(["value"])]
    )
    assert bag(empty_result.funnel("read")) == bag(
        [(0, "read", 0, None), (1, "required", 0, None)]
    )
    assert bag(
        apply_validators(make_df(spark, "value string", [None]), []).verdicts
    ) == bag([(None, True, None, None)])


@pytest.mark.parametrize(
    "build",
    [
        lambda: validators.terms("a", "x", compare="roughly"),
        lambda: validators.dates("a", RUN_DATE, nulls="guess"),
        lambda: validators.line_breaks(action="ignore"),
    ],
)
def test_invalid_option_values_raise_config_error(spark, build):
    with pytest.raises(ConfigError):
        build()
