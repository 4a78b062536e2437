"""Edge-case tests for the schema, join, deduplication, reject, routing, contact and data quality operators."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.helpers import bag, make_df
from tieout.errors import ConsistencyCheckError, ConfigError, InputError
from tieout.operators import (
    cleaning,
    contacts,
    dedup,
    joins,
    quality,
    rejects,
    routing,
    schema,
)


def test_headers_are_canonicalised_and_duplicate_columns_dropped(spark):
    df = make_df(
        spark,
        "`*CPF / CNPJ` string, `Dt. Baixa` string, CPFCNPJ string",
        [("1", " x ", "3")],
    )
    result_df = schema.clean_string_columns(
        schema.canonicalise_headers(df, {"cpf_cnpj": "document", "cpfcnpj": "document"})
    )
    assert result_df.first().asDict() == {"document": "1", "dt._baixa": "x"}


def test_column_lookup_is_case_insensitive(spark):
    df = make_df(spark, "VALOR string, `Vr. Pago Custas` string", [("1", "2")])
    result_df = df.select(
        schema.first_existing_column(df, "saldo", "valor"),
        schema.first_existing_column(df, "saldo"),
        schema.find_column_by_keywords(df, "custas", "pago"),
    )
    assert bag(result_df) == bag([("1", None, "2")])
    with pytest.raises(InputError, match="parcela"):
        schema.require_columns(df, ["valor", "parcela"], "the ledger")
    with pytest.raises(InputError):
        schema.find_column_by_keywords(df, "cancelamento")


@pytest.mark.parametrize(
    "preferred, expected", [("K", ["K", ""]), (" ", ["1||a", "2||"])]
)
def test_preferred_key_is_used_only_if_populated_in_any_row(spark, preferred, expected):
    df = make_df(
        spark,
        "chave string, contrato string, parcela string",
        [(preferred, "1", "a"), (None, "2", None)],
    )
    key = schema.fallback_key(
        df, "chave", [("numero_contrato", "contrato"), ("parcela",)]
    )
    assert bag(df.select(key)) == bag(expected)


@pytest.mark.parametrize(
    "keep_null, missing", [(True, ["1", "1", "3"]), (False, ["1", "1", "3", None])]
)
def test_null_keys_match_only_with_keep_null(spark, keep_null, missing):
    left_df = make_df(spark, "k string", ["1", "1", None, "2", "3", ""])
    right_df = joins.select_distinct_keys(
        make_df(spark, "k string", ["2", "2", None, ""]), "k", keep_null=keep_null
    )
    assert bag(joins.without_keys(left_df, "k", right_df)) == bag(missing)
    assert bag(joins.with_keys(left_df, "k", right_df)) == bag(left_df) - bag(missing)


def test_missing_join_key_column_raises(spark):
    df = make_df(spark, "k string", ["1"])
    with pytest.raises(InputError):
        joins.without_keys(df, "chave", df)


def test_flag_keys_does_not_duplicate_rows(spark):
    lookups = {
        "a": make_df(spark, "k string", ["1", "1", None]),
        "b": make_df(spark, "k string", []),
    }
    flagged_df = joins.flag_keys(
        make_df(spark, "k string", ["1", "2", None]), "k", **lookups
    )
    assert bag(flagged_df) == bag(
        [("1", True, False), ("2", False, False), (None, False, False)]
    )


def test_payments_fan_out_like_a_left_join(spark):
    titles_df = make_df(spark, "k string", ["1", "1", "2", None])
    payments_df = make_df(
        spark, "k string, paid int", [("1", 5), ("1", 5), (None, 7), ("3", 9)]
    )
    assert bag(joins.with_payments(titles_df, payments_df, "k")) == bag(
        titles_df.join(payments_df, "k", "left")
    )


def test_duplicate_keys_are_deduplicated_counted_and_flagged(spark):
    df = make_df(
        spark, "k string, id int", [("a", 2), ("a", 1), (None, 4), (None, 3), ("b", 5)]
    ).repartition(3)
    assert bag(dedup.first_per_key(df, ["k"], ["id"])) == bag(
        [("a", 1), (None, 3), ("b", 5)]
    )
    assert bag(dedup.all_copies(df, ["k"]).select("id", "dup_count")) == bag(
        [(1, 2), (2, 2), (3, 2), (4, 2)]
    )
    assert bag(
        dedup.flag_repeats(df, ["k"]).filter("NOT repeated").select("id")
    ) == bag([5])


def test_number_within_matches_row_number_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    key_expr = "CASE WHEN id < 1500 THEN 0 WHEN id < 1990 THEN id % 7 END AS k"
    df = spark.range(2000).selectExpr(key_expr, "hash(id) AS at")
    expected_df = df.selectExpr("*", "row_number() OVER (PARTITION BY k ORDER BY at)")
    assert bag(dedup.number_within(df, ["k"], ["at"], "number")) == bag(expected_df)


def test_reject_reasons_are_assigned_and_counted(spark):
    df = make_df(spark, "n int", [1, 2, 6, None])
    rules = {"even": col("n") % 2 == 0, "large": col("n") > 5}
    all_df = df.select(rejects.concat_reject_reasons(rules))
    first_df = df.select(rejects.first_reject_reason(rules))
    assert bag(all_df) == bag([None, "even", "even; large", None])
    counts_df = rejects.count_reject_reasons({"every": all_df, "first": first_df})
    assert bag(counts_df) == bag(
        [("every", "even", 2, 2), ("every", "large", 1, 2), ("first", "even", 2, 2)]
    )


def test_routing_uses_first_matching_rule(spark):
    df = make_df(spark, "name string", ["rec. e cob", " recupera", "Récup", None])
    route = routing.first_matching_rule(
        "name", {"a": ["COB"], "b": "REC"}, "other", "contains"
    )
    assert [row[0] for row in df.select(route).collect()] == [
        "a",
        "b",
        "other",
        "other",
    ]


def test_distinct_values_are_routed_in_order_of_appearance(spark):
    df = make_df(
        spark,
        "id int, site string",
        [(4, "c"), (1, " z"), (2, None), (3, "Z "), (5, "nan")],
    )
    routed_df = routing.by_distinct_value("site", "id", "obra_", max_groups=2)(
        df
    ).select("id", "route")
    assert bag(routed_df) == bag(
        [
            (1, "obra_Z"),
            (3, "obra_Z"),
            (2, "obra_NAN"),
            (5, "obra_NAN"),
            (4, "overflow"),
        ]
    )
    high_cardinality_df = spark.range(150).selectExpr("id", "string(id) AS site")
    assert bag(
        routing.by_distinct_value("site", "id")(high_cardinality_df).select("route")
    ) == bag(map(str, range(150)))


def test_ledger_judicial_flag_takes_precedence_over_litigation_list(spark):
    data = [(1, "sim", "x", "0"), (2, "0", "judicial", "0"), (3, None, None, "1.1")]
    df = make_df(
        spark,
        "id int, is_judicial string, tipo_fluxo string, cpfcnpj_cliente string",
        data,
    )
    litigation_df = make_df(spark, "document string", ["11"])

    def get_judicial_ids(titles_df, lookup_df):
        return [
            row.id
            for row in routing.route_by_litigation(titles_df, lookup_df)
            .filter("route = 'judicial'")
            .collect()
        ]

    unflagged_df = df.drop("is_judicial", "tipo_fluxo")
    assert get_judicial_ids(df, litigation_df) == [1]
    assert get_judicial_ids(df.drop("is_judicial"), litigation_df) == [2]
    assert get_judicial_ids(unflagged_df, litigation_df) == [3]
    assert get_judicial_ids(unflagged_df, None) == []


def test_contact_deduplication_keeps_first_occurrence(spark):
    columns = "id int, cpfcnpj_cliente string, nome_razao_social string, tel string, `Telefone 2` string, email string"
    data = [
        (2, "1", "Later", "31 3333-0000", "123", "ana@example.com"),
        (1, "1", None, "(31) 99999-0000", "3133330000", "Ana@Example.com"),
        (3, "1", "Last", "unknown", None, "no mail"),
    ]
    rules = contacts.ContactRules(mails_are_principal=False)
    df = make_df(spark, columns, data)
    extracted = contacts.extract_contacts(
        df, ["id", "cpfcnpj_cliente", "nome_razao_social"], rules
    )
    deduplicated_df = contacts.deduplicate_contacts(
        extracted.survivors, "cpfcnpj_cliente", "id"
    )
    assert bag(
        contacts.to_contact_layout(deduplicated_df, date(2025, 1, 2), rules)
    ) == bag(
        [
            ("1", "31999990000", "", "Base - 02/01/2025", "", "1"),
            ("1", "3133330000", "", "Base - 02/01/2025", "", "1"),
            ("1", "", "Ana@Example.com", "Base - 02/01/2025", "", ""),
        ]
    )


def test_normalise_by_role_ignores_missing_columns(spark):
    df = make_df(
        spark,
        "id int, name string, owed string",
        [(1, "joão", "isento"), (2, None, None)],
    )
    cleaned_df = cleaning.normalise_by_role(
        cleaning.drop_empty_rows(df, ignore=["id"]),
        {"text": ["NAME"], "amount": ["owed"], "date": ["due"]},
    )
    assert bag(cleaned_df) == bag([(1, "JOÃO", Decimal("0.00"))])
    with pytest.raises(ConfigError):
        cleaning.normalise_by_role(df, {"colour": ["name"]})


def test_constraint_violation_reports_name_and_example_key(spark):
    datasets = {
        "result": make_df(spark, "k string", ["a", "b", "b"]),
        "held": make_df(spark, "k string", ["c"]),
    }
    quality.enforce_key_constraints(datasets, {"overlap": "result > 0 AND held > 0"})
    with pytest.raises(ConsistencyCheckError, match="^repeats: 1 keys, such as 'b'$"):
        quality.enforce_key_constraints(
            datasets, {"overlap": "result > 0 AND held > 0", "repeats": "result > 1"}
        )


def test_findings_summary_lists_first_violating_keys_in_sort_order(spark):
    data = [
        ("many", key, 2, 1) for key in ["g", "f", "e", "d", "c", "b", "a", None]
    ] + [("fine", "a", 3, 0)]
    findings_df = make_df(
        spark, "check_name string, key string, checked long, violations long", data
    )
    assert bag(
        quality.summarise_findings(findings_df, ["many", "fine", "empty"])
    ) == bag(
        [
            ("many", 16, 8, "a, b, c, d, e e mais 2...", False),
            ("fine", 3, 0, "", True),
            ("empty", 0, 0, "", True),
        ]
    )


def test_empty_datasets_report_zero_counts(spark):
    current_df = make_df(
        spark,
        "dataset string, key string",
        [("x", "a"), ("x", "a"), ("x", None), ("x", "b")],
    )
    previous_df = make_df(spark, "dataset string, key string", [("x", "b"), ("x", "c")])
    comparison_df = quality.compare_datasets(current_df, previous_df, ["x", "y"])
    assert bag(comparison_df) == bag([("x", 4, 2, 2, 1, 1, 1), ("y", 0, 0, 0, 0, 0, 0)])
    assert bag(quality.summarise_key_integrity(current_df.limit(0), ["key"])) == bag(
        [(0, 0, 0)]
    )
