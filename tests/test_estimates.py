"""Tests comparing sketch-based estimates and samples with exact results."""

from bisect import bisect_left, bisect_right

import pyarrow.parquet as pq

from tests.helpers import bag, connect_duckdb, write_tables
from tieout.analytics import estimates
from tieout.functions.terms_sql import RUN_DATE, digits, tidy
from tieout.jobs.comparisons import key_quality_sample
from tieout.jobs.standard_forms_sql import UNION_LEDGERS


def is_close(estimate: int, exact: int, scale: int | None = None) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * (scale or exact))


def test_approx_distinct_debtors_per_year_and_in_total(spark, rough_dir, tmp_path):
    exact = connect_duckdb(rough_dir).sql(f"""
        SELECT coalesce(credor, 'ALL'), coalesce(year(criado_em), 0), count(*), count(DISTINCT document)
        FROM movements JOIN (SELECT person_id, {digits("cpfcnpj_cliente")} AS document FROM persons) USING (person_id)
        WHERE credor IS NOT NULL AND criado_em IS NOT NULL AND document IS NOT NULL
        GROUP BY ROLLUP (credor, year(criado_em))
    """)
    expected = {
        (creditor, year): counts for creditor, year, *counts in exact.fetchall()
    }
    actual = estimates.approx_portfolio_debtors(
        spark, rough_dir, str(tmp_path)
    ).collect()
    assert len(actual) == len(expected)
    for row in actual:
        title_count, debtor_count = expected[row.credor, row.created_year]
        assert row.titles == title_count and is_close(row.debtors, debtor_count)
    assert bag(
        estimates.rollup_debtor_sketches(
            spark.read.parquet(str(tmp_path / "debtor_sketches/rows"))
        )
    ) == bag(actual)


def test_approx_quantiles_are_within_rank_tolerance(spark, rough_dir):
    exact = connect_duckdb(rough_dir).sql(f"""
        SELECT campanha_cod, list_sort(list({RUN_DATE} - vencimento)), list_sort(list(valor)) FROM movements
        WHERE status = 0 AND campanha_cod IS NOT NULL AND valor IS NOT NULL AND vencimento < {RUN_DATE} GROUP BY ALL
    """)
    values_by_campaign = {code: values for code, *values in exact.fetchall()}
    actual = estimates.approx_overdue_quantiles(spark, rough_dir).collect()
    assert len(actual) == 6 * len(values_by_campaign)
    for row in actual:
        for value, values in zip(
            (row.age_days, row.valor), values_by_campaign[row.campanha_cod]
        ):
            rank = len(values) * row.level_percent / 100
            tolerance = 0.01 * len(values) + 1
            assert row.titles == len(values) and value in values
            assert (
                bisect_left(values, value) + 1 - tolerance
                <= rank
                <= bisect_right(values, value) + tolerance
            )


def test_approx_key_overlap_is_close_to_exact(spark, rough_dir):
    exact = connect_duckdb(rough_dir).sql(f"""
        SELECT credor, count_if(listed), count(DISTINCT title_key) FILTER (WHERE listed),
               count(DISTINCT title_key) FILTER (WHERE NOT listed), count(DISTINCT title_key)
        FROM (SELECT credor, title_key, true AS listed FROM ({UNION_LEDGERS})
              UNION ALL SELECT credor, {tidy("parcela")}, false FROM movements)
        GROUP BY credor
    """)
    expected = {creditor: counts for creditor, *counts in exact.fetchall()}
    actual = estimates.approx_ledger_overlap(spark, rough_dir).collect()
    assert len(actual) == 3
    for row in actual:
        client_rows, client_keys, system_keys, union_keys = expected[row.credor]
        assert (
            row.client_rows == client_rows
            and is_close(row.client_keys, client_keys)
            and is_close(row.system_keys, system_keys)
        )
        assert is_close(
            row.shared_keys, client_keys + system_keys - union_keys, union_keys
        )


def test_empty_ledgers_produce_zero_count_rows(spark, tmp_path):
    empty_data_dir = write_tables(tmp_path)
    assert bag(
        estimates.approx_ledger_overlap(spark, empty_data_dir).drop("credor")
    ) == {(0, 0, 0, 0): 3}
    assert bag(estimates.approx_portfolio_debtors(spark, empty_data_dir)) == bag(
        [("total", "ALL", 0, 0, 0)]
    )


def test_sample_depends_on_seed_and_not_on_row_order(spark, tmp_path):
    movements = [
        dict(credor="INSTALMENT", parcela=" 1-a " if i % 2 else "1--a")
        for i in range(1, 301)
    ]
    data_dir = write_tables(tmp_path, movements=[*movements, dict(credor="instalment")])
    sample = key_quality_sample(spark, data_dir).collect()
    assert (
        len({row.movement_id for row in sample}) == 10
        and max(row.movement_id for row in sample) > 100
    )
    assert all(
        (row.key_ok, row.total) == (row.movement_id % 2 == 1, 300) for row in sample
    )
    assert bag(key_quality_sample(spark, data_dir, seed=1)) != bag(sample)
    pq.write_table(
        pq.read_table(tmp_path / "movements.parquet")[::-1],
        tmp_path / "movements.parquet",
    )
    assert bag(key_quality_sample(spark, data_dir)) == bag(sample)
    assert key_quality_sample(spark, data_dir, size=1000).count() == 300
