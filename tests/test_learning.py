"""Tests for the machine learning jobs, evaluated by their accuracy on held-out data."""

import random
from datetime import date
from decimal import Decimal
from functools import partial

import numpy as np
import pandas as pd
import pytest

from tests import snapshots
from tests.helpers import (
    bag,
    connect_duckdb,
    make_df,
    report,
    sample_dir,
    read_sample_table,
    run_concurrently,
    write_tables,
)
from tieout.analytics import linkage
from tieout.analytics.linkage import learned_title_linkage
from tieout.analytics.propensity import payment_propensity
from tieout.analytics.segments import FEATURE_COLUMNS, SegmentModel, debtor_segments
from tieout.jobs.instalment_sql import PIPELINE_CTES

# Synthetic pairs, keyed by the id used on both sides: (contract, system due date, ledger due date). The first
# two are duplicates on the system side.
HARD_PAIRS = {
    900_001: ("A", date(2025, 3, 10), "2025-03-10"),
    900_002: ("A", date(2025, 3, 10), "2025-03-11"),
    900_003: ("B", date(2025, 3, 10), "2025-03-11"),
    900_004: ("C", date(2025, 3, 10), "2025-04-28"),
    900_005: ("D", None, "2025-03-10"),
}


def ledger_with_altered_outcomes() -> list[dict]:
    """Return the sample ledger in reverse order, overwriting the outcomes that must not leak into training."""
    rows = read_sample_table("instalment_ledger").to_pylist()[::-1]
    for row in rows:
        row["tipo_fluxo"] = None
        if (snapshots.day(row["vencimento"]) or date.min) >= date(2025, 1, 1):
            row.update(
                status_titulo="BAIXADO", dt_baixa=row["vencimento"], valor_recebido="1"
            )
    return rows


def matches_to_mask() -> dict[int, int]:
    """Return a seeded sample of system titles that match a ledger row by key, as {movement_id: row_id}."""
    query = f"{PIPELINE_CTES} SELECT movement_id, row_id FROM titles JOIN held ON held.parcela = title_key ORDER BY ALL"
    return dict(
        random.Random(11).sample(
            connect_duckdb(sample_dir()).sql(query).fetchall(), 300
        )
    )


def write_tables_with_masked_keys(folder) -> str:
    """Write the sample tables with the sampled keys nulled, plus HARD_PAIRS and 20 titles that differ only in key."""
    masked_matches = matches_to_mask()
    movements = read_sample_table("movements").to_pylist()
    for row in movements:
        row["parcela"] = (
            None if row["movement_id"] in masked_matches else row["parcela"]
        )
    ledger = read_sample_table("instalment_ledger").to_pylist()
    persons = read_sample_table("persons").to_pylist()
    debtor = dict(cpfcnpj_cliente="999.888.777-00", nome_razao_social="Made Up Twin")
    persons.append(dict(person_id=10**6, **debtor))
    for pair_id in range(10**6, 10**6 + 20):
        ledger_row = dict(
            row_id=pair_id, parcela=str(pair_id), vencimento="2025-01-02", valor="5"
        )
        system_row = dict(
            movement_id=pair_id,
            person_id=10**6,
            vencimento=date(2025, 1, 2),
            valor=Decimal(5),
        )
        ledger.append(ledger_row | debtor | dict(numero_contrato="T"))
        movements.append(system_row | dict(credor="INSTALMENT", numero_contrato="T"))
    for pair_id, (contract, system_due, ledger_due) in HARD_PAIRS.items():
        debtor = dict(
            cpfcnpj_cliente=f"999.888.777-{ord(contract)}",
            nome_razao_social=f"Made Up {contract * 5}",
        )
        persons.append(dict(person_id=pair_id, **debtor))
        ledger_row = dict(
            row_id=pair_id, parcela=str(pair_id), vencimento=ledger_due, valor="7"
        )
        system_row = dict(
            movement_id=pair_id,
            person_id=pair_id,
            vencimento=system_due,
            valor=Decimal(7),
        )
        ledger.append(ledger_row | debtor | dict(numero_contrato=contract))
        movements.append(
            system_row | dict(credor="INSTALMENT", numero_contrato=contract)
        )
    return write_tables(
        folder, movements=movements, instalment_ledger=ledger, persons=persons
    )


def write_debtor_tables(folder, amounts) -> str:
    debts = [
        dict(person_id=i, valor=Decimal(amount)) for i, amount in enumerate(amounts)
    ]
    return write_tables(
        folder,
        movements=[row | dict(status=0, vencimento=date(2025, 1, 1)) for row in debts],
    )


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def results(spark, output, tmp_path_factory):
    def run(job, data_dir, output_dir=None):
        return job(spark, data_dir, output_dir).collect()

    base_dir = tmp_path_factory.mktemp("variants")
    sample_path = str(sample_dir())
    reversed_dir = write_tables(
        base_dir / "reversed",
        movements=read_sample_table("movements").to_pylist()[::-1],
    )
    altered_outcomes_dir = write_tables(
        base_dir / "outcomes", instalment_ledger=ledger_with_altered_outcomes()
    )
    skewed_amounts = ["1"] * 300 + ["1.01", "1.02", "9e5", "9e9"]
    return run_concurrently(
        {
            "links": partial(
                run,
                learned_title_linkage,
                write_tables_with_masked_keys(base_dir / "keys"),
                str(output),
            ),
            "all_links": partial(
                run,
                partial(learned_title_linkage, neighbours=None),
                str(base_dir / "keys"),
            ),
            "scores": partial(run, payment_propensity, sample_path, str(output)),
            "other_scores": partial(run, payment_propensity, altered_outcomes_dir),
            "segments": partial(run, debtor_segments, sample_path, str(output)),
            "other_segments": partial(run, debtor_segments, reversed_dir),
            "five": partial(
                run,
                debtor_segments,
                write_debtor_tables(base_dir / "five", skewed_amounts),
            ),
            "two": partial(
                run,
                debtor_segments,
                write_debtor_tables(base_dir / "two", ["7", "3", "7"]),
            ),
        }
    )


def test_propensity_scores_meet_auc_threshold_on_holdout_period(results, output):
    scores = pd.DataFrame(
        results["scores"].result(), columns=["row_id", "paid", "score"]
    )
    n_paid = scores.paid.sum()
    auc = (
        (scores.score.rank()[scores.paid].sum() - n_paid * (n_paid + 1) / 2)
        / n_paid
        / (len(scores) - n_paid)
    )
    assert (
        len(scores) > 1000
        and scores.row_id.is_unique
        and scores.score.between(0, 1).all()
    )
    assert auc >= 0.65
    assert report(output / "payment_propensity")["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )


def test_propensity_scores_have_no_label_leakage_or_row_order_dependence(results):
    baseline, altered = (
        {row.row_id: row.score for row in results[name].result()}
        for name in ("scores", "other_scores")
    )
    assert altered == baseline


def test_segments_are_compact_and_ordered_by_debt(results):
    debtors = results["segments"].result()
    features = np.array(
        [[float(row[name]) for name in FEATURE_COLUMNS] for row in debtors]
    )
    segments = np.array([row.segment for row in debtors])
    scaled = (np.log1p(features) - np.log1p(features).mean(0)) / np.log1p(features).std(
        0
    )
    centroids = np.array([scaled[segments == segment].mean(0) for segment in range(5)])
    squared_distances = ((scaled[:, None] - centroids) ** 2).sum(2)
    assert (
        squared_distances[np.arange(len(scaled)), segments].sum()
        <= 0.5 * (scaled**2).sum()
    )
    assert (squared_distances.argmin(1) == segments).mean() >= 0.95
    assert all(
        np.diff([features[segments == segment, 1].mean() for segment in range(5)]) > 0
    )
    assert bag(results["other_segments"].result()) == bag(debtors)


def test_saved_model_assigns_same_segments(spark, results, output):
    debtors = results["segments"].result()
    profiles_df = make_df(
        spark,
        "person_id long, titles long, amount decimal(28,2), oldest_age int",
        debtors,
    )
    assert bag(
        SegmentModel.load(spark, str(output / "debtor_segments/model.json")).assign(
            profiles_df
        )
    ) == bag(debtors)


def test_distinct_profiles_get_separate_segments_up_to_segment_count(results):
    assert [row.segment for row in sorted(results["five"].result())] == [0] * 300 + [
        1,
        2,
        3,
        4,
    ]
    assert [row.segment for row in sorted(results["two"].result())] == [1, 0, 1]


def test_linkage_recovers_matches_for_masked_keys(results, output):
    links = results["links"].result()
    true_matches = matches_to_mask()
    assert (
        len({row.movement_id for row in links})
        == len({row.row_id for row in links})
        == len(links)
    )
    is_correct = [
        row.row_id == true_matches[row.movement_id]
        for row in links
        if row.movement_id in true_matches
    ]
    assert sum(is_correct) >= 0.95 * len(true_matches) and sum(
        is_correct
    ) >= 0.98 * len(is_correct)
    assert sum(row.movement_id == row.row_id >= 10**6 for row in links) == 20
    metrics = report(output / "title_linkage")
    assert min(metrics["precision"], metrics["recall"]) >= 0.95


def test_pairs_are_scored_regardless_of_due_date_gap(spark, results, output):
    linked_ids = {row.movement_id for row in results["links"].result()}
    scored_df = spark.read.parquet(str(output / "title_linkage/candidates")).where(
        "movement_id = row_id"
    )
    assert HARD_PAIRS.keys() <= {row.movement_id for row in scored_df.collect()}
    assert {900_001, 900_002, 900_003} <= linked_ids


def test_sorted_neighbourhood_recall_is_close_to_all_pairs_scoring(results):
    true_pairs = matches_to_mask().items()
    approx, exact = (
        {(row.movement_id, row.row_id) for row in results[name].result()}
        for name in ("links", "all_links")
    )
    assert len(exact & true_pairs) >= 0.95 * len(true_pairs)
    assert len(approx & exact & true_pairs) >= 0.99 * len(exact & true_pairs)


def test_titles_competing_for_same_candidates_link_in_few_searches(spark, tmp_path):
    def score_candidates(system_df, ledger_df, window_factor):
        pairs_df = linkage._sorted_neighbourhood_pairs(
            system_df, ledger_df, 2 * window_factor, str(tmp_path)
        )
        return pairs_df.selectExpr(
            "held_id",
            "stated_id",
            "detour",
            "1 - abs(held.day - stated.day) / 1e4 AS score",
        )

    # Every system title is due before the earliest ledger title.
    columns = (
        "'1' AS document",
        "id AS day",
        "5 AS cents",
        *(f"'' AS {name}" for name in ("kind", "project", "key")),
    )
    null_columns = ("string(NULL) AS name", "string(NULL) AS contract")
    titles_df = spark.range(2000).selectExpr(
        "if(id < 1000, 'held', 'stated') AS side", "id", *columns, *null_columns
    )
    links = linkage._assign_links(titles_df, score_candidates, 0.5, str(tmp_path))[
        0
    ].collect()
    assert (
        len({row.held_id for row in links})
        == len({row.stated_id for row in links})
        == len(links)
        == 1000
    )
    assert (
        len(list(tmp_path.glob("scored/search=*"))) <= 3
        and len(list(tmp_path.glob("links-*/free-*"))) <= 9
    )
