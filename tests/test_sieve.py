"""Pre-filtering keeps irrelevant rows out of joins and duplicate detection. All titles are synthetic."""

import pytest
from pyspark.sql.functions import lit, xxhash64

from tests import scenario
from tests.helpers import bag, write_tables
from tieout import storage
from tieout.analytics import linkage
from tieout.jobs import instalment
from tieout.jobs.staging import Run
from tieout.operators import sieve
from tieout.plans import instalment as plans

LEDGER = [scenario.instalment(f"7-{number}") for number in (*range(300), 1, 1, 2)]
LEDGER += [
    scenario.instalment("7-3", document=None),
    scenario.instalment("8-1", due="soon"),
]


@pytest.fixture
def run(spark, tmp_path) -> Run:
    data_dir = write_tables(tmp_path, **scenario.TABLES | {"instalment_ledger": LEDGER})
    return Run(spark, instalment.NAME, data_dir, rules=instalment.RULES)


def spy_on_row_counts(monkeypatch, module, name: str, argument: int = 0) -> list[int]:
    """Patch a function and return a list that records the row count of the given argument on each call."""
    row_counts, original = [], getattr(module, name)
    monkeypatch.setattr(
        module,
        name,
        lambda *args: row_counts.append(args[argument].count()) or original(*args),
    )
    return row_counts


def test_sieve_keeps_rows_with_same_key_together_despite_hash_collisions(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "_WORD", "(_hash & 1)")
    df = spark.range(1000).selectExpr("id", "if(id < 100, nullif(id % 50, 0), id) AS k")
    prefilter = sieve.Sieve.of_repeats(df, xxhash64("k"), "id = 500")
    candidates, unique = (
        bag(side(df, xxhash64("k")).select("id"))
        for side in (prefilter.caught, prefilter.rest)
    )
    assert (
        candidates + unique == bag(range(1000))
        and candidates > bag([*range(100), 500])
        and unique
    )


def test_cleaning_joins_only_rows_with_duplicate_or_rejected_keys(run, monkeypatch):
    expected_df = plans.clean_ledger(run.result(instalment.TYPED), run.run_date)
    row_counts = spy_on_row_counts(monkeypatch, plans, "clean_ledger")
    actual_df = run.execute(instalment.CLEAN).drop("repeated")
    assert (
        actual_df.dtypes == expected_df.dtypes
        and bag(actual_df) == bag(expected_df)
        and row_counts[-1] == 8
    )
    assert run.counts(instalment.CLEAN) == {
        "rows": 305,
        "valid": 300,
        "duplicate": 3,
        "rejected": 2,
    }


def test_most_cleaned_ledger_rows_skip_partitioned_write(run, monkeypatch):
    writes, original_store = [], storage.store

    def store_spy(rows, path, partition_by=(), measures=None, **options):
        stored = original_store(rows, path, partition_by, measures, **options)
        writes.append((bool(partition_by), stored.counts["rows"]))
        return stored

    monkeypatch.setattr(storage, "store", store_spy)
    counts_df = run.execute(instalment.CLEAN).groupBy("outcome", "repeated").count()
    expected = [
        ("valid", False, 298),
        ("valid", True, 2),
        ("duplicate", True, 3),
        ("rejected", False, 2),
    ]
    assert bag(counts_df) == bag(expected) and writes == [(True, 8), (False, 297)]


def test_sorted_neighbourhood_search_excludes_titles_of_other_debtors(
    spark, tmp_path, monkeypatch
):
    shared_columns = (
        f"string(id DIV 3) AS {name}"
        for name in ("document", "name", "contract", "kind", "project")
    )
    titles_df = spark.range(900).selectExpr(
        "id", "string(id) AS key", "id AS day", "id AS cents", *shared_columns
    )
    row_counts = spy_on_row_counts(
        monkeypatch, linkage, "sorted_neighbours", argument=1
    )
    pairs_df = linkage._sorted_neighbourhood_pairs(
        titles_df.filter("id = 4").withColumn("copy", lit(1)),
        titles_df,
        2,
        str(tmp_path),
    )
    assert bag(pairs_df.select("held_id", "stated.key")) == bag(
        [(4, "3"), (4, "4"), (4, "5")]
    ) and row_counts == [3 * 5]
