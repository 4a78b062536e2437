"""Tests for data skew and query plans.

A hot key with a third of all rows must be spread across tasks, and plans must stay in the JVM and prune their scans.
"""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.helpers import bag, make_df, sample_dir
from tieout import storage
from tieout.jobs import erp, instalment, notary
from tieout.jobs.staging import Run
from tieout.operators import dedup, joins, proximity
from tieout.operators.validators import terms
from tieout.plans.erp import ErpRules
from tieout.plans.instalment import InstalmentRules
from tieout.sinks.delimited import write_delimited
from tieout.sources.notary_files import parse_lines
from tieout.streaming.receipts import match_receipts

NUM_ROWS = 60_000

# Simulate cluster-scale data: disable broadcast joins and lower the partition size thresholds to a few kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}

OPERATORS = {
    "flag_repeats": lambda df: dedup.flag_repeats(df, ["k"]),
    "all_copies": lambda df: dedup.all_copies(df, ["k"]),
    "number_within": lambda df: dedup.number_within(df, ["k"], ["id"], "number"),
    "with_keys": lambda df: joins.with_keys(
        df, "k", joins.select_distinct_keys(df, "k")
    ),
    "without_keys": lambda df: joins.without_keys(
        df, "k", joins.select_distinct_keys(df.where("k != 'hot'"), "k")
    ),
    "two_joins_on_one_key": lambda df: joins.flag_keys(
        dedup.flag_repeats(df, ["k"]), "k", a=df[["k"]]
    ),
    "flag_no_keys": lambda df: joins.flag_keys(df, "k", a=df.where("note = ''")[["k"]]),
    "with_payments": lambda df: joins.with_payments(df.select("k").distinct(), df, "k"),
    "parse_lines": lambda df: parse_lines(df.toDF("line_id", "file_name", "raw_line")),
    "match_receipts": lambda df: match_receipts(to_receipts(df), to_titles(df), 180),
}


def to_receipts(df):
    payment_columns = (
        "NULL AS data_recebimento",
        "note AS valor_recebido",
        "timestamp_ntz'2025-01-02' AS fetched_at",
    )
    return df.selectExpr(
        "id AS page_id", "1 AS record_no", "k AS title_key", *payment_columns
    )


def to_titles(df):
    return df.selectExpr(
        "1 AS movement_id", "k AS title_key", "timestamp_ntz'2025-01-01' AS criado_em"
    ).distinct()


@pytest.fixture
def skewed(spark, configure):
    configure(LARGE_SCALE_CONF)
    key_expr = "if(id % 3 = 0, 'hot', string(id)) AS k"
    return spark.range(NUM_ROWS, numPartitions=12).selectExpr(
        "id", key_expr, "md5(string(id)) AS note"
    )


def explain_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("name", OPERATORS)
def test_hot_key_is_spread_across_tasks(skewed, name):
    result_df = OPERATORS[name](skewed).withColumn("task", spark_partition_id())
    rows_per_task = result_df.toPandas().task.value_counts()
    assert rows_per_task.sum() >= NUM_ROWS / 3
    assert rows_per_task.max() < NUM_ROWS / 12


def test_hot_grid_cell_lookups_are_spread_across_tasks(spark, skewed, monkeypatch):
    captured, read_cells = [], proximity._read_cells
    monkeypatch.setattr(
        proximity,
        "_read_cells",
        lambda cells: captured.append(read_cells(cells)) or captured[0],
    )
    probes_df = skewed.selectExpr("k AS group", "0 AS day", "id AS cents")
    candidates = [("hot", 0, 7, "a"), ("hot", 0, 20, "b")]
    candidates_df = make_df(
        spark, "group string, day int, cents long, choice string", candidates
    )
    result_df = proximity.find_nearest_within_tolerance(
        probes_df, candidates_df, 0, NUM_ROWS, visits_at_once=500
    )
    expected = [(2, "a", 5), (2, "b", NUM_ROWS // 3 - 5), (0, None, 2 * NUM_ROWS // 3)]
    assert bag(result_df.groupBy("candidates", "nearest.choice").count()) == bag(
        expected
    )
    lookups_per_task = (
        captured[0]
        .select("nearest", spark_partition_id().alias("task"))
        .toPandas()
        .task.value_counts()
    )
    assert (
        lookups_per_task.sum() == NUM_ROWS / 3
        and lookups_per_task.max() < NUM_ROWS / 12
    )


def test_accent_folding_once_per_value_allows_predicate_pushdown(spark, capsys):
    names = ["Cobrança", "COBRANC\u0327A 2", "cobra", None, "Cobrança"]
    titles_df = storage.materialize(
        make_df(spark, "id long, campanha string", enumerate(names))
    )
    validator = terms(
        "campanha", "cobranca", mode="contains", compare="folded"
    ).once_per_value("campanha")
    valid_df = validator.keep(titles_df).where("id < 4")
    plan = explain_plan(valid_df, capsys)
    assert (
        "LessThan(id,4)" in plan
        and "reflect" not in plan
        and "hashpartitioning" not in plan
    )
    assert bag(valid_df) == bag(enumerate(names[:2]))
    assert validator.keep(titles_df.drop("campanha")).count() == len(names)


def test_first_per_key_applies_window_group_limit_before_shuffle(skewed, capsys):
    plan = explain_plan(dedup.first_per_key(skewed, ["k"], ["id"]), capsys)
    assert re.search(r"(?s)Exchange.*WindowGroupLimit.*Partial", plan)


def test_sorted_write_spreads_hot_key_across_part_files(skewed, tmp_path):
    write_delimited(skewed, str(tmp_path), "ordered", order_by=["k"])
    parts = [
        path.read_text().splitlines()[1:]
        for path in sorted(tmp_path.glob("ordered/part-*"))
    ]
    keys = [line.split(";")[1] for part in parts for line in part]
    assert keys == sorted(keys) and len(keys) == NUM_ROWS
    assert max(map(len, parts)) < NUM_ROWS / 12


@pytest.mark.parametrize(
    "stage, rules",
    [
        (instalment.HANDBACK, InstalmentRules()),
        (erp.SETTLEMENT, ErpRules()),
        (notary.INCLUSION, notary.TEXT_BASE_RULES),
    ],
)
def test_reconciliations_use_equi_joins_and_no_python_udfs(spark, stage, rules, capsys):
    plan = explain_plan(
        Run(spark, "test", str(sample_dir()), rules=rules).result(stage), capsys
    )
    assert not re.search("CartesianProduct|NestedLoop|Python|Pandas|Arrow", plan)


def test_extract_pushes_down_filters_and_prunes_columns(spark, configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    system_keys_df = Run(
        spark, "test", str(sample_dir()), rules=InstalmentRules()
    ).result(instalment.SYSTEM_KEYS)
    plan = explain_plan(system_keys_df, capsys)
    assert "EqualTo(credor,INSTALMENT)" in plan and "In(status, [0,1])" in plan
    assert "observacao" not in plan and "nome_razao_social" not in plan


def test_excluded_titles_are_shuffled_with_null_payload_columns(spark, scenario_dir):
    titles_df = instalment.PAID.plan(
        Run(spark, "test", scenario_dir, rules=InstalmentRules())
    ).source
    excluded_rows = [
        (key, None, None) for key in ("1-1", "1-2", "1-4", "2-1", "3-1", "4-1")
    ]
    result_df = titles_df.selectExpr("title_key", "document", "string(valor)")
    assert bag(result_df) == bag([("1-3", "11122233301", "1000.50"), *excluded_rows])


def test_single_job_scans_system_table_once(spark, scenario_dir, monkeypatch, capsys):
    plans, store = [], storage.store
    monkeypatch.setattr(
        storage,
        "store",
        lambda df, *args: plans.append(explain_plan(df, capsys)) or store(df, *args),
    )
    for job in (erp.erp_system_clean, instalment.instalment_system_clean):
        plans.clear()
        job(spark, scenario_dir)
        assert len(re.findall(r"FileScan parquet \[[^]]*origem", "".join(plans))) == 1


@pytest.mark.parametrize(
    "stage, rules",
    [(instalment.UNCOLLECTABLE, InstalmentRules()), (erp.WITHDRAWN, ErpRules())],
)
def test_handback_filters_to_open_titles_before_joins(
    spark, scenario_dir, stage, rules
):
    stage_plan = stage.plan(Run(spark, "test", scenario_dir, rules=rules))
    assert stage_plan.selective and stage_plan.steps[0] == "open"
    assert not {"is_eligible", "is_owed"} & set(stage_plan.source.columns)
