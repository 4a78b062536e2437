"""File and table sinks: writes are lossless, and readers never see a partial write."""

import random
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc, lit

from tests.helpers import bag, evaluate, make_df
from tieout import storage
from tieout.errors import ConfigError
from tieout.sinks.delimited import (
    folder_name,
    write_dated_export,
    write_delimited,
    write_delimited_small_partitions,
)
from tieout.sinks.tables import BatchLog, KeyedTable
from tieout.sources.files import read_export


def test_delimited_file_round_trips_arbitrary_text(spark, tmp_path):
    rng = random.Random(9)
    tokens = [
        '"',
        ";",
        "\r",
        "\n",
        " ",
        "\t",
        "\\",
        "#",
        "NULL",
        "0",
        "ã",
        "\xa0",
        "﻿",
        ",",
        "'",
        "\x1a",
    ]
    data = [
        tuple("".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in range(3))
        for _ in range(5000)
    ]
    df = make_df(spark, "a string, b string, c string", [*data, (None, None, None)])
    path = write_delimited(df, str(tmp_path), "t")
    actual = bag(read_export(spark, path, ["a", "b", "c"]))
    expected = bag([*data, ("", "", "")])
    assert (actual - expected, expected - actual) == ({}, {})


@pytest.mark.parametrize("keep_earlier_runs, days", [(False, [2]), (True, [1, 2])])
def test_rerun_overwrites_export_for_same_date(
    spark, tmp_path, keep_earlier_runs, days
):
    for day, route in [(1, "last"), (2, "stale"), (2, "last")]:
        df = make_df(spark, "id string, route string", [("007", route)])
        path = write_dated_export(
            df, str(tmp_path), date(2025, 1, day), keep_earlier_runs
        )
    exported_df = read_export(spark, path, ["id"], folders=["run_date", "route"])
    assert bag(exported_df) == bag(("007", f"2025-01-0{day}", "last") for day in days)
    assert len(list(tmp_path.glob("export/*/*/part-*.csv.gz"))) == len(days)


def test_older_run_cannot_overwrite_latest_export(spark, tmp_path):
    df = make_df(spark, "id string, route string", [("1", "a")])
    write_dated_export(df, str(tmp_path), date(2025, 1, 2))
    with pytest.raises(ConfigError):
        write_dated_export(df, str(tmp_path), date(2025, 1, 1))


def test_folder_names_are_sanitized_and_unique(spark):
    names = evaluate(
        spark,
        folder_name,
        ["obra_A 1", "obra_Á", "obra_É", "../up", "x" * 300, "x" * 301],
    )
    assert names["obra_A 1"] == "obra_A 1"
    assert len(set(names.values())) == len(names)
    assert all(
        name.isascii() and len(name) < 120 and "/" not in name
        for name in names.values()
    )


def failing(spark):
    """Return a DataFrame that raises an error in one task when it is written."""
    value_expr = "int(if(id = 3, raise_error('stop'), 0)) AS v"
    return spark.range(4, numPartitions=4).selectExpr("string(id) AS k", value_expr)


def test_upserts_survive_compaction_and_failed_write(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "k string, v int", ["k"], compact_after=2)
    assert bag(table.read()) == {}
    expected = {}
    for changes in [{"a": 1, None: 1}, {"a": 2, "b": 2}, {None: 3}]:
        table.upsert(make_df(spark, "k string, v int", changes.items()))
        expected |= changes
        assert bag(table.read()) == bag(expected.items())
    with pytest.raises(Exception, match="stop"):
        table.upsert(failing(spark))
    assert bag(table.read()) == bag(expected.items())
    table.upsert(make_df(spark, "k string, v int", [("b", None)]))
    assert bag(table.read()) == bag((expected | {"b": None}).items())


def test_folders_expire_when_no_retained_version_references_them(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "k string", ["k"], compact_after=1)
    df = make_df(spark, "k string", ["a"])

    def list_expired(earlier_snapshots):
        return [
            folder.removeprefix(f"{tmp_path}/")
            for folder in table.expired_folders(earlier_snapshots)
        ]

    assert list_expired(0) == []
    table.upsert(df)
    assert (list_expired(1), list_expired(0)) == ([], ["changes/batch=0"])
    table.upsert(df)
    assert list_expired(1) == ["changes/batch=0"]
    assert list_expired(0) == [
        "snapshots/batch=1",
        "changes/batch=0",
        "changes/batch=2",
    ]
    assert all("snapshots/batch=3/" in path for path in table.read().inputFiles())


def test_upsert_precedence_overrides_arrival_order(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "k string, v int", ["k"], [desc("v")])
    for value in (5, 3):
        table.upsert(make_df(spark, "k string, v int", [("a", value)]))
    assert bag(table.read()) == bag([("a", 5)])


def test_batch_log_overwrites_replayed_batches_and_ignores_uncommitted_ones(
    spark, tmp_path
):
    log = BatchLog(spark, str(tmp_path), "k string")
    for batch_id, value in [(0, "a"), (1, "first try"), (1, "b")]:
        log.write(make_df(spark, "k string", [value]), batch_id)
    writer = make_df(spark, "k string", ["x"]).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(str(tmp_path / "batch=2"))
    assert bag(log.read()) == bag([("a", 0), ("b", 1)])


def test_scratch_folder_uses_shared_storage_and_is_deleted_on_exit(spark):
    with storage.scratch_folder(spark) as folder:
        assert folder.startswith(spark.conf.get("spark.checkpoint.dir"))
        assert storage.materialize(spark.range(3), folder).count() == 3
    assert storage.glob(spark, folder) == []


def test_temporary_tables_are_deleted_on_context_exit(spark):
    retained_df = storage.materialize(spark.range(1))
    with storage.temporary_tables(spark):
        temp_files = storage.materialize(spark.range(1)).inputFiles()
        assert storage.glob(spark, temp_files[0])
    assert not storage.glob(spark, temp_files[0]) and storage.glob(
        spark, retained_df.inputFiles()[0]
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        storage.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_small_partition_writer_matches_default_writer_and_overwrites_old_files(
    spark, tmp_path
):
    rng, tokens = random.Random(3), ['"', ";", "\r", "\n", " ", "\\", "#", "0", "ã"]
    texts = [
        None,
        *("".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in range(200)),
    ]
    data = [
        (rng.choice([-1, 2, None]), *rng.choices(texts, k=2), rng.choice("xy"))
        for _ in range(500)
    ]
    df = make_df(
        spark, "n long, `a / b.` string, c string, route string", data
    ).coalesce(1)
    partition_by = ["n", "route"]

    def read_part_files(name: str) -> dict:
        return {
            path.parts[-3:-1]: path.read_bytes()
            for path in tmp_path.glob(f"o ut/{name}/*/*/part-*")
        }

    write_delimited(df, f"{tmp_path}/o ut", "usual", partition_by, byte_order_mark=True)
    for output_df in (df.withColumn("route", lit("stale")), df):
        write_delimited_small_partitions(
            output_df, f"{tmp_path}/o ut", "many", partition_by, byte_order_mark=True
        )
    assert (
        read_part_files("many") == read_part_files("usual")
        and len(list(tmp_path.glob("o ut/many/*/*/*"))) == 6
    )
    assert (tmp_path / "o ut/many/_SUCCESS").exists()
