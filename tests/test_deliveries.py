"""Tests comparing the mail archive jobs with pure-Python reference implementations."""

import random
from datetime import datetime

import pytest

from tests import snapshots
from tests.helpers import (
    bag,
    read_csv_column,
    make_df,
    report,
    sample_dir,
    read_sample_table,
    write_tables,
    make_zip,
)
from tieout.jobs import deliveries
from tieout.sinks.tables import KeyedTable
from tieout.streaming.runner import SCHEMAS


def high_churn_archives() -> list[dict]:
    """Generate snapshots with frequent title inserts, deletes and updates, tied timestamps, and some unusable archives."""
    rng, archives = random.Random(10), []
    states = ["aberto;1", "ABERTO ;1,00", "aberto;2", "baixado;2", ";"]
    for archive_id in range(45):
        rows = [
            f"1;{rng.choice(['7', '8', '9', ''])};1;;{rng.choice(states)}"
            for _ in range(rng.randint(0, 7))
        ]
        rows += ["1;steady;1;;aberto;1"] * bool(rows)
        content = make_zip(
            {
                "a.csv": "\n".join(
                    ["cpfcnpj;numero contrato;parcela;vencimento;status;valor", *rows]
                )
            }
        )
        metadata = dict(
            feed=rng.choice("aaab"),
            file_name="a.zip",
            sent_at=datetime(2025, 1, rng.randint(1, 20)),
        )
        archives.append(
            dict(
                archive_id=archive_id,
                **metadata,
                content=content if archive_id % 11 else b"cut short",
            )
        )
    return archives


def test_sample_archives_are_ingested(spark, tmp_path):
    archives = read_sample_table("mail_archives").to_pylist()
    expected = [
        (archive["archive_id"], member, record_no, archive["feed"], *values)
        for archive in archives
        for member, record_no, *values in map(dict.values, snapshots.records(archive))
    ]
    assert bag(
        deliveries.archive_ingest(spark, str(sample_dir()), str(tmp_path))
    ) == bag(expected)
    reasons = read_csv_column(tmp_path / "archive_records/refused", "fault")
    unreadable_count = sum(reason.startswith("unreadable") for reason in reasons)
    assert (
        report(tmp_path / "archive_records")["unreadable_archives"]
        == unreadable_count
        > 0
    )


def test_feeds_with_undersized_latest_delivery_are_reported(spark, tmp_path):
    sorted_archives = sorted(
        read_sample_table("mail_archives").to_pylist(),
        key=lambda row: (row["sent_at"], row["archive_id"]),
    )
    latest_by_feed = {
        row["feed"]: (row["archive_id"], len(row["content"]), False, None)
        for row in sorted_archives
    }
    actual_df = deliveries.latest_delivery(
        spark, str(sample_dir()), str(tmp_path), min_bytes=10**6
    )
    assert bag(actual_df.drop("records")) == bag(
        (feed, *metadata) for feed, metadata in latest_by_feed.items()
    )
    assert sorted(
        read_csv_column(tmp_path / "latest_delivery/refused", "feed")
    ) == sorted(latest_by_feed)


def test_changes_between_consecutive_snapshots(spark, tmp_path):
    archives = high_churn_archives()
    actual_df = deliveries.delivery_changes(
        spark, write_tables(tmp_path, mail_archives=archives)
    )
    assert bag(actual_df) == bag(snapshots.expected_changes(archives))


def test_title_history_matches_reference_on_sample_archives(spark):
    expected = snapshots.expected_history(
        read_sample_table("mail_archives").to_pylist()
    )
    assert bag(deliveries.title_history(spark, str(sample_dir()))) == bag(expected)


def test_history_is_consistent_across_incremental_late_replayed_and_interrupted_loads(
    spark, tmp_path, monkeypatch
):
    archives = sorted(high_churn_archives(), key=lambda archive: archive["sent_at"])
    late_batch = archives[15:30:2]
    incremental_batch = archives[34:]
    initial_batch = [
        archive for archive in archives if archive not in late_batch + incremental_batch
    ]

    def load_batch(batch):
        history = deliveries.TitleHistory(spark, str(tmp_path))
        history.load(
            make_df(
                spark,
                SCHEMAS["mail_archives"],
                [tuple(archive.values()) for archive in batch],
            ).coalesce(1)
        )
        return bag(history.read())

    assert load_batch(initial_batch) == bag(snapshots.expected_history(initial_batch))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "read", lambda table: 1 / 0)
        load_batch(late_batch)
    assert load_batch(incremental_batch) == bag(
        snapshots.expected_history(initial_batch + incremental_batch)
    )
    assert load_batch(late_batch + initial_batch) == bag(
        snapshots.expected_history(archives)
    )
    assert load_batch(incremental_batch) == bag(snapshots.expected_history(archives))
