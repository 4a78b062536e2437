"""Tests for versioned exports: readers see either a complete, audited export or the previous version."""

from datetime import date

import pytest

from tests.helpers import bag, connect_duckdb
from tieout.jobs import exports_sql
from tieout.jobs.exports import audited_export
from tieout.sinks import exports

MONDAY = date(2025, 12, 29)
TUESDAY = date(2025, 12, 30)


def test_audited_export_round_trip_is_lossless(spark, rough_dir):
    assert bag(audited_export(spark, rough_dir)) == bag(
        connect_duckdb(rough_dir).sql(exports_sql.EXPORT_ROUND_TRIP).fetchall()
    )
