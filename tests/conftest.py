import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests import scenario
from tests.helpers import TABLES, read_sample_table, write_tables
from tieout.session import build_session

# Non-nullable columns per table. If a table's first column is listed, it is also unique.
DEFAULT_FILLED_COLUMNS = {
    "blocklist": ["fonte"],
    "mail_archives": ["archive_id", "feed", "file_name", "sent_at", "content"],
    "receipt_pages": ["page_id", "fetched_at", "body"],
    "notary_lines": ["line_id", "file_name", "received_at", "raw_line"],
    "notary_fees": [],
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone, so use one with a large UTC offset and historical DST.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.driver.memory": "6g",
        # The suite runs many short jobs, which finish faster without the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
            f"-Dderby.stream.error.file={tmp_path_factory.mktemp('derby')}/derby.log"
        ),
    }
    # Retry failed tasks once, to mimic task retries on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    """Write dirty copies of the sample tables, with nulls in nullable columns, duplicates and shuffled rows."""
    folder = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(7)
    for name in TABLES:
        table = read_sample_table(name)
        first_column = table.column_names[0]
        if name != "campaigns":
            duplicates = table.filter(rng.random(len(table)) < 0.03)
            if first_column.endswith("_id") and name != "receipt_pages":
                duplicates = duplicates.set_column(
                    0,
                    table.field(0),
                    pc.add(duplicates[first_column], pc.max(table[first_column])),
                )
            table = pa.concat_tables([table, duplicates])
        for position, field in enumerate(table.schema):
            if field.name not in DEFAULT_FILLED_COLUMNS.get(name, [first_column]):
                with_nulls = pc.if_else(
                    rng.random(len(table)) < 0.015,
                    pa.scalar(None, field.type),
                    table[field.name],
                )
                table = table.set_column(position, field, with_nulls)
        pq.write_table(
            table.take(rng.permutation(len(table))), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="session")
def scenario_dir(tmp_path_factory) -> str:
    """Write the ``tests.scenario`` tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("scenario"), **scenario.TABLES)
