"""Helpers for building small test inputs and reading job outputs."""

import csv
import gzip
import io
import json
import os
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TABLES = (
    "movements",
    "persons",
    "campaigns",
    "lawsuits",
    "blocklist",
    "instalment_ledger",
    "mail_archives",
    "erp_ledger",
    "receipt_pages",
    "notary_ledger",
    "notary_lines",
    "notary_fees",
)


def sample_dir(scale: str = "sf0.01") -> Path:
    """Return the sample data directory for a scale factor."""
    return Path(os.environ["TEST_DATA_DIR"]) / scale


def read_sample_table(name: str, scale: str = "sf0.01") -> pa.Table:
    return pq.read_table(sample_dir(scale) / f"{name}.parquet")


def make_df(spark: SparkSession, schema: str, data: Iterable) -> DataFrame:
    """Create a DataFrame from a DDL schema and an iterable of tuples or scalars."""
    struct_type = StructType.fromDDL(schema)
    records = [
        dict(zip(struct_type.names, row if isinstance(row, tuple) else (row,)))
        for row in data
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def bag(result: DataFrame | Iterable) -> Counter:
    """Return the rows as a multiset, rounding floats so that summation order does not affect comparisons."""
    collected = result.collect() if isinstance(result, DataFrame) else result
    rows = (row if isinstance(row, tuple) else (row,) for row in collected)
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[str], Column],
    values: Iterable,
    data_type: str = "string",
) -> dict:
    """Apply a column function to each value and return a mapping from input to output."""
    return dict(
        map(
            tuple,
            make_df(spark, f"value {data_type}", values)
            .select("value", column_fn("value"))
            .collect(),
        )
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables using the sample schemas. Ids auto-increment; omitted columns are null, omitted tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        schema = pq.read_schema(sample_dir("sf0.001") / f"{name}.parquet")
        has_id = schema.names[0].endswith("_id")
        rows = [
            ({schema.names[0]: row_id} if has_id else {}) | row
            for row_id, row in enumerate(tables.get(name, ()), 1)
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def connect_duckdb(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def make_zip(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def read_csv(folder: Path) -> tuple[str, list[dict]]:
    """Return the header line and records of the CSV part files in ``folder``, in file order."""
    header, records = None, []
    for path in sorted(folder.glob("part-*")):
        with (gzip.open if path.suffix == ".gz" else open)(
            path, "rt", newline="", encoding="utf-8-sig"
        ) as file:
            reader = csv.DictReader(file, delimiter=";")
            records += reader
            header = ";".join(reader.fieldnames)
    return header, records


def read_csv_column(folder: Path, column: str) -> list[str]:
    return [record[column] for record in read_csv(folder)[1]]


def read_stage_counts(run_folder: Path) -> dict[str, dict]:
    stages = json.loads((run_folder / "run.json").read_text())["stages"]
    return {name: entry["counts"] for name, entry in stages.items()}


def report(folder: Path) -> dict:
    return json.loads((folder / "report.json").read_text())


def operators_between_scan_and_join(df: DataFrame) -> list[list[str]]:
    """For each bucketed table scan in the physical plan, list the operators between it and the nearest join above it."""

    def walk(node, ancestors: list[str]):
        name, children = node.nodeName(), node.children()
        if name.startswith("Scan") and "tieout_" in name:
            yield ancestors
        for i in range(children.size()):
            yield from walk(
                children.apply(i), [] if name.endswith("Join") else [*ancestors, name]
            )

    return list(walk(df._jdf.queryExecution().executedPlan().executedPlan(), []))


def run_concurrently(actions: Mapping[str, Callable]) -> dict[str, Future]:
    """Run independent jobs in a thread pool. Jobs on small data are mostly idle, so this saves most of the runtime."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(action) for name, action in actions.items()}
