"""Writer for the output directory of a job or stage: its result table, export files and report."""

import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tieout import storage
from tieout.operators.layouts import Layout, apply_layout_headers
from tieout.operators.screening import ValidationResult
from tieout.sinks.delimited import folder_name, write_delimited

log = logging.getLogger(__name__)


class Output:
    """Writes a job's datasets to ``root/name``, overwriting previous versions, and collects their counts.

    If ``root`` is not set, a new directory in shared storage is used. A directory with unrelated content is rejected.
    Import files start with a BOM unless ``byte_order_mark`` is False.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        name: str,
        byte_order_mark: bool = True,
    ):
        self.spark = spark
        self.byte_order_mark = byte_order_mark
        self.name = name
        self.folder = storage.claim_folder(
            spark, f"{root or storage.new_scratch_path(spark, 'output')}/{name}"
        )
        self.counts: dict[str, Any] = {}

    def store(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        count: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Write the job's result and read it back. ``count`` maps report metric names to SQL aggregates."""
        result = storage.store(rows, f"{self.folder}/rows", partition_by, count)
        self.counts.update(result.counts)
        return result.rows

    def store_with_bulk(
        self,
        rows: DataFrame,
        bulk_df: DataFrame,
        partition_spec: Mapping[str, str],
        count: Mapping[str, str],
    ) -> DataFrame:
        """Write ``rows`` partitioned by the ``partition_spec`` columns, then append ``bulk_df`` to that partition.

        This avoids Spark's partitioned-write sort for ``bulk_df``. The aggregates in ``count`` must be additive.
        """
        path = f"{self.folder}/rows"
        partition_dir = "/".join(
            f"{name}={value}" for name, value in partition_spec.items()
        )
        self.store(rows, list(partition_spec), count)
        observed_df, observation = storage.observe_metrics(bulk_df, count)
        bulk_counts = (
            storage.store(
                observed_df.drop(*partition_spec),
                f"{path}/{partition_dir}",
                mode="append",
            ).counts
            | observation.get
        )
        self.counts.update(
            {name: self.counts[name] + value for name, value in bulk_counts.items()}
        )
        return storage.read_stored(self.spark, path, rows.schema)

    def store_apart(
        self,
        rows: DataFrame,
        accept_condition: str,
        count: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Write the result partitioned by ``outcome``: accepted if the SQL condition holds, otherwise rejected."""
        labelled_df = rows.selectExpr(
            "*", f"if({accept_condition}, 'accepted', 'rejected') AS outcome"
        )
        outcome_metrics = {
            outcome: f"count_if(outcome = '{outcome}')"
            for outcome in ("accepted", "rejected")
        }
        return self.store(labelled_df, ["outcome"], outcome_metrics | dict(count or {}))

    def store_routes(
        self,
        routed_df: DataFrame,
        route_column: str = "route",
        count: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Write the result partitioned by route."""
        return self.store(
            routed_df.withColumn("folder", folder_name(route_column)), ["folder"], count
        ).drop("folder")

    def store_survivors(self, validation_result: ValidationResult) -> DataFrame:
        """Write the valid rows, collecting the row count after each validation step in the same pass."""
        valid_df, self.counts["steps"] = validation_result.tally(self.store)
        return valid_df

    def csv(self, rows: DataFrame, name: str, **options) -> str:
        """Write a dataset as delimited files; see ``write_delimited`` for the options."""
        return write_delimited(rows, self.folder, name, **options)

    def csv_routes(self, routed_df: DataFrame, name: str, **options) -> str:
        """Write a dataset as delimited files, partitioned by route."""
        return self.csv(
            routed_df.withColumn("folder", folder_name("route")),
            name,
            partition_by=["folder"],
            **options,
        )

    def layout(
        self,
        rows: DataFrame,
        layout: Layout,
        name: str = "import",
        per: Sequence[str] = (),
        **options,
    ) -> str:
        """Write import files partitioned by the ``per`` columns. An empty result produces a header-only file."""
        partition_columns = per if self.counts.get("rows") != 0 else ()
        output_df = apply_layout_headers(rows, layout, *partition_columns)
        return self.csv(
            output_df,
            name,
            partition_by=partition_columns,
            byte_order_mark=self.byte_order_mark,
            **options,
        )

    def report(self, **counts: Any) -> None:
        """Log all counts and save them as ``report.json``."""
        self.counts.update(counts)
        log.info("%s: %s", self.name, self.counts)
        storage.write_json(self.spark, f"{self.folder}/report.json", self.counts)
