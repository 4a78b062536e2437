"""Streaming jobs for the notary feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    min_by,
)

from tieout.operators.dedup import first_per_key
from tieout.operators.joins import lookup_join, with_keys
from tieout.plans import notary
from tieout.plans.notary import RULES, NotaryRules
from tieout.settings import DEFAULT_RUN_DATE
from tieout.sinks.output import Output
from tieout.sinks.tables import BatchLog, KeyedTable
from tieout.sources.notary_files import (
    FIELDS,
    INCOMPLETE,
    NO_PROTOCOL,
    UNRECOGNISED,
    parse_lines,
    get_rejected_lines,
    clear_parsed_raw_text,
)
from tieout.storage import materialize, scratch_folder
from tieout.streaming.runner import (
    SCHEMAS,
    TriggerConfig,
    run_stream,
    read_table_stream,
)

_FIELD_SCHEMA = ", ".join(f"{name} string" for name in FIELDS)
_LINE_SCHEMA = (
    f"line_id long, file_name string, received_at timestamp_ntz, {_FIELD_SCHEMA}"
)
_QUARANTINE_SCHEMA = "file_name string, line_id long, reason string, raw_line string"
_LOG_SCHEMA = (
    "file_name string, good_lines long, unrecognised long, incomplete long, no_protocol long, protocols long, "
    "alert boolean"
)


def stream_notary_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    alert_percent: int = 2,
) -> DataFrame:
    """Ingest notary text files as they arrive, quarantine invalid lines and maintain a per-file quality log.

    A file may span several micro-batches, in any order. The first line of each file in each batch is stored so that
    later batches can look up the header. If a header arrives late, the file's earlier batches are reprocessed.
    """
    folder = Output(spark, output_dir, "notary_intake").folder
    raw_lines = BatchLog(spark, f"{folder}/arrived", SCHEMAS["notary_lines"])
    first_lines = BatchLog(
        spark, f"{folder}/openings", "file_name string, line_id long, raw_line string"
    )
    valid_lines = BatchLog(spark, f"{folder}/lines", _LINE_SCHEMA)
    quarantine = BatchLog(spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA)
    quality_log = KeyedTable(spark, f"{folder}/quality_log", _LOG_SCHEMA, ["file_name"])

    def parse_and_write_batch(batch_id: int) -> None:
        with scratch_folder(spark) as scratch:
            parsed = materialize(
                clear_parsed_raw_text(
                    parse_lines(raw_lines.read([batch_id]), first_lines.read())
                ),
                scratch,
            )
            valid_lines.write(parsed.filter("reason IS NULL"), batch_id)
            quarantine.write(get_rejected_lines(parsed), batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        raw_lines.write(batch_df, batch_id)
        first_lines.write(
            first_per_key(raw_lines.read([batch_id]), ["file_name"], ["line_id"]),
            batch_id,
        )
        files = first_lines.read([batch_id]).select("file_name")
        overlaps = _get_batch_overlap_flags(
            with_keys(first_lines.read(), "file_name", files), batch_id
        )
        for batch in sorted(
            {
                batch_id,
                *(batch for batch, needs_reparse in overlaps.items() if needs_reparse),
            }
        ):
            parse_and_write_batch(batch)
        parsed = valid_lines.read(list(overlaps)).unionByName(
            quarantine.read(list(overlaps)), allowMissingColumns=True
        )
        quality_log.upsert(compute_file_quality(files, parsed, alert_percent))

    run_stream(
        read_table_stream(
            spark, data_dir, "notary_lines", pace
        ).writeStream.foreachBatch(process_batch),
        folder,
        pace,
    )
    return quality_log.read()


def _get_batch_overlap_flags(
    first_lines: DataFrame, latest_batch_id: int
) -> dict[int, bool]:
    """Map each batch ID in ``first_lines`` to whether it has lines from a file that starts in the latest batch."""
    file_flags = first_lines.groupBy("file_name").agg(
        (min_by("batch", "line_id") == latest_batch_id).alias("starts_in_newest")
    )
    return dict(
        lookup_join(first_lines, file_flags, ["file_name"])
        .groupBy("batch")
        .agg(bool_or("starts_in_newest"))
        .collect()
    )


def compute_file_quality(
    lines: DataFrame, parsed: DataFrame, alert_percent: int
) -> DataFrame:
    """Count valid and rejected lines per file. Set ``alert`` if none are valid or too many are rejected."""
    counts = parsed.groupBy("file_name").agg(
        expr("count_if(reason IS NULL) AS good_lines"),
        count_if(col("reason") == UNRECOGNISED).alias("unrecognised"),
        count_if(col("reason") == INCOMPLETE).alias("incomplete"),
        count_if(col("reason") == NO_PROTOCOL).alias("no_protocol"),
        count_distinct("protocolo").alias("protocols"),
    )
    file_stats = (
        lines.select("file_name").distinct().join(counts, "file_name", "left").fillna(0)
    )
    valid = col("good_lines")
    rejected = expr("unrecognised + incomplete + no_protocol")
    return file_stats.withColumn(
        "alert", (valid == 0) | (rejected * 100 > (valid + rejected) * alert_percent)
    )


def stream_protocol_campaigns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    run_date: date = DEFAULT_RUN_DATE,
    rules: NotaryRules = RULES,
) -> DataFrame:
    """Upsert each protest's campaign and principal debtor as new ledger rows arrive.

    Streaming state is limited to three running aggregates per protocol, regardless of its row count.
    """
    folder = Output(spark, output_dir, "protocol_campaigns").folder
    ledger = notary.parse_base(
        read_table_stream(spark, data_dir, "notary_ledger", pace), run_date, rules
    )
    campaigns = (
        ledger.filter("reasons IS NULL AND protocolo IS NOT NULL")
        .groupBy("protocolo")
        .agg(
            count("*").alias("row_count"),
            notary.campaign_for_age(F.min("aging"), rules).alias("campanha"),
            F.min(notary.principal_sort_key()).alias("principal"),
        )
        .selectExpr(
            "protocolo",
            "row_count",
            "campanha",
            "principal.row_id AS principal_row_id",
            "principal.cpf_cnpj",
        )
    )
    protocol_table = KeyedTable(
        spark, f"{folder}/protocols", campaigns.schema, ["protocolo"]
    )
    writer = campaigns.writeStream.outputMode("update").foreachBatch(
        lambda updates, _: protocol_table.upsert(updates)
    )
    run_stream(writer, folder, pace)
    return protocol_table.read()
