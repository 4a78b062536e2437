"""Streaming jobs that process the archives emailed by branches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, to_date

from tieout.jobs import instalment as instalment_jobs
from tieout.jobs.staging import Run
from tieout.operators import layouts
from tieout.operators.dedup import first_per_key
from tieout.operators.rejects import move_reason_to_front
from tieout.plans import instalment
from tieout.plans.deliveries import RECORD_ORDER, STATE_SCHEMA, stated_titles
from tieout.plans.instalment import RULES, InstalmentRules
from tieout.sinks.delimited import write_delimited_small_partitions
from tieout.sinks.output import Output
from tieout.sinks.tables import BatchLog, KeyedTable
from tieout.sources.archives import faults, records, unpack_archives
from tieout.storage import materialize, scratch_folder
from tieout.streaming.runner import TriggerConfig, run_stream, read_table_stream

_OUTPUT_PARTITION_COLUMNS = ("archive_id", "route")
_ERROR_SCHEMA = (
    "fault string, archive_id long, feed string, file_name string, member_name string"
)
_INCLUDED_SCHEMA = "archive_id long, parcela string, route string, cpfcnpj_cliente string, vencimento date, valor decimal(18,2)"


def stream_title_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert the latest state of each title as archives arrive, and quarantine unreadable archives.

    Rows are ranked by their archive's ``sent_at``, so a late-arriving older archive never overwrites newer state.
    """
    folder = Output(spark, output_dir, "title_states").folder
    key_columns = ["feed", "title_key"]
    newest_first = [desc("sent_at"), desc("archive_id")]
    titles_table = KeyedTable(
        spark, f"{folder}/titles", STATE_SCHEMA, key_columns, newest_first
    )
    error_log = BatchLog(spark, f"{folder}/refused", _ERROR_SCHEMA)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_folder(spark) as scratch_dir:
            unpacked_df = materialize(batch_df, scratch_dir)
            error_log.write(faults(unpacked_df), batch_id)
            titles_table.upsert(
                first_per_key(
                    stated_titles(records(unpacked_df)),
                    key_columns,
                    [*newest_first, *RECORD_ORDER],
                )
            )

    run_stream(
        _read_unpacked_stream(spark, data_dir, pace).writeStream.foreachBatch(
            upsert_batch
        ),
        folder,
        pace,
    )
    return titles_table.read().drop("sent_at")


def stream_delivery_inclusion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    rules: InstalmentRules = RULES,
) -> DataFrame:
    """Run inclusion on each new delivery against a startup snapshot of the system keys, blocklist and litigation list.

    Each archive is evaluated independently, as of the date it was sent, and gets its own import files. All archives in
    a micro-batch share one query plan.
    """
    writer = Output(spark, output_dir, "delivery_inclusion")
    included_log = BatchLog(spark, f"{writer.folder}/included", _INCLUDED_SCHEMA)
    error_log = BatchLog(spark, f"{writer.folder}/refused", _ERROR_SCHEMA)
    run = Run(spark, instalment_jobs.NAME, data_dir, rules=rules)

    with scratch_folder(spark) as snapshot_dir:
        system_keys_df = materialize(
            run.result(instalment_jobs.SYSTEM_KEYS), snapshot_dir
        )
        blocklist_df = materialize(run.result(instalment_jobs.BLOCKLIST), snapshot_dir)
        litigation_df = materialize(
            instalment_jobs.litigation_documents(run), snapshot_dir
        )

        def reconcile_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_folder(spark) as scratch_dir:
                unpacked_df = materialize(batch_df, scratch_dir)
                parsed_df = instalment.parse_ledger(records(unpacked_df), rules)
                missing_df = materialize(
                    _find_missing_titles(
                        parsed_df, system_keys_df, blocklist_df, litigation_df, rules
                    ),
                    scratch_dir,
                )
                error_log.write(faults(unpacked_df), batch_id)
                writer.csv(
                    move_reason_to_front(
                        parsed_df.filter("reasons IS NOT NULL"), "reasons"
                    ),
                    f"rejected/batch={batch_id}",
                )
                import_df = instalment.to_inclusion_layout(
                    missing_df, rules, "archive_id"
                ).hint("rebalance", "archive_id")
                import_df = layouts.apply_layout_headers(
                    import_df,
                    layouts.INSTALMENT_INCLUSION_LAYOUT,
                    *_OUTPUT_PARTITION_COLUMNS,
                )
                write_delimited_small_partitions(
                    import_df,
                    writer.folder,
                    f"import/batch={batch_id}",
                    _OUTPUT_PARTITION_COLUMNS,
                    byte_order_mark=True,
                )
                included_log.write(
                    missing_df.withColumn("parcela", col("title_key")),
                    batch_id,
                    partition_by=["route"],
                )

        run_stream(
            _read_unpacked_stream(spark, data_dir, pace).writeStream.foreachBatch(
                reconcile_batch
            ),
            writer.folder,
            pace,
        )
    return included_log.read().drop("batch")


def _read_unpacked_stream(
    spark: SparkSession, data_dir: str, pace: TriggerConfig
) -> DataFrame:
    """Read and unpack the archive stream. A micro-batch is often one file, so repartition first to use all cores."""
    archives_df = read_table_stream(spark, data_dir, "mail_archives", pace)
    return unpack_archives(
        archives_df.repartition(spark.sparkContext.defaultParallelism, "archive_id")
    )


def _find_missing_titles(
    parsed_df: DataFrame,
    system_keys_df: DataFrame,
    blocklist_df: DataFrame,
    litigation_df: DataFrame,
    rules: InstalmentRules,
) -> DataFrame:
    delivery_columns = ["archive_id", "sent_at"]
    valid_df = instalment.get_valid_titles(parsed_df, RECORD_ORDER, delivery_columns)
    eligible_df = instalment.validate_eligibility(
        valid_df, blocklist_df, to_date("sent_at"), rules, delivery_columns
    ).survivors
    return instalment.find_missing_titles(eligible_df, system_keys_df, litigation_df)
