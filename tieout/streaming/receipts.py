"""Streaming jobs for the ERP creditor's payment responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    floor,
    lit,
    pmod,
    struct,
    to_date,
    unix_date,
)

from tieout.functions.amounts import total
from tieout.functions.text import tidy
from tieout.operators.joins import lookup_join
from tieout.operators.schema import union_with_source_tag
from tieout.sinks.output import Output
from tieout.sinks.tables import BatchLog, CompactingLog, KeyedTable
from tieout.sources.collection_system import ERP, filter_by_creditor
from tieout.sources.receipts import parse_pages, receipts
from tieout.streaming.runner import TriggerConfig, run_stream, read_table_stream

_KEY_BUCKETS = 1024

_MATCH_SCHEMA = "page_id long, record_no int, movement_id long, title_key string, days_to_receipt int, valor_recebido decimal(18,2)"


def stream_receipts_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    late_after_days: int = 7,
) -> DataFrame:
    """Maintain daily receipt and agency fee totals, deduplicating retried pages and including all late data."""
    folder = Output(spark, output_dir, "daily_receipts").folder
    is_late = datediff(to_date("fetched_at"), "data_recebimento") > late_after_days
    totals = (
        receipts(parse_pages(read_table_stream(spark, data_dir, "receipt_pages", pace)))
        .filter("data_recebimento IS NOT NULL")
        .groupBy("data_recebimento")
        .agg(
            count("*").alias("receipts"),
            total("valor_recebido").alias("received"),
            total("honorario").alias("fees"),
            count_if(is_late).alias("late_receipts"),
        )
    )
    daily_table = KeyedTable(
        spark, f"{folder}/days", totals.schema, ["data_recebimento"]
    )
    writer = totals.writeStream.outputMode("update").foreachBatch(
        lambda updates, _: daily_table.upsert(updates)
    )
    run_stream(writer, folder, pace)
    return daily_table.read()


def stream_receipt_matching(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    window_days: int = 180,
) -> DataFrame:
    """Match each receipt by key to titles placed up to ``window_days`` before the receipt was fetched.

    Either side may arrive first. Each receipt and title is appended once to a history table, and every micro-batch is
    joined against it. Unlike a stream-stream join, this uses adaptive query execution, so a skewed key is split across
    tasks. The table is organised by period and key bucket, so a batch reads only the periods and buckets it can match.
    """
    folder = Output(spark, output_dir, "receipt_matches").folder
    payments = receipts(
        parse_pages(read_table_stream(spark, data_dir, "receipt_pages", pace))
    ).drop("honorario")
    titles = filter_by_creditor(
        read_table_stream(spark, data_dir, "movements", pace), ERP
    )
    titles = titles.select(
        "movement_id", "criado_em", tidy("parcela").alias("title_key")
    ).dropna()
    sources = {
        "receipt": payments.withColumn(
            "period", _period_index("fetched_at", window_days)
        ),
        "title": titles.withColumn("period", _period_index("criado_em", window_days)),
    }
    events = union_with_source_tag(sources, "kind").withColumn(
        "bucket", pmod(F.hash("title_key"), lit(_KEY_BUCKETS))
    )
    history = CompactingLog(
        spark, f"{folder}/arrived", events.schema, ["kind", "period"], ["bucket"]
    )
    matches = BatchLog(spark, f"{folder}/matches", _MATCH_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        matches.write(
            find_new_matches(
                history.write(batch_df, batch_id), history.before(batch_id), window_days
            ),
            batch_id,
        )

    run_stream(events.writeStream.foreachBatch(process_batch), folder, pace)
    return matches.read().drop("batch")


def find_new_matches(
    batch_df: DataFrame, history_df: DataFrame, window_days: int
) -> DataFrame:
    """Return the matches whose receipt or title is in ``batch_df``.

    Both inputs contain receipts and titles, tagged with ``kind``, ``period`` and ``bucket``.
    """
    # The collect is bounded: at most one value per bucket and per calendar period for each kind.
    filter_values = dict(
        batch_df.groupBy("kind")
        .agg(struct(collect_set("period"), collect_set("bucket")))
        .collect()
    )

    def get_candidates(
        history_kind: str, batch_kind: str, period_offset: int
    ) -> DataFrame:
        periods, buckets = filter_values.get(batch_kind, ([], []))
        period_filter = col("period").isin(
            [*periods, *(period + period_offset for period in periods)]
        )
        return history_df.filter(
            (col("kind") == history_kind) & period_filter & col("bucket").isin(buckets)
        )

    new_receipts = batch_df.filter("kind = 'receipt'")
    new_titles = batch_df.filter("kind = 'title'")
    receipt_matches = match_receipts(
        new_receipts,
        get_candidates("title", "receipt", -1).union(new_titles),
        window_days,
    )
    return receipt_matches.union(
        match_receipts(get_candidates("receipt", "title", 1), new_titles, window_days)
    )


def match_receipts(
    payments: DataFrame, titles: DataFrame, window_days: int
) -> DataFrame:
    """Join receipts to titles on key and period, so that only rows close in time are compared."""
    title_period = _period_index("criado_em", window_days)
    periods = explode(array(title_period, title_period + 1)).alias("period")
    titles = titles.select("title_key", periods, "movement_id", "criado_em")
    payments = payments.drop("movement_id", "criado_em").withColumn(
        "period", _period_index("fetched_at", window_days)
    )
    return (
        lookup_join(payments, titles, ["title_key", "period"], "inner")
        .filter(
            f"fetched_at >= criado_em AND fetched_at <= criado_em + INTERVAL {window_days} DAYS"
        )
        .withColumn(
            "days_to_receipt", datediff("data_recebimento", to_date("criado_em"))
        )
        .select(
            "page_id",
            "record_no",
            "movement_id",
            "title_key",
            "days_to_receipt",
            "valor_recebido",
        )
    )


def _period_index(timestamp_col: str, window_days: int) -> Column:
    return floor(unix_date(to_date(timestamp_col)) / window_days)
