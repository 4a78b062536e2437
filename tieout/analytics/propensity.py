"""Payment propensity model trained on past instalments, used to prioritise titles unlikely to be paid on time."""

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, floor, isnotnull, least, lit, log

from tieout.analytics.scoring import predict_probability, fit_and_save
from tieout.functions.dates import parse_date
from tieout.functions.text import is_true
from tieout.operators.joins import lookup_join
from tieout.operators.validators import has_term
from tieout.plans import instalment
from tieout.sinks.output import Output
from tieout.sources.tables import read_table
from tieout.storage import materialize, scratch_folder

# Grouping keys for the payment history features.
_PAYER_KEYS = ("document", "numero_contrato")
_PERIOD_DAYS = 365


def payment_propensity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learn_before: date = date(2025, 1, 1),
    score_from: date = date(2025, 4, 1),
    score_until: date = date(2025, 9, 30),
    grace_days: int = 90,
) -> DataFrame:
    """Score titles due in a holdout period by their probability of payment within ``grace_days`` of the due date.

    To avoid target leakage, training and features only use the outcomes of titles due before ``learn_before``.
    """
    writer = Output(spark, output_dir, "payment_propensity")
    titles = instalment.get_valid_titles(
        instalment.parse_ledger(read_table(spark, data_dir, "instalment_ledger"))
    )
    is_holdout = col("vencimento").between(score_from, score_until)
    with scratch_folder(spark) as folder:
        labelled = _label_titles(titles, learn_before, grace_days)
        labelled = materialize(
            labelled.filter((col("period") < 0) | is_holdout), folder
        )
        examples = labelled
        for payer_key in _PAYER_KEYS:
            examples = lookup_join(
                examples,
                _payment_history_features(labelled, payer_key),
                [payer_key, "period"],
            )
        examples = materialize(examples, folder)
        features = _features()
        model = fit_and_save(
            examples.filter("period < 0"), features, "paid_in_time", writer.folder
        )
        scores = examples.filter(is_holdout).select(
            "row_id",
            "paid_in_time",
            predict_probability(model, features).alias("score"),
        )
        metrics = {
            "paid_in_time": "count_if(paid_in_time)",
            "brier_score": "avg(pow(score - int(paid_in_time), 2))",
        }
        scores = writer.store(scores, count=metrics)
    has_both_classes = 0 < writer.counts["paid_in_time"] < writer.counts["rows"]
    writer.report(area_under_roc=_area_under_roc(scores) if has_both_classes else None)
    return scores


def _label_titles(titles: DataFrame, learn_before: date, grace_days: int) -> DataFrame:
    """Add the ``paid_in_time`` label and ``period``, the offset in years from ``learn_before``, capped at 0."""
    is_paid = has_term("status_titulo", instalment.RULES.settled_statuses)
    is_on_time = is_true(datediff(parse_date("dt_baixa"), "vencimento") <= grace_days)
    period = least(
        floor(datediff("vencimento", lit(learn_before)) / _PERIOD_DAYS), lit(0)
    )
    columns = ("row_id", *_PAYER_KEYS, "parcela", "vencimento", "valor")
    return titles.select(
        *columns, (is_paid & is_on_time).alias("paid_in_time"), period.alias("period")
    )


def _payment_history_features(labelled: DataFrame, payer_key: str) -> DataFrame:
    """Compute smoothed on-time payment log-odds per payer and period, over all prior periods and the previous one.

    The current period is excluded to avoid target leakage and keep training and scoring consistent.
    """
    period_counts = (
        labelled.filter(isnotnull(payer_key))
        .groupBy(payer_key, "period")
        .agg(
            expr("count_if(paid_in_time) AS paid"),
            expr("count_if(NOT paid_in_time) AS unpaid"),
        )
    )
    window = Window.partitionBy(payer_key).orderBy("period")
    all_prior = window.rangeBetween(Window.unboundedPreceding, -1)
    previous = window.rangeBetween(-1, -1)
    log_odds = [
        log((F.sum("paid").over(w) + 1) / (F.sum("unpaid").over(w) + 1))
        for w in (all_prior, previous)
    ]
    return period_counts.select(payer_key, "period", *log_odds).toDF(
        payer_key, "period", f"{payer_key}_ever", f"{payer_key}_lately"
    )


def _features() -> list[Column]:
    features = [
        "ln(1 + least(greatest(try_cast(parcela AS int), 0), 480))",
        "ln(1 + greatest(double(valor), 0))",
    ]
    for payer_key in _PAYER_KEYS:
        features += [
            f"{payer_key}_ever IS NULL",
            f"coalesce({payer_key}_ever, 0)",
            f"coalesce({payer_key}_lately, 0)",
        ]
    return [expr(feature) for feature in features]


def _area_under_roc(scores: DataFrame) -> float:
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    return evaluator.evaluate(
        scores.selectExpr("score", "double(paid_in_time) AS label")
    )
