"""Training, persistence and scoring of the logistic regression models used by the ML jobs."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit

# Round weights so that scores do not depend on the order in which tasks sum their gradients.
_WEIGHT_DECIMALS = 4


def fit_and_save(
    examples: DataFrame, features: list[Column], label_col: str, folder: str
) -> LogisticRegressionModel:
    """Fit a logistic regression, save it to ``<folder>/model`` and return it reloaded, as later runs would load it.

    One all-zero example per class acts as a weak prior, so training also succeeds on empty or single-class input.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        lit([0.0] * len(features)), col("id") == 1
    )
    df = examples.select(
        array(*(feature.cast("double") for feature in features)), label_col
    ).union(prior)
    training_df = df.toDF("values", "outcome").select(
        array_to_vector(col("values")).alias("features"),
        col("outcome").cast("double").alias("label"),
    )
    model = LogisticRegression(
        family="binomial", regParam=0.001, maxIter=30, tol=1e-4
    ).fit(training_df)
    model.write().overwrite().save(f"{folder}/model")
    return LogisticRegressionModel.load(f"{folder}/model")


def predict_probability(
    model: LogisticRegressionModel, features: list[Column]
) -> Column:
    """Return the model's positive-class probability as a native column expression."""
    weights = model.coefficients.toArray().round(_WEIGHT_DECIMALS).tolist()
    weighted_features = (
        feature.cast("double") * weight for feature, weight in zip(features, weights)
    )
    margin = sum(weighted_features, lit(round(model.intercept, _WEIGHT_DECIMALS)))
    return 1 / (1 + exp(-margin))
