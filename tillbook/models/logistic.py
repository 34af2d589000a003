"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, rint

from tillbook.functions.numeric import sum_or_zero
from tillbook.sources.scratch import materialize

# Light regularization keeps the coefficients finite when the classes are perfectly separable.
_REG_PARAM = 1e-3

# Round the coefficients so that predictions do not depend on task completion order.
_WEIGHT_DECIMALS = 6


def fit_logistic_regression(
    df: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """Fit a model and return an expression for the probability that ``label`` is true.

    ``features`` must be non-null and should be on a log or log-odds scale. They are rounded to one
    decimal and identical examples are aggregated into one weighted row, which bounds the cost of
    each iteration. Returns the smoothed base rate if the data does not contain both classes.
    """
    binned = df.groupBy(
        *((rint(col(feature) * 10) / 10).alias(feature) for feature in features),
        label.cast("double").alias("label"),
    )
    training = materialize(binned.count(), "examples")
    total_count, positive_count = training.agg(
        sum_or_zero("count"), sum_or_zero(col("count") * col("label"))
    ).first()
    if positive_count in (0, total_count):
        return lit((positive_count + 1) / (total_count + 2))

    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        training
    )
    # IRLS converges in a few passes over the data, whereas L-BFGS needs dozens.
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="count", regParam=_REG_PARAM, tol=1e-4
    ).fit(vectors)
    log_odds = lit(round(model.intercept, _WEIGHT_DECIMALS))
    for feature, coefficient in zip(features, model.coefficients):
        log_odds += col(feature) * round(float(coefficient), _WEIGHT_DECIMALS)
    return 1 / (1 + exp(-log_odds))
