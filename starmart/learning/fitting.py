"""Fit linear models on historical rows and score new ones, with fallbacks for insufficient training data."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def feature_vector(expressions: Sequence[str]) -> Column:
    """Assemble numeric SQL expressions into a vector. Nulls become 0, with a missing indicator so the model can fit them."""
    feature_exprs = (
        f"coalesce(double({expression}), 0D), double(({expression}) IS NULL)"
        for expression in expressions
    )
    return array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))


def with_logistic_probability(
    training_df: DataFrame, scoring_df: DataFrame, output_column: str
) -> DataFrame:
    """Add the probability of the boolean ``label`` to ``scoring_df``, fitted on the ``features`` of ``training_df``.

    Uses logistic regression solved by Newton's method, which needs only a few passes for a small feature set. Unless
    the training data has both classes, falls back to a constant probability from Laplace's rule of succession.
    """
    row_count, positive_count = training_df.agg(
        F.count("*"), F.count_if("label")
    ).first()
    if positive_count in (0, row_count):
        return scoring_df.withColumn(
            output_column, F.lit((positive_count + 1) / (row_count + 2))
        )
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=0.001, tol=1e-3, predictionCol=output_column
    )
    return regression.fit(_select_training_columns(training_df)).transform(scoring_df)


def with_ridge_prediction(
    training_df: DataFrame, scoring_df: DataFrame, output_column: str
) -> DataFrame:
    """Add a single-pass ridge regression prediction of the numeric ``label`` to ``scoring_df``, or 0 without training data."""
    if training_df.isEmpty():
        return scoring_df.withColumn(output_column, F.lit(0.0))
    regression = LinearRegression(
        solver="normal", regParam=0.01, predictionCol=output_column
    )
    return regression.fit(_select_training_columns(training_df)).transform(scoring_df)


def _select_training_columns(training_df: DataFrame) -> DataFrame:
    return training_df.select(F.col("label").cast("double"), "features")
