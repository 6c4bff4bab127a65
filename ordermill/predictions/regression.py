"""Generalised linear models, fitted by MLlib and applied as plain column expressions."""

from collections.abc import Mapping

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REGULARIZATION = 1e-3
# Floating-point sums vary with partitioning, so round the coefficients for reproducible results.
COEFFICIENT_DECIMALS = 4
MAX_EXPONENT = 30.0


def fit_logistic_regression(
    training_df: DataFrame, features: Mapping[str, Column], label: Column
) -> Column:
    """Fit a logistic regression and return an expression for the probability of ``label``."""
    return 1 / (
        1 + F.exp(-_fit_glm(training_df, features, label, "binomial", F.lit(0)))
    )


def fit_poisson_regression(
    training_df: DataFrame,
    features: Mapping[str, Column],
    count: Column,
    exposure: Column,
) -> Column:
    """Fit a Poisson regression and return an expression for the expected ``count``.

    The prediction is proportional to ``exposure``, which must be positive.
    """
    return exposure * F.exp(
        _fit_glm(training_df, features, count, "poisson", F.log(exposure))
    )


def _fit_glm(
    training_df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    family: str,
    offset: Column,
) -> Column:
    """Fit a GLM and return its linear predictor, excluding the offset.

    Returns 0 if the label or all features are constant. Each iteration scans ``training_df``, so
    callers should materialize it first.
    """
    columns = {**features, "label": label, "offset": offset}
    numeric_df = training_df.select(
        *[value.cast("double").alias(name) for name, value in columns.items()]
    )
    has_variance = numeric_df.agg(
        *[(F.min(name) < F.max(name)).alias(name) for name in columns]
    ).first()
    feature_names = [name for name in features if has_variance[name]]
    if not (feature_names and has_variance["label"]):
        return F.lit(0.0)

    assembled_df = VectorAssembler(
        inputCols=feature_names, outputCol="features"
    ).transform(numeric_df)
    model = GeneralizedLinearRegression(
        family=family, offsetCol="offset", regParam=REGULARIZATION
    ).fit(assembled_df)
    terms = [
        features[name] * round(float(weight), COEFFICIENT_DECIMALS)
        for name, weight in zip(feature_names, model.coefficients)
    ]
    linear_predictor = sum(terms, F.lit(round(model.intercept, COEFFICIENT_DECIMALS)))
    return F.greatest(
        F.least(linear_predictor, F.lit(MAX_EXPONENT)), F.lit(-MAX_EXPONENT)
    )
