"""Generalized linear models that are fitted by MLlib and applied as plain column expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, expr, lit, log

from tillbook.session import materialize

# Minimal L2 regularization to keep the fit solvable with collinear features.
RIDGE_PENALTY = 1e-4


def fit_probability(
    train_df: DataFrame,
    label: Column,
    features: Sequence[str],
    odds: Column | None = None,
    reg_param: float = RIDGE_PENALTY,
) -> Column:
    """Fit a logistic regression of a boolean ``label`` on SQL ``features`` (logs or proportions).

    If baseline ``odds`` are given, the model learns a multiplicative correction to them.
    """
    offset = lit(0.0) if odds is None else log(odds)
    estimator = GeneralizedLinearRegression(family="binomial", regParam=reg_param)
    return 1 / (1 + exp(-offset - _fit(estimator, train_df, label, features, offset)))


def fit_count(
    train_df: DataFrame,
    label: Column,
    features: Sequence[str],
    guess: Column,
    variance_power: float = 1.0,
    reg_param: float = RIDGE_PENALTY,
) -> Column:
    """Fit a log-linear count model as a multiplier on the positive baseline estimate ``guess``.

    Variance is assumed proportional to the mean raised to ``variance_power``. A power of 1 gives
    Poisson regression. Powers closer to 2 give large counts more variance and so less influence.
    """
    estimator = GeneralizedLinearRegression(
        family="tweedie",
        variancePower=variance_power,
        linkPower=0.0,
        regParam=reg_param,
    )
    return guess * exp(_fit(estimator, train_df, label, features, log(guess)))


def _fit(
    estimator: GeneralizedLinearRegression,
    train_df: DataFrame,
    label: Column,
    features: Sequence[str],
    offset: Column,
) -> Column:
    """Fit on all training rows as given and return the linear predictor, excluding the offset.

    If the training set is empty or the label is constant, no model can be fitted. The result is
    then the smoothed log ratio of positives to negatives (binomial) or observed to expected counts.
    """
    feature_cols = [expr(f"double({feature})") for feature in features]
    assembled_df = materialize(
        train_df.select(
            label.cast("double").alias("label"),
            offset.alias("offset"),
            array_to_vector(array(*feature_cols)).alias("features"),
        )
    )
    denominator_sql = (
        "1 - label" if estimator.getFamily() == "binomial" else "exp(offset)"
    )
    label_varies, observed, expected = assembled_df.selectExpr(
        "min(label) < max(label)",
        "zeroifnull(sum(label))",
        f"zeroifnull(sum({denominator_sql}))",
    ).first()
    if not label_varies:
        return lit(round(math.log((observed + 1) / (expected + 1)), 8))
    model = estimator.setParams(offsetCol="offset", tol=1e-3, aggregationDepth=3).fit(
        assembled_df
    )
    # Floating-point sums vary slightly with task completion order, so round for reproducibility.
    terms = (
        round(coef, 8) * col
        for coef, col in zip(model.coefficients.tolist(), feature_cols)
    )
    return sum(terms, lit(round(model.intercept, 8)))
