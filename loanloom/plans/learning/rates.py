"""Regression model for the expected interest rate of a term loan."""

import datetime as dt

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.plans.exposure.portfolio import get_valid_term_loans
from loanloom.plans.feeds import Feeds
from loanloom.plans.learning.holdout import TRAIN, split_by_id
from loanloom.plans.period import RUN_DATE
from loanloom.plans.suites import FIXED_TERMS, MAX_RATE, MIN_RATE, TERMS_IN_MONTHS
from loanloom.sources.scratch import materialize

# Amounts and dates are winsorized at these quantiles, so that a few mistyped values cannot skew
# the fit.
_CLIP_QUANTILES = (0.005, 0.995)

# Minimal L2 regularization to keep the fit solvable when features are collinear.
_RIDGE_PENALTY = 1e-6


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.greatest(F.lit(low), F.least(value, F.lit(high)))


def fit_expected_rate(training: DataFrame) -> Column:
    """Regress the rate on loan amount, origination date and term, and return the prediction column.

    The prediction is null if there is no training data. The normal equation solver needs only one
    pass over the loans.
    """
    log_amount = F.log("loan_amount")
    epoch_day = F.unix_date("origination_date").cast("double")
    bounds = training.agg(
        *(F.percentile_approx(x, _CLIP_QUANTILES) for x in (log_amount, epoch_day))
    ).first()
    if bounds[0] is None:
        return F.lit(None).cast("double")

    features = [
        (F.col("term_months") == term).cast("double") for term in TERMS_IN_MONTHS[1:]
    ]
    for value, (low, high) in zip((log_amount, epoch_day), bounds, strict=True):
        scaled = (_clamp(value, low, high) - low) / (high - low or 1)
        features += [scaled, scaled * scaled]

    examples = training.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("interest_rate").cast("double").alias("label"),
    )
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(examples)
    weights = model.coefficients.toArray().tolist()
    weighted = (
        feature * weight for feature, weight in zip(features, weights, strict=True)
    )
    return _clamp(sum(weighted, F.lit(model.intercept)), MIN_RATE, MAX_RATE)


def learn_interest_rate(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Compare each term loan's rate with the prediction for its amount, term and origination date.

    A large `residual` indicates a mispriced or mistyped rate that is still in the allowed range.
    """
    valid_loans = get_valid_term_loans(Feeds.open(spark, data_dir), run_date).select(
        "loan_id", *FIXED_TERMS
    )
    loans = materialize(valid_loans.withColumn("split", split_by_id("loan_id")))
    predicted_rate = fit_expected_rate(loans.where(F.col("split") == TRAIN))
    scored = loans.select(
        "loan_id", "split", "interest_rate", predicted_rate.alias("predicted_rate")
    )
    return scored.withColumn(
        "residual", F.col("interest_rate") - F.col("predicted_rate")
    )
