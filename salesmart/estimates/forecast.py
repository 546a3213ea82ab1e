"""Forecast daily revenue per continent from weekday, month and trend features."""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import or_zero
from salesmart.measures.core import aggregate
from salesmart.model.star import DATE, REGION, Star
from salesmart.session import materialize

# Weight of the company-wide prior on each coefficient, in days of a continent's own data.
_POOLING_DAYS = 200.0
_MAX_NEWTON_STEPS = 200
_TOLERANCE = 1e-9
_FORECAST_SCHEMA = (
    "continent string, full_date date, actual_revenue decimal(28,2),"
    " baseline_revenue double, forecast_revenue double"
)


def _build_features(dates: pd.Series, cutoff: date) -> np.ndarray:
    dates = pd.to_datetime(dates)
    years = (dates - pd.Timestamp(cutoff)).dt.days / 365.25
    return np.column_stack(
        [years, np.eye(7)[dates.dt.weekday], np.eye(12)[dates.dt.month - 1]]
    )


def _fit_poisson_regression(
    features: np.ndarray, revenue: np.ndarray, prior: np.ndarray, prior_days: float
) -> np.ndarray:
    """Fit log-scale Poisson coefficients to mean-scaled revenue, regularized toward `prior`."""
    revenue = np.maximum(revenue, 0)
    if not revenue.any():
        return prior
    scaled_revenue = revenue / revenue.mean()
    coefs = prior
    for _ in range(_MAX_NEWTON_STEPS):
        expected = np.exp(features @ coefs)
        gradient = features.T @ (scaled_revenue - expected) - prior_days * (
            coefs - prior
        )
        neg_hessian = (features.T * expected) @ features + prior_days * np.eye(
            len(prior)
        )
        step = np.linalg.solve(neg_hessian, gradient)
        coefs = coefs + step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < _TOLERANCE:
            return coefs
    raise ArithmeticError(
        f"the revenue pattern did not converge in {_MAX_NEWTON_STEPS} steps"
    )


def _forecast_continent(global_coefs: np.ndarray, cutoff: date, pdf: pd.DataFrame):
    is_training = (pdf["full_date"] <= cutoff).to_numpy()
    revenue = pdf["actual_revenue"].to_numpy(float)[is_training]
    features = _build_features(pdf["full_date"], cutoff)
    coefs = _fit_poisson_regression(
        features[is_training], revenue, global_coefs, _POOLING_DAYS
    )
    factors = np.exp(features @ coefs)
    # The weighted median minimizes absolute error and is robust to outliers such as bulk orders.
    weights = factors[is_training]
    level = np.quantile(revenue / weights, 0.5, weights=weights, method="inverted_cdf")
    return pdf.assign(
        baseline_revenue=revenue.mean(), forecast_revenue=level * factors
    )[~is_training]


def forecast_revenue(star: Star, cutoff: date) -> DataFrame:
    """Forecast typical revenue for each continent and calendar day after `cutoff`.

    Only days through `cutoff` are used for training. The output also includes actual revenue and
    the training mean as a baseline. Spark aggregates the fact table to one row per continent and
    day, so no fitted series is longer than the calendar.
    """
    if not star.calendar.start <= cutoff < star.calendar.end:
        raise ValueError("the cutoff must leave calendar days on both sides")
    keys = ["continent", "full_date"]
    continents = star.members(REGION).select("continent").dropna().distinct()
    sales = star.known(DATE, REGION).totals(keys, aggregate("net_revenue"))
    daily_revenue = materialize(
        star.in_every_period(continents, ["full_date"])
        .join(sales, keys, "left")
        .select(*keys, or_zero("net_revenue").alias("actual_revenue")),
        "daily-revenue",
    )
    # Collect just one total per day to fit the company-wide prior shared by all continents.
    totals_pdf = (
        daily_revenue.where(F.col("full_date") <= cutoff)
        .groupBy("full_date")
        .agg(F.sum("actual_revenue").cast("double").alias("revenue"))
        .toPandas()
    )
    features = _build_features(totals_pdf["full_date"], cutoff)
    global_coefs = _fit_poisson_regression(
        features, totals_pdf["revenue"].to_numpy(), np.zeros(features.shape[1]), 1.0
    )

    def forecast_group(pdf: pd.DataFrame) -> pd.DataFrame:
        return _forecast_continent(global_coefs, cutoff, pdf)

    return daily_revenue.groupBy("continent").applyInPandas(
        forecast_group, _FORECAST_SCHEMA
    )
