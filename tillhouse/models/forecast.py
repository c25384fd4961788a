"""Daily revenue forecasting by product category."""

import math
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_or_zero
from tillhouse.storage.scratch import materialize

# Use whole weeks so the one-year lag falls on the same weekday and all weekdays are weighted equally.
_YEAR, _LEVEL_DAYS, _SMOOTHING_DAYS = 364, 182, 14


def forecast_revenue(
    daily_revenue: DataFrame, start: date, days: int = 28
) -> DataFrame:
    """Return forecast and actual revenue per category for `days` days from `start`.

    `daily_revenue` is the output of `compute_daily_category_revenue`; only rows before `start` are used
    for fitting. The forecast is the category's trailing six-month mean times a daily seasonal factor.
    Individual categories are too noisy to estimate that factor, so it uses the total across categories.
    """
    daily_revenue = materialize(
        daily_revenue.dropna(subset=["category"]), "daily-revenue"
    )
    age = F.date_diff(F.lit(start), "order_date")
    revenue = F.col("revenue")
    valid_revenue = F.when((revenue > 0) & (revenue < math.inf), revenue)
    history = daily_revenue.filter(age > 0)

    totals = np.zeros(_YEAR + _LEVEL_DAYS)
    for days_ago, amount in (
        history.filter(age <= len(totals))
        .groupBy(age)
        .agg(sum_or_zero(valid_revenue))
        .collect()
    ):
        totals[-days_ago] = amount
    level = (
        sum_or_zero(F.when(age <= _LEVEL_DAYS, valid_revenue / _LEVEL_DAYS))
    ).alias("level")
    forecast = (
        history.groupBy("category")
        .agg(level)
        .select(
            "*",
            F.posexplode(F.lit(_compute_seasonal_factors(totals, days))).alias(
                "offset", "factor"
            ),
        )
        .withColumn("order_date", F.date_add(F.lit(start), "offset"))
    )
    return forecast.join(daily_revenue, ["category", "order_date"], "left").select(
        "category",
        "order_date",
        F.coalesce(revenue, F.lit(0.0)).alias("actual_revenue"),
        (F.col("level") * F.col("factor")).alias("forecast_revenue"),
    )


def _compute_seasonal_factors(totals: np.ndarray, days: int) -> list[float]:
    """Return the product of the weekday and annual seasonal factors for each forecast day.

    `totals` holds daily totals through the day before the forecast starts. The annual factor compares the
    same period last year with the six months before it. If the history is too short, the last two weeks
    are carried forward instead.
    """

    def mean_ratio(sample: np.ndarray, reference: np.ndarray) -> float:
        return float(sample.mean() / reference.mean()) if reference.any() else 1.0

    past_year = totals[-_YEAR:]
    baseline = totals[:_LEVEL_DAYS]
    factors = []
    for offset in range(days):
        if baseline[:_SMOOTHING_DAYS].any():
            window_start = _LEVEL_DAYS + offset % _YEAR - _SMOOTHING_DAYS // 2
            annual_factor = mean_ratio(
                totals[window_start : window_start + _SMOOTHING_DAYS], baseline
            )
        else:
            annual_factor = mean_ratio(totals[-_SMOOTHING_DAYS:], totals[-_LEVEL_DAYS:])
        factors.append(
            annual_factor * mean_ratio(past_year[offset % 7 :: 7], past_year)
        )
    return factors
