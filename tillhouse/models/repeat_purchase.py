"""Repeat purchase propensity model."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import UNKNOWN_CUSTOMER
from tillhouse.functions.dates import calendar_day
from tillhouse.models.classifier import log_scale, fit_predict_probability
from tillhouse.storage.scratch import materialize

_FEATURES = (
    "orders",
    "active_days",
    "recent_days",
    "recency",
    "tenure",
    "same_season",
    "tier",
)


def score_repeat_purchase(
    orders: DataFrame, customers: DataFrame, start: date, end: date
) -> DataFrame:
    """Predict each existing buyer's `repeat_probability` of ordering from `start` to `end` inclusive.

    The model trains on two earlier periods of the same length: the most recent one and, to capture
    seasonality, the one a year earlier. `ordered_again` is the ground-truth label. To prevent leakage,
    the model uses no data dated or ingested on or after `start`.
    """
    days = (end - start).days + 1
    recent_cutoff = start - timedelta(days=days)
    last_year_cutoff = start - timedelta(days=max(days, 364))
    cutoffs = F.explode(
        F.array(*map(F.lit, sorted({last_year_cutoff, recent_cutoff, start})))
    )
    cutoff, day = F.col("cutoff"), F.col("day")

    order_days = (
        orders.filter(
            F.col("order_date").isNotNull() & (F.col("customer_id") != UNKNOWN_CUSTOMER)
        )
        .select("customer_id", "order_id", calendar_day("order_date").alias("day"))
        .distinct()
        .withColumn("cutoff", cutoffs)
    )
    age_days = F.when(day < cutoff, F.date_diff(cutoff, day))
    history = order_days.groupBy("customer_id", "cutoff").agg(
        F.count_distinct(F.when(day < cutoff, F.col("order_id"))).alias("prior_orders"),
        log_scale(F.count(age_days)).alias("active_days"),
        log_scale(F.count_if(age_days <= 180)).alias("recent_days"),
        log_scale(F.min(age_days)).alias("recency"),
        log_scale(F.max(age_days)).alias("tenure"),
        F.bool_or(F.date_diff(day, cutoff).between(0, days - 1)).alias("ordered_again"),
    )
    tiers = (
        customers.withColumn("cutoff", cutoffs)
        .filter((calendar_day("_ingested_at") < cutoff) & F.col("tier").isNotNull())
        .groupBy("customer_id", "cutoff")
        .agg(F.max(F.struct("_ingested_at", "tier"))["tier"].alias("tier"))
    )
    examples = (
        history.filter(F.col("prior_orders") > 0)
        .join(tiers, ["customer_id", "cutoff"], "left")
        .withColumns(
            {
                "orders": log_scale(F.col("prior_orders")),
                "same_season": (cutoff != recent_cutoff).cast("double"),
            }
        )
    )
    examples = materialize(examples, "repeat-examples")
    scored = fit_predict_probability(
        examples.filter(cutoff < start),
        examples.filter(cutoff == start),
        "ordered_again",
        _FEATURES,
        "repeat_probability",
    )
    return scored.select(
        "customer_id", "prior_orders", "ordered_again", "repeat_probability"
    )
