"""Customer analytics: RFM scoring, cohort retention and identity resolution."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import UNKNOWN_CUSTOMER
from tillhouse.functions.dates import calendar_day, calendar_month
from tillhouse.functions.money import money_sum, revenue_subtotal, revenue_total
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.running import (
    with_range_blocks,
    preceding_sum,
    with_running_aggregates,
)
from tillhouse.storage.scratch import materialize


def compute_rfm_metrics(orders: DataFrame, report_day: date) -> DataFrame:
    """Compute recency_days, frequency and monetary per known buyer from completed orders up to `report_day`."""
    order_day = calendar_day("order_date")
    is_eligible = (
        (F.col("status") == "completed")
        & (order_day <= report_day)
        & (F.col("customer_id") != UNKNOWN_CUSTOMER)
    )
    return (
        orders.filter(is_eligible)
        .groupBy("customer_id")
        .agg(
            F.date_diff(F.lit(report_day), F.max(order_day)).alias("recency_days"),
            F.count_distinct("order_id").alias("frequency"),
            money_sum(F.col("net_revenue")).alias("monetary"),
        )
    )


def compute_rfm_scores(rfm_metrics: DataFrame) -> DataFrame:
    """Add quintile scores from 1 to 5 to the output of `compute_rfm_metrics`.

    Scores are based on the fraction of buyers with a strictly worse value, so ties get the same score.
    """
    higher_is_better = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    materialized = materialize(rfm_metrics, "buyers")
    return materialized.withColumns(
        _build_quintile_scores(materialized, higher_is_better)
    )


def _build_quintile_scores(
    df: DataFrame, metrics: Mapping[str, Column]
) -> dict[str, Column]:
    """Collect the exact quintile thresholds, at most five per metric, and build score expressions from them."""
    metric_structs = (
        F.struct(F.lit(name).alias("name"), metric.cast("double").alias("value"))
        for name, metric in metrics.items()
    )
    histogram = (
        df.select(F.inline(F.array(*metric_structs))).groupBy("name", "value").count()
    )
    blocks = with_range_blocks(histogram, ["name", "value"])
    ranked = with_running_aggregates(
        blocks, ["name"], ["value"], F.col("block"), worse=preceding_sum(F.col("count"))
    )
    score = (1 + F.floor(5 * F.col("worse") / max(df.count(), 1))).alias("score")
    thresholds = (
        ranked.groupBy("name", score).agg(F.min("value").alias("value")).collect()
    )
    scores = dict.fromkeys(metrics, F.lit(1))
    for name, quintile, threshold in sorted(thresholds):
        scores[name] = F.when(metrics[name] >= threshold, quintile).otherwise(
            scores[name]
        )
    return scores


def compute_cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute retention and revenue by signup month and months since signup, using the customer master."""
    cohorts = customers.select(
        "customer_id", calendar_month("signup_date").alias("cohort_month")
    ).dropna()
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    monthly_revenue = orders.groupBy(
        "customer_id", calendar_month("order_date").alias("month")
    ).agg(revenue_subtotal())
    activity = (
        monthly_revenue.join(cohorts, "customer_id")
        .filter(F.col("month") >= F.col("cohort_month"))
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("active_customers"), revenue_total().alias("revenue"))
    )
    retention = (F.col("active_customers") / F.col("cohort_size")).alias("retention")
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        retention,
        "revenue",
    )


def resolve_customer_identities(
    customers: DataFrame, max_ids_per_email: int = 20
) -> DataFrame:
    """Group the ids of cleaned customer rows that are transitively linked by shared email addresses.

    Each group is identified by its smallest id. An address used by more than `max_ids_per_email` ids is
    treated as a placeholder and excluded from matching.
    """
    emails = materialize(
        customers.filter(F.col("customer_id") != "")
        .select("customer_id", "email")
        .distinct(),
        "emails",
    )
    shared_emails = (
        emails.groupBy("email")
        .agg(F.count("*").alias("ids"), F.min("customer_id").alias("first_id"))
        .filter(F.col("ids").between(2, max_ids_per_email))
    )
    edges = join_lookup(emails, shared_emails, "email", "inner").select(
        "customer_id", "first_id"
    )
    components = find_connected_components(edges).toDF("customer_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    grouped = (
        emails.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "customer_id"))
    )
    return (
        join_lookup(grouped, group_sizes, "group_id")
        .select("customer_id", "group_id", "group_size")
        .fillna({"group_size": 1})
    )
