"""Approximate aggregates from mergeable, bounded-size sketches, for when exact distinct counts or sorts cost too much."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import UNKNOWN_CUSTOMER
from tillhouse.functions.dates import calendar_day, calendar_month
from tillhouse.functions.money import money_sum, revenue_subtotal, revenue_total
from tillhouse.plans.kpis import count_customer_rows_by_city

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def _build_hll_sketch(column_name: str) -> Column:
    """Aggregate a column into a HyperLogLog sketch. Ids are hashed first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(F.xxhash64(column_name), _HLL_LG_CONFIG_K)


def estimate_city_kpis(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute city KPIs with approximate distinct counts and exact revenue.

    Order lines are pre-aggregated, so individual lines are never shuffled or joined.
    """
    buyers = orders.groupBy("customer_id").agg(
        _build_hll_sketch("order_id").alias("orders"), revenue_subtotal()
    )
    return (
        count_customer_rows_by_city(customers)
        .join(buyers, "customer_id", "left")
        .groupBy("city")
        .agg(
            F.count("*").alias("approx_customers"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
            revenue_total(F.col("listings")).alias("total_revenue"),
        )
    )


def daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Return the order line count and an HLL sketch of customer ids per order day, for known customers only."""
    return (
        orders.filter(
            F.col("order_date").isNotNull() & (F.col("customer_id") != UNKNOWN_CUSTOMER)
        )
        .groupBy(calendar_day("order_date").alias("order_date"))
        .agg(
            F.count("*").alias("order_rows"),
            _build_hll_sketch("customer_id").alias("buyers"),
        )
    )


def estimate_rolling_buyers(sketches: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct buyers per day and over the trailing `window_days`, using only `daily_buyer_sketches`."""
    is_current_day = F.col("age") == 0
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("order_date", "age").alias("order_date"))
        .agg(
            F.max(F.when(is_current_day, F.col("order_rows"))).alias("order_rows"),
            F.max(F.when(is_current_day, F.hll_sketch_estimate("buyers"))).alias(
                "buyers_1d"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias(
                f"buyers_{window_days}d"
            ),
        )
        .filter(F.col("order_rows").isNotNull())
    )


def estimate_order_value_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return monthly order counts and approximate order value percentiles, with a rank error of up to about 0.01%."""
    order_values = (
        orders.filter(F.col("order_date").isNotNull() & (F.col("order_id") != ""))
        .groupBy(calendar_month("order_date").alias("order_month"), "order_id")
        .agg(money_sum(F.col("net_revenue")).alias("value"))
    )
    quantiles = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], 10_000
    )
    return order_values.groupBy("order_month").agg(
        F.count("*").alias("order_count"),
        *(
            quantiles[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find the frequent values of each column in a single pass.

    Returns every value whose fraction of the rows is at least `min_support`, and none below half of that.
    The frequent-items sketch's error is at most 3.5 * total rows / items tracked, which is kept well below
    that margin.
    """
    top_k = round(2 / min_support)
    sketches = [
        F.call_function("approx_top_k", F.col(name), F.lit(top_k), F.lit(25 * top_k))
        for name in columns
    ]
    summary = df.agg(
        F.count("*").alias("total_rows"),
        F.map_from_arrays(F.lit(list(columns)), F.array(*sketches)).alias("top"),
    )
    return (
        summary.select("total_rows", F.explode("top").alias("column_name", "items"))
        .select(
            "column_name",
            F.inline("items").alias("id_value", "approx_rows"),
            "total_rows",
        )
        .filter(F.col("approx_rows") >= 0.75 * min_support * F.col("total_rows"))
    )
