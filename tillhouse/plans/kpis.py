"""Transformations that build the five KPI tables from cleaned data.

Revenue includes every status and ignores refunds. IDs are matched exactly. The cleaned layer keeps
duplicate rows, and each one is counted; `tillhouse.quality` measures their impact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import calendar_day
from tillhouse.functions.money import (
    add_subtotals,
    as_amount,
    as_count,
    average_amount,
    money_sum,
    multiply_subtotal,
    revenue_subtotal,
    revenue_total,
    round_half_even,
    sum_units,
)
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.reach import count_reachable
from tillhouse.storage.scratch import materialize_if_large


def daily_revenue(orders: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate distinct orders, revenue, completed revenue and cancelled lines per day, excluding null dates."""
    revenue = F.col("net_revenue")
    status = F.col("status")
    return (
        orders.filter(F.col("order_date").isNotNull())
        .groupBy(calendar_day("order_date").alias("order_date"))
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            money_sum(revenue).alias("gross_revenue"),
            money_sum(F.when(status == "completed", revenue)).alias(
                "completed_revenue"
            ),
            F.count_if(status == "cancelled").alias("cancelled_orders"),
            *extra_aggregates,
        )
    )


def product_sales(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate distinct orders, units and revenue per distinct product version, including unsold products.

    A version that appears twice has its units and revenue counted twice. Both sides are aggregated before the
    join, so duplicates scale those two totals instead of fanning out the order lines.
    """
    product_cols = ["product_id", "product_name", "category", "margin_pct", "stock_qty"]
    versions = products.groupBy(*product_cols).agg(F.count("*").alias("listings"))
    sales = orders.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("orders"),
        sum_units("quantity").alias("units"),
        revenue_subtotal(),
    )
    row_count = F.col("listings")
    return join_lookup(versions, sales, "product_id").select(
        *product_cols,
        F.coalesce("orders", F.lit(0)).alias("times_ordered"),
        as_count(F.col("units") * row_count).alias("units_sold"),
        as_amount(multiply_subtotal(F.col("subtotal"), row_count)).alias(
            "total_revenue"
        ),
    )


def count_returns_per_order(returns: DataFrame) -> DataFrame:
    """Compute return_count per order_id, across all statuses and products."""
    return returns.groupBy("order_id").agg(F.count("return_id").alias("return_count"))


def buyer_totals(orders: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate line count, total and mean revenue, and last order date for each customer_id with orders."""
    line_count = F.count("*")
    total_revenue = money_sum(F.col("net_revenue"))
    return orders.groupBy("customer_id").agg(
        line_count.alias("total_orders"),
        total_revenue.alias("lifetime_value"),
        average_amount(total_revenue, line_count).alias("avg_order_value"),
        F.max("order_date").alias("last_order_date"),
        *extra_aggregates,
    )


def customer_value(
    customers: DataFrame, orders: DataFrame, returns: DataFrame
) -> DataFrame:
    """Join each customer row to its `buyer_totals` and return count, using 0 for customers without orders.

    An order's returns are counted once per order line. Orders with no matching customer are excluded.
    """
    order_lines = orders.select("order_id", "customer_id", "net_revenue", "order_date")
    lines_with_returns = join_lookup(
        order_lines, count_returns_per_order(returns), "order_id"
    )
    totals = buyer_totals(
        lines_with_returns, F.sum("return_count").alias("total_returns")
    )
    joined_df = join_lookup(
        customers.select("customer_id", "full_name", "city", "tier"),
        totals,
        "customer_id",
    )
    metric_cols = ("total_orders", "lifetime_value", "avg_order_value", "total_returns")
    return joined_df.withColumns(
        {name: F.coalesce(name, F.lit(0)) for name in metric_cols}
    )


def count_customer_rows_by_city(customers: DataFrame) -> DataFrame:
    """Count rows per customer_id and city, excluding null cities."""
    customers_with_city = customers.filter(F.col("city").isNotNull())
    return customers_with_city.groupBy("customer_id", "city").agg(
        F.count("*").alias("listings")
    )


def city_revenue(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate distinct customers and orders, revenue, and mean line revenue (null without orders) per city.

    A customer's order lines are counted once for each row that customer has in the city.
    """
    customer_cities = count_customer_rows_by_city(customers)
    row_count = F.col("listings")
    order_totals = orders.groupBy("customer_id", "order_id").agg(
        F.count("*").alias("lines"), revenue_subtotal()
    )
    order_totals = materialize_if_large(order_totals, "purchases")
    customer_totals = order_totals.groupBy("customer_id").agg(
        F.sum("lines").alias("lines"),
        add_subtotals(F.col("subtotal")).alias("subtotal"),
    )
    revenue = revenue_total(row_count)
    city_totals = (
        customer_cities.join(customer_totals, "customer_id", "left")
        .groupBy("city")
        .agg(
            F.count("*").alias("total_customers"),
            revenue.alias("total_revenue"),
            average_amount(revenue, F.sum(F.col("lines") * row_count)).alias(
                "avg_order_value"
            ),
        )
    )
    order_counts = count_reachable(
        customer_cities.drop("listings"),
        order_totals.select("customer_id", "order_id"),
        "city",
        "customer_id",
        "order_id",
    )
    total_orders = F.coalesce("reached", F.lit(0)).alias("total_orders")
    return city_totals.join(order_counts, "city", "left").select(
        "city", "total_customers", total_orders, "total_revenue", "avg_order_value"
    )


def refunds_by_reason(returns: DataFrame) -> DataFrame:
    """Aggregate return count and total and mean refund per non-null reason and status."""
    total_refunded = money_sum(F.col("refund_amount"))
    return_count = F.count("*")
    return (
        returns.dropna(subset=["reason", "status"])
        .groupBy("reason", F.col("status").alias("return_status"))
        .agg(
            return_count.alias("return_count"),
            round_half_even(total_refunded).alias("total_refunded"),
            average_amount(total_refunded, return_count).alias("avg_refund"),
        )
    )
