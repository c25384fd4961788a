"""Revenue by time, category, tier and supplier.

`products` and `customers` are master tables with one row per id, so joining them causes no fan-out.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import calendar_day, calendar_month
from tillhouse.functions.money import (
    add_subtotals,
    as_amount,
    as_count,
    money_sum,
    revenue_subtotal,
    revenue_total,
    subtotal,
    subtotal_over,
    subtract_subtotals,
    sum_units,
)
from tillhouse.operators.as_of import join_as_of
from tillhouse.operators.joins import join_lookups, join_lookup
from tillhouse.operators.spread import group_within_partitions, repartition_by_keys
from tillhouse.plans.kpis import count_returns_per_order

# Cube dimensions and the grouping id bit that each one sets when it is rolled up.
_DIMENSIONS = {"order_month": 4, "category": 2, "tier": 1}


def enrich_order_lines(
    orders: DataFrame, products: DataFrame, customers: DataFrame, returns: DataFrame
) -> DataFrame:
    """Enrich each order line with current product and customer attributes and its order's return count."""
    lines = orders.select(
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "status",
        "quantity",
        "net_revenue",
    )
    lookups = {
        "product_id": products.select("product_id", "category", "supplier"),
        "customer_id": customers.select("customer_id", "city", "tier"),
        "order_id": count_returns_per_order(returns),
    }
    return_count = F.coalesce("return_count", F.lit(0)).alias("return_count")
    return join_lookups(lines, lookups).select(
        *lines.columns, "category", "supplier", "city", "tier", return_count
    )


def cube_by_month_category_tier(
    orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate distinct orders, units and revenue for all eight grouping sets of month, category and tier.

    `total_level` is the grouping id, which distinguishes subtotal rows from actual nulls: it adds 4, 2 and 1
    when month, category and tier respectively are rolled up. Lines are pre-aggregated to the finest grain,
    so only those aggregates are expanded into the eight grouping sets.
    """
    lines = orders.select(
        "order_id",
        "customer_id",
        "product_id",
        calendar_month("order_date").alias("order_month"),
        "quantity",
        "net_revenue",
    )
    lookups = {
        "product_id": products.select("product_id", "category"),
        "customer_id": customers.select("customer_id", "tier"),
    }
    sales = group_within_partitions(
        join_lookups(lines, lookups), ["order_id", *_DIMENSIONS]
    ).agg(sum_units("quantity").alias("units"), revenue_subtotal())
    first_row_flags = _flag_first_order_rows()
    base_aggregates = (
        repartition_by_keys(sales, ["order_id"])
        .withColumns(first_row_flags)
        .groupBy(*_DIMENSIONS)
        .agg(
            *(F.count_if(name).alias(name) for name in first_row_flags),
            F.sum("units").alias("units"),
            add_subtotals(F.col("subtotal")).alias("subtotal"),
        )
    )
    cube = base_aggregates.cube(*_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("total_level"),
        F.array(*map(F.sum, first_row_flags)).alias("orders"),
        as_count(F.sum("units")).alias("units_sold"),
        revenue_total().alias("revenue"),
    )
    total_orders = F.get("orders", "total_level").alias("total_orders")
    return cube.select(
        "total_level", *_DIMENSIONS, total_orders, "units_sold", "revenue"
    )


def _flag_first_order_rows() -> dict[str, Column]:
    """For each grouping set, flag an order's first row in each group, so summing the flags counts distinct orders.

    Every subset of the three dimensions is a prefix of one of their rotations, so three sorts cover all sets.
    """
    dimensions, flags = list(_DIMENSIONS), {}
    for offset in range(len(dimensions)):
        order_by = dimensions[offset:] + dimensions[:offset]
        previous = F.lag(F.struct(*dimensions)).over(
            Window.partitionBy("order_id").orderBy(*order_by)
        )
        grouping_id, is_first = sum(_DIMENSIONS.values()), previous.isNull()
        flags[grouping_id] = is_first
        for name in order_by:
            grouping_id, is_first = grouping_id - _DIMENSIONS[
                name
            ], is_first | ~previous[name].eqNullSafe(F.col(name))
            flags[grouping_id] = is_first
    return {
        f"first_{grouping_id}": flags[grouping_id] & F.col("order_id").isNotNull()
        for grouping_id in sorted(flags)
    }


def compute_daily_category_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sum revenue by category and order day, excluding undated lines. Lines are pre-aggregated before the join."""
    daily_product_revenue = (
        orders.filter(F.col("order_date").isNotNull())
        .groupBy("product_id", calendar_day("order_date").alias("order_date"))
        .agg(revenue_subtotal())
    )
    return (
        daily_product_revenue.join(
            products.select("product_id", "category"), "product_id", "left"
        )
        .groupBy("category", "order_date")
        .agg(revenue_total().alias("revenue"))
    )


def add_category_trends(daily_revenue: DataFrame) -> DataFrame:
    """Add the rolling seven-day total, YTD total and week-over-week change to `compute_daily_category_revenue`.

    Window frames are measured in calendar days, not rows. A window holds at most one row per day.
    """
    amount = F.col("revenue")
    day = F.unix_date("order_date")
    category_window = Window.partitionBy("category").orderBy(day)
    ytd_window = Window.partitionBy("category", F.year("order_date")).orderBy(day)
    today, week_ago = (
        subtotal_over(amount, category_window.rangeBetween(offset, offset))
        for offset in (0, -7)
    )
    return daily_revenue.withColumns(
        {
            "revenue_7d": as_amount(
                subtotal_over(amount, category_window.rangeBetween(-6, 0))
            ),
            "revenue_ytd": as_amount(subtotal_over(amount, ytd_window)),
            "week_change": as_amount(subtract_subtotals(today, week_ago)),
        }
    )


def late_revenue(orders: DataFrame) -> DataFrame:
    """Split each order day's revenue into on-time (ingested in time for the next day's report) and late-arriving."""
    delay_days = F.date_diff(calendar_day("_ingested_at"), F.col("day"))
    revenue = F.col("net_revenue")
    return (
        orders.filter(F.col("order_date").isNotNull())
        .withColumn("day", calendar_day("order_date"))
        .groupBy(F.col("day").alias("order_date"))
        .agg(
            money_sum(F.when(delay_days <= 1, revenue)).alias("on_time_revenue"),
            money_sum(F.when(delay_days > 1, revenue)).alias("late_revenue"),
            F.count_if(delay_days > 1).alias("late_rows"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )


def compute_supplier_profit(
    orders: DataFrame, product_versions: DataFrame
) -> DataFrame:
    """Compute monthly gross profit per supplier on completed sales, using the product version as of the order date.

    Sales that predate a product's first version, or whose version has no cost price, are excluded.
    """
    sales = (
        orders.filter(
            (F.col("status") == "completed") & F.col("order_date").isNotNull()
        )
        .groupBy("product_id", "order_date")
        .agg(
            F.count("*").alias("lines"),
            sum_units("quantity").alias("units"),
            revenue_subtotal(),
        )
    )
    costs = product_versions.select(
        "product_id", "_ingested_at", "supplier", "cost_price"
    )
    revenue = add_subtotals(F.col("subtotal"))
    cost = subtotal(F.col("cost_price"), F.col("units"))
    return (
        join_as_of(sales, costs, "product_id", at="order_date", since="_ingested_at")
        .filter(F.col("cost_price").isNotNull())
        .groupBy("supplier", calendar_month("order_date").alias("order_month"))
        .agg(
            F.sum("lines").alias("order_rows"),
            as_amount(revenue).alias("revenue"),
            as_amount(cost).alias("goods_cost"),
            as_amount(subtract_subtotals(revenue, cost)).alias("gross_profit"),
        )
    )


def fit_discount_regression(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Fit a least-squares regression of quantity on discount per category, using valid completed order lines."""
    discount = F.col("discount_pct")
    valid_orders = orders.filter(
        (F.col("status") == "completed")
        & (F.col("quantity") > 0)
        & discount.between(0, 100)
    )

    def clean_coefficient(coefficient: Column) -> Column:
        denoised = F.when(F.abs(coefficient) < 1e-12, 0.0).otherwise(coefficient)
        return F.when(F.min(discount) < F.max(discount), denoised)

    lines = valid_orders.select("product_id", "quantity", "discount_pct")
    return (
        join_lookup(lines, products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(
            F.count("*").alias("order_rows"),
            clean_coefficient(F.regr_slope("quantity", discount)).alias("slope"),
            clean_coefficient(F.regr_intercept("quantity", discount)).alias(
                "intercept"
            ),
        )
    )
