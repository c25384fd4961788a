"""Product analytics: top sellers by city, ABC classification, stock cover and returns.

`products` and `customers` are master tables with one row per id.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import calendar_day
from tillhouse.functions.money import (
    add_subtotals,
    as_amount,
    as_count,
    money_sum,
    revenue_subtotal,
    subtotal,
    subtract_subtotals,
    sum_units,
)
from tillhouse.operators.joins import join_lookup, union_all
from tillhouse.operators.running import (
    with_range_blocks,
    preceding_count,
    top_n_per_group,
    preceding_sum,
    with_running_aggregates,
)
from tillhouse.operators.spread import group_within_partitions, repartition_by_keys

_ORDER_LINE_KEY = ["order_id", "product_id"]


def get_top_products_by_city(
    orders: DataFrame, customers: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each city's `top_n` products by completed order revenue, breaking ties by ascending product id."""
    lines = orders.filter(F.col("status") == "completed").select(
        "customer_id", "product_id", "quantity", "net_revenue"
    )
    sales = (
        join_lookup(
            lines,
            customers.select("customer_id", "city").dropna(),
            "customer_id",
            "inner",
        )
        .groupBy("city", "product_id")
        .agg(
            money_sum(F.col("net_revenue")).alias("revenue"),
            as_count(sum_units("quantity")).alias("units_sold"),
        )
    )
    ranked = top_n_per_group(
        sales, ["city"], [F.desc("revenue"), "product_id"], top_n, "city_rank"
    )
    return ranked.select("city", "city_rank", "product_id", "revenue", "units_sold")


def assign_abc_classes(orders: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes.

    Products that make up the first 80% of cumulative revenue are class A, up to 95% class B, and the rest class C.
    """
    amount = F.col("subtotal.exact")
    prior_sum = F.col("revenue_ahead")
    total = F.col("total")
    totals = (
        orders.groupBy("product_id")
        .agg(revenue_subtotal())
        .withColumn("revenue", as_amount(F.col("subtotal")))
    )
    order_by = [F.desc("revenue"), "product_id"]
    blocks = with_range_blocks(totals.filter(F.col("revenue") > 0), order_by)
    ranked = with_running_aggregates(
        blocks,
        [],
        order_by,
        F.col("block"),
        products_ahead=preceding_count(),
        revenue_ahead=preceding_sum(amount),
    )
    return ranked.withColumn("total", blocks.agg(F.sum(amount)).scalar()).select(
        "product_id",
        "revenue",
        (F.col("products_ahead") + 1).alias("revenue_rank"),
        F.try_divide((prior_sum + amount).cast("double"), total).alias(
            "cumulative_share"
        ),
        F.when(prior_sum * 5 < total * 4, "A")
        .when(prior_sum * 20 < total * 19, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def compute_return_rates(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute each ordered product's fraction of orders with a return, and its revenue after approved refunds."""
    approved_refund = F.when(F.col("status") == "approved", F.col("refund_amount"))
    sales = orders.select(*_ORDER_LINE_KEY, "net_revenue", F.lit(True).alias("ordered"))
    return_lines = returns.dropna(subset=_ORDER_LINE_KEY).select(
        *_ORDER_LINE_KEY, approved_refund.alias("refund"), F.lit(True).alias("returned")
    )
    flags = [F.max(name).alias(name) for name in ("ordered", "returned")]
    partial_totals = group_within_partitions(
        union_all([sales, return_lines]), _ORDER_LINE_KEY
    ).agg(*flags, revenue_subtotal(), subtotal(F.col("refund")).alias("refunded"))
    amounts = [
        add_subtotals(F.col(name)).alias(name) for name in ("subtotal", "refunded")
    ]
    lines = (
        repartition_by_keys(partial_totals, _ORDER_LINE_KEY)
        .groupBy(*_ORDER_LINE_KEY)
        .agg(*flags, *amounts)
    )
    order_count = F.count("*")
    return_count = F.count("returned")
    refund_total = add_subtotals(F.col("refunded"))
    return (
        lines.filter("ordered")
        .groupBy("product_id")
        .agg(
            order_count.alias("times_ordered"),
            return_count.alias("orders_returned"),
            (return_count / order_count).alias("return_rate"),
            as_amount(refund_total).alias("approved_refunds"),
            as_amount(
                subtract_subtotals(add_subtotals(F.col("subtotal")), refund_total)
            ).alias("revenue_after_refunds"),
        )
    )


def compute_days_of_stock(
    products: DataFrame, orders: DataFrame, report_day: date
) -> DataFrame:
    """Compute each active product's days of stock cover from its sales rate over the 90 days up to `report_day`."""
    is_recent = calendar_day("order_date").between(
        report_day - timedelta(days=89), report_day
    )
    recent_sales = orders.filter((F.col("status") == "completed") & is_recent)
    units_by_product = recent_sales.groupBy("product_id").agg(
        sum_units("quantity").alias("units")
    )
    units = F.col("units")
    active_products = products.filter("is_active").join(
        units_by_product, "product_id", "left"
    )
    return active_products.select(
        "product_id",
        "stock_qty",
        as_count(units).alias("units_90d"),
        F.when(units > 0, F.greatest("stock_qty", F.lit(0)) * 90.0 / units).alias(
            "days_of_cover"
        ),
    )


def compute_return_delays(
    returns: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile of days from order to return per category.

    Percentiles are computed from a histogram, so a window holds one row per distinct delay, not one per return.
    """
    order_dates = orders.groupBy(*_ORDER_LINE_KEY).agg(
        F.min(calendar_day("order_date")).alias("ordered_on")
    )
    daily_returns = (
        returns.filter(F.col("order_id") != "")
        .groupBy(*_ORDER_LINE_KEY, calendar_day("return_date").alias("day"))
        .count()
    )
    days, count = F.col("days"), F.col("count")
    histogram = (
        daily_returns.join(order_dates, _ORDER_LINE_KEY)
        .groupBy("product_id", F.date_diff("day", "ordered_on").alias("days"))
        .agg(F.sum(count).alias("count"))
        .filter(days >= 0)
        .join(products.select("product_id", "category"), "product_id", "left")
        .groupBy("category", "days")
        .agg(F.sum(count).alias("count"))
    )
    category_window = Window.partitionBy("category")
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum(count).over(category_window.orderBy("days")),
            "total": F.sum(count).over(category_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("so_far") * 100 >= F.col("total") * percent, days))

    return cumulative.groupBy("category").agg(
        F.sum(count).alias("return_count"),
        (F.sum(days * count) / F.sum(count)).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )
