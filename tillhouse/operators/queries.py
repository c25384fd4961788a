"""The individual relational operations behind the KPI tables, each run on a data directory.

They expose intermediate results: which rows a join matches, which keys a grouping keeps, where defaults apply.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets import read_cleaned, read_declared, read_raw
from tillhouse.entities import CUSTOMERS, ENTITIES, ORDERS, PRODUCTS, RETURNS
from tillhouse.functions import money
from tillhouse.functions.dates import calendar_day
from tillhouse.operators import cleaning
from tillhouse.operators.accounting import row_count_aggregates
from tillhouse.operators.joins import join_lookup, skew_left_join, union_all
from tillhouse.plans import kpis


def select_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the refund KPI's input columns from cleaned returns, renamed to match its output."""
    return read_cleaned(spark, data_dir, RETURNS).select(
        "reason", F.col("status").alias("return_status"), "refund_amount"
    )


def drop_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw customers without the lineage columns added during ingestion."""
    return cleaning.drop_metadata(read_raw(spark, data_dir, CUSTOMERS))


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw order line's customer, quantity and discount, filling missing values with defaults."""
    return ORDERS.typed(read_declared(spark, data_dir, ORDERS)).select(
        "order_id", *ORDERS.defaults
    )


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the required columns from order lines where all of them are present."""
    return read_cleaned(spark, data_dir, ORDERS).select(*ORDERS.required)


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with a non-null order date, the only ones included in the daily KPI."""
    dated_orders = read_cleaned(spark, data_dir, ORDERS).filter(
        cleaning.all_not_null(["order_date"])
    )
    return dated_orders.select("order_id", "order_date", "net_revenue")


def conditional_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order line's contribution to completed revenue."""
    revenue = F.when(F.col("status") == "completed", F.col("net_revenue")).otherwise(
        0.0
    )
    return read_cleaned(spark, data_dir, ORDERS).select(
        "order_id", "status", revenue.alias("completed_revenue")
    )


def join_products_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join products to order lines, keeping unsold products."""
    products = read_cleaned(spark, data_dir, PRODUCTS).select("product_id", "category")
    order_lines = read_cleaned(spark, data_dir, ORDERS).select(
        "product_id", "order_id", "quantity", "net_revenue"
    )
    return skew_left_join(products, order_lines, "product_id")


def join_customers_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each customer row to its order line count and spend, using 0 for customers without orders."""
    customers = read_cleaned(spark, data_dir, CUSTOMERS).select("customer_id", "tier")
    totals = kpis.buyer_totals(read_cleaned(spark, data_dir, ORDERS))
    return join_lookup(
        customers,
        totals.select("customer_id", "total_orders", "lifetime_value"),
        "customer_id",
    ).fillna(0)


def join_customers_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join customers to order lines, keeping customers without orders."""
    customers = read_cleaned(spark, data_dir, CUSTOMERS).select("customer_id", "city")
    order_lines = read_cleaned(spark, data_dir, ORDERS).select(
        "customer_id", "order_id", "net_revenue"
    )
    return skew_left_join(customers, order_lines, "customer_id")


def group_keep_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product rows and sum stock per category, keeping null categories as one group."""
    by_category = read_cleaned(spark, data_dir, PRODUCTS).groupBy("category")
    total_stock = money.as_count(money.sum_units("stock_qty")).alias("stock_qty")
    return by_category.agg(F.count("*").alias("product_rows"), total_stock)


def group_drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer rows per city and tier, excluding rows where either is null."""
    non_null_df = read_cleaned(spark, data_dir, CUSTOMERS).filter(
        cleaning.all_not_null(["city", "tier"])
    )
    return non_null_df.groupBy("city", "tier").agg(F.count("*").alias("customer_rows"))


def count_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null customer emails and signup dates per city."""
    by_city = read_cleaned(spark, data_dir, CUSTOMERS).groupBy("city")
    return by_city.agg(
        F.count("email").alias("with_email"),
        F.count("signup_date").alias("with_signup_date"),
    )


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct order and customer counts per product."""
    by_product = read_cleaned(spark, data_dir, ORDERS).groupBy("product_id")
    return by_product.agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )


def sum_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum approved refunds per returned product, or return 0 if none were approved."""
    refund_total = money.money_sum(
        F.when(F.col("status") == "approved", F.col("refund_amount"))
    )
    return (
        read_cleaned(spark, data_dir, RETURNS)
        .groupBy("product_id")
        .agg(refund_total.alias("approved_refunds"))
    )


def mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's mean revenue per order line."""
    return kpis.buyer_totals(read_cleaned(spark, data_dir, ORDERS)).select(
        "customer_id", "avg_order_value"
    )


def latest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's latest order date, or null if all their order dates are null."""
    return kpis.buyer_totals(read_cleaned(spark, data_dir, ORDERS)).select(
        "customer_id", "last_order_date"
    )


def conditional_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue from completed order lines per day."""
    return kpis.daily_revenue(read_cleaned(spark, data_dir, ORDERS)).select(
        "order_date", "completed_revenue"
    )


def conditional_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancelled order lines per day."""
    return kpis.daily_revenue(read_cleaned(spark, data_dir, ORDERS)).select(
        "order_date", "cancelled_orders"
    )


def row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a refresh would read, accept and reject per entity, without writing anything."""
    return union_all(
        [
            entity.typed(read_declared(spark, data_dir, entity)).select(
                F.lit(entity.name).alias("entity"),
                *row_count_aggregates(entity.accepted)
            )
            for entity in ENTITIES
        ]
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue sorted by date."""
    daily_df = kpis.daily_revenue(read_cleaned(spark, data_dir, ORDERS))
    return daily_df.select("order_date", "gross_revenue").orderBy(
        calendar_day("order_date")
    )


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three days by revenue, breaking ties by earliest date."""
    return (
        sort_rows(spark, data_dir)
        .orderBy(F.desc("gross_revenue"), "order_date")
        .limit(3)
    )
