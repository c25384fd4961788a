"""Sales analytics queries that run against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    baskets,
    centrality,
    customers,
    estimates,
    products,
    revenue,
)
from tillhouse.datasets import (
    read_cleaned,
    read_customer_master,
    read_product_master,
    create_scratch_run,
)
from tillhouse.entities import CUSTOMERS, ORDERS, PRODUCTS, RETURNS
from tillhouse.operators.similar_text import pairs_within_one_edit
from tillhouse.plans.gold import GOLD_TIMESTAMP_COLUMN
from tillhouse.plans.masters import product_versions
from tillhouse.plans.run import Step

REPORT_DAY = date(2024, 12, 31)


def order_lines_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a denormalized table of order lines with current product and customer attributes and return counts."""
    lines = revenue.enrich_order_lines(
        read_cleaned(spark, data_dir, ORDERS),
        read_product_master(spark, data_dir),
        read_customer_master(spark, data_dir),
        read_cleaned(spark, data_dir, RETURNS),
    )
    return create_scratch_run(spark).build(
        Step("gold.order_lines_enriched", lambda: lines, GOLD_TIMESTAMP_COLUMN)
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units and revenue for every combination of month, category and tier, with subtotals."""
    master_tables = read_product_master(spark, data_dir), read_customer_master(
        spark, data_dir
    )
    return revenue.cube_by_month_category_tier(
        read_cleaned(spark, data_dir, ORDERS), *master_tables
    )


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per category with its rolling seven-day total, YTD total and week-over-week change."""
    daily_revenue = revenue.compute_daily_category_revenue(
        read_cleaned(spark, data_dir, ORDERS), read_product_master(spark, data_dir)
    )
    return revenue.add_category_trends(daily_revenue)


def late_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's late-arriving revenue, ingested after the next day's report was built."""
    return revenue.late_revenue(read_cleaned(spark, data_dir, ORDERS))


def supplier_profit_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly gross profit per supplier, using product costs as of the order date."""
    versions = product_versions(read_cleaned(spark, data_dir, PRODUCTS))
    return revenue.compute_supplier_profit(
        read_cleaned(spark, data_dir, ORDERS), versions
    )


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the additional units sold per order line for each percentage point of discount, by category."""
    return revenue.fit_discount_regression(
        read_cleaned(spark, data_dir, ORDERS), read_product_master(spark, data_dir)
    )


def top_products_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products in each city by completed order revenue."""
    return products.get_top_products_by_city(
        read_cleaned(spark, data_dir, ORDERS), read_customer_master(spark, data_dir)
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative revenue share."""
    return products.assign_abc_classes(read_cleaned(spark, data_dir, ORDERS))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's return rate and revenue after approved refunds."""
    return products.compute_return_rates(
        read_cleaned(spark, data_dir, ORDERS), read_cleaned(spark, data_dir, RETURNS)
    )


def stock_cover(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Compute each active product's days of stock cover at its recent sales rate."""
    return products.compute_days_of_stock(
        read_product_master(spark, data_dir),
        read_cleaned(spark, data_dir, ORDERS),
        report_day,
    )


def return_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and percentiles of days from order to return per product category."""
    returns = read_cleaned(spark, data_dir, RETURNS)
    orders = read_cleaned(spark, data_dir, ORDERS)
    return products.compute_return_delays(
        returns, orders, read_product_master(spark, data_dir)
    )


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return customers.compute_rfm_scores(
        customers.compute_rfm_metrics(read_cleaned(spark, data_dir, ORDERS), report_day)
    )


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each signup cohort."""
    return customers.compute_cohort_retention(
        read_customer_master(spark, data_dir), read_cleaned(spark, data_dir, ORDERS)
    )


def customer_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate customers: same city, with names within an edit distance of one."""
    return pairs_within_one_edit(
        read_customer_master(spark, data_dir), "customer_id", "city", "full_name"
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids that belong to one person, linked transitively by shared email addresses."""
    return customers.resolve_customer_identities(
        read_cleaned(spark, data_dir, CUSTOMERS)
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders, with their lift."""
    return baskets.find_frequent_pairs(
        baskets.get_basket_items(read_cleaned(spark, data_dir, ORDERS))
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products across orders."""
    return baskets.find_frequent_itemsets(
        baskets.get_basket_items(read_cleaned(spark, data_dir, ORDERS))
    )


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return centrality.compute_copurchase_pagerank(
        baskets.get_basket_items(read_cleaned(spark, data_dir, ORDERS))
    )


def approx_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city KPI table with approximate distinct counts."""
    return estimates.estimate_city_kpis(
        read_cleaned(spark, data_dir, CUSTOMERS), read_cleaned(spark, data_dir, ORDERS)
    )


def approx_rolling_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one small HLL sketch per day, then estimate daily and trailing 30-day distinct buyers from them."""
    sketches = estimates.daily_buyer_sketches(read_cleaned(spark, data_dir, ORDERS))
    stored_sketches = create_scratch_run(spark).build(
        Step("gold.daily_buyer_sketches", lambda: sketches, GOLD_TIMESTAMP_COLUMN)
    )
    return estimates.estimate_rolling_buyers(stored_sketches)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value for each month."""
    return estimates.estimate_order_value_quantiles(
        read_cleaned(spark, data_dir, ORDERS)
    )


def approx_dominant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products that account for roughly 1% or more of all order lines."""
    return estimates.find_heavy_hitters(
        read_cleaned(spark, data_dir, ORDERS), ["customer_id", "product_id"]
    )
