"""Model entry points that train on a data directory, with holdout data for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.customers import compute_rfm_metrics
from tillhouse.analytics.queries import REPORT_DAY
from tillhouse.analytics.revenue import compute_daily_category_revenue
from tillhouse.datasets import read_cleaned, read_customer_master, read_product_master
from tillhouse.entities import CUSTOMERS, ORDERS, RETURNS
from tillhouse.functions.dates import calendar_day
from tillhouse.models.categories import predict_categories
from tillhouse.models.forecast import forecast_revenue
from tillhouse.models.recommendations import recommend_products
from tillhouse.models.refund_abuse import score_refund_behaviour
from tillhouse.models.repeat_purchase import score_repeat_purchase
from tillhouse.models.return_risk import score_return_risk
from tillhouse.models.segments import segment_buyers
from tillhouse.plans.masters import current_order_lines
from tillhouse.storage.scratch import materialize


def return_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Train a return risk model on order lines before `cutoff` and score the later ones."""
    return score_return_risk(*_read_return_model_inputs(spark, data_dir), cutoff)


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 10, 1),
    end: date = REPORT_DAY,
) -> DataFrame:
    """Predict which existing buyers will order again from `start` to `end`."""
    orders = read_cleaned(spark, data_dir, ORDERS)
    customers = read_cleaned(spark, data_dir, CUSTOMERS)
    return score_repeat_purchase(orders, customers, start, end)


def revenue_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 12, 4)
) -> DataFrame:
    """Forecast four weeks of daily revenue for each product category, alongside the actuals."""
    daily = compute_daily_category_revenue(
        read_cleaned(spark, data_dir, ORDERS), read_product_master(spark, data_dir)
    )
    return forecast_revenue(daily, start)


def customer_segments(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_buyers(
        compute_rfm_metrics(read_cleaned(spark, data_dir, ORDERS), report_day)
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Recommend ten products per buyer, excluding those they purchased before `cutoff`."""
    return recommend_products(
        read_cleaned(spark, data_dir, ORDERS).filter(
            calendar_day("order_date") < cutoff
        )
    )


def category_imputation(
    spark: SparkSession, data_dir: str, holdout_suffix: str = "7"
) -> DataFrame:
    """Impute missing categories. Products whose ID ends in `holdout_suffix` are also predicted, for validation."""
    products = materialize(read_product_master(spark, data_dir), "products")
    needs_prediction = F.col("category").isNull() | F.col("product_id").endswith(
        holdout_suffix
    )
    to_predict = products.filter(needs_prediction)
    predictions = predict_categories(
        products.filter(~needs_prediction), to_predict.drop("category")
    )
    return to_predict.select("product_id", "category").join(
        predictions, "product_id", "left"
    )


def suspicious_refund_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers by how anomalous their returns and refunds are relative to their purchases."""
    return score_refund_behaviour(*_read_return_model_inputs(spark, data_dir))


def _read_return_model_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ...]:
    return (
        current_order_lines(read_cleaned(spark, data_dir, ORDERS)),
        read_cleaned(spark, data_dir, RETURNS),
        read_product_master(spark, data_dir),
        read_customer_master(spark, data_dir),
    )
