"""Return risk model for order lines."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import calendar_day
from tillhouse.models.classifier import log_scale, fit_predict_probability
from tillhouse.operators.joins import join_lookups
from tillhouse.storage.scratch import materialize

_FOLDS = 4
# Smoothing prior: at this many lines, a product's or customer's return rate has the same weight as the global rate.
_PRIOR_LINES = 30
_FEATURES = (
    "category",
    "status",
    "tier",
    "discount",
    "price",
    "product_id_excess",
    "customer_id_excess",
)


def score_return_risk(
    order_lines: DataFrame,
    returns: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Train on the current `order_lines` dated before `cutoff` and predict `return_probability` for later ones.

    `returned` is the ground-truth label. Labels of scored lines never leak into training or features.
    """
    line_keys = ["order_id", "product_id"]
    returned_lines = (
        returns.select(*line_keys).distinct().withColumn("returned", F.lit(True))
    )
    valid_lines = order_lines.filter(
        F.col("order_date").isNotNull() & (F.col("order_id") != "")
    )
    is_before_cutoff = calendar_day("order_date") < cutoff
    examples = valid_lines.join(returned_lines, line_keys, "left").select(
        *line_keys,
        "customer_id",
        "status",
        F.coalesce("returned", F.lit(False)).alias("returned"),
        F.when(is_before_cutoff, F.pmod(F.xxhash64("order_id"), F.lit(_FOLDS)))
        .otherwise(_FOLDS)
        .alias("fold"),
        F.least(F.greatest("discount_pct", F.lit(0.0)), F.lit(50.0)).alias("discount"),
        log_scale(F.col("unit_price")).alias("price"),
    )
    examples = materialize(examples, "return-examples")
    is_training = F.col("fold") < _FOLDS
    base_rate = (
        examples.filter(is_training)
        .agg(F.avg(F.col("returned").cast("int")))
        .first()[0]
        or 0.0
    )
    lookups = {
        "product_id": products.select("product_id", "category"),
        "customer_id": customers.select("customer_id", "tier"),
        **{
            (key, "fold"): _excess_return_rate(examples, key, base_rate)
            for key in ("product_id", "customer_id")
        },
    }
    features = materialize(join_lookups(examples, lookups), "return-features")
    scored = fit_predict_probability(
        features.filter(is_training),
        features.filter(~is_training),
        "returned",
        _FEATURES,
        "return_probability",
    )
    return scored.select(*line_keys, "returned", "return_probability")


def _excess_return_rate(examples: DataFrame, key: str, base_rate: float) -> DataFrame:
    """Target-encode `key` as its smoothed return rate minus `base_rate`, out of fold to prevent label leakage."""
    residual = F.when(F.col("fold") < _FOLDS, F.col("returned").cast("int") - base_rate)
    fold_stats = examples.groupBy(key, "fold").agg(
        F.count(residual).alias("lines"),
        F.coalesce(F.sum(residual), F.lit(0.0)).alias("excess"),
    )
    line_count, excess = (
        F.sum(name).over(Window.partitionBy(key)) - F.col(name)
        for name in ("lines", "excess")
    )
    return fold_stats.select(
        key, "fold", (excess / (line_count + _PRIOR_LINES)).alias(f"{key}_excess")
    )
