"""Predict a product's category from its name and supplier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import lower_case
from tillhouse.operators.joins import join_lookup
from tillhouse.storage.scratch import materialize

# Pseudocount added to every feature, distributed across categories in proportion to their size.
_SMOOTHING = 10
# Sentinel feature shared by all products, so that each product is scored against every category.
_ANY_PRODUCT = ""


def predict_categories(train_df: DataFrame, products: DataFrame) -> DataFrame:
    """Return product_id and predicted_category for `products` using naive Bayes; no rows if `train_df` is empty.

    The model is a table of weights per feature and category, so neither the vocabulary nor the set of
    categories has to fit on one machine. Weights are relative to that of an unseen feature, which is the same
    in all categories, so only observed pairs need a row.
    """
    counts = materialize(
        _extract_features(train_df).groupBy("clue", "category").count(), "clue-counts"
    )
    is_prior = F.col("clue") == _ANY_PRODUCT
    category_sizes = counts.filter(is_prior).select(
        "category", F.col("count").alias("size")
    )
    unseen_rate = _SMOOTHING / category_sizes.agg(F.sum("size")).scalar()
    weight = F.when(is_prior, F.log("size")).otherwise(
        F.log1p(F.col("count") / F.col("size") / unseen_rate)
    )
    model = materialize(
        join_lookup(counts, category_sizes, "category").withColumn("weight", weight),
        "category-model",
    )
    return (
        join_lookup(
            _extract_features(products).select("product_id", "clue"),
            model,
            "clue",
            "inner",
        )
        .groupBy("product_id", "category")
        .agg(F.round(F.sum("weight"), 9).alias("score"))
        .groupBy("product_id")
        .agg(
            F.max(F.struct("score", "category"))["category"].alias("predicted_category")
        )
    )


def _extract_features(products: DataFrame) -> DataFrame:
    """Return one row per product and feature: each distinct case-folded name word, the supplier and the sentinel."""
    words = F.regexp_extract_all(F.upper(F.lower("product_name")), F.lit(r"\p{L}+"), 0)
    supplier = F.concat(F.lit("supplier:"), lower_case(F.col("supplier")))
    features = F.array_distinct(
        F.array_compact(F.concat(words, F.array(supplier, F.lit(_ANY_PRODUCT))))
    )
    return products.withColumn("clue", F.explode(features))
