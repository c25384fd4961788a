"""Logistic regression shared by the binary classification models."""

import json
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def log_scale(amount: Column) -> Column:
    """Return ln(1 + amount), clamped to stay finite. Null and negative amounts are treated as 0."""
    return F.log1p(F.least(F.greatest(amount.cast("double"), F.lit(0.0)), F.lit(1e300)))


def fit_predict_probability(
    train_df: DataFrame,
    df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    probability_col: str,
) -> DataFrame:
    """Fit a model for the boolean `label_col` on `train_df`, and add its predictions to `df` as `probability_col`.

    String features are hashed, so the model has a fixed size and handles null and unseen values.
    If the training data lacks either class, every row gets the Laplace-smoothed positive rate.
    """
    n_examples, n_positives = train_df.agg(F.count("*"), F.count_if(label_col)).first()
    if n_positives in (0, n_examples):
        return df.withColumn(
            probability_col, F.lit((n_positives + 1) / (n_examples + 2))
        )
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=1 << 13
    )
    labelled = hasher.transform(train_df).select(
        "features", F.col(label_col).cast("double").alias("label")
    )
    model = LogisticRegression(
        family="binomial", regParam=0.002, maxIter=25, tol=1e-4
    ).fit(labelled)
    return hasher.transform(df).select(
        *df.columns, _predict(model, F.col("features")).alias(probability_col)
    )


def _predict(model: LogisticRegressionModel, sparse_features: Column) -> Column:
    """Compute the positive-class probability as a column expression.

    Avoids `model.transform`, which serializes the session into its tasks and fails once it has observed metrics.
    """
    weights = F.from_json(
        F.lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    vector = F.unwrap_udt(sparse_features)
    terms = F.zip_with(
        vector["indices"],
        vector["values"],
        lambda index, value: F.get(weights, index) * value,
    )
    log_odds = F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)
    return 1 / (1 + F.exp(-log_odds))
