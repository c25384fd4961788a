"""Tests for model accuracy on holdout data, data leakage and behaviour on sparse input."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import create_cleaned_df, create_df, line
from tests.compare import assert_same_rows, run_reference_sql, normalize_rows
from tillhouse.datasets import (
    read_cleaned,
    read_customer_master,
    read_declared,
    read_product_master,
)
from tillhouse.entities import CUSTOMERS, ORDERS, PRODUCTS, RETURNS
from tillhouse.models import queries
from tillhouse.models.categories import predict_categories
from tillhouse.models.forecast import forecast_revenue
from tillhouse.models.recommendations import recommend_products
from tillhouse.models.refund_abuse import score_refund_behaviour
from tillhouse.models.repeat_purchase import score_repeat_purchase
from tillhouse.models.return_risk import score_return_risk
from tillhouse.models.segments import segment_buyers
from tillhouse.plans.masters import current_order_lines

MEASURES_SCHEMA = (
    "customer_id string, recency_days int, frequency bigint, monetary double"
)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def as_pandas(df):
    return df.toArrow().to_pandas()


def assert_same_scores(left_df, right_df, key_cols, score_col):
    scores = [
        as_pandas(df).set_index(key_cols)[score_col].sort_index()
        for df in (left_df, right_df)
    ]
    pd.testing.assert_series_equal(*scores, atol=1e-6)


@pytest.fixture(scope="module")
def orders(medium_data):
    return (
        run_reference_sql("silver_orders", medium_data)
        .to_pandas()
        .dropna(subset="order_date")
    )


def test_return_risk_meets_auc_and_calibration_thresholds(spark, medium_data):
    scored_pdf = as_pandas(queries.return_risk_model(spark, medium_data))
    lines_pdf = (
        run_reference_sql("upsert_order_lines", medium_data)
        .to_pandas()
        .query("order_date >= '2024-07-01' and order_id != ''")
    )
    returned_keys = set(
        normalize_rows(
            run_reference_sql("silver_returns", medium_data).select(
                ["order_id", "product_id"]
            )
        )
    )
    expected = [
        (*key, key in returned_keys)
        for key in zip(lines_pdf.order_id, lines_pdf.product_id, strict=True)
    ]
    assert_same_rows(
        scored_pdf.iloc[:, :3].itertuples(index=False, name=None), expected
    )
    assert scored_pdf.return_probability.between(0, 1).all()
    assert area_under_roc(scored_pdf.returned, scored_pdf.return_probability) >= 0.64
    assert (
        0.75
        <= scored_pdf.return_probability.mean() / scored_pdf.returned.mean()
        <= 1.25
    )


def test_return_risk_has_no_label_leakage(spark, small_data):
    cutoff = date(2024, 7, 1)
    returns_df = read_cleaned(spark, small_data, RETURNS)
    lines_df = current_order_lines(read_cleaned(spark, small_data, ORDERS))
    train_returns_df = returns_df.join(
        lines_df.where(F.col("order_date") >= cutoff), list(ORDERS.key), "left_anti"
    )
    master_dfs = read_product_master(spark, small_data), read_customer_master(
        spark, small_data
    )
    scored_dfs = (
        score_return_risk(lines_df, df, *master_dfs, cutoff)
        for df in (returns_df, train_returns_df)
    )
    assert_same_scores(*scored_dfs, list(ORDERS.key), "return_probability")


def test_repeat_purchase_meets_auc_and_calibration_thresholds(
    spark, medium_data, orders
):
    scored_pdf = as_pandas(queries.repeat_purchase_model(spark, medium_data))
    history_pdf = orders.query("order_date < '2024-10-01' and customer_id != 'UNKNOWN'")
    prior_order_counts = history_pdf.groupby("customer_id").order_id.nunique()
    holdout_buyers = set(
        orders.query("'2024-10-01' <= order_date < '2025-01-01'").customer_id
    )
    expected = [
        (customer, count, customer in holdout_buyers)
        for customer, count in prior_order_counts.items()
    ]
    assert_same_rows(
        scored_pdf.iloc[:, :3].itertuples(index=False, name=None), expected
    )
    assert scored_pdf.repeat_probability.between(0, 1).all()
    assert (
        area_under_roc(scored_pdf.ordered_again, scored_pdf.repeat_probability) >= 0.78
    )
    assert (
        abs(scored_pdf.repeat_probability.mean() - scored_pdf.ordered_again.mean())
        <= 0.1
    )


def test_repeat_purchase_has_no_temporal_leakage(spark, small_data):
    start, end = date(2024, 10, 1), date(2024, 12, 31)
    lines_df = read_cleaned(spark, small_data, ORDERS)
    customers_df = read_cleaned(spark, small_data, CUSTOMERS)
    history_dfs = lines_df.where(F.col("order_date") < start), customers_df.where(
        F.col("_ingested_at") < start
    )
    scored_dfs = (
        score_repeat_purchase(*inputs, start, end)
        for inputs in ((lines_df, customers_df), history_dfs)
    )
    assert_same_scores(*scored_dfs, "customer_id", "repeat_probability")


def test_forecast_outperforms_seasonal_naive_baseline(spark, medium_data):
    start = date(2024, 12, 4)
    forecast = normalize_rows(queries.revenue_forecast(spark, medium_data))
    daily_revenue = {
        row[:2]: row[2]
        for row in normalize_rows(run_reference_sql("revenue_trend", medium_data))
    }
    categories = {
        category
        for category, day in daily_revenue
        if category is not None and day < start
    }
    forecast_keys = [
        (category, start + timedelta(offset))
        for category in categories
        for offset in range(28)
    ]
    assert_same_rows(
        [row[:3] for row in forecast],
        [(*key, daily_revenue.get(key, 0)) for key in forecast_keys],
    )
    assert all(0 <= row[3] < np.inf for row in forecast)
    baseline_error = sum(
        abs(
            daily_revenue.get(
                (category, start + timedelta((day - start).days % 7 - 7)), 0
            )
            - actual
        )
        for category, day, actual, _ in forecast
    )
    assert (
        sum(abs(predicted - actual) for *_, actual, predicted in forecast)
        < baseline_error
    )


def test_forecast_with_sparse_history_has_no_temporal_leakage(spark):
    rows = [
        ("old", date(1970, 1, 1), 5.0),
        ("loss", date(2024, 5, 1), -9.0),
        ("loss", date(2024, 6, 2), 1e9),
        ("new", date(2024, 6, 1), 1.0),
    ]
    forecast_df = forecast_revenue(
        create_df(spark, "category string, order_date date, revenue double", rows),
        date(2024, 6, 1),
        2,
    )
    assert_same_rows(
        forecast_df.drop("order_date"),
        [("old", 0, 0), ("old", 0, 0), ("loss", 0, 0), ("loss", 1e9, 0)],
    )


def test_segmentation_converges_to_compact_clusters(spark, medium_data):
    buyers_pdf = as_pandas(queries.customer_segments(spark, medium_data))
    expected = [
        row[:4]
        for row in normalize_rows(run_reference_sql("customer_rfm_scores", medium_data))
    ]
    assert_same_rows(
        buyers_pdf.iloc[:, :4].itertuples(index=False, name=None), expected
    )
    log_features = np.log1p(buyers_pdf.iloc[:, 1:4].clip(lower=0).to_numpy())
    scaled_features = (log_features - log_features.mean(0)) / log_features.std(0)
    assert set(buyers_pdf.segment) == set(range(5))
    centroids = np.array(
        [scaled_features[buyers_pdf.segment == segment].mean(0) for segment in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == buyers_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(scaled_features)), buyers_pdf.segment].mean()
        <= 1.0
    )


@pytest.mark.parametrize("distinct", [0, 1, 3, 5])
def test_segment_count_matches_distinct_feature_vectors(spark, distinct):
    rows = [
        (f"c{index}-{copy}", 9, 1, float(index))
        for index in range(distinct)
        for copy in range(1 if index else 200)
    ]
    segments = {
        row[3:]
        for row in normalize_rows(
            segment_buyers(create_df(spark, MEASURES_SCHEMA, rows))
        )
    }
    assert len(segments) == len({segment for _, segment in segments}) == distinct


def test_recommendations_are_personalized_with_hit_rate_near_popularity_baseline(
    spark, medium_data, orders
):
    valid_pdf = orders.query("customer_id != 'UNKNOWN' and product_id != ''")
    history = (
        valid_pdf.query("order_date < '2024-10-01'")
        .groupby("customer_id")
        .product_id.agg(set)
        .to_dict()
    )
    holdout = (
        valid_pdf.query("order_date >= '2024-10-01'")
        .groupby("customer_id")
        .product_id.agg(set)
        .to_dict()
    )
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        customer: [
            item
            for item in best_sellers[: 10 + len(purchased)]
            if item not in purchased
        ][:10]
        for customer, purchased in history.items()
    }
    recs = defaultdict(list)
    for customer, rank, product in sorted(
        normalize_rows(queries.product_recommendations(spark, medium_data))
    ):
        recs[customer].append(product)
        assert (
            rank == len(recs[customer])
            and product in buyer_counts
            and product not in history[customer]
        )
    assert {buyer: len(set(recs[buyer])) for buyer in history} == {
        buyer: len(baseline[buyer]) for buyer in history
    }

    def count_hits(recommendations):
        return sum(
            bool(holdout.get(customer, set()) & set(recommendations[customer]))
            for customer in history
        )

    assert count_hits(recs) >= 0.9 * count_hits(baseline)
    assert (
        np.mean(
            [
                product not in baseline[customer]
                for customer in recs
                for product in recs[customer]
            ]
        )
        >= 0.1
    )


def test_recommendations_have_no_temporal_leakage(spark, small_data, tmp_path):
    orders_df = read_declared(spark, small_data, ORDERS)
    future_df = orders_df.withColumns(
        {
            "order_date": F.lit("2024-10-01"),
            "product_id": F.substring("product_id", 1, 6),
        }
    )
    orders_df.unionByName(future_df).write.parquet(str(tmp_path / "raw_orders.parquet"))
    assert_same_rows(
        *(
            queries.product_recommendations(spark, data_dir)
            for data_dir in (str(tmp_path), small_data)
        )
    )


def test_recommendations_fall_below_limit_only_when_candidates_are_exhausted(spark):
    lines = [line("o1", "all", f"p{index}") for index in range(14)]
    lines += [line("o2", "most", f"p{index}") for index in range(11)]
    recommendations = normalize_rows(
        recommend_products(
            create_cleaned_df(
                spark, ORDERS, [*lines, line("o3", "one", "p0"), line("o4", "", "p99")]
            )
        )
    )
    assert Counter(customer for customer, *_ in recommendations) == {
        "most": 3,
        "one": 10,
    }


def test_category_imputation_meets_holdout_accuracy_threshold(spark, medium_data):
    predictions = normalize_rows(queries.category_imputation(spark, medium_data))
    products = normalize_rows(
        run_reference_sql("upsert_products", medium_data).select(
            ["product_id", "category"]
        )
    )
    assert_same_rows(
        [row[:2] for row in predictions],
        [row for row in products if row[1] is None or row[0].endswith("7")],
    )
    assert all(predicted is not None for *_, predicted in predictions)
    assert (
        np.mean(
            [
                predicted == category
                for _, category, predicted in predictions
                if category is not None
            ]
        )
        >= 0.7
    )


def test_predict_categories_ignores_case_and_falls_back_to_majority_class(spark):
    labelled_rows = [
        ("1", "Tin Mug", None, "Cups"),
        ("2", "Red Pen", None, "Pens"),
        ("3", "Ink Pen", None, "Pens"),
        ("4", "Mug", None, "Cups"),
    ]
    train_df = create_df(
        spark,
        "product_id string, product_name string, supplier string, category string",
        [*labelled_rows, ("5", "Nib", None, "Pens")],
    )
    test_df = create_df(
        spark,
        "product_id string, product_name string, supplier string",
        [("a", "tin MUG", None), ("b", "42", "New")],
    )
    assert_same_rows(
        predict_categories(train_df, test_df), [("a", "Cups"), ("b", "Pens")]
    )


def test_synthetic_refund_abusers_score_highest(spark):
    profiles = {
        f"shopper{index}": (
            "mug" if index % 2 else "shoe",
            10,
            1 if index % 2 else 5,
            "10",
        )
        for index in range(30)
    }
    profiles |= {
        "wholesaler": ("shoe", 200, 100, "10"),
        "serial": ("mug", 10, 8, "10"),
        "greedy": ("shoe", 10, 5, "30"),
    }
    lines, returns = [], []
    for customer, (
        product,
        order_count,
        return_count,
        refund_amount,
    ) in profiles.items():
        lines += [
            line(f"{customer}-{index}", customer, product)
            for index in range(order_count)
        ]
        base_return = {
            "product_id": product,
            "return_date": "2024-02-01",
            "refund_amount": refund_amount,
        }
        returns += [
            base_return | {"return_id": f"r{index}", "order_id": f"{customer}-{index}"}
            for index in range(return_count)
        ] * 2
    mismatched_return = {
        "product_id": "shoe",
        "return_date": "2024-02-01",
        "refund_amount": "10",
    }
    returns += [
        mismatched_return | {"return_id": f"s{index}", "order_id": f"shopper1-{index}"}
        for index in range(4)
    ]
    lines.append(line("yacht", "tycoon", "mug", "1e16"))
    products_df = create_cleaned_df(
        spark,
        PRODUCTS,
        [
            {"product_id": name, "product_name": name, "category": name}
            for name in ("mug", "shoe")
        ],
    )
    inputs = (
        create_cleaned_df(spark, ORDERS, lines),
        create_cleaned_df(spark, RETURNS, returns),
        products_df,
        create_cleaned_df(spark, CUSTOMERS, []),
    )
    scores = score_refund_behaviour(*inputs).collect()
    assert sorted(row.customer_id for row in scores) == sorted([*profiles, "tycoon"])
    flagged = {
        row.customer_id: row.main_reason for row in scores if row.suspicion_score > 3
    }
    assert set(flagged) == {"serial", "greedy", "shopper1"}
    assert flagged["shopper1"] == "returns products that the order did not hold"
    assert flagged["greedy"] == "claims more than was paid"
