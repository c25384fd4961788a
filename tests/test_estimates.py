"""Tests comparing sketch-based estimates with exact results."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests.builders import create_cleaned_df, line
from tests.compare import run_reference_sql, normalize_rows
from tillhouse.analytics import queries
from tillhouse.analytics.estimates import estimate_city_kpis
from tillhouse.entities import CUSTOMERS, ORDERS


@pytest.fixture(scope="module")
def orders(medium_data):
    return run_reference_sql("silver_orders", medium_data).to_pylist()


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
        exact == 0
    )


def test_approx_city_counts(spark, medium_data):
    exact = {
        row[0]: row[1:4]
        for row in normalize_rows(
            run_reference_sql("city_revenue_summary", medium_data)
        )
    }
    estimates = normalize_rows(queries.approx_city_counts(spark, medium_data))
    assert sorted(row[0] for row in estimates) == sorted(exact)
    for city, customer_count, order_count, revenue in estimates:
        assert is_close(customer_count, exact[city][0]) and is_close(
            order_count, exact[city][1]
        )
        assert revenue == exact[city][2]


def test_blank_order_id_is_counted(spark):
    customers_df = create_cleaned_df(
        spark,
        CUSTOMERS,
        [{"customer_id": "c1", "city": "oslo"}] * 2
        + [{"customer_id": "c2", "city": "bern"}],
    )
    estimates_df = estimate_city_kpis(
        customers_df, create_cleaned_df(spark, ORDERS, [line("")])
    )
    assert sorted(normalize_rows(estimates_df)) == [
        ("Bern", 1, 0, 0),
        ("Oslo", 1, 1, 20),
    ]


def test_approx_rolling_buyers(spark, medium_data, orders):
    buyers_by_day = defaultdict(list)
    for row in orders:
        if row["order_date"] and row["customer_id"] != "UNKNOWN":
            buyers_by_day[row["order_date"].date()].append(row["customer_id"])
    estimates = normalize_rows(queries.approx_rolling_buyers(spark, medium_data))
    assert sorted(row[:2] for row in estimates) == sorted(
        (day, len(ids)) for day, ids in buyers_by_day.items()
    )
    for day, _, daily_buyers, rolling_buyers in estimates:
        assert is_close(daily_buyers, len(set(buyers_by_day[day])))
        assert is_close(
            rolling_buyers,
            len(
                {
                    buyer
                    for lag in range(30)
                    for buyer in buyers_by_day.get(day - timedelta(lag), ())
                }
            ),
        )


def test_approx_order_value_quantiles(spark, medium_data, orders):
    cents_by_month = defaultdict(Counter)
    for row in orders:
        if row["order_date"] and row["order_id"]:
            cents_by_month[row["order_date"].date().replace(day=1)][
                row["order_id"]
            ] += round(row["net_revenue"] * 100)
    estimates = normalize_rows(queries.approx_order_value_quantiles(spark, medium_data))
    assert sorted(row[:2] for row in estimates) == sorted(
        (month, len(values)) for month, values in cents_by_month.items()
    )
    for month, count, *quantiles in estimates:
        values = np.sort(list(cents_by_month[month].values())) / 100
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = np.flatnonzero(values == estimate) + 1
            assert np.abs(ranks - probability * count).min() <= 0.001 * count + 1


def test_approx_dominant_ids(spark, medium_data, orders):
    exact = Counter(
        (column, row[column])
        for row in orders
        for column in ("customer_id", "product_id")
    )
    estimates = {
        row[:2]: row[2:]
        for row in normalize_rows(queries.approx_dominant_ids(spark, medium_data))
    }
    assert {key for key, count in exact.items() if count >= 0.01 * len(orders)} <= set(
        estimates
    )
    for key, (count, total) in estimates.items():
        assert total == len(orders) and exact[key] >= 0.005 * total
        assert abs(count - exact[key]) <= 0.0025 * total + 1
