"""Tests for KPI tables with extreme input values, using synthetic sales data."""

import pytest

from tests.builders import create_cleaned_df, line
from tests.compare import assert_same_rows
from tillhouse.analytics.revenue import enrich_order_lines
from tillhouse.entities import ORDERS, PRODUCTS
from tillhouse.plans.kpis import city_revenue, product_sales


def test_units_sold_is_null_on_bigint_overflow(spark):
    lines = [
        line(product=name, quantity="9e18", price="0") for name in ("unlisted", "huge")
    ] * 2 + [line()]
    products_df = create_cleaned_df(
        spark,
        PRODUCTS,
        [{"product_id": name, "product_name": name} for name in ("p1", "huge")],
    )
    sales_df = product_sales(products_df, create_cleaned_df(spark, ORDERS, lines))
    assert_same_rows(
        sales_df.select("product_id", "units_sold"), [("p1", 1), ("huge", None)]
    )
