"""Test the revenue cube against Spark's built-in cube, using synthetic sales data."""

import re

from pyspark.sql import functions as F

from tests.builders import create_cleaned_df, create_df, line
from tests.compare import assert_same_rows
from tillhouse.analytics.revenue import cube_by_month_category_tier
from tillhouse.entities import ORDERS
from tillhouse.storage.scratch import materialize


def test_counts_distinct_orders_exactly_without_expanding_order_ids(
    spark, set_conf, capsys
):
    set_conf("spark.tillhouse.bytesPerTask", "4000")
    dates = ["2024-01-05", "2024-02-05", None]
    order_lines = [
        line(f"o{n % 37}", f"c{n % 4}", f"p{n % 5}", day=dates[n % 7 % 3])
        for n in range(200)
    ]
    orders_df = materialize(create_cleaned_df(spark, ORDERS, order_lines * 2), "orders")
    products_df = create_df(
        spark,
        "product_id string, category string",
        [("p0", "a"), ("p1", "a"), ("p2", "b")],
    )
    customers_df = create_df(
        spark,
        "customer_id string, tier string",
        [("c0", "x"), ("c1", "y"), ("c2", None)],
    )
    joined_df = orders_df.join(products_df, "product_id", "left").join(
        customers_df, "customer_id", "left"
    )
    groups = joined_df.withColumn("order_month", F.trunc("order_date", "month")).cube(
        "order_month", "category", "tier"
    )
    expected_df = groups.agg(
        F.grouping_id().alias("total_level"),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").alias("units_sold"),
        F.sum("net_revenue").alias("revenue"),
    )
    cube_df = cube_by_month_category_tier(orders_df, products_df, customers_df)
    cube_df.explain()
    (expand_node,) = re.findall("Expand .*", capsys.readouterr().out)
    assert "order_id" not in expand_node
    assert_same_rows(cube_df, expected_df.select(*cube_df.columns))
