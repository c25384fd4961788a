"""Test shuffle parallelism of the return rate aggregation, using synthetic sales data."""

from tests.builders import create_df
from tests.compare import assert_same_rows
from tests.scaling.shuffles import collect_shuffle_metrics
from tillhouse.analytics.products import compute_return_rates
from tillhouse.session import estimate_size_bytes
from tillhouse.storage.scratch import materialize


def test_aggregation_task_count_scales_with_input_size(spark, set_conf):
    order_lines = [(f"o{i % 100}", "p1", 1.5) for i in range(400)] + [("o1", "p2", 2.0)]
    orders_df = materialize(
        create_df(
            spark, "order_id string, product_id string, net_revenue double", order_lines
        ),
        "orders",
    )
    return_rows = [("o1", "p1", "approved", 0.25)] * 2 + [
        ("o2", "p1", "pending", 9.0),
        ("o2", "p2", "approved", 9.0),
    ]
    returns_df = create_df(
        spark,
        "order_id string, product_id string, status string, refund_amount double",
        return_rows,
    )
    set_conf("spark.tillhouse.bytesPerTask", str(estimate_size_bytes(orders_df) // 20))
    rates_df = compute_return_rates(orders_df, returns_df)
    assert (
        min(
            shuffle.tasks
            for shuffle in collect_shuffle_metrics(rates_df)
            if shuffle.rows >= 100
        )
        >= 20
    )
    assert_same_rows(
        rates_df, [("p1", 100, 2, 0.02, 0.5, 599.5), ("p2", 1, 0, 0.0, 0.0, 2.0)]
    )
