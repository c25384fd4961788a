"""Test shuffle volume of recommendation candidates, using synthetic sales data."""

from collections import Counter

from tests.builders import create_df
from tests.compare import assert_same_rows
from tests.scaling.shuffles import collect_shuffle_metrics
from tillhouse.models.recommendations import recommend_products


def test_shuffles_candidates_once_and_returns_full_list_for_heavy_buyer(
    spark, set_conf, as_if_large
):
    set_conf("spark.tillhouse.bytesPerTask", "50000")
    purchases = {
        f"c{buyer}": {f"p{(buyer * 20 + n) % 2000:04}" for n in range(20)}
        for buyer in range(500)
    }
    purchases["most"] = {f"p{n:04}" for n in range(1500)}
    order_lines = [
        (buyer, f"{buyer}-{product}", product)
        for buyer in purchases
        for product in purchases[buyer]
    ]
    buyer_counts = Counter(product for *_, product in order_lines)
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    expected = {
        buyer: [product for product in ranking if product not in purchases[buyer]][:10]
        for buyer in purchases
    }
    recommendations_df = recommend_products(
        create_df(
            spark, "customer_id string, order_id string, product_id string", order_lines
        )
    )
    assert sum(
        shuffle.rows for shuffle in collect_shuffle_metrics(recommendations_df)
    ) < 3.5 * len(order_lines)
    assert_same_rows(
        recommendations_df,
        [
            (buyer, *item)
            for buyer in expected
            for item in enumerate(expected[buyer], 1)
        ],
    )
