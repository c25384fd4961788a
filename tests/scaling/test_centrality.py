"""Test shuffle volume per iteration of co-purchase PageRank, using synthetic baskets."""

from itertools import permutations

import numpy as np
import pytest

from tests.builders import create_df
from tests.compare import normalize_rows
from tests.scaling.shuffles import collect_shuffle_metrics
from tillhouse.analytics import centrality
from tillhouse.storage.scratch import materialize


def test_iteration_shuffle_volume_scales_with_products_not_baskets(
    spark, set_conf, monkeypatch
):
    set_conf("spark.tillhouse.bytesPerTask", "20000")
    baskets = [{n % 20, n % 7, n % 3} for n in range(3000)] + [
        set(range(20)),
        set(range(5, 17)),
    ]
    order_lines = [
        (f"o{order}", str(product))
        for order, basket in enumerate(baskets)
        for product in basket
    ]
    weights = np.zeros((20, 20))
    expected_scores = np.full(20, 1 / 20)
    shuffled_row_counts = []
    for pair in (pair for basket in baskets for pair in permutations(basket, 2)):
        weights[pair] += 1
    for _ in range(2):
        expected_scores = 0.15 / 20 + 0.85 * weights @ (
            expected_scores / weights.sum(axis=1)
        )

    def measure_and_materialize(df):
        shuffled_row_counts.append(
            sum(shuffle.rows for shuffle in collect_shuffle_metrics(df))
        )
        return materialize(df, "scores")

    monkeypatch.setattr(
        centrality, "superseding", lambda purpose: measure_and_materialize
    )
    ranked_df = centrality.compute_copurchase_pagerank(
        create_df(spark, "order_id string, product_id string", order_lines),
        iterations=2,
    )
    _, degrees, actual_scores = zip(
        *sorted(normalize_rows(ranked_df), key=lambda row: int(row[0])), strict=True
    )
    assert list(degrees) == list(np.count_nonzero(weights, axis=1))
    assert list(actual_scores) == pytest.approx(list(expected_scores), rel=1e-9)
    assert 0 < max(shuffled_row_counts) < len(baskets) / 5
