"""Test staging of stored rows for stream replay, using synthetic sales data."""

from datetime import datetime
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from tests.builders import line, create_raw_df
from tillhouse.entities import ORDERS
from tillhouse.streaming.replay import replay
from tillhouse.streaming.sinks import Sink


def test_replays_batches_in_order_without_partitioned_write_sort(spark, warehouse):
    order_lines = [
        line(f"o{month}", _ingested_at=datetime(2024, month, 1)) for month in (9, 1, 2)
    ]
    batches = []

    def collect_batch(df, batch):
        batches.append(sorted(row.order_id for row in df.collect()))

    with patch.object(
        DataFrameWriter,
        "partitionBy",
        side_effect=AssertionError("this write would sort"),
    ):
        replay(
            lambda stream: Sink(warehouse).start(stream, "orders", collect_batch),
            create_raw_df(spark, ORDERS, order_lines),
        )
    assert batches == [["o1", "o2"], [], ["o9"]]
