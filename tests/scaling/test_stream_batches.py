"""Test micro-batch sizing for streaming deduplication, using synthetic sales data."""

from tests.builders import line, create_raw_df
from tests.compare import assert_same_rows
from tillhouse.entities import ORDERS
from tillhouse.streaming.queries import stream_dedup_orders
from tillhouse.streaming.sinks import Sink


def test_deduplicates_large_input_across_micro_batches(
    spark, set_conf, monkeypatch, tmp_path
):
    set_conf("spark.tillhouse.bytesPerTask", "1")
    set_conf("spark.sql.files.minPartitionNum", "2")
    for start_id in (0, 10):
        orders_df = create_raw_df(
            spark, ORDERS, [line(f"o{i}") for i in range(start_id, start_id + 20)]
        )
        orders_df.coalesce(1).write.parquet(
            str(tmp_path / "raw_orders.parquet"), "append"
        )
    row_counts, original_append = [], Sink.append

    def append_and_count(sink, table, df, batch):
        original_append(sink, table, df, batch)
        row_counts.append(sink.warehouse.read(table).count())

    monkeypatch.setattr(Sink, "append", append_and_count)
    deduplicated_df = stream_dedup_orders(spark, str(tmp_path))
    assert_same_rows(
        deduplicated_df.select("order_id"), [(f"o{i}",) for i in range(30)]
    )
    assert row_counts[:2] == [20, 30]
