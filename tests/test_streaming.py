"""Tests for streaming jobs with out-of-order data, mid-batch failures and replayed batches."""

from datetime import datetime, timedelta
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import write_landing_files, line, create_raw_df
from tests.compare import assert_matches_reference_sql, assert_same_rows, normalize_rows
from tests.faults import stop_before_commit
from tests.odd_data import write_edge_case_data
from tillhouse.datasets import raw_schema, read_customer_master, read_declared
from tillhouse.entities import ORDERS, RETURNS
from tillhouse.operators.batches import split_by_arrival
from tillhouse.operators.cleaning import drop_metadata
from tillhouse.plans.audit import LOG_TABLE
from tillhouse.sources.landing import LandingFolder, filter_loadable_files
from tillhouse.sources.reader import read_files
from tillhouse.streaming import orders
from tillhouse.streaming.landing import load_arrivals, get_ingestion_totals
from tillhouse.streaming.returns import (
    MATCHES_TABLE,
    match_returns,
    append_unmatched_returns,
)
from tillhouse.streaming.sinks import Sink

JOBS = {
    "stream_silver_orders": (orders.clean_orders, orders.SILVER_TABLE),
    "stream_dedup_orders": (orders.drop_resent_orders, orders.DISTINCT_TABLE),
    "stream_daily_revenue": (orders.track_daily_revenue, orders.DAILY_TABLE),
    "stream_city_revenue": (orders.track_city_revenue, orders.CITY_TABLE),
    "stream_customer_totals": (orders.track_buyer_totals, orders.BUYERS_TABLE),
    "stream_reject_rate": (orders.track_feed_quality, orders.QUALITY_TABLE),
}


def inbox(spark, folder, entity):
    """Return a stream of raw rows and a function that appends a DataFrame to its source folder."""
    folder.mkdir()
    stream_df = spark.readStream.schema(raw_schema(entity)).parquet(str(folder))
    return stream_df, lambda df: df.write.parquet(str(folder), "append")


def run_and_fail_after_write(start_query):
    """Fail the query after a batch is written but before Spark commits it, forcing a replay on restart."""
    original_start = Sink.start

    def start_with_failure(sink, stream_df, feed, write_batch, *options):
        def write_then_fail(batch_df, batch):
            write_batch(batch_df, batch)
            raise OSError("made-up fault")

        return original_start(sink, stream_df, feed, write_then_fail, *options)

    with patch.object(Sink, "start", start_with_failure), pytest.raises(
        StreamingQueryException, match="made-up fault"
    ):
        start_query().awaitTermination()


def run_and_fail_before_commit(start_query, table):
    with stop_before_commit(table, OSError), pytest.raises(
        StreamingQueryException, match="made-up fault"
    ):
        start_query().awaitTermination()


@pytest.mark.parametrize("name", JOBS)
def test_order_streams_process_rows_exactly_once(spark, warehouse, tmp_path, name):
    data_dir, (job, table) = write_edge_case_data(tmp_path), JOBS[name]
    stream_df, append_orders = inbox(spark, tmp_path / "inbox", ORDERS)
    lookups = (
        [read_customer_master(spark, data_dir)] if table == orders.CITY_TABLE else []
    )
    start_query = partial(job, Sink(warehouse), stream_df, *lookups)
    oldest_df, middle_df, newest_df = split_by_arrival(
        read_declared(spark, data_dir, ORDERS)
    )
    append_orders(newest_df)
    run_and_fail_after_write(start_query)
    append_orders(oldest_df)
    run_and_fail_before_commit(start_query, table)
    append_orders(middle_df)
    start_query().awaitTermination()
    assert_matches_reference_sql(drop_metadata(warehouse.read(table)), name, data_dir)
    if table == orders.SILVER_TABLE:
        row_counts = [
            warehouse.read(target).count() for target in (table, "quarantine.orders")
        ]
        audit_totals_df = warehouse.read(LOG_TABLE).agg(
            F.count_distinct("log_id"), *map(F.sum, ("rows_in", "rows_out", "bad_rows"))
        )
        assert normalize_rows(audit_totals_df) == [
            (3, read_declared(spark, data_dir, ORDERS).count(), *row_counts)
        ]


def test_returns_match_orders_regardless_of_arrival_order(spark, warehouse, tmp_path):
    order_time = datetime(2024, 3, 1, 8)

    def make_return(return_id, delay, product_id="p1"):
        keys = {"return_id": return_id, "order_id": "o1", "product_id": product_id}
        return keys | {"return_date": "2024-03-01", "_ingested_at": order_time + delay}

    returns_df, append_returns = inbox(spark, tmp_path / "returns", RETURNS)
    orders_df, append_orders = inbox(spark, tmp_path / "orders", ORDERS)
    start_query = partial(match_returns, Sink(warehouse), returns_df, orders_df)
    one_second = timedelta(seconds=1)

    def read_matches():
        return warehouse.read(MATCHES_TABLE).select("return_id", "customer_id")

    append_returns(
        create_raw_df(
            spark,
            RETURNS,
            [
                make_return("first", timedelta(-7)),
                make_return("too early", timedelta(-7) - one_second),
            ],
        )
    )
    start_query().awaitTermination()
    append_unmatched_returns(warehouse, order_time - one_second)
    assert_same_rows(read_matches(), [("too early", None)])
    append_orders(create_raw_df(spark, ORDERS, [line(_ingested_at=order_time)] * 2))
    run_and_fail_before_commit(start_query, MATCHES_TABLE)
    later_returns = [
        make_return("last", timedelta(60)),
        make_return("too late", timedelta(60) + one_second),
        *[make_return("vague", one_second, None)] * 2,
    ]
    append_returns(create_raw_df(spark, RETURNS, later_returns))
    start_query().awaitTermination()
    for _ in range(2):
        append_unmatched_returns(warehouse)
    expected_duplicates = [("first", "c1"), ("last", "c1"), ("vague", None)] * 2
    assert_same_rows(
        read_matches(), [*expected_duplicates, ("too early", None), ("too late", None)]
    )


def test_stream_emits_unmatched_returns_when_match_window_expires(
    spark, warehouse, tmp_path
):
    returns_df, append_returns = inbox(spark, tmp_path / "returns", RETURNS)
    orders_df, append_orders = inbox(spark, tmp_path / "orders", ORDERS)
    base_return = {
        "order_id": "unknown",
        "product_id": "p1",
        "return_date": "2024-03-01",
    }
    for return_id, month, expected_ids in [
        ("old", 1, ["old"]),
        ("recent", 6, ["old"]),
        ("late", 2, ["old", "late"]),
    ]:
        append_returns(
            create_raw_df(
                spark,
                RETURNS,
                [
                    base_return
                    | {"return_id": return_id, "_ingested_at": datetime(2024, month, 1)}
                ],
            )
        )
        append_orders(
            create_raw_df(spark, ORDERS, [line(_ingested_at=datetime(2024, 6, 5))])
        )
        match_returns(
            Sink(warehouse), returns_df, orders_df, order_delay=timedelta(days=1)
        ).awaitTermination()
        assert_same_rows(
            warehouse.read(MATCHES_TABLE).select("return_id"), zip(expected_ids)
        )


def test_landing_files_load_exactly_once_with_schema_evolution(
    spark, warehouse, tmp_path
):
    start_query = partial(load_arrivals, Sink(warehouse), LandingFolder(str(tmp_path)))
    write_landing_files(
        tmp_path,
        {"a/notes.csv": "id\n1", "a/tags.json": '[{"tag": 1}]', "a/gone.txt": ""},
    )
    write_landing_files(
        tmp_path, {"_late/tags.json": '[{"tag": 2}]', "12:30/tags.json": '[{"tag": 3}]'}
    )
    run_and_fail_before_commit(start_query, "bronze.tags")
    write_landing_files(
        tmp_path,
        {
            "b/notes.csv": "id\n1",
            "b/Notes.txt": "ID|extra\n2|x",
            "b/tags.json": "[",
            "b/notes.json": "",
        },
    )
    start_query().awaitTermination()
    start_query().awaitTermination()
    assert_same_rows(
        get_ingestion_totals(warehouse),
        [("notes", 3, 1, 3), ("tags", 3, 1, 3), ("gone", 0, 1, 0)],
    )
    notes_df = warehouse.read("bronze.notes").select("id", "ID#2", "extra")
    assert_same_rows(notes_df, [("1", None, None), ("1", None, None), (None, "2", "x")])
    assert warehouse.read(LOG_TABLE).agg(F.sum("rows_out")).first()[0] == 6


@pytest.mark.parametrize(
    "spellings", [("Email", "email", "EMAIL"), ("email", "Email", "EMAIL")]
)
def test_columns_differing_by_case_match_batch_load_in_any_arrival_order(
    spark, warehouse, tmp_path, spellings
):
    landing = LandingFolder(str(tmp_path))
    for index, column_name in enumerate(spellings):
        write_landing_files(
            tmp_path, {f"d{index}/people.csv": f"{column_name}\nfrom {column_name}"}
        )
        load_arrivals(Sink(warehouse), landing).awaitTermination()
    batch_df = drop_metadata(
        read_files(filter_loadable_files(landing.files(spark))).records("people")
    )
    streamed_df = drop_metadata(warehouse.read("bronze.people"))
    assert sorted(streamed_df.columns) == sorted(batch_df.columns)
    assert_same_rows(streamed_df.select(*batch_df.columns), batch_df)
