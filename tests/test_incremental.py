"""Tests that master tables and the incremental daily table are correct regardless of batching, order and crashes."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import line, create_raw_df
from tests.compare import assert_same_rows, run_reference_sql, normalize_rows
from tests.faults import SimulatedCrash, stop_before_commit
from tests.odd_data import write_edge_case_data
from tillhouse.datasets import read_raw
from tillhouse.entities import ORDERS
from tillhouse.plans.incremental import DAILY_TABLE, ORDERS_TABLE, apply_order_batch
from tillhouse.plans.masters import CUSTOMER_MASTER, ORDER_LINE_MASTER, PRODUCT_MASTER
from tillhouse.storage.warehouse import Batch

MASTERS = {
    "upsert_order_lines": ORDER_LINE_MASTER,
    "upsert_products": PRODUCT_MASTER,
    "upsert_customers": CUSTOMER_MASTER,
}


@pytest.mark.parametrize("name", MASTERS)
def test_master_upserts_are_atomic_idempotent_and_order_independent(
    spark, warehouse, tmp_path, name
):
    master = MASTERS[name]
    data_dir = write_edge_case_data(tmp_path)
    raw_df = read_raw(spark, data_dir, master.entity)
    first_df, second_df, third_df = (
        raw_df.filter(F.pmod(F.hash(*raw_df.columns), F.lit(3)) == index)
        for index in range(3)
    )
    master.merge(warehouse, third_df)
    rows_before_crash = normalize_rows(warehouse.read(master.table))
    with stop_before_commit(master.table), pytest.raises(SimulatedCrash):
        master.merge(warehouse, first_df)
    assert_same_rows(warehouse.read(master.table), rows_before_crash)
    for batch_df in (first_df, second_df, third_df):
        master.merge(warehouse, batch_df)
    expected = run_reference_sql(name, data_dir)
    assert_same_rows(
        warehouse.read(master.table).select(*expected.column_names),
        normalize_rows(expected),
    )


def test_batch_recomputes_only_affected_days_and_recovers_from_crash(spark, warehouse):
    initial_df = create_raw_df(
        spark,
        ORDERS,
        [line("o1"), line("o2", day="2024-01-02"), line("o3", day="junk")],
    )
    late_df = create_raw_df(
        spark, ORDERS, [line("o1", _ingested_at=datetime(2024, 6, 1))] * 2
    )
    apply_order_batch(warehouse, initial_df, Batch("orders", 0))
    with stop_before_commit(DAILY_TABLE), pytest.raises(SimulatedCrash):
        apply_order_batch(warehouse, late_df, Batch("orders", 1))
    for batch_id, batch_df in enumerate(
        [initial_df, late_df, create_raw_df(spark, ORDERS, [])]
    ):
        apply_order_batch(warehouse, batch_df, Batch("orders", batch_id))
    assert warehouse.read(ORDERS_TABLE).count() == 5
    daily_df = warehouse.read(DAILY_TABLE).select(
        "order_date", "total_orders", "gross_revenue", "_batch"
    )
    assert_same_rows(
        daily_df, [(date(2024, 1, 1), 1, 30, 1), (date(2024, 1, 2), 1, 10, 0)]
    )
