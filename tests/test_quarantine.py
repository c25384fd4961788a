"""Tests that quarantine replay moves each repaired row exactly once, using synthetic order lines."""

import pytest

from tests.builders import line, create_raw_df
from tests.compare import assert_same_rows
from tests.faults import SimulatedCrash, stop_before_commit
from tillhouse.entities import ORDERS
from tillhouse.functions.numbers import repair_price
from tillhouse.plans.audit import LOG_TABLE
from tillhouse.plans.run import Run
from tillhouse.plans.silver import refresh_silver
from tillhouse.quality.quarantine import (
    RECOVERED_COLUMN,
    refresh_quarantine,
    replay_repaired,
)


@pytest.mark.parametrize("table", ["silver.orders", LOG_TABLE])
def test_next_replay_completes_crashed_replay_even_with_different_repairs(
    spark, warehouse, table
):
    lines = [
        line(price=price) for price in ("7", "$1,250.00", "12,5", "12,5", "$$3")
    ] + [line(None, price="$4")]
    run = Run(warehouse)
    refresh_silver(run, [ORDERS], lambda entity: create_raw_df(spark, entity, lines))
    refresh_quarantine(
        run, lambda entity: create_raw_df(spark, entity, lines), [ORDERS]
    )
    with stop_before_commit(table), pytest.raises(SimulatedCrash):
        replay_repaired(run, ORDERS, {"unit_price": repair_price})
    replay_repaired(Run(warehouse), ORDERS, {})
    silver_df = warehouse.read("silver.orders").select("net_revenue", RECOVERED_COLUMN)
    assert_same_rows(silver_df, [(7, None), (1250, True), (12.5, True), (12.5, True)])
    assert_same_rows(
        warehouse.read("quarantine.orders").select("unit_price"), [("$$3",), ("$4",)]
    )
    replay_log_df = (
        warehouse.read(LOG_TABLE)
        .filter("notes != ''")
        .select("rows_in", "rows_out", "bad_rows")
    )
    assert_same_rows(replay_log_df, [(5, 3, 2), (2, 0, 2)])
