"""Join a stream of returns to a stream of order lines.

Spark's built-in stream-stream join either drops rows behind a watermark or accumulates unbounded state.
Instead, both sides are appended to a table partitioned by ingestion month, and each batch reads only the
partitions that could contain a match. No rows are dropped, even if one stream lags behind the other.
"""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.entities import ORDERS, RETURNS
from tillhouse.functions.dates import calendar_day, calendar_month, timestamp_literal
from tillhouse.operators.joins import join_lookup, skew_inner_join, union_all
from tillhouse.operators.merge import diff_tables
from tillhouse.storage.scratch import materialized
from tillhouse.storage.warehouse import Batch, Warehouse
from tillhouse.streaming.sinks import Sink

ARRIVALS_TABLE = "silver.returns_and_orders"
MATCHES_TABLE = "gold.matched_returns"
# Ingestion dates of returns that may still need to be reported as unmatched.
OPEN_DAYS_TABLE = "audit.open_return_days"

# Match window: a return must be ingested at most EARLIEST before or LATEST after its order line.
EARLIEST = timedelta(days=7)
LATEST = timedelta(days=60)

_JOIN_KEYS = ["order_id", "product_id"]
_RETURN_COLUMNS = ["return_id", *_JOIN_KEYS, "refund_amount", "return_loaded_at"]
_ORDER_COLUMNS = ["customer_id", "net_revenue", "order_loaded_at"]


def match_returns(
    sink: Sink,
    raw_returns: DataFrame,
    raw_orders: DataFrame,
    order_delay: timedelta | None = None,
) -> StreamingQuery:
    """Join returns to order lines, appending each match as soon as both sides have arrived.

    `order_delay` is the maximum lateness of an order line relative to the latest order ingestion time seen.
    If it is set, each batch with order lines also reports unmatched returns whose match window has closed.
    """
    returns_df = RETURNS.clean(raw_returns, keep=["_ingested_at"]).withColumnRenamed(
        "_ingested_at", "return_loaded_at"
    )
    orders_df = ORDERS.clean(raw_orders, keep=["_ingested_at"]).withColumnRenamed(
        "_ingested_at", "order_loaded_at"
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        warehouse = sink.warehouse
        timestamp_cols = ("return_loaded_at", "order_loaded_at")
        metadata_cols = {
            "_batch": F.lit(batch.number),
            "_month": F.coalesce(*map(calendar_month, timestamp_cols)),
        }
        with materialized(batch_df.withColumns(metadata_cols), "arrivals") as new_df:
            date_sets = (F.collect_set(calendar_day(name)) for name in timestamp_cols)
            return_dates, order_dates, max_order_loaded_at = new_df.agg(
                *date_sets, F.max("order_loaded_at")
            ).first()
            warehouse.append(
                ARRIVALS_TABLE, new_df.hint("rebalance", "_month"), batch, ["_month"]
            )
            open_days_df = (
                _select_returns(new_df)
                .select(calendar_day("return_loaded_at").alias("day"))
                .distinct()
            )
            warehouse.append(OPEN_DAYS_TABLE, open_days_df, batch)
            # Join new returns to all order lines so far, and new order lines to returns from earlier batches only.
            order_candidates_df = _read_months_in_range(
                warehouse, ARRIVALS_TABLE, return_dates, LATEST, EARLIEST
            )
            return_candidates_df = _read_months_in_range(
                warehouse, ARRIVALS_TABLE, order_dates, EARLIEST, LATEST
            )
            matched_df = union_all(
                [
                    _join_returns_to_orders(new_df, order_candidates_df),
                    _join_returns_to_orders(
                        return_candidates_df.filter(F.col("_batch") < batch.number),
                        new_df,
                    ),
                ]
            )
            _append_match_results(warehouse, matched_df, batch)
        if order_delay is not None and max_order_loaded_at is not None:
            append_unmatched_returns(
                warehouse, max_order_loaded_at - order_delay - timedelta.resolution
            )

    combined_df = union_all(
        [
            returns_df.select(*_RETURN_COLUMNS),
            orders_df.select(*_JOIN_KEYS, *_ORDER_COLUMNS),
        ]
    )
    return sink.start(combined_df, MATCHES_TABLE, write_batch)


def append_unmatched_returns(
    warehouse: Warehouse, orders_complete_until: datetime | None = None
) -> None:
    """Append unreported returns that can no longer be matched, leaving their order columns null.

    Safe to call repeatedly between runs of `match_returns`. `orders_complete_until` is the ingestion time up
    to which all order lines are known to have arrived. If omitted, the order feed is assumed to have ended.
    """
    open_days_df = warehouse.read(OPEN_DAYS_TABLE).distinct()
    cutoff = (
        datetime.max
        if orders_complete_until is None
        else orders_complete_until - EARLIEST
    )
    due_dates = [
        row.day for row in open_days_df.filter(F.col("day") <= cutoff.date()).collect()
    ]
    results_df = _read_months_in_range(warehouse, MATCHES_TABLE, due_dates)
    returns_df = _select_returns(
        _read_months_in_range(warehouse, ARRIVALS_TABLE, due_dates)
    )
    returns_df = returns_df.filter(
        F.col("return_loaded_at") <= timestamp_literal(cutoff)
    )
    is_matched = F.col("order_loaded_at").isNotNull()
    keys = [*_JOIN_KEYS, "return_loaded_at"]
    unmatched_df = join_lookup(
        returns_df,
        results_df.filter(is_matched).select(*keys).distinct(),
        keys,
        "left_anti",
    )
    changes_df = diff_tables(
        results_df.filter(~is_matched).select(*_RETURN_COLUMNS), unmatched_df
    )
    _append_match_results(
        warehouse,
        changes_df.filter(F.col("change_type") == "insert").drop("change_type"),
    )
    warehouse.replace(
        OPEN_DAYS_TABLE, open_days_df.filter(F.col("day") >= cutoff.date())
    )


def _append_match_results(
    warehouse: Warehouse, df: DataFrame, batch: Batch | None = None
) -> None:
    rebalanced_df = df.withColumn("_month", calendar_month("return_loaded_at")).hint(
        "rebalance", "_month"
    )
    warehouse.append(MATCHES_TABLE, rebalanced_df, batch, ["_month"])


def _read_months_in_range(
    warehouse: Warehouse,
    table: str,
    dates: Iterable[date],
    lookback: timedelta = timedelta(),
    lookahead: timedelta = timedelta(),
) -> DataFrame:
    """Read the month partitions that overlap `[day - lookback, day + lookahead]` for any day in `dates`."""
    months = {
        (day + timedelta(offset)).replace(day=1)
        for day in dates
        for offset in range(-lookback.days, lookahead.days + 1)
    }
    return warehouse.read_partitions(table, "_month", months)


def _select_returns(arrivals_df: DataFrame) -> DataFrame:
    return arrivals_df.filter(F.col("return_loaded_at").isNotNull()).select(
        *_RETURN_COLUMNS
    )


def _select_orders(arrivals_df: DataFrame) -> DataFrame:
    return arrivals_df.filter(F.col("order_loaded_at").isNotNull()).select(
        *_JOIN_KEYS, *_ORDER_COLUMNS
    )


def _join_returns_to_orders(returns_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    return_ts = F.col("return_loaded_at")
    order_ts = F.col("order_loaded_at")
    joined_df = skew_inner_join(
        _select_returns(returns_df), _select_orders(orders_df), _JOIN_KEYS
    )
    return joined_df.filter(
        return_ts.between(order_ts - EARLIEST, order_ts + LATEST)
    ).select(*_RETURN_COLUMNS, *_ORDER_COLUMNS)
