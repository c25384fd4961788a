"""Running totals, ranks and lagged values over groups of any size.

A window function processes a whole group in one task. To avoid that, each group is split into consecutive blocks:
one window runs within each block, a second runs over one summary row per block, and the results are merged.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.storage.scratch import materialize


class RunningAggregate(NamedTuple):
    """An aggregate over the rows preceding the current row.

    Attributes:
        state: The aggregation state for a single row.
        fold: Aggregates the states preceding the current row in an ordered window.
        merge: Combines an earlier state with a later one.
    """

    state: Column
    fold: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def preceding_sum(amount: Column) -> RunningAggregate:
    """Build an aggregate that sums `amount` over preceding rows, yielding 0 for the first row."""

    def fold(state: Column, window: WindowSpec) -> Column:
        return F.coalesce(
            F.sum(state).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    return RunningAggregate(F.coalesce(amount, F.lit(0)), fold, lambda acc, x: acc + x)


def preceding_count() -> RunningAggregate:
    """Build an aggregate that counts preceding rows."""
    return preceding_sum(F.lit(1))


def last_preceding_value(value: Column) -> RunningAggregate:
    """Build an aggregate that returns the last non-null `value` among preceding rows."""

    def fold(state: Column, window: WindowSpec) -> Column:
        return F.last(state, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    return RunningAggregate(value, fold, lambda acc, x: F.coalesce(x, acc))


def preceding_values(value: Column, n: int) -> RunningAggregate:
    """Build an aggregate that collects `value` from up to `n` immediately preceding rows, nearest first."""

    def fold(state: Column, window: WindowSpec) -> Column:
        states = F.collect_list(state).over(window.rowsBetween(-n, -1))
        return F.slice(F.flatten(F.reverse(states)), 1, n)

    return RunningAggregate(
        F.array(value), fold, lambda acc, x: F.slice(F.concat(x, acc), 1, n)
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column,
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add a column for each running aggregate in `aggs`, partitioned by `keys` (global if `keys` is empty).

    `order_by` must have no ties that affect an aggregate, and `block` must be non-decreasing in that
    order, e.g. the month of a timestamp or the column added by `with_range_blocks`.
    """
    block_window = Window.partitionBy("_part").orderBy(*order_by)
    # Both sides of the self-join need the full row struct, so Spark scans and shuffles the input only once.
    partials = rows.withColumns(
        {
            "_part": F.struct(*keys, block.alias("_block")),
            "_row": F.struct(*rows.columns),
        }
    ).select(
        "_part",
        "_row",
        F.lead("_row").over(block_window).isNull().alias("_ends_block"),
        *(agg.state.alias(f"_own_{name}") for name, agg in aggs.items()),
        *(agg.fold(agg.state, block_window).alias(name) for name, agg in aggs.items()),
    )
    group_window = Window.partitionBy(*(f"_part.{key}" for key in keys)).orderBy(
        "_part._block"
    )
    prefix_cols, merged_cols = [], []
    for name, agg in aggs.items():
        block_state = agg.merge(F.col(name), F.col(f"_own_{name}"))
        prefix_cols.append(
            agg.fold(block_state, group_window).alias(f"_carried_{name}")
        )
        merged_cols.append(
            agg.merge(F.col(f"_carried_{name}"), F.col(name)).alias(name)
        )
    return partials.join(
        partials.filter("_ends_block").select("_part", *prefix_cols), "_part"
    ).select("_row.*", *merged_cols)


def with_range_blocks(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range partition on `order_by` into blocks of similar size and add the partition ID as `block`.

    Spark picks range boundaries by sampling, so the result is materialized to give every reader the same blocks.
    """
    return materialize(
        rows.repartitionByRange(*order_by).withColumn("block", F.spark_partition_id()),
        "blocks",
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the group limit in each input task before the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
