"""Monetary functions: rounding, line revenue, margin and sums that do not depend on row order.

Sums use decimal arithmetic and are exact to six places. Inputs are not range-checked, so any amount that overflows
the decimal type (1e22 or more) is treated as infinite. A sum that includes one is also infinite, or NaN if
overflows of both signs occur, so it cannot be mistaken for a valid total.
"""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

EXACT_DECIMAL_TYPE = "decimal(28,6)"


def round_half_even(amount: Column) -> Column:
    """Round to two decimal places, with ties to even on the floating-point value times 100: 0.125 becomes 0.12."""
    return F.rint(amount * 100) / 100


def round_half_up(amount: Column) -> Column:
    """Round to two decimal places, with ties away from zero as in SQL: 0.125 becomes 0.13."""
    return F.round(amount, 2)


def net_revenue(unit_price: Column, quantity: Column, discount_pct: Column) -> Column:
    """Calculate an order line's revenue after discount. Inputs are not range-checked."""
    return round_half_even(unit_price * quantity * (1 - discount_pct / 100))


def margin_pct(sell_price: Column, cost_price: Column) -> Column:
    """Return margin as a percentage of the sell price, or null if either price is null or the sell price is 0."""
    return round_half_even(F.try_divide(sell_price - cost_price, sell_price) * 100)


def average_amount(total: Column, count: Column) -> Column:
    """Return `total / count` rounded to cents, or null if `count` is 0."""
    return round_half_even(F.try_divide(total, count))


def sum_or_zero(value: Column) -> Column:
    """Aggregate function: return the sum, or 0 if the group has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_units(column_name: str) -> Column:
    """Aggregate function: sum a column of 64-bit counts as a decimal to avoid overflow."""
    return F.sum(F.col(column_name).cast("decimal(19,0)"))


def as_count(units: Column) -> Column:
    """Cast a `sum_units` result to bigint, returning 0 for null input and null on overflow."""
    return F.coalesce(units, F.lit(0)).try_cast("bigint")


def subtotal(amount: Column, multiplier: Column | None = None) -> Column:
    """Aggregate function: return a mergeable partial sum of `amount`, optionally scaled by an integer `multiplier`."""
    exact = amount.try_cast(EXACT_DECIMAL_TYPE)
    if multiplier is not None:
        amount = amount * multiplier
        exact = F.try_multiply(exact, multiplier).try_cast(EXACT_DECIMAL_TYPE)
    return _build_subtotal(F.sum(exact), F.sum(_excess(amount, exact)))


def revenue_subtotal() -> Column:
    """Aggregate function: return the subtotal of `net_revenue`, aliased as `subtotal`."""
    return subtotal(F.col("net_revenue")).alias("subtotal")


def add_subtotals(partial_sum: Column) -> Column:
    """Aggregate function: merge subtotals into a single subtotal."""
    return _build_subtotal(F.sum(partial_sum["exact"]), F.sum(partial_sum["excess"]))


def multiply_subtotal(partial_sum: Column, multiplier: Column) -> Column:
    """Multiply a subtotal by a non-negative integer."""
    return _build_subtotal(
        partial_sum["exact"] * multiplier, F.when(multiplier > 0, partial_sum["excess"])
    )


def subtract_subtotals(left: Column, right: Column) -> Column:
    """Return `left - right` as a subtotal."""
    exact = F.coalesce(left["exact"] - right["exact"], left["exact"], -right["exact"])
    return _build_subtotal(
        exact,
        F.coalesce(left["excess"] - right["excess"], left["excess"], -right["excess"]),
    )


def as_amount(total: Column) -> Column:
    """Convert a subtotal to a double, returning 0 for an empty subtotal."""
    return F.coalesce(total["excess"], total["exact"].cast("double"), F.lit(0.0))


def revenue_total(multiplier: Column | None = None) -> Column:
    """Aggregate function: sum `revenue_subtotal` values to a double, optionally scaling each by `multiplier`."""
    return as_amount(
        add_subtotals(
            F.col("subtotal")
            if multiplier is None
            else multiply_subtotal(F.col("subtotal"), multiplier)
        )
    )


def money_sum(amount: Column) -> Column:
    """Aggregate function: return the sum of the amounts, or 0 if there are none."""
    return as_amount(subtotal(amount))


def subtotal_over(amount: Column, window: WindowSpec) -> Column:
    """Compute the subtotal of `amount` over a window."""
    exact = amount.try_cast(EXACT_DECIMAL_TYPE)
    return _build_subtotal(
        F.sum(exact).over(window), F.sum(_excess(amount, exact)).over(window)
    )


def decimal_difference(left: Column, right: Column) -> Column:
    """Compute `left - right` with the same decimal arithmetic as the sums, so that 0.3 - 0.1 is 0.2."""
    operands = (
        (amount, amount.try_cast(EXACT_DECIMAL_TYPE)) for amount in (left, right)
    )
    difference = subtract_subtotals(
        *(_build_subtotal(exact, _excess(amount, exact)) for amount, exact in operands)
    )
    return F.when(left.isNotNull() & right.isNotNull(), as_amount(difference))


def _build_subtotal(exact: Column, excess: Column) -> Column:
    return F.struct(exact.alias("exact"), excess.alias("excess"))


def _excess(amount: Column, exact: Column) -> Column:
    return F.when(exact.isNull() & (amount != 0), amount * math.inf)
