"""Uniqueness, referential integrity and reconciliation checks on cleaned tables. Cleaning does not enforce these."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import CUSTOMERS, ORDERS, PRODUCTS, RETURNS
from tillhouse.functions.dates import calendar_day
from tillhouse.functions.money import (
    decimal_difference,
    money_sum,
    revenue_subtotal,
    revenue_total,
    sum_or_zero,
)
from tillhouse.operators.cleaning import Entity
from tillhouse.operators.joins import join_lookups, union_all
from tillhouse.plans import gold
from tillhouse.storage.warehouse import Warehouse


class ForeignKey(NamedTuple):
    """A foreign key from `child` to `parent`. `amount` names the child's monetary column."""

    child: Entity
    key: str
    parent: Entity
    amount: str


FOREIGN_KEYS = (
    ForeignKey(ORDERS, "customer_id", CUSTOMERS, "net_revenue"),
    ForeignKey(ORDERS, "product_id", PRODUCTS, "net_revenue"),
    ForeignKey(RETURNS, "product_id", PRODUCTS, "refund_amount"),
    ForeignKey(RETURNS, "order_id", ORDERS, "refund_amount"),
)


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Find duplicate keys, with the number of rows (`row_count`) and distinct rows (`versions`) for each."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*key_cols)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("versions"))
        .filter(F.col("row_count") > 1)
    )


def find_orphan_keys(
    cleaned_dfs: Mapping[Entity, DataFrame],
    foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS,
) -> DataFrame:
    """Find foreign key values missing from their parent table, with the child row count and total amount for each."""
    orphan_dfs = []
    for fk in foreign_keys:
        child_keys_df = (
            cleaned_dfs[fk.child]
            .filter(F.col(fk.key).isNotNull())
            .groupBy(fk.key)
            .agg(
                F.count("*").alias("row_count"),
                money_sum(F.col(fk.amount)).alias("amount"),
            )
        )
        # Avoid an anti join: Spark would push it below the aggregation, where hot keys would skew the join.
        parent_keys_df = (
            cleaned_dfs[fk.parent]
            .groupBy(fk.key)
            .agg(F.count("*").alias("parent_rows"))
        )
        unmatched_df = child_keys_df.join(parent_keys_df, fk.key, "left").filter(
            F.col("parent_rows").isNull()
        )
        label = F.lit(f"{fk.child.name}.{fk.key}").alias("link_name")
        orphan_dfs.append(
            unmatched_df.select(
                label, F.col(fk.key).alias("missing_id"), "row_count", "amount"
            )
        )
    return union_all(orphan_dfs)


def find_invalid_returns(returns_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Find returns that fail validation against their order lines, reporting the first failed check for each."""
    line_key = ("order_id", "product_id")
    lines_df = orders_df.groupBy(*line_key).agg(
        money_sum(F.col("net_revenue")).alias("paid"),
        F.min(calendar_day("order_date")).alias("ordered_on"),
    )
    known_orders_df = lines_df.groupBy("order_id").agg(F.count("*").alias("products"))
    refunds_df = returns_df.select(
        "return_id", *line_key, "refund_amount", "return_date"
    )
    problem = (
        F.when(F.col("products").isNull(), "unknown_order")
        .when(F.col("paid").isNull(), "product_not_in_order")
        .when(calendar_day("return_date") < F.col("ordered_on"), "before_order")
        .when(
            decimal_difference(F.col("refund_amount"), F.col("paid")) > 0.01,
            "refund_exceeds_paid",
        )
    )
    checked_df = join_lookups(
        refunds_df, {line_key: lines_df, "order_id": known_orders_df}
    ).withColumn("problem", problem)
    return checked_df.filter(F.col("problem").isNotNull()).select(
        "return_id", *line_key, "refund_amount", "paid", "problem"
    )


def reconcile_revenue(
    warehouse: Warehouse, orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Reconcile each stored revenue KPI against the orders: gold_total = silver_total - left_out + counted_again.

    An order line contributes to a table once per matching product or customer row. Unmatched lines are
    reported in `left_out`, and duplicates from join fan-out in `counted_again`.
    """
    aggregates = (F.count("*").alias("lines"), revenue_subtotal())
    by_has_date_df = orders.groupBy(
        F.col("order_date").isNotNull().cast("bigint").alias("dated")
    ).agg(*aggregates)
    product_counts_df = products.groupBy("product_id").agg(F.count("*").alias("listed"))
    customer_counts_df = customers.groupBy("customer_id").agg(
        F.count("*").alias("listed"), F.count("city").alias("located")
    )
    by_product_df = (
        orders.groupBy("product_id")
        .agg(*aggregates)
        .join(product_counts_df, "product_id", "left")
    )
    by_customer_df = (
        orders.groupBy("customer_id")
        .agg(*aggregates)
        .join(customer_counts_df, "customer_id", "left")
    )

    def unpivot_match_counts(
        subtotals_df: DataFrame, count_col_by_kpi: Mapping[gold.Kpi, str]
    ) -> DataFrame:
        match_counts = F.create_map(
            *(
                expr
                for kpi, name in count_col_by_kpi.items()
                for expr in (F.lit(kpi.table), F.col(name))
            )
        )
        return subtotals_df.select(
            "lines", "subtotal", F.explode(match_counts).alias("table_name", "times")
        ).fillna({"times": 0})

    dfs = [
        unpivot_match_counts(by_has_date_df, {gold.DAILY_REVENUE: "dated"}),
        unpivot_match_counts(by_product_df, {gold.PRODUCT_SALES: "listed"}),
        unpivot_match_counts(
            by_customer_df,
            {gold.CUSTOMER_VALUE: "listed", gold.CITY_REVENUE: "located"},
        ),
        gold.control_totals(warehouse, gold.REVENUE_KPIS),
    ]
    match_count = F.col("times")
    return (
        union_all(dfs)
        .groupBy("table_name")
        .agg(
            revenue_total().alias("silver_total"),
            F.max("amount_total").alias("gold_total"),
            revenue_total((match_count == 0).cast("int")).alias("left_out"),
            sum_or_zero(F.when(match_count == 0, F.col("lines"))).alias(
                "rows_left_out"
            ),
            revenue_total(F.greatest(match_count - 1, F.lit(0))).alias("counted_again"),
        )
    )
