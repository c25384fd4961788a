"""The gold layer: KPI table definitions, refresh, control totals and previews."""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import CUSTOMERS, ORDERS, PRODUCTS, RETURNS
from tillhouse.functions.money import money_sum
from tillhouse.operators.cleaning import Entity
from tillhouse.operators.joins import union_all
from tillhouse.plans import kpis
from tillhouse.plans.run import Run, Step
from tillhouse.plans.silver import read_layer
from tillhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

GOLD_TIMESTAMP_COLUMN = "gold_created_at"


class Kpi(NamedTuple):
    """A gold table definition: `build` takes the cleaned `inputs` in order; `amount` is its main monetary column."""

    table: str
    build: Callable[..., DataFrame]
    inputs: tuple[Entity, ...]
    amount: str


DAILY_REVENUE = Kpi(
    "gold.daily_revenue_summary", kpis.daily_revenue, (ORDERS,), "gross_revenue"
)
PRODUCT_SALES = Kpi(
    "gold.product_performance", kpis.product_sales, (PRODUCTS, ORDERS), "total_revenue"
)
CUSTOMER_VALUE = Kpi(
    "gold.customer_lifetime_value",
    kpis.customer_value,
    (CUSTOMERS, ORDERS, RETURNS),
    "lifetime_value",
)
CITY_REVENUE = Kpi(
    "gold.city_revenue_summary", kpis.city_revenue, (CUSTOMERS, ORDERS), "total_revenue"
)
REFUNDS = Kpi(
    "gold.return_analysis", kpis.refunds_by_reason, (RETURNS,), "total_refunded"
)

REVENUE_KPIS = (DAILY_REVENUE, PRODUCT_SALES, CUSTOMER_VALUE, CITY_REVENUE)
KPIS = (*REVENUE_KPIS, REFUNDS)


def refresh_gold(
    run: Run,
    tables: Sequence[Kpi] = KPIS,
    read_cleaned: Callable[[Entity], DataFrame] | None = None,
) -> None:
    """Rebuild gold tables from the stored silver tables, or from `read_cleaned` if provided."""
    read_cleaned = read_cleaned or partial(read_layer, run, "silver")

    def create_step(kpi: Kpi) -> Step:
        input_tables = tuple(f"silver.{entity.name}" for entity in kpi.inputs)
        return Step(
            kpi.table,
            lambda: kpi.build(*map(read_cleaned, kpi.inputs)),
            GOLD_TIMESTAMP_COLUMN,
            input_tables,
        )

    run.execute([create_step(kpi) for kpi in tables])


def control_totals(warehouse: Warehouse, tables: Sequence[Kpi] = KPIS) -> DataFrame:
    """Sum each stored table's main monetary column, returning table_name and amount_total."""
    return union_all(
        [
            warehouse.read(kpi.table).select(
                F.lit(kpi.table).alias("table_name"),
                money_sum(F.col(kpi.amount)).alias("amount_total"),
            )
            for kpi in tables
        ]
    )


def previews(
    warehouse: Warehouse, tables: Sequence[Kpi] = REVENUE_KPIS, num_rows: int = 3
) -> DataFrame:
    """Return each stored table's top `num_rows` rows by amount as JSON. Missing tables are skipped with a warning."""
    preview_dfs = []
    for kpi in tables:
        if not warehouse.exists(kpi.table):
            log.warning("%s does not exist, so it has no preview", kpi.table)
            continue
        df = warehouse.read(kpi.table).drop(GOLD_TIMESTAMP_COLUMN)
        json_options = {
            "ignoreNullFields": "false",
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
        }
        entry = F.struct(
            -F.col(kpi.amount),
            F.to_json(F.struct(*df.columns), json_options).alias("json"),
        )
        top_df = df.orderBy(F.desc(kpi.amount), *df.columns).limit(num_rows)
        ranked_df = top_df.select(
            F.posexplode(F.sort_array(F.collect_list(entry))["json"]).alias(
                "index", "row_json"
            )
        )
        preview_dfs.append(ranked_df.withColumn("table_name", F.lit(kpi.table)))
    if not preview_dfs:
        return warehouse.spark.createDataFrame(
            [], "table_name string, row_no int, row_json string"
        )
    return union_all(preview_dfs).select(
        "table_name", (F.col("index") + 1).alias("row_no"), "row_json"
    )
