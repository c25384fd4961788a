"""Checks on an audit log that may span multiple warehouses. Within a warehouse, log_id defines the write order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import ENTITIES
from tillhouse.functions.dates import calendar_day
from tillhouse.operators.running import (
    RunningAggregate,
    last_preceding_value,
    preceding_count,
    preceding_values,
    with_running_aggregates,
)
from tillhouse.plans.gold import KPIS

_IDS_PER_BLOCK = 16_384


def _with_running_by_log_id(
    audit_df: DataFrame, keys: list[str], **aggregates: RunningAggregate
) -> DataFrame:
    block = F.floor(F.col("log_id") / _IDS_PER_BLOCK)
    return with_running_aggregates(audit_df, keys, ["log_id"], block, **aggregates)


def number_writes(audit_df: DataFrame) -> DataFrame:
    """Number the audit entries from 1 within each warehouse, and sort by warehouse and write order."""
    report_cols = ("layer", "table_name", "rows_in", "rows_out", "bad_rows")
    numbered_df = _with_running_by_log_id(
        audit_df.select("warehouse", "log_id", *report_cols),
        ["warehouse"],
        earlier=preceding_count(),
    )
    report_df = numbered_df.select(
        "warehouse", (F.col("earlier") + 1).alias("write_order"), *report_cols
    )
    return report_df.orderBy("warehouse", "write_order")


def find_stale_gold_writes(audit_df: DataFrame) -> DataFrame:
    """Find gold writes with an input last written on an earlier day, or never, indicating a silent upstream failure."""
    table = F.col("table_name")
    silver_tables = {entity: f"silver.{entity.name}" for entity in ENTITIES}
    writes_df = audit_df.filter(
        table.isin(*silver_tables.values(), *(kpi.table for kpi in KPIS))
    )
    last_writes = {
        entity.name: last_preceding_value(F.when(table == name, F.col("run_timestamp")))
        for entity, name in silver_tables.items()
    }
    history_df = _with_running_by_log_id(
        writes_df.select("log_id", "warehouse", "table_name", "run_timestamp"),
        ["warehouse"],
        **last_writes,
    )
    input_structs = [
        F.struct(
            table.isin([kpi.table for kpi in KPIS if entity in kpi.inputs]).alias(
                "needed"
            ),
            F.lit(name).alias("input_table"),
            F.col(entity.name).alias("input_written_at"),
        )
        for entity, name in silver_tables.items()
    ]
    is_stale = F.col("input_written_at").isNull() | (
        calendar_day("input_written_at") < calendar_day("run_timestamp")
    )
    return (
        history_df.select("*", F.inline(F.array(*input_structs)))
        .filter(F.col("needed") & is_stale)
        .select("log_id", "warehouse", "table_name", "input_table", "input_written_at")
    )


def find_volume_anomalies(audit_df: DataFrame, window_size: int = 7) -> DataFrame:
    """Find writes with under half or over twice the median row count of the table's previous `window_size` writes."""
    counts_df = audit_df.select("log_id", "warehouse", "table_name", "rows_out").dropna(
        subset=["table_name", "rows_out"]
    )
    history_df = _with_running_by_log_id(
        counts_df,
        ["warehouse", "table_name"],
        recent=preceding_values(F.col("rows_out"), window_size),
    )
    row_count, baseline = (
        F.col(name).cast("decimal(20)") for name in ("rows_out", "baseline")
    )
    return (
        history_df.filter(F.size("recent") == window_size)
        .select(
            *counts_df.columns,
            F.get(F.sort_array("recent"), window_size // 2).alias("baseline"),
        )
        .withColumn(
            "anomaly",
            F.when(row_count * 2 < baseline, "drop").when(
                row_count > baseline * 2, "jump"
            ),
        )
        .filter(F.col("anomaly").isNotNull())
    )
