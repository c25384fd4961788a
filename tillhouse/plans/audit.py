"""Audit logging, with one row for each table that was written, failed or was skipped."""

import threading
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.storage.warehouse import Batch, Warehouse

LOG_TABLE = "audit.etl_log"
PROBLEMS_TABLE = "audit.problems"

LOG_COLUMNS = {
    "log_id": "bigint",
    "warehouse": "string",
    "run_timestamp": "timestamp_ntz",
    "layer": "string",
    "table_name": "string",
    "rows_in": "bigint",
    "rows_out": "bigint",
    "bad_rows": "bigint",
    "notes": "string",
    "store": "string",
    "run_id": "string",
    "input_version": "string",
}
_PROBLEM_COLUMNS = {
    "run_timestamp": "timestamp_ntz",
    "table_name": "string",
    "status": "string",
    "problem": "string",
    "run_id": "string",
}


class AuditLog:
    """Appends to a warehouse's audit tables, creating them if needed. Existing entries are never rewritten."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._last_id: int | None = None
        self._id_lock = threading.Lock()

    def create(self) -> None:
        """Create an empty log table if it does not exist."""
        if not self._warehouse.exists(LOG_TABLE):
            self._warehouse.append(
                LOG_TABLE,
                _create_single_row_df(self._warehouse.spark, LOG_COLUMNS, {}).limit(0),
            )
            self._last_id = 0

    def entries(self) -> DataFrame:
        """Return all log entries."""
        self.create()
        return self._warehouse.read(LOG_TABLE)

    def next_id(self) -> int:
        """Reserve the next log_id, continuing from the highest stored ID."""
        with self._id_lock:
            if self._last_id is None:
                max_id = (
                    self._warehouse.exists(LOG_TABLE)
                    and self.entries().agg(F.max("log_id")).first()[0]
                )
                self._last_id = max_id or 0
            self._last_id += 1
            return self._last_id

    def append(self, entry: Mapping[str, object], batch: Batch | None = None) -> None:
        """Append one entry, keyed by the column names in `LOG_COLUMNS`."""
        self._warehouse.append(
            LOG_TABLE,
            _create_single_row_df(self._warehouse.spark, LOG_COLUMNS, entry),
            batch,
        )

    def append_problem(self, entry: Mapping[str, object]) -> None:
        """Record a failed or skipped table."""
        self._warehouse.append(
            PROBLEMS_TABLE,
            _create_single_row_df(self._warehouse.spark, _PROBLEM_COLUMNS, entry),
        )


def _create_single_row_df(
    spark: SparkSession, schema: Mapping[str, str], values: Mapping[str, object]
) -> DataFrame:
    select_list = ", ".join(
        f"CAST(:{name} AS {data_type}) AS {name}" for name, data_type in schema.items()
    )
    params = {
        name: value.isoformat() if isinstance(value, datetime) else value
        for name, value in values.items()
    }
    return spark.sql(f"SELECT {select_list}", dict.fromkeys(schema) | params)
