"""Execution context for a pipeline run: target stores, clock and per-table results."""

import logging
import uuid
from collections.abc import Callable, Collection, Sequence
from datetime import datetime
from typing import Literal, NamedTuple, Protocol

from pyspark.sql import Column, DataFrame

from tillhouse.functions.dates import timestamp_literal, utc_now
from tillhouse.operators.accounting import CountingFilter, RowCounts
from tillhouse.plans.audit import AuditLog
from tillhouse.session import job_pool
from tillhouse.sources.landing import SEMI_STRUCTURED, STRUCTURED
from tillhouse.storage.warehouse import Batch, Warehouse

log = logging.getLogger(__name__)


class Store(Protocol):
    """A storage backend that reads and overwrites tables, such as a `Warehouse` or a `JdbcStore`."""

    name: str

    def exists(self, table: str) -> bool: ...

    def read(self, table: str) -> DataFrame: ...

    def replace(self, table: str, df: DataFrame) -> None: ...


class Step(NamedTuple):
    """A pipeline step that overwrites one table.

    Attributes:
        table: Target table name, as `layer.name`.
        build: Returns the DataFrame to write. Called when the step runs, so its errors fail only this table.
        stamp: Name of the processing timestamp column.
        inputs: Upstream tables. The step is skipped if any of them failed or was skipped in this run.
        route: Selects the target store.
        accepted: Filter condition for valid rows; all other rows are counted as rejected.
    """

    table: str
    build: Callable[[], DataFrame]
    stamp: str
    inputs: tuple[str, ...] = ()
    route: str = STRUCTURED
    accepted: Column | None = None


class StepResult(NamedTuple):
    """The result of a step. 'reused' means the table was already written by the interrupted run being resumed."""

    status: Literal["written", "reused", "failed", "skipped"]
    counts: RowCounts | None = None
    problem: str | None = None
    cause: type[Exception] | None = None


class IncompleteRunError(RuntimeError):
    """Raised when one or more steps in a run failed or were skipped."""


class Run:
    """Writes tables and records each write in the audit log.

    Gold and audit tables are always stored in `warehouse`. Other tables are too, unless a separate store
    is provided for the semi-structured route.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        semi_structured: Store | None = None,
        clock: Callable[[], datetime] = utc_now,
    ):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.stores: dict[str, Store] = {
            STRUCTURED: warehouse,
            SEMI_STRUCTURED: semi_structured or warehouse,
        }
        self.clock = clock
        self.audit = AuditLog(warehouse)
        self.run_id = uuid.uuid4().hex
        self.input_version: str | None = None
        self.outcomes: dict[str, StepResult] = {}

    @property
    def problems(self) -> dict[str, str]:
        """The error message for each failed or skipped table."""
        return {
            table: result.problem
            for table, result in self.outcomes.items()
            if result.problem
        }

    @property
    def reused(self) -> set[str]:
        """The names of the tables reused from an interrupted run."""
        return {
            table
            for table, result in self.outcomes.items()
            if result.status == "reused"
        }

    def check(self, ignored_errors: Collection[type[Exception]] = ()) -> None:
        """Raise `IncompleteRunError` if any table was not built, unless the cause is in `ignored_errors`."""
        failed_tables = [
            table
            for table in self.problems
            if self.outcomes[table].cause not in ignored_errors
        ]
        if failed_tables:
            raise IncompleteRunError(
                "; ".join(
                    f"{table}: {self.outcomes[table].problem}"
                    for table in failed_tables
                )
            )

    def expose_all(self) -> None:
        """Refresh the catalog views for all tables in this run's warehouses."""
        for store in dict.fromkeys(self.stores.values()):
            if isinstance(store, Warehouse):
                store.expose_all()

    def stamped(self, df: DataFrame, column_name: str) -> DataFrame:
        """Add a processing timestamp column with the same value in every row."""
        return df.withColumn(column_name, timestamp_literal(self.clock()))

    def execute(self, steps: Sequence[Step]) -> None:
        """Run independent steps concurrently and audit them in the given order. Failures are isolated per step."""
        with job_pool(self.spark) as submit:
            futures = [
                (step, submit(self._write, step))
                for step in steps
                if step.table not in self.reused
            ]
            for step, future in futures:
                result = self.outcomes[step.table] = future.result()
                if result.problem:
                    submit(self._report, step.table, result)
                else:
                    submit(
                        self.audit.append,
                        self._entry(step.table, result.counts, step.route),
                    )

    def build(self, step: Step) -> DataFrame:
        """Execute one step, raising if it fails, and return the stored table without its processing timestamp."""
        self.execute([step])
        self.check()
        return self.stores[step.route].read(step.table).drop(step.stamp)

    def record_batch(self, table: str, counts: RowCounts, batch: Batch) -> None:
        """Record an appended batch in the audit log. Idempotent if the batch is replayed."""
        entry = self._entry(table, counts, STRUCTURED) | {
            "notes": f"batch {batch.number} of {batch.feed}"
        }
        self.audit.append(entry, Batch(f"{batch.feed} > {table}", batch.number))

    def _write(self, step: Step) -> StepResult:
        failed_inputs = [
            table
            for table in step.inputs
            if table in self.outcomes and self.outcomes[table].problem
        ]
        if failed_inputs:
            return StepResult(
                "skipped",
                problem=f"it needs {', '.join(failed_inputs)}, which this run could not build",
            )
        try:
            row_filter = CountingFilter(step.build(), step.accepted)
            self.stores[step.route].replace(
                step.table, self.stamped(row_filter.rows, step.stamp)
            )
        except Exception as error:
            log.debug("%s failed", step.table, exc_info=True)
            return StepResult(
                "failed", problem=f"{type(error).__name__}: {error}", cause=type(error)
            )
        return StepResult("written", row_filter.counts())

    def _entry(self, table: str, counts: RowCounts, route: str) -> dict[str, object]:
        log.info("%s: %d rows read, %d written, %d rejected", table, *counts)
        return {
            "log_id": self.audit.next_id(),
            "warehouse": self.warehouse.name,
            "run_timestamp": self.clock(),
            "layer": table.partition(".")[0],
            "table_name": table,
            **counts._asdict(),
            "notes": "",
            "store": self.stores[route].name,
            "run_id": self.run_id,
            "input_version": self.input_version,
        }

    def _report(self, table: str, result: StepResult) -> None:
        log.error("%s %s: %s", table, result.status, result.problem)
        entry = {
            "table_name": table,
            "status": result.status,
            "problem": result.problem,
        }
        self.audit.append_problem(
            entry | {"run_timestamp": self.clock(), "run_id": self.run_id}
        )
