"""Quarantine rows rejected during cleaning, and replay them once they can be repaired."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import ENTITIES
from tillhouse.functions.names import column
from tillhouse.operators.accounting import RowCounts, row_count_aggregates
from tillhouse.operators.cleaning import CAUSES_COLUMN, Entity
from tillhouse.operators.joins import union_all
from tillhouse.plans.run import Run, Step
from tillhouse.storage.warehouse import Batch, Warehouse

RECOVERED_COLUMN = "_recovered"
# Staging column, present in the quarantine table only during a replay. Holds each repaired row to move to silver.
_REPAIRED_COLUMN = "_repaired"


def quarantine_table_name(entity: Entity) -> str:
    """Return the name of the table that stores an entity's rejected rows."""
    return f"quarantine.{entity.name}"


def refresh_quarantine(
    run: Run,
    read_raw: Callable[[Entity], DataFrame],
    entities: Sequence[Entity] = ENTITIES,
) -> None:
    """Overwrite each entity's quarantine table with its rejected rows: raw values, lineage and rejection reasons."""

    def create_step(entity: Entity) -> Step:
        return Step(
            quarantine_table_name(entity),
            lambda: entity.rejects(read_raw(entity)),
            "_quarantined_at",
        )

    run.execute([create_step(entity) for entity in entities])


def read_quarantined_rows(
    warehouse: Warehouse, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Return the record key, failed columns and lineage of every quarantined row across `entities`."""
    return union_all(
        [
            warehouse.read(quarantine_table_name(entity)).select(
                F.lit(entity.name).alias("entity"),
                F.col(entity.key[0]).alias("record_key"),
                F.col(CAUSES_COLUMN).alias("failed_columns"),
                "_source_file",
                "_ingested_at",
            )
            for entity in entities
        ]
    )


def replay_repaired(
    run: Run, entity: Entity, repairs: Mapping[str, Callable[[Column], Column]]
) -> None:
    """Apply `repairs` to the raw columns of quarantined rows, and move those that now pass validation to silver.

    Recovered rows are flagged in silver with `RECOVERED_COLUMN`; the rest remain unchanged. Rows to move are staged
    in the quarantine table first, so the next replay completes an interrupted one even if its `repairs` differ.
    """
    table = quarantine_table_name(entity)
    if _REPAIRED_COLUMN in run.warehouse.read(table).columns:
        _move_repaired(run, entity)
    quarantine_df = run.warehouse.read(table)
    row_struct = F.struct(*map(column, quarantine_df.columns))
    repaired_df = quarantine_df.withColumns(
        {
            "_held": row_struct,
            **{name: repair(column(name)) for name, repair in repairs.items()},
        }
    )
    typed_df = entity.typed(
        repaired_df.withColumn(_REPAIRED_COLUMN, row_struct),
        keep=["_held", _REPAIRED_COLUMN],
    )
    run.warehouse.replace(
        table,
        typed_df.select(
            "_held.*",
            F.when(entity.accepted, F.col(_REPAIRED_COLUMN)).alias(_REPAIRED_COLUMN),
        ),
    )
    _move_repaired(run, entity)


def _move_repaired(run: Run, entity: Entity) -> None:
    table = quarantine_table_name(entity)
    silver_table = f"silver.{entity.name}"
    is_repaired = F.col(_REPAIRED_COLUMN).isNotNull()
    quarantine_df = run.warehouse.read(table)
    batch = Batch(table, run.warehouse.version(table))
    recovered_df = entity.clean(
        quarantine_df.filter(is_repaired).select(f"{_REPAIRED_COLUMN}.*")
    ).withColumn(RECOVERED_COLUMN, F.lit(True))
    run.warehouse.append(silver_table, run.stamped(recovered_df, "_silver_at"), batch)
    run.record_batch(
        silver_table,
        RowCounts(*quarantine_df.agg(*row_count_aggregates(is_repaired)).first()),
        batch,
    )
    run.warehouse.replace(
        table, quarantine_df.filter(~is_repaired).drop(_REPAIRED_COLUMN)
    )
