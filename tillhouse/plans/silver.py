"""Silver layer: typed, normalised rows that pass their entity's validation rules."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.entities import ENTITIES
from tillhouse.operators.cleaning import Entity
from tillhouse.plans.run import Run, Step


def refresh_silver(
    run: Run,
    entities: Sequence[Entity] = ENTITIES,
    read_raw: Callable[[Entity], DataFrame] | None = None,
) -> None:
    """Overwrite each entity's silver table, counting rejected rows in the same pass.

    Reads from the stored bronze tables by default. Pass `read_raw` to use a different source.
    """
    read_raw = read_raw or partial(read_layer, run, "bronze")

    def create_step(entity: Entity) -> Step:
        return Step(
            table=f"silver.{entity.name}",
            build=lambda: entity.typed(read_raw(entity)),
            stamp="_silver_at",
            inputs=(f"bronze.{entity.name}",),
            route=entity.route,
            accepted=entity.accepted,
        )

    run.execute([create_step(entity) for entity in entities])


def read_layer(run: Run, layer: str, entity: Entity) -> DataFrame:
    """Read an entity's bronze or silver table from the store configured for its route."""
    return run.stores[entity.route].read(f"{layer}.{entity.name}")
