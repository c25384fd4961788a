"""Collect shuffle metrics from a DataFrame's executed plan."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame


class ShuffleMetrics(NamedTuple):
    tasks: int
    rows: int


def collect_shuffle_metrics(df: DataFrame) -> list[ShuffleMetrics]:
    """Execute `df` and return the number of partitions and records written for each shuffle."""

    def walk_plan(node) -> Iterator[ShuffleMetrics]:
        if node.nodeName() == "Exchange":
            yield ShuffleMetrics(
                node.numPartitions(),
                node.metrics().apply("shuffleRecordsWritten").value(),
            )
        if node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan().executedPlan()))
