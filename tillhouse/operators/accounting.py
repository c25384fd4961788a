"""Input, output and rejected row count metrics, collected during a write."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class RowCounts(NamedTuple):
    """Input, output and rejected row counts, where `rows_in == rows_out + bad_rows`."""

    rows_in: int
    rows_out: int
    bad_rows: int


def row_count_aggregates(accepted: Column) -> list[Column]:
    """Build the aggregate expressions for `RowCounts`, counting rows that match `accepted` as output."""
    rows_in = F.count(F.lit(1))
    rows_out = F.count_if(accepted)
    return [
        rows_in.alias("rows_in"),
        rows_out.alias("rows_out"),
        (rows_in - rows_out).alias("bad_rows"),
    ]


class CountingFilter:
    """A filter that records row counts in an `Observation`, so auditing needs no second scan."""

    def __init__(self, rows: DataFrame, accepted: Column | None = None):
        accepted = F.lit(True) if accepted is None else accepted
        self._observation = Observation()
        self.rows = rows.observe(
            self._observation, *row_count_aggregates(accepted)
        ).filter(accepted)

    def counts(self) -> RowCounts:
        """Return the counts from the first action on `rows`. This blocks, so call it only after the action succeeds."""
        return RowCounts(**self._observation.get)
