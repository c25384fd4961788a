"""As-of (point-in-time) joins against versioned records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import calendar_month
from tillhouse.operators.joins import union_all
from tillhouse.operators.running import last_preceding_value, with_running_aggregates


def join_as_of(
    df: DataFrame, versions: DataFrame, key: str, at: str, since: str
) -> DataFrame:
    """Left join each row to the latest version of its key where `since` <= `at`.

    `versions` must have one row per key and `since`. Both sides are unioned and the versions are
    forward-filled per key, so the cost stays linear even for a key with many rows and many versions.
    """
    payload = F.struct(*(name for name in versions.columns if name not in (key, since)))
    changes = versions.dropna(subset=[key, since]).select(
        key, F.col(since).alias(at), payload.alias("_version")
    )
    version = F.col("_version")
    timeline = with_running_aggregates(
        union_all([df, changes]),
        [key],
        [at, version.isNull()],
        calendar_month(at),
        _in_force=last_preceding_value(version),
    )
    return timeline.filter(version.isNull()).select(*df.columns, "_in_force.*")
