"""Helpers for splitting a stored table into consecutive batches by ingestion time."""

from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal


def build_arrival_filters(df: DataFrame, arrival_col: str, count: int) -> list[Column]:
    """Build filters for `count` equal time ranges of `arrival_col` that support Parquet predicate pushdown."""
    arrival = F.col(arrival_col)
    min_ts, max_ts = (
        bound or datetime(1970, 1, 1)
        for bound in df.agg(F.min(arrival), F.max(arrival)).first()
    )
    interval = (max_ts - min_ts) // count + timedelta(microseconds=1)
    bounds = [
        timestamp_literal(min_ts + index * interval) for index in range(count + 1)
    ]
    return [(arrival >= start) & (arrival < end) for start, end in pairwise(bounds)]


def split_by_arrival(
    df: DataFrame, arrival_col: str = "_ingested_at", count: int = 3
) -> list[DataFrame]:
    """Split `df` into `count` batches by arrival time, oldest first. Some batches may be empty."""
    return [
        df.filter(predicate)
        for predicate in build_arrival_filters(df, arrival_col, count)
    ]
