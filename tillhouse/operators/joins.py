"""Equi-joins that handle data skew by salting hot keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which is
not the case when one side was just aggregated by the join key. These joins salt hot keys explicitly. If
a side is small enough to broadcast, they fall back to plain joins. Otherwise the partition count scales
with the input size.
"""

import json
import statistics
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from tillhouse.functions.names import column
from tillhouse.operators.spread import repartition_by_keys, estimate_task_count
from tillhouse.session import is_broadcastable, get_shuffle_partitions
from tillhouse.storage.scratch import materialize

# Keys are counted by hash bucket, so the histogram size is fixed regardless of key cardinality.
_NUM_BUCKETS = 4096


@dataclass(frozen=True)
class HotKeys:
    """A salting plan. `pieces` holds the number of salts per key hash bucket, and is empty if there is no skew."""

    keys: tuple[str, ...]
    pieces: tuple[int, ...] = ()

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys in one scan. A key is hot if it would fill at least half an average partition."""
        return (
            cls(tuple(keys))
            if is_broadcastable(df)
            else cls.find_each(df, [tuple(keys)])[0]
        )

    @classmethod
    def find_each(
        cls,
        df: DataFrame,
        key_sets: Sequence[tuple[str, ...]],
        weight_col: str | None = None,
    ) -> list["HotKeys"]:
        """Detect hot keys for several joins in one scan. `weight_col` holds row counts for pre-aggregated input."""
        if not key_sets:
            return []
        buckets = F.posexplode(F.array(*map(_hash_bucket, key_sets))).alias(
            "key_set", "bucket"
        )
        weighted = df.select(
            buckets, (F.col(weight_col) if weight_col else F.lit(1)).alias("rows")
        )
        histograms = [[0] * _NUM_BUCKETS for _ in key_sets]
        for key_set, bucket, size in (
            weighted.groupBy("key_set", "bucket").sum("rows").collect()
        ):
            histograms[key_set][bucket] = size
        hot_keys = []
        for keys, sizes in zip(key_sets, histograms, strict=True):
            median_size = statistics.median_low(sizes)
            rows_per_salt = max(
                sum(sizes) // (4 * get_shuffle_partitions(df.sparkSession)), 1
            )
            salt_counts = tuple(
                max((size - median_size) // rows_per_salt, 1) for size in sizes
            )
            hot_keys.append(cls(keys, salt_counts if max(salt_counts) > 1 else ()))
        return hot_keys

    def scatter(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Assign each row one of its key's salt values.

        The salt depends on the row's values and its input partition, never on row order. This spreads
        exact duplicates too, and stays deterministic when a task is retried after executor loss.
        """
        if not self.pieces or salt_col in df.columns:
            return df
        hashable_cols = [
            column(field.name)
            for field in df.schema
            if isinstance(field.dataType, AtomicType)
            and not isinstance(field.dataType, VariantType)
        ]
        salt = F.pmod(
            F.xxhash64(F.spark_partition_id(), *hashable_cols), self._piece_count()
        )
        return df.withColumn(salt_col, salt.cast("int"))

    def piece_by(self, col_name: str) -> Column:
        """Build a salt expression that co-locates rows with the same key and the same `col_name` value."""
        return F.pmod(
            F.xxhash64(col_name), self._piece_count() if self.pieces else F.lit(1)
        )

    def replicate(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        if not self.pieces:
            return df
        return df.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), self._piece_count() - 1))
        )

    def join(self, df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        """Join `df` to `lookup`, salting any hot keys. `df` is the side these hot keys describe."""
        if not self.pieces:
            return _join(df, lookup, self.keys, how)
        salted = self.scatter(df, "_salt")
        replicated = self.replicate(lookup, "_salt")
        return _join(salted, replicated, [*self.keys, "_salt"], how).drop("_salt")

    def _piece_count(self) -> Column:
        return F.get(
            F.from_json(F.lit(json.dumps(self.pieces)), "array<int>"),
            _hash_bucket(self.keys),
        )


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, which may have hot keys, to a `lookup` table with few rows per key."""
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    return _find_hot_keys(df, lookup, on).join(df, lookup, how)


def join_lookups(
    df: DataFrame, lookups: Mapping[str | tuple[str, ...], DataFrame], how: str = "left"
) -> DataFrame:
    """Join several lookup tables, each on its own join key. One scan detects the hot keys for all of them."""
    shuffle_keys = [
        key
        for key, lookup in lookups.items()
        if not is_broadcastable(lookup) and not is_broadcastable(df)
    ]
    hot_keys = dict(
        zip(
            shuffle_keys,
            HotKeys.find_each(df, [_normalize_join_keys(key) for key in shuffle_keys]),
            strict=True,
        )
    )
    for key, lookup in lookups.items():
        df = hot_keys.get(key, HotKeys(_normalize_join_keys(key))).join(df, lookup, how)
    return df


def skew_inner_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames that may both be skewed, salting each side's hot keys independently."""
    return _salted_join(
        left, _find_hot_keys(left, right, on), right, _find_hot_keys(right, left, on)
    )


def skew_left_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Left join two DataFrames where either may be skewed, such as a dimension table and its fact table.

    Spark can neither broadcast the preserved side of an outer join nor split the other side, so matched
    and unmatched rows are computed separately. A single count of `right` by key identifies both the hot
    keys and the missing keys.
    """
    if is_broadcastable(right):
        return left.join(right, on, "left")
    key_counts = materialize(
        right.groupBy(on).agg(F.count("*").alias("_rows")), "key-counts"
    )
    hot_right = (
        HotKeys((on,))
        if is_broadcastable(left)
        else HotKeys.find_each(key_counts, [(on,)], "_rows")[0]
    )
    hot_left = HotKeys.find(left, [on])
    unmatched = hot_left.join(left, key_counts.select(on), "left_anti")
    return union_all([_salted_join(left, hot_left, right, hot_right), unmatched])


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _salted_join(
    left: DataFrame, hot_left: HotKeys, right: DataFrame, hot_right: HotKeys
) -> DataFrame:
    left = hot_right.replicate(hot_left.scatter(left, "_left_salt"), "_right_salt")
    right = hot_left.replicate(hot_right.scatter(right, "_right_salt"), "_left_salt")
    salt_cols = [name for name in ("_left_salt", "_right_salt") if name in left.columns]
    return _join(left, right, [*hot_left.keys, *salt_cols], "inner").drop(*salt_cols)


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    num_partitions = estimate_task_count(left, right)
    if (
        num_partitions > 1
        and not is_broadcastable(right)
        and not is_broadcastable(left)
    ):
        left = repartition_by_keys(left, keys, num_partitions)
        right = repartition_by_keys(right, keys, num_partitions)
    return left.join(right, list(keys), how)


def _find_hot_keys(df: DataFrame, other: DataFrame, on: str | Sequence[str]) -> HotKeys:
    return (
        HotKeys(_normalize_join_keys(on))
        if is_broadcastable(other)
        else HotKeys.find(df, _normalize_join_keys(on))
    )


def _normalize_join_keys(on: str | Sequence[str]) -> tuple[str, ...]:
    return (on,) if isinstance(on, str) else tuple(on)


def _hash_bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(_NUM_BUCKETS)).cast("int")
