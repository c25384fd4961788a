"""Tests comparing skew-resistant operators with naive, single-task reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.compare import assert_same_rows, normalize_rows
from tillhouse.analytics.baskets import find_frequent_itemsets, find_frequent_pairs
from tillhouse.operators.accounting import CountingFilter
from tillhouse.operators.as_of import join_as_of
from tillhouse.operators.batches import split_by_arrival
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import (
    HotKeys,
    join_lookup,
    skew_inner_join,
    skew_left_join,
)
from tillhouse.operators.merge import (
    deduplicate_by_key,
    merge_into,
    repeat_rows,
    diff_tables,
)
from tillhouse.operators.reach import count_reachable
from tillhouse.operators.running import (
    with_range_blocks,
    last_preceding_value,
    preceding_sum,
    preceding_values,
    with_running_aggregates,
)
from tillhouse.operators.similar_text import pairs_within_one_edit


def create_skewed_df(spark, num_rows, num_keys, value_col):
    """Create a DataFrame where a third of the rows are exact duplicates with key 0 and a few have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 101 != 0, row_id % num_keys)
    return spark.range(num_rows, numPartitions=32).select(
        key.alias("key"), F.when(key != 0, row_id).alias(value_col)
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_lookup_matches_standard_join(spark, as_if_large, how):
    df = create_skewed_df(spark, 3000, 500, "value")
    lookup_df = spark.range(400).select(F.col("id").alias("key"), "id")
    assert_same_rows(
        join_lookup(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
    )


def test_join_lookup_distributes_hot_key_duplicates_across_partitions(
    spark, as_if_large
):
    df = create_skewed_df(spark, 60_000, 5000, "value")
    lookup_df = spark.range(5000).toDF("key")
    partition_sizes_df = (
        join_lookup(df, lookup_df, "key").groupBy(F.spark_partition_id()).count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 60_000 / 4


def test_salting_is_deterministic_when_task_retry_reorders_rows(spark, as_if_large):
    df = create_skewed_df(spark, 3000, 500, "value")
    hot_keys = HotKeys.find(df, ["key"])
    assert hot_keys.pieces
    assert_same_rows(
        hot_keys.scatter(df, "salt"),
        hot_keys.scatter(df.sortWithinPartitions(F.desc("value")), "salt"),
    )


def test_uniformly_distributed_keys_are_not_salted(spark, as_if_large):
    assert not HotKeys.find(spark.range(50_000), ["id"]).pieces


def test_joins_with_hot_keys_on_both_sides(spark, as_if_large):
    left_df = create_skewed_df(spark, 300, 50, "a")
    right_df = create_skewed_df(spark, 240, 40, "b")
    assert_same_rows(
        skew_inner_join(left_df, right_df, "key"), left_df.join(right_df, "key")
    )
    assert_same_rows(
        skew_left_join(left_df, right_df, "key"), left_df.join(right_df, "key", "left")
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_aggregates_match_window_functions(spark, as_if_large, keys):
    rng = random.Random(4)
    records = [
        (rng.choice(["a", "a", "b", None]), step, rng.choice([None, None, 1, 5]))
        for step in range(150)
    ]
    df = with_range_blocks(
        create_df(spark, "key string, step int, value int", records), ["step"]
    )
    value, step = F.col("value"), F.col("step")
    aggregates = {
        "total": preceding_sum(value),
        "last": last_preceding_value(value),
        "recent": preceding_values(step, 7),
    }
    preceding_window = (
        Window.partitionBy(F.lit(0), *keys)
        .orderBy(step)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = {
        "total": F.coalesce(F.sum(value).over(preceding_window), F.lit(0)),
        "last": F.last(value, True).over(preceding_window),
        "recent": F.slice(F.reverse(F.collect_list(step).over(preceding_window)), 1, 7),
    }
    assert df.select("block").distinct().count() > 4
    assert_same_rows(
        with_running_aggregates(df, keys, ["step"], F.col("block"), **aggregates),
        df.withColumns(expected),
    )


def test_join_as_of(spark):
    rng = random.Random(6)
    start = datetime(2024, 1, 1)
    timestamps = [start + timedelta(days=days) for days in range(0, 300, 10)]
    versions = [
        (key, valid_from, rng.choice([None, 1, 2]))
        for key in ("a", "b", None)
        for valid_from in rng.sample(timestamps, 4)
    ]
    rows = [
        (key, as_of) for key in ("a", "b", "c", None) for as_of in [None, *timestamps]
    ] * 2

    def get_effective_price(key, as_of):
        eligible = [
            version
            for version in versions
            if key and as_of and version[0] == key and version[1] <= as_of
        ]
        return max(eligible)[2] if eligible else None

    joined_df = join_as_of(
        create_df(spark, "key string, at timestamp_ntz", rows),
        create_df(spark, "key string, since timestamp_ntz, price int", versions),
        "key",
        "at",
        "since",
    )
    assert_same_rows(joined_df, [(*row, get_effective_price(*row)) for row in rows])


@pytest.mark.parametrize("hubs", [0, 3])
def test_count_reachable(spark, hubs):
    rng = random.Random(7)
    edges = {(rng.randrange(150), rng.randrange(3, 200)) for _ in range(400)}
    edges |= {
        (group, hub) for hub in range(hubs) for group in rng.sample(range(150), 130)
    }
    members = [
        (rng.choice([0, 1, rng.randrange(3, 220)]), rng.randrange(300))
        for _ in range(900)
    ]
    expected_counts = Counter(
        group
        for group, _ in {
            (group, member)
            for group, edge_key in edges
            for member_key, member in members
            if edge_key == member_key
        }
    )
    input_dfs = create_df(spark, "g int, v int", sorted(edges)), create_df(
        spark, "v int, m int", members
    )
    assert_same_rows(
        count_reachable(*input_dfs, "g", "v", "m"), expected_counts.items()
    )


def test_connected_components_of_long_chains_cycles_and_stars(spark):
    rng = random.Random(8)
    chain = rng.sample(range(200), 200)
    edges = (
        list(zip(chain, chain[1:], strict=False))
        + [(node, node + 1) for node in range(200, 299)]
        + [(299, 200)]
    )
    edges += [(399, node) for node in range(300, 400)] + [(500, 500)]
    expected = [
        (node, 0 if node < 200 else node // 100 * 100)
        for node in range(400)
        if node not in (0, 200, 300)
    ]
    assert_same_rows(
        find_connected_components(create_df(spark, "a int, b int", edges)), expected
    )


def test_pairs_within_one_edit(spark):
    rng, long_text = random.Random(9), "ab" * 700
    texts = ["".join(rng.choices("ab😀", k=rng.randrange(6))) for _ in range(150)] + [
        long_text,
        long_text + "a",
        "b" + long_text[1:],
    ]
    rows = [
        (index, "here" if index % 10 else "there", text)
        for index, text in enumerate(texts, start=1)
    ]

    def is_within_one_edit(a, b):
        prefix_len = next(
            (index for index, (x, y) in enumerate(zip(a, b, strict=False)) if x != y),
            min(len(a), len(b)),
        )
        return (
            a[prefix_len + 1 :] in (b[prefix_len:], b[prefix_len + 1 :])
            or a[prefix_len:] == b[prefix_len + 1 :]
        )

    expected = [
        (a[0], b[0], a[1], int(a[2] != b[2]))
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and is_within_one_edit(a[2], b[2])
    ]
    null_rows = [(900, None, "a"), (901, None, "a"), (902, "here", None)]
    pairs_df = pairs_within_one_edit(
        create_df(spark, "id int, place string, name string", rows + null_rows),
        "id",
        "place",
        "name",
    )
    assert_same_rows(pairs_df, expected)


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(10)
    sizes = [30, 30, 25, 12, 12, 9, 7] + [rng.randint(1, 5) for _ in range(90)]
    return {
        f"o{index}": sorted(
            f"p{number}" for number in rng.sample(range(max(size, 14)), size)
        )
        for index, size in enumerate(sizes)
    }


def create_basket_items_df(spark, baskets):
    rows = [
        (order, product) for order, products in baskets.items() for product in products
    ]
    return create_df(spark, "order_id string, product_id string", rows)


@pytest.mark.parametrize("large_basket", [3, 20, 100])
def test_frequent_pairs_are_exact_for_any_large_basket_threshold(
    spark, baskets, large_basket
):
    pair_counts = Counter(
        pair for products in baskets.values() for pair in combinations(products, 2)
    )
    pairs_df = find_frequent_pairs(
        create_basket_items_df(spark, baskets), 3, large_basket
    ).select("product_a", "product_b", "baskets")
    assert_same_rows(
        pairs_df, [(*pair, count) for pair, count in pair_counts.items() if count >= 3]
    )


def test_pair_and_reachable_counts_with_many_large_baskets(spark):
    rng = random.Random(11)
    baskets = {
        f"o{index}": sorted(f"p{40 * index + n}" for n in rng.sample(range(200), 130))
        for index in range(230)
    }
    items_df = create_basket_items_df(spark, baskets)
    pair_counts = Counter(
        pair for products in baskets.values() for pair in combinations(products, 2)
    )
    pairs_df = find_frequent_pairs(items_df, 4, large_basket=20).select(
        "product_a", "product_b", "baskets"
    )
    assert_same_rows(
        pairs_df, [(*pair, count) for pair, count in pair_counts.items() if count >= 4]
    )
    reachable_df = count_reachable(
        items_df, items_df.toDF("order_id", "other"), "product_id", "order_id", "other"
    )
    co_purchase_counts = Counter(product for pair in pair_counts for product in pair)
    assert_same_rows(
        reachable_df,
        [(product, count + 1) for product, count in co_purchase_counts.items()],
    )


def test_find_frequent_itemsets(spark, baskets):
    itemset_counts = Counter(
        items
        for products in baskets.values()
        for size in (2, 3, 4)
        for items in combinations(products, size)
    )
    expected = [
        (items, len(items), count)
        for items, count in itemset_counts.items()
        if count >= len(baskets) / 15
    ]
    assert {row[1] for row in expected} == {2, 3, 4}
    assert_same_rows(
        find_frequent_itemsets(create_basket_items_df(spark, baskets), one_in=15),
        expected,
    )


def test_merge_rewrites_only_affected_files(spark, warehouse, as_if_large):
    def upsert_and_list_files(rows):
        updates_df = create_df(spark, "id bigint, version int", rows)
        merge_into(
            warehouse,
            "master.t",
            updates_df,
            ["id"],
            lambda df: deduplicate_by_key(df, ["id"], ["version"]),
        )
        return set(warehouse.read("master.t").inputFiles())

    warehouse.replace(
        "master.t", spark.range(40, numPartitions=4).withColumn("version", F.lit(1))
    )
    original_files = set(warehouse.read("master.t").inputFiles())
    assert original_files < upsert_and_list_files([(None, 1), (99, 1)])
    assert len(original_files & upsert_and_list_files([(3, 2), (4, 0), (None, 2)])) == 3
    upsert_and_list_files([])
    expected_versions = defaultdict(lambda: 1, {3: 2, None: 2})
    assert_same_rows(
        warehouse.read("master.t"),
        [(key, expected_versions[key]) for key in [*range(40), 99, None]],
    )


def test_diff_tables_counts_duplicates_and_treats_nulls_as_equal(spark):
    old_df = create_df(
        spark, "v string", [(value,) for value in ["a", "a", "a", None, "b"]]
    )
    new_df = create_df(
        spark, "v string", [(value,) for value in ["a", None, "b", "b", "B"]]
    )
    assert_same_rows(
        diff_tables(old_df, new_df),
        [("delete", "a"), ("delete", "a"), ("insert", "b"), ("insert", "B")],
    )


def test_repeat_rows(spark):
    repeated_df = repeat_rows(
        create_df(spark, "n int", [(0,), (None,), (1,), (250_001,)]), F.col("n"), "copy"
    )
    summary_df = repeated_df.groupBy("n").agg(
        F.count("*"), F.count_distinct("copy"), F.max("copy")
    )
    assert_same_rows(summary_df, [(1,) * 4, (250_001,) * 4])


@pytest.mark.parametrize("days", [[], [5, 5], [1, 2, 3, 4, 30]])
def test_batches_contain_all_rows_in_arrival_order(spark, days):
    rows = [(datetime(2024, 1, day),) for day in days]
    batches = split_by_arrival(create_df(spark, "_ingested_at timestamp_ntz", rows))
    assert len(batches) == 3
    assert [
        row for batch_df in batches for row in sorted(normalize_rows(batch_df))
    ] == rows


@pytest.mark.parametrize(("size", "counts"), [(0, (0, 0, 0)), (10, (10, 3, 7))])
def test_counting_filter_collects_row_counts_during_write(
    spark, warehouse, size, counts
):
    counting_filter = CountingFilter(
        spark.range(10).limit(size).distinct(), F.when(F.col("id") < 3, True)
    )
    warehouse.replace("silver.t", counting_filter.rows)
    assert counting_filter.counts() == counts
