"""Tests for the warehouse, the JDBC store and scratch storage."""

from datetime import datetime
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.builders import create_df, create_raw_df
from tests.compare import assert_same_rows, normalize_rows
from tests.faults import SimulatedCrash, stop_before_commit
from tillhouse.entities import RETURNS
from tillhouse.storage.folders import Folder
from tillhouse.storage.jdbc import JdbcStore
from tillhouse.storage.queries import scan_database_query
from tillhouse.storage.scratch import materialized, scratch_path, superseding
from tillhouse.storage.warehouse import Batch, MissingTableError, Warehouse


def test_replace_overwrites_rows_and_schema_with_snapshot_isolation(spark, warehouse):
    warehouse.replace(
        "silver.things", create_df(spark, "a string, b string", [("1", "2")])
    )
    snapshot_df = warehouse.read("silver.things")
    warehouse.replace("silver.things", snapshot_df.select(F.col("a").cast("int")))
    assert normalize_rows(Warehouse(spark, warehouse.root).read("silver.things")) == [
        (1,)
    ]
    assert normalize_rows(snapshot_df) == [("1", "2")]


def test_uncommitted_write_is_not_visible(spark, warehouse):
    with pytest.raises(Exception, match="made-up fault"):
        warehouse.replace(
            "gold.t",
            spark.range(9).filter(
                F.assert_true(F.col("id") < 8, "made-up fault").isNull()
            ),
        )
    with pytest.raises(MissingTableError):
        warehouse.read("gold.t")
    warehouse.replace("gold.t", spark.range(2))
    with stop_before_commit("gold.t"), pytest.raises(SimulatedCrash):
        warehouse.append("gold.t", spark.range(5))
    assert warehouse.read("gold.t").count() == 2
    unused_paths = warehouse.unused_paths("gold.t")
    assert len(unused_paths) == 2
    assert not any(
        Path(path).name in file
        for path in unused_paths
        for file in warehouse.read("gold.t").inputFiles()
    )


def test_append_evolves_schema_and_is_idempotent_per_batch(spark, warehouse):
    warehouse.append(
        "bronze.t", create_df(spark, "a string", [("1",)]), Batch("feed", 0)
    )
    for _ in range(2):
        warehouse.append(
            "bronze.t", create_df(spark, "b string", [("2",)]), Batch("feed", 1)
        )
    warehouse.compact("bronze.t")
    assert_same_rows(warehouse.read("bronze.t"), [("1", None), (None, "2")])
    assert warehouse.has_batch("bronze.t", Batch("feed", 1))
    assert not warehouse.has_batch("bronze.t", Batch("other feed", 0))
    with pytest.raises(TypeError):
        warehouse.append("bronze.t", create_df(spark, "a int", [(1,)]))


def test_supports_special_characters_in_table_names(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"), sql_prefix="odd_")
    names = [
        "bronze.price_list.v2",
        "bronze.price_list+v2",
        "bronze.../up",
        "bronze._été",
    ]
    for index, name in enumerate(names):
        warehouse.append(name, spark.range(index))
        warehouse.append(name, spark.range(1).withColumn("added", F.lit(1)))
    assert warehouse.tables("bronze") == sorted(names)
    assert [
        spark.table(warehouse.expose(name)).filter("added IS NULL").count()
        for name in names
    ] == [0, 1, 2, 3]


def test_partition_pruning_applies_across_appends(spark, warehouse):
    for _ in range(2):
        warehouse.append(
            "silver.t",
            create_df(spark, "v int, p int", [(1, 1), (2, 2), (3, None)]),
            partition_by=["p"],
        )
    filtered_df = warehouse.read("silver.t").filter("p = 2")
    assert (
        normalize_rows(filtered_df)
        == normalize_rows(spark.table(warehouse.expose("silver.t")).filter("p = 2"))
        == [(2, 2)] * 2
    )
    assert (
        "PartitionFilters: [isnotnull(p"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_jdbc_round_trip(spark):
    schema = "text string, moment timestamp_ntz, amount double, flag boolean"
    timestamps = [
        datetime(2024, 10, 6, 2, 30),
        datetime(2024, 11, 3, 1, 30),
        datetime(2024, 11, 3, 5, 30),
        datetime(2024, 3, 10, 2, 30, 0, 123456),
        datetime(1970, 1, 1),
    ]
    texts = ["", " padded ", "Жカ😀", "it's", "long " * 20_000]
    rows = [
        (text, timestamp, 0.1, True)
        for text, timestamp in zip(texts, timestamps, strict=True)
    ] * 2 + [(None,) * 4]
    database = JdbcStore.from_settings(spark, or_in_memory=True)
    with pytest.raises(MissingTableError):
        database.read("gold.t")
    database.replace("gold.t", spark.range(3))
    database.replace("gold.t", create_df(spark, schema, rows))
    assert_same_rows(database.read("gold.t"), rows)


def test_jdbc_stores_timestamp_ntz_as_wall_clock_time(spark):
    url = "jdbc:derby:memory:wall_time;create=true"
    JdbcStore(spark, url).replace(
        "gold.t",
        create_df(spark, "moment timestamp_ntz", [(datetime(2024, 7, 1, 12),)]),
    )
    stored_value = spark.read.jdbc(
        url, '(SELECT CAST("moment" AS VARCHAR(30)) AS shown FROM gold.t) AS t'
    ).first()[0]
    assert stored_value.startswith("2024-07-01 12:00:00")
    assert spark.read.jdbc(url, "gold.t").dtypes == [("moment", "timestamp")]


def test_jdbc_query_on_external_table_returns_balanced_partitions(spark):
    url = "jdbc:derby:memory:foreign;create=true"
    rows = [
        (f"o{index % 700}" if index % 50 else None, index % 3) for index in range(3000)
    ] + [("it's", 1)]
    create_df(spark, "name string, amount int", rows).write.jdbc(url, "things")
    result_df = JdbcStore(spark, url, connections=4).query(
        'SELECT "name" FROM things WHERE "amount" > 0'
    )
    assert_same_rows(result_df, [(name,) for name, amount in rows if amount])
    partition_sizes = [
        size for _, size in result_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 4 and max(partition_sizes) < 2 * min(partition_sizes)


def test_return_counts_are_correct_when_database_sort_spills_to_disk(spark, tmp_path):
    num_orders, num_repeat_returns = 200_000, 50_000
    id_columns = {
        "return_id": F.expr("'r' || id"),
        "order_id": F.expr(f"'o' || id % {num_orders}"),
    }
    returns_df = spark.range(num_orders + num_repeat_returns).crossJoin(
        create_raw_df(spark, RETURNS, [{"return_date": "2024-01-02"}])
    )
    returns_df.withColumns(id_columns).drop("id").write.parquet(
        str(tmp_path / "raw_returns.parquet")
    )
    expected = [
        (f"o{index}", 1 + (index < num_repeat_returns), datetime(2024, 1, 2))
        for index in range(num_orders)
    ]
    assert_same_rows(scan_database_query(spark, str(tmp_path)), expected)


def test_small_appends_are_compacted_without_listing_versions(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tillhouse.storage.warehouse._MERGED_AT_ONCE", 3)
    with patch.object(Folder, "names", side_effect=AssertionError):
        for batch_id in range(10):
            batch_df = create_df(spark, "v int, p int", [(batch_id, batch_id % 2)])
            warehouse.append("audit.t", batch_df, Batch("feed", batch_id), ["p"])
    reopened = Warehouse(spark, warehouse.root)
    assert_same_rows(
        reopened.read("audit.t"), [(batch_id, batch_id % 2) for batch_id in range(10)]
    )
    assert len(reopened.read("audit.t").inputFiles()) == 3 and reopened.has_batch(
        "audit.t", Batch("feed", 9)
    )
    assert len(reopened.read_partitions("audit.t", "p", [0]).inputFiles()) == 1


def test_duplicate_inserts_are_not_published(spark):
    original_jdbc, calls = DataFrameWriter.jdbc, []

    def duplicate_first_write(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        if not calls:
            original_jdbc(writer, url, table, "append", properties)
        calls.append(table)

    database = JdbcStore.from_settings(spark, or_in_memory=True)
    with patch.object(DataFrameWriter, "jdbc", duplicate_first_write):
        database.replace("gold.t", spark.range(3))
    assert_same_rows(database.read("gold.t"), spark.range(3))


def test_cluster_requires_shared_storage_config():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "conf.getAll": {},
            "sparkContext.master": "yarn",
        }
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "anything")
    with pytest.raises(ValueError, match="jdbc.url"):
        JdbcStore.from_settings(cluster_session, or_in_memory=True)


def test_materialized_writes_to_checkpoint_dir_and_cleans_up(spark):
    with materialized(spark.range(3), "numbers") as numbers_df:
        folder = Path(numbers_df.inputFiles()[0].removeprefix("file://")).parent
        assert folder.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not folder.exists() and folder.parent.exists()


def test_superseding_deletes_previous_checkpoint(spark):
    checkpoint = superseding("numbers")
    first_df = checkpoint(spark.range(3))
    folder = Path(first_df.inputFiles()[0].removeprefix("file://")).parent
    assert checkpoint(first_df.filter("id > 0")).count() == 2 and not folder.exists()
