"""Test partitioning of large joins, using synthetic sales data."""

from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.storage.scratch import materialize


def test_join_partition_size_stays_bounded_as_input_grows(spark, set_conf, as_if_large):
    set_conf("spark.tillhouse.bytesPerTask", "10000")

    def get_max_partition_rows(num_rows):
        keys_df = materialize(
            spark.range(num_rows).select(F.xxhash64("id").alias("order_id")), "keys"
        )
        partition_counts_df = (
            join_lookup(keys_df, keys_df, "order_id")
            .groupBy(F.spark_partition_id())
            .count()
        )
        total_rows, max_rows = partition_counts_df.agg(
            F.sum("count"), F.max("count")
        ).first()
        assert total_rows == num_rows
        return max_rows

    num_rows = 1000 * spark.sparkContext.defaultParallelism
    assert get_max_partition_rows(4 * num_rows) < 2 * get_max_partition_rows(num_rows)
