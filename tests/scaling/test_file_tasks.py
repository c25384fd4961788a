"""Test task count estimates for landing file scans."""

from tillhouse.session import estimate_scan_tasks


def test_combines_small_files_and_splits_large_files_across_tasks(spark):
    assert (
        50
        < estimate_scan_tasks(spark, 100_000, 900 << 20)
        <= max(200, spark.sparkContext.defaultParallelism)
    )
    assert estimate_scan_tasks(spark, 1, 128 << 30) >= 1024


def test_small_partition_size_limits_bytes_per_task_but_not_file_count(spark, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "16m")
    assert (
        900 / 16
        < estimate_scan_tasks(spark, 100_000, 900 << 20)
        <= max(200, spark.sparkContext.defaultParallelism)
    )
    assert estimate_scan_tasks(spark, 1, 16 << 30) >= 1024
