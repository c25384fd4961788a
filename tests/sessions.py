"""Shared Spark session for tests."""

import sys
from pathlib import Path

from pyspark.sql import SparkSession

from tillhouse.session import build_session

_JVM_OPTIONS = (
    "-Duser.timezone=America/New_York",
    # The remaining options only speed up the many small jobs and local file writes.
    "-XX:ReservedCodeCacheSize=768m",
    "-XX:+UseParallelGC",
    "-Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else "",
)


def create_local_session(work_dir: Path) -> SparkSession:
    """Create a local session that writes only under `work_dir`, using non-UTC time zones to expose conversion bugs."""
    spark = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(_JVM_OPTIONS),
            "spark.sql.session.timeZone": "Australia/Sydney",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
            "spark.sql.warehouse.dir": str(work_dir / "catalog"),
            "spark.checkpoint.dir": str(work_dir / "checkpoints"),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(work_dir / "derby.log")
    )
    return spark
