"""Run a test module's queries concurrently. On small data the bottleneck is query planning, not executor cores."""

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tillhouse.catalog import all_queries


def run_queries_concurrently(
    spark: SparkSession, query_names: Iterable[str], data_dir: str
) -> dict[str, Future[pa.Table]]:
    """Run the queries in a thread pool and return a future per query, holding its result or exception."""
    queries = all_queries()

    def run_query(name: str) -> pa.Table:
        return queries[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(inheritable_thread_target(spark)(run_query), name)
            for name in query_names
        }
