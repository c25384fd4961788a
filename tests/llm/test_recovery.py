"""Test that jobs return the same rows after repeated loss of shuffle output."""

import threading
from contextlib import contextmanager

import pytest

import corpus_pipeline
from tests.compare import assert_same_rows
from tillhouse.llm.queries import licence_mentions, main_texts, nearest_vectors

# Spark aborts a stage after four consecutive failures, so space injected failures this many jobs apart.
JOBS_BETWEEN_FAILURES = 3


@contextmanager
def losing_workers(spark):
    """Repeatedly report the only worker host as lost to the scheduler. Yield the list of affected job IDs."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    stop_event = threading.Event()
    job_ids = []

    def inject_failures():
        while not stop_event.wait(0.01):
            latest_job_id = max(tracker.getActiveJobsIds(), default=None)
            if latest_job_id is not None and (
                not job_ids or latest_job_id >= job_ids[-1] + JOBS_BETWEEN_FAILURES
            ):
                context.dagScheduler().workerRemoved("worker", host, "lost by a test")
                job_ids.append(latest_job_id)

    thread = threading.Thread(target=inject_failures)
    thread.start()
    try:
        yield job_ids
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "query",
    [corpus_pipeline.run, nearest_vectors, main_texts, licence_mentions],
    ids=lambda query: query.__name__,
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, small_data, query):
    expected = query(spark, small_data).toArrow()
    with losing_workers(spark) as affected_job_ids:
        actual = query(spark, small_data).toArrow()
    assert affected_job_ids and expected.num_rows
    assert_same_rows(actual, expected)
