"""Test directory listing for the landing file stream."""

from tests.builders import write_landing_files
from tillhouse.session import job_pool
from tillhouse.sources.landing import LandingFolder


def test_listing_avoids_one_task_per_folder_and_preserves_session_config(
    spark, tmp_path
):
    context = spark.sparkContext
    original_conf = spark.conf.getAll
    num_folders = 40 * context.defaultParallelism
    tracker = context.statusTracker()
    landing = LandingFolder(
        write_landing_files(
            tmp_path, {f"d{i}/notes.csv": "id\n1" for i in range(num_folders)}
        )
    )

    def create_stream():
        context.setJobGroup("listing", "")
        return landing.arrivals(spark, 1 << 30)

    with job_pool(spark) as submit:
        stream_df = submit(create_stream).result()
    context._jsc.sc().listenerBus().waitUntilEmpty()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup("listing")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        0
        < sum(tracker.getStageInfo(stage).numTasks for stage in stages)
        <= num_folders / 10
    )
    assert (
        stream_df.isStreaming
        and stream_df.sparkSession is spark
        and spark.conf.getAll == original_conf
    )
