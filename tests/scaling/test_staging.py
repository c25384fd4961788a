"""Test that decoding compacts many small landing files into few staged files for the raw layer."""

from tests.builders import write_landing_files
from tests.compare import assert_same_rows
from tillhouse.sources.landing import LandingFolder, filter_loadable_files
from tillhouse.sources.reader import read_files


def test_staging_compacts_small_files(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    ids = [str(i) for i in range(64 * num_cores)]
    landing = LandingFolder(
        write_landing_files(
            tmp_path, {f"d{row_id}/notes.csv": f"id\n{row_id}" for row_id in ids}
        )
    )
    records_df = read_files(filter_loadable_files(landing.files(spark))).records(
        "notes"
    )
    assert (
        len([path for path in records_df.inputFiles() if "part=chunks" not in path])
        <= num_cores
    )
    assert_same_rows(records_df.select("id"), zip(ids))
