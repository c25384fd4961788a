"""Test chunking and batching of decoded records. All files, including the corrupt one, are synthetic."""

import pyarrow as pa

from tests.builders import write_landing_files, build_sheet_xml, workbook
from tests.compare import assert_same_rows
from tillhouse.sources.landing import LandingFolder, filter_loadable_files
from tillhouse.sources.reader import decode_files, read_files
from tillhouse.sources.workbooks import _read_workbook_batches


def test_delimited_records_round_trip_through_staged_chunks(spark, tmp_path):
    suffix_cases = [(",x", "x"), ("", ""), (',"1,\n""2"""', '1,\n"2"')]
    files, expected = {}, []
    for size in (0, 1, 31, 32, 33, 64, 65, 1000):
        path = f"d{size}/feed.csv"
        files[path] = "a,b\n" + "".join(
            f"{i}{suffix_cases[i % 3][0]}\n" for i in range(size)
        )
        expected += [(str(i), suffix_cases[i % 3][1], path) for i in range(size)]
    files_df = filter_loadable_files(
        LandingFolder(write_landing_files(tmp_path, files)).files(spark)
    )
    (staged_df,) = decode_files(files_df)
    assert len(expected) / 64 < staged_df.count() - len(files) < len(expected) / 16
    assert_same_rows(
        read_files(files_df).records("feed").select("a", "b", "_file_path"), expected
    )


def test_batches_small_workbooks_together_and_splits_large_workbook(tmp_path):
    files = {f"{i}.xlsx": workbook(build_sheet_xml([["n"], [i]])) for i in range(50)}
    files |= {
        "cut.xlsx": b"PK",
        "long.xlsx": workbook(
            build_sheet_xml([["n"], *([i] for i in range(50, 5000))])
        ),
    }
    folder = write_landing_files(tmp_path, files)
    input_batch = pa.record_batch(
        {
            "file_path": list(files),
            "location": [f"file:{folder}/{name}" for name in files],
        }
    )
    batches = list(_read_workbook_batches([input_batch]))
    assert len(batches) == 3
    chunks = pa.Table.from_batches(batches).to_pylist()
    assert [chunk["file_path"] for chunk in chunks if chunk["error"]] == ["cut.xlsx"]
    assert [
        int(value)
        for chunk in chunks
        if chunk["rows"]
        for (value,) in chunk["rows"][1:]
    ] == list(range(5000))
