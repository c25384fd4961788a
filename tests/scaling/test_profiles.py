"""Test that the column profiling plan limits the data each task holds."""

import re

from tests.builders import create_df
from tests.compare import assert_same_rows
from tillhouse.quality.profiles import profile_columns
from tillhouse.storage.scratch import materialize


def test_profiling_reads_one_column_per_scan_without_sorting(spark, capsys):
    df = materialize(
        create_df(
            spark, "a string, b string", [("y", None), ("x", None), (None, None)] * 2
        ),
        "rows",
    )
    profile_df = profile_columns({"t": df})
    profile_df.explain("formatted")
    plan = capsys.readouterr().out
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<a:string>",
        "struct<b:string>",
    ]
    assert not re.search(r"\bSort\b", plan)
    assert_same_rows(
        profile_df,
        [("t", "a", 6, 2, 0, 2, 1, "x", 2), ("t", "b", 6, 6, 0, 0, None, None, 0)],
    )
