"""Tests for queries on archived deliveries, with a brute-force parse of the same files as the reference."""

import json
from collections import Counter

import pytest

from tests.builders import create_df
from tests.compare import assert_same_rows
from tests.plain_files import parse_archived_files, write_raw_tables
from tillhouse.quality.deliveries import find_missing_feeds
from tillhouse.sources.landing import ROUTES


@pytest.fixture(scope="module")
def files(medium_data):
    return parse_archived_files(medium_data)


@pytest.fixture(scope="module")
def landed_records(files, tmp_path_factory):
    return write_raw_tables(files, tmp_path_factory.mktemp("landed"))


def get_entity_records(files, entity, extensions):
    entity_files = [
        file
        for file in files
        if file.table == entity.name and file.extension in extensions
    ]
    return [
        (file, index, record)
        for file in entity_files
        for index, record in enumerate(file.records or ())
    ]


def expected_bronze_audit(files, extensions=ROUTES):
    row_counts = Counter()
    for file in files:
        if file.records is not None and file.extension in extensions:
            row_counts[file.table] += len(file.records)
    return [
        ("bronze", f"bronze.{table}", count, count, 0)
        for table, count in row_counts.items()
    ]


def test_find_missing_feeds_reports_each_reason(spark):
    files = [
        ("d/a.csv", "a", False, 0),
        ("d/a.txt", "a", True, 2),
        ("d/b.csv", "b", False, 0),
        ("d/c.csv", "c", True, 0),
    ]
    report_df = create_df(
        spark,
        "file_path string, table_name string, loaded boolean, rows_loaded bigint",
        files,
    )
    expected = [
        ("d", "b", "unreadable"),
        ("d", "c", "no_records"),
        ("d", "e", "absent"),
    ]
    expected += [("nothing supported", table, "absent") for table in "abce"]
    deliveries_df = create_df(
        spark, "delivery string", [("d",), ("nothing supported",)]
    )
    assert_same_rows(
        find_missing_feeds(deliveries_df, report_df, ["a", "b", "c", "e"]), expected
    )
