"""Tests for file discovery and decoding. The malformed and unusually named files are synthetic."""

import json
import random
from codecs import BOM_UTF8
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import create_df, write_landing_files, build_sheet_xml, workbook
from tests.compare import assert_same_rows, canonical_json, normalize_rows
from tests.plain_files import read_delimited
from tillhouse.functions.documents import document_text, json_field
from tillhouse.sources.archive import unpack_archive
from tillhouse.sources.chunks import (
    split_files_into_chunks,
    read_chunks,
    as_single_chunks,
)
from tillhouse.sources.landing import (
    LandingFolder,
    filter_loadable_files,
    build_manifest,
)
from tillhouse.sources.reader import UnreadableFileError, read_file, read_files


@pytest.fixture(params=["whole files", "split files"])
def chunk_bytes(request):
    """Return a chunk size that either keeps a text file whole or splits it at nearly every record."""
    return 1 << 20 if request.param == "whole files" else 8


def decode(spark, folder, files, **options):
    return read_files(
        filter_loadable_files(
            LandingFolder(write_landing_files(folder, files), depth=0).files(spark),
            depth=0,
        ),
        **options,
    )


def values(decoded, table):
    records_df = decoded.records(table)
    return [
        row.asDict()
        for row in records_df.drop("raw_data", *records_df.columns[-3:]).collect()
    ]


def unreadable(decoded):
    return {row.file_path for row in decoded.files().collect() if not row.loaded}


def random_delimited(rng, separator):
    fields = [
        "",
        "x",
        " 07 ",
        "NULL",
        "é",
        '5" nail',
        '"a""b"',
        '"a\nb"',
        '"\r\n\n""\n"',
        '"q"tail"',
        '",|"',
        '""',
    ]
    fields = rng.choice([fields, fields[:7], ["1", "2"]])
    lines = [
        separator.join(rng.choices(fields, k=rng.randint(1, 3)))
        for _ in range(rng.randrange(25))
    ]
    header = separator.join(["a", '"b"', "c"])
    lines += [header] * rng.choice([0, 0, 2])
    if rng.random() < 0.3:
        lines.insert(
            rng.randint(0, len(lines)), rng.choice(['"open', separator * 3, '"'])
        )
    text = "".join(
        line + rng.choice(["\n", "\r\n", "\n\n", "\r"]) for line in [header, *lines]
    )
    suffix = rng.choice([b""] * 8 + [b"\xe9", b"last"])
    return rng.choice([b"", BOM_UTF8, b"\n"]) + text.encode() + suffix


def test_delimited_parsing_matches_python_reference(spark, tmp_path, chunk_bytes):
    rng = random.Random(3)
    files = {}
    expected = []
    malformed_files = set()
    for index in range(60):
        extension, separator = rng.choice([("csv", ","), ("txt", "|")])
        name = f"d{index}/feed [1].{extension}"
        files[name] = random_delimited(rng, separator)
        try:
            expected += [
                (*record.values(), name)
                for record in read_delimited(files[name], separator)[1]
            ]
        except ValueError:
            malformed_files.add(name)
    files_df = filter_loadable_files(
        LandingFolder(write_landing_files(tmp_path, files)).files(spark)
    )
    decoded = read_files(files_df, chunk_bytes=chunk_bytes)
    assert 5 < len(malformed_files) < 40
    assert unreadable(decoded) == malformed_files
    assert_same_rows(
        decoded.records("feed_[1]").select("a", "b", "c", "_file_path"), expected
    )
    assert decoded.files().agg(F.sum("rows_loaded")).first()[0] == len(expected)


def test_unterminated_record_is_not_buffered(spark, tmp_path):
    files = {
        "open.csv": 'a\n"' + "line\n" * 40,
        "wrapped.json": json.dumps({"all": [{}] * 40}),
        "fine.csv": 'a\n"1\n2"',
    }
    decoded = decode(spark, tmp_path, files, chunk_bytes=1)
    assert unreadable(decoded) == {"open.csv", "wrapped.json"}
    assert values(decoded, "fine") == [{"a": "1\n2"}]
    chunks_df = split_files_into_chunks(
        filter_loadable_files(
            LandingFolder(str(tmp_path), depth=0).files(spark), depth=0
        ),
        16,
        2,
    )
    assert {
        row.file_path
        for row in read_chunks(chunks_df, 2).filter("file_bytes IS NOT NULL").collect()
    } == {"fine.csv"}


def test_valid_record_can_span_many_chunks(spark, tmp_path, chunk_bytes):
    long_value = 'line, "quoted" }\n' * 300
    files = {
        "notes.csv": 'a\n"' + long_value.replace('"', '""') + '"\nlast',
        "notes.json": json.dumps([{"a": long_value}, {}]),
    }
    records = values(decode(spark, tmp_path, files, chunk_bytes=chunk_bytes), "notes")
    assert_same_rows(
        [(row["a"],) for row in records],
        [(long_value,), (long_value,), ("last",), (None,)],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_splits_files_with_any_line_ending(spark, tmp_path, line_end):
    landing = LandingFolder(
        write_landing_files(tmp_path, {"d/long.csv": f"a,b{line_end}" * 500})
    )
    sizes = [
        row.end - row.start
        for row in split_files_into_chunks(
            filter_loadable_files(landing.files(spark)), 100, 2
        ).collect()
    ]
    assert sum(sizes) == 500 * len(f"a,b{line_end}") and max(sizes) < 120


def test_reports_every_file_in_landing_folder(spark, tmp_path):
    names = [
        "d1/orders.csv",
        "d1/_stock.csv",
        "_late/orders.csv",
        "d1/stock 12:30.csv",
        "d1/50%.csv",
        "d1/gone.csv",
    ]
    folder = write_landing_files(tmp_path, dict.fromkeys(names, "a\n1"))
    files_df = filter_loadable_files(LandingFolder(folder).files(spark))
    (tmp_path / "d1/gone.csv").unlink()
    expected = [(name, int(name != "d1/gone.csv")) for name in names]
    assert_same_rows(
        read_files(files_df).files().select("file_path", "rows_loaded"), expected
    )
    completed_uploads_df = LandingFolder(folder, skip_uploads=True).files(spark)
    assert_same_rows(
        completed_uploads_df.select("file_path"),
        [(name,) for name in (names[0], *names[3:5])],
    )


def test_preserves_numbers_not_representable_as_variant(spark, tmp_path):
    record = f'{{"a":1e999,"b":[{"1234567890" * 4}123,{{"c":-1.00000000000000000001E5}}],"d":"1e999","e":2}}'
    decoded = decode(
        spark, tmp_path, {"things.json": f"[{record}]", "bare.json": "[1e999]"}
    )
    actual_df = decoded.records("things").select(
        document_text(F.col("raw_data")), "a", json_field(F.col("raw_data"), "a")
    )
    assert normalize_rows(actual_df) == [(record, "1e999", "1e999")]
    assert values(decoded, "things")[0]["b"] in record and unreadable(decoded) == {
        "bare.json"
    }


def test_delimited_headers(spark, tmp_path):
    files = {
        "bare.csv": "a,b\n",
        "blank.csv": "\r\n\n",
        "empty.csv": "",
        "names.txt": "id|id|ID||a.`b,%2C|raw_data|_source_file|id#2\n1|2|3|4|5|6|7|8",
    }
    decoded = decode(spark, tmp_path, files)
    assert unreadable(decoded) == {"blank.csv", "empty.csv"}
    assert decoded.feeds["bare"].columns == ("a", "b")
    assert values(decoded, "bare") == []
    (record,) = values(decoded, "names")
    assert list(record.values()) == list("12345678")
    assert (record["id"], record["a.`b,%2C"], record["id#2"]) == ("1", "5", "8")


def test_preserves_json_values_verbatim(spark, tmp_path, chunk_bytes):
    content = r"""[
        {"id": "007", "n": 1.50, "big": 12345678901234567890.0, "ok": true, "none": null, "_hidden": -0},
        {"id": "a\"1.0\\", "n": 1, "n": 1E3, "nest": {"k": [1, "2"]}},
        {}
    ]"""
    decoded = decode(spark, tmp_path, {"things.json": content}, chunk_bytes=chunk_bytes)
    records = [
        {key: value for key, value in row.items() if value is not None}
        for row in values(decoded, "things")
    ]
    assert sorted(records, key=len) == [
        {},
        {"id": 'a"1.0\\', "n": "1E3", "nest": '{"k":[1,"2"]}'},
        {
            "id": "007",
            "n": "1.50",
            "big": "12345678901234567890.0",
            "ok": "true",
            "_hidden": "-0",
        },
    ]
    assert decoded.feeds["things"].columns == (
        "id",
        "n",
        "big",
        "ok",
        "none",
        "_hidden",
        "nest",
    )
    first_document = (
        '{"big":12345678901234567890,"id":"007","n":1.5,"none":null,"ok":true}'
    )
    assert (first_document,) in normalize_rows(
        decoded.records("things").select(F.to_json("raw_data"))
    )


def random_object(rng, depth=0):
    def random_value():
        options = [1, None, "}", '{"', "\\", '\\"}, {', "é]", [], [{"a": "}}"}]]
        return (
            random_object(rng, depth + 1)
            if depth < 3 and rng.random() < 0.3
            else rng.choice(options)
        )

    return {
        key: random_value()
        for key in rng.sample(["a", "b}", '"', "c,d"], rng.randrange(4))
    }


def test_json_must_be_well_formed_array_of_objects(spark, tmp_path, chunk_bytes):
    invalid = [
        '{"a": 100}',
        '[{"a": 1}',
        '[{"a": 1}] x',
        '[{"a": 1}]}',
        "[], []",
        '[{"a": 1}, 2]',
        "[null]",
        '["{}", {}]',
    ]
    invalid += [
        "[[]]",
        "null",
        "[{'a': 1}]",
        '[{"a": NaN}]',
        '[{"a": 01}]',
        '[{"a": 1},]',
        " ",
        b'[{"a": "\xe9"}]',
    ]
    invalid += [
        '[{"a": 1} {}]',
        '[{"a": 1}][{}]',
        '[[{"a": 1}]]',
        ',{"a": 1}]',
        '[{"a": "1}]',
        '[{"a": 1}}, {{}]',
    ]
    invalid += ['[{"customer_id":"2"}]],"x":[[1]', '[{"a": 1}],[2]']
    invalid += ['[{"a": 1},        ,{"a": 1}]', '[        ,{"a": 1}]']
    invalid_files = {
        f"broken{index}.json": content for index, content in enumerate(invalid)
    }
    objects = [random_object(random.Random(seed)) for seed in range(80)]
    valid_files = {
        "none.json": " [ ]\n",
        "marked.json": BOM_UTF8 + b"[{}, {}]",
        "nested.json": json.dumps(objects, indent=1),
    }
    decoded = decode(
        spark, tmp_path, invalid_files | valid_files, chunk_bytes=chunk_bytes
    )
    assert unreadable(decoded) == set(invalid_files)
    documents_df = decoded.records("nested").select(
        F.to_json("raw_data").alias("raw_data")
    )
    assert_same_rows(
        documents_df, [(canonical_json(json.dumps(record)),) for record in objects]
    )
    assert decoded.files().agg(F.sum("rows_loaded")).first()[0] == len(objects) + 2


def test_workbook_cells(spark, tmp_path):
    cells = (
        '<row><c t="s"><v>0</v></c><c><v>80.0</v></c><c><v>0.10000000000000001</v></c><c t="b"><v>0</v></c>'
        '<c s="1"><v>45292.75</v></c><c s="2"><v>45292</v></c><c s="3"><v>2</v></c></row>'
        '<row><c r="A3" s="1"/></row><row><c r="C4" t="str"><f>A1</f><v>text</v></c></row>'
    )
    shared_strings = '<si><r><t xml:space="preserve"> Mug </t></r><r><t>_x000D_2</t></r><rPh><t>no</t></rPh></si>'
    styles = (
        '<numFmts><numFmt numFmtId="170" formatCode="dd.mm.yyyy"/><numFmt numFmtId="171" formatCode=\'0 "days"\'/>'
        '</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs>'
    )
    content = workbook(
        build_sheet_xml([list("abcdefg")]) + cells, shared_strings, styles
    )
    mac_workbook = workbook(
        build_sheet_xml([["a"]]) + '<row><c s="1"><v>1</v></c></row>',
        "",
        styles,
        '<workbookPr date1904="1"/>',
    )
    files = {
        "stock.xlsx": content,
        "mac.XLSX": mac_workbook,
        "void.xlsx": workbook(""),
        "cut.xlsx": content[:-40],
        "old.xls": b"\xd0\xcf",
    }
    decoded = decode(spark, tmp_path, files)
    assert unreadable(decoded) == {"cut.xlsx", "old.xls"}
    assert [list(row.values()) for row in values(decoded, "stock")] == [
        [
            " Mug \r2",
            "80",
            "0.1",
            "False",
            "2024-01-01 18:00:00",
            "2024-01-01 00:00:00",
            "2",
        ],
        ["", "", "text", "", "", "", ""],
    ]
    assert values(decoded, "mac") == [{"a": "1904-01-02 00:00:00"}]


def test_long_sheets_small_numbers_and_empty_first_rows(spark, tmp_path):
    long_sheet = build_sheet_xml([["n"], *([number] for number in range(4500))])
    files = {
        "long.xlsx": workbook(long_sheet),
        "Long.xlsx": workbook(long_sheet + "<row>"),
        "far.xlsx": workbook(build_sheet_xml([["a", "b"], [5e-05, 1e23]])),
        "late.xlsx": workbook(build_sheet_xml([[], ["a"]])),
    }
    decoded = decode(spark, tmp_path, files)
    assert unreadable(decoded) == {"Long.xlsx"}
    assert sorted(int(row["n"]) for row in values(decoded, "long")) == list(range(4500))
    assert values(decoded, "far") == [{"a": "0.00005", "b": "1" + "0" * 23}]
    assert values(decoded, "late") == [{"#2": "a"}]


def test_mixed_formats_load_into_one_table_with_raw_data_only_for_semi_structured(
    spark, tmp_path
):
    files = {
        "Web-Orders.CSV": "a,b\n1,",
        "web orders.txt": "b|_c\n2|3",
        "web_orders.json": '[{"d": 4}]',
    }
    decoded = decode(spark, tmp_path, files)
    columns = [
        "a",
        "b",
        "_c",
        "d",
        F.to_json("raw_data").alias("document"),
        "_file_extension",
    ]
    assert_same_rows(
        decoded.records("web_orders").select(*columns),
        [
            ("1", "", None, None, None, "csv"),
            (None, "2", "3", None, '{"b":"2"}', "txt"),
            (None, None, None, "4", '{"d":4}', "json"),
        ],
    )
    assert ("1", "", None, None, '{"a":"1","b":""}', "csv") in normalize_rows(
        decoded.records("web_orders", documents=True).select(*columns)
    )


def test_unpack_archive_preserves_names_and_prevents_path_traversal(spark, tmp_path):
    names = [
        "a/_x.csv",
        "_a/.y.csv",
        "a b/50%+é.txt",
        "a/12:30 [x]*.json",
        "../up.csv",
        "k=v/empty.csv",
    ]
    rows = [
        (name, datetime(2024, 1, 1), b"" if "empty" in name else b"x") for name in names
    ]
    archive_df = create_df(
        spark, "file_path string, modified_at timestamp_ntz, file_bytes binary", rows
    )
    landing = unpack_archive(archive_df, str(tmp_path / "in é"))
    restored_df = read_chunks(
        as_single_chunks(filter_loadable_files(landing.files(spark))), 2
    )
    assert_same_rows(
        restored_df.select("file_path", F.coalesce("file_bytes", F.lit(b""))),
        archive_df.drop("modified_at"),
    )
    assert [path.name for path in tmp_path.iterdir()] == ["in é"]
    assert build_manifest(landing.files(spark)).count() == len(names)


def test_read_file(spark, tmp_path):
    folder = write_landing_files(
        tmp_path, {"a.TXT": "x|y\n1|2", "b.csv": "x\n1,2", "c.md": "notes"}
    )
    assert normalize_rows(
        read_file(spark, f"{folder}/a.TXT").select("x", "y", "_source_file")
    ) == [("1", "2", "a.TXT")]
    with pytest.raises(UnreadableFileError, match="more fields"):
        read_file(spark, f"{folder}/b.csv")
    with pytest.raises(ValueError, match="no reader for .*md"):
        read_file(spark, f"{folder}/c.md")
    with pytest.raises(FileNotFoundError):
        read_file(spark, f"{folder}/d.csv")
