"""Tests for column functions: edge cases and parity with Python's string and number handling."""

import json
import random
import sys
import math
from datetime import datetime
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import create_df
from tillhouse.functions import dates, documents, money, names, numbers, text


def apply(spark, column_fn, inputs, data_type="string"):
    df = create_df(spark, f"value {data_type}", [(value,) for value in inputs])
    return dict(
        zip(
            inputs,
            (row[0] for row in df.select(column_fn(F.col("value"))).collect()),
            strict=True,
        )
    )


def check(spark, column_fn, cases, data_type="string"):
    assert apply(spark, column_fn, list(cases), data_type) == cases


def test_clean_string_converts_only_null_markers_to_null(spark):
    cases = {
        "\tNULL ": None,
        "<NA>": None,
        "None": None,
        "nan": None,
        "NaN": None,
        "  ": None,
        None: None,
    }
    check(
        spark,
        text.clean_string,
        cases | {"null": "null", "N/A": "N/A", " a  b ": "a  b"},
    )


def test_clean_string_matches_python_strip(spark):
    whitespace = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    non_whitespace = [chr(code) for code in (0, 0x1B, 0x180E, 0x200B, 0xFEFF)]
    padded = [f"{pad}x{pad}" for pad in whitespace + non_whitespace]
    check(spark, text.clean_string, {value: value.strip() for value in padded})


def test_title_case_matches_python_title(spark):
    rng = random.Random(1)
    samples = [
        "a" + "".join(rng.choices("aB  '-3éÖßİяЖカ_$\n😀", k=8)) + "z"
        for _ in range(300)
    ]
    samples += ["o'NEIL mary-ann 3rd", "ǆungla", "ΟΔΟΣ ΜΙΑ"]
    check(spark, text.title_case, {value: value.title() for value in samples})


def test_yes_no_flag(spark):
    check(
        spark,
        text.yes_no_flag,
        {" yEs": True, "NO": False, "Y": None, "True": None, "1": None, None: None},
    )


def test_parse_number(spark):
    valid = {
        "1e3": 1000.0,
        " -2.5\t": -2.5,
        ".5": 0.5,
        "+4.": 4.0,
        "007": 7.0,
        "1\n": 1.0,
    }
    invalid = [
        "1,000",
        "$12",
        "1d",
        "1f",
        "nan",
        "inf",
        "Infinity",
        "1e999",
        "0x10",
        "",
        ".",
        "1e",
        "٣",
        "\xa01",
        None,
    ]
    check(spark, numbers.parse_number, valid | dict.fromkeys(invalid))


def test_parse_integer(spark):
    cases = {
        "2.7": 2,
        "-2.7": -2,
        "1e1": 10,
        "x": None,
        "1e19": None,
        str(2**63): None,
        str(-(2**63)): -(2**63),
    }
    cases |= {
        str(number): number
        for number in (2**63 - 1, 123456789012345678, -123456789012345678)
    }
    cases |= {
        " +9007199254740993.9\t": 9007199254740993,
        "1e-999999999": 0,
        "-.7": 0,
        "25E-1": 2,
        "4.": 4,
    }
    check(spark, numbers.parse_integer, cases)


def test_date_parsers_accept_only_supported_formats(spark):
    jan_5 = datetime(2024, 1, 5)
    common_cases = {
        "2024-01-05": jan_5,
        "2024/1/5": jan_5,
        "2024-1-5T1:2:3": datetime(2024, 1, 5, 1, 2, 3),
    }
    common_cases |= dict.fromkeys(
        [
            "2024-02-30",
            "0000-01-01",
            "2024-01-05 24:00:00",
            "2024-01-05 10:00",
            "2024-01-05\n",
        ]
    )
    common_cases |= dict.fromkeys(
        [
            " 2024-01-05",
            "2024",
            "24-1-5",
            "5/1-2024",
            "2024/01/05 10:00:00",
            "45321",
            None,
        ]
    )
    check(
        spark,
        dates.parse_date_dayfirst,
        common_cases | {"05-01-2024": jan_5, "5/1/2024": jan_5, "1/13/2024": None},
    )
    check(
        spark,
        dates.parse_date,
        common_cases | {"01-05-2024": jan_5, "1/5/2024": jan_5, "13/1/2024": None},
    )


def test_parse_date_accepts_custom_formats(spark):
    cases = {
        "5.1.2024 9:30": datetime(2024, 1, 5, 9, 30),
        "5x1x2024 9:30": None,
        "2024-01-05": None,
    }
    check(spark, lambda value: dates.parse_date(value, ["d.M.yyyy H:m"]), cases)


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    timestamps = [datetime(2024, 3, 10, 2, 30), datetime(2024, 10, 6, 2, 30)]
    check(
        spark, dates.parse_date, {str(timestamp): timestamp for timestamp in timestamps}
    )
    assert (
        list(spark.range(1).select(*map(dates.timestamp_literal, timestamps)).first())
        == timestamps
    )


def test_rounding(spark):
    rng = random.Random(2)
    amounts = [0.125, 1.015, -0.375, *(rng.randrange(10**6) / 1000 for _ in range(500))]
    check(
        spark,
        money.round_half_even,
        {amount: float(np.round(amount, 2)) for amount in amounts},
        "double",
    )
    check(spark, money.round_half_up, {0.125: 0.13, -0.125: -0.13}, "double")


def test_margin_is_null_for_missing_prices_or_zero_selling_price(spark):
    prices_df = create_df(
        spark,
        "sell double, cost double",
        [(3.0, 2.0), (2.0, 3.0), (0.0, 1.0), (None, 1.0), (1.0, None)],
    )
    margins = prices_df.select(money.margin_pct(F.col("sell"), F.col("cost"))).collect()
    assert [row[0] for row in margins] == [33.33, -50.0, None, None, None]


def test_money_sum_is_exact_and_handles_overflow(spark):
    rows = [("small", 0.1)] * 1000 + [
        ("none", None),
        ("absurd", 1e300),
        ("absurd", 1.0),
    ]
    rows += [("both", 1e300), ("both", -1e22)]
    sums_df = (
        create_df(spark, "kind string, amount double", rows)
        .groupBy("kind")
        .agg(money.money_sum(F.col("amount")))
    )
    totals = dict(sums_df.collect())
    assert math.isnan(totals.pop("both")) and totals == {
        "small": 100.0,
        "none": 0,
        "absurd": math.inf,
    }


def test_large_amounts_cancel_exactly_in_any_order(spark):
    rows = [
        (index, amount)
        for index, amounts in enumerate(permutations([1e15, 12.34, -1e15]))
        for amount in amounts
    ]
    sums_df = (
        create_df(spark, "kind int, amount double", rows)
        .groupBy("kind")
        .agg(money.money_sum(F.col("amount")))
    )
    assert [total for _, total in sums_df.collect()] == [12.34] * 6


def test_parse_json_strict_rejects_bracket_injection(spark):
    payloads = [
        '{"email":"a"}],"x":["b"',
        '{"email":"a"},[1]]',
        '{"email":"a"},{"email":"b"}',
        '{"email":"a"}]',
    ]
    check(
        spark,
        lambda col: documents.json_field(documents.parse_json_strict(col), "email"),
        dict.fromkeys(payloads),
    )


def test_nested_fields_preserve_numbers_beyond_variant_limits(spark):
    def extract_field(col):
        return documents.json_field(
            documents.parse_json_strict(col), "a", source_text=col
        )

    check(
        spark,
        extract_field,
        {f'{{"a":{value}}}': value for value in ("[1e999]", f'{{"b":{"12" * 22}}}')},
    )


def test_table_name_from_file(spark):
    cases = {
        "a/Web-Orders.CSV": "web_orders",
        "a/Stock Counts+Été.txt": "stock_counts+été",
        "a.b/c.v2.xlsx": "c.v2",
    }
    check(spark, names.table_name_from_file, cases | {"a/.csv": "", "a.b/CHECKSUM": ""})


def evaluate_on_documents(spark, column_fn, payloads):
    df = documents.with_parsed_json(
        create_df(spark, "source string", [(payload,) for payload in payloads]),
        "source",
    )
    return dict(df.select("source", column_fn(F.col("document"))).collect())


def test_json_field(spark):
    values = {'"x\\n"': "x\n", '""': "", "null": None, '[1, "a"]': '[1,"a"]'}
    values |= {
        literal: literal
        for literal in (
            "1.50",
            "-1E3",
            "-0",
            "100",
            "0.00000001",
            "-0.5",
            "9" * 20,
            "9" * 40,
            "true",
        )
    }
    cases = {
        f'{{"s": "1 \\" 2", "a": {{"b.c": {literal}}}}}': value
        for literal, value in values.items()
    }
    cases['{"a": {"b.c": 1, "b.c": 2.0}}'] = "2.0"
    cases |= dict.fromkeys(
        [
            '{"a": {"B.c": 1}}',
            '{"a": "{\\"b.c\\": 1}"}',
            '[{"a": {"b.c": 1}}]',
            "",
            None,
        ]
    )
    cases |= dict.fromkeys(
        [
            '{"a": {"b.c": 1}',
            '{"a": {"b.c": 1}} x',
            '{"a": {"b.c": 1}}, 2',
            '{"a": {"b.c": 1}}]}',
        ]
    )
    actual = evaluate_on_documents(
        spark,
        lambda parsed: documents.json_field(
            parsed, "a", "b.c", source_text=F.col("source")
        ),
        cases,
    )
    assert actual == cases


def test_json_type(spark):
    cases = {
        "{}": "object",
        "[{}]": "array",
        '"1"': "string",
        "1e999": "number",
        "false": "boolean",
        "null": "null",
    }
    assert evaluate_on_documents(spark, documents.json_type, [*cases, "{"]) == cases | {
        "{": None
    }


def contains(document, fragment):
    if isinstance(fragment, dict):
        return isinstance(document, dict) and all(
            key in document and contains(document[key], expected)
            for key, expected in fragment.items()
        )
    if isinstance(fragment, list):
        return isinstance(document, list) and all(
            any(contains(element, expected) for element in document)
            for expected in fragment
        )
    return document == fragment and isinstance(document, bool) == isinstance(
        fragment, bool
    )


@pytest.mark.parametrize(
    "fragment",
    [
        {},
        [],
        1,
        {"a": None},
        {"a": "1"},
        {"a": True},
        {"a": [1, "x"]},
        {"it's": [{"a": 1.0}]},
        [[1]],
        {"a": 2**60},
    ],
)
def test_json_contains_matches_brute_force(spark, fragment):
    values = [
        1,
        1.0,
        "1",
        "x",
        True,
        None,
        2**60,
        2**60 + 1,
        [],
        {},
        [1],
        [[1, 2]],
        ["x", 2, 1],
        [{"a": 1, "b": 2}],
    ]
    docs_by_payload = {
        json.dumps(doc): doc
        for value in values
        for doc in (value, {"a": value, "z": 0}, {"it's": value})
    }
    expected = {
        payload: contains(doc, fragment) for payload, doc in docs_by_payload.items()
    } | {"{": False}
    assert (
        evaluate_on_documents(
            spark, lambda parsed: documents.json_contains(parsed, fragment), expected
        )
        == expected
    )


def test_find_documents_handles_json_escapes(spark):
    escaped = '{"st' + chr(92) + 'u0061tus": "a' + chr(92) + '/b"}'
    payloads = [
        '{"status": "a/b"}',
        escaped,
        '{"status": "a", "note": "a/b"}',
        '{"status": "a/b"',
        None,
    ]
    matched_df = documents.find_documents(
        create_df(spark, "source string", [(payload,) for payload in payloads]),
        "source",
        {"status": "a/b"},
    )
    assert [row.source for row in matched_df.select("source").collect()] == payloads[:2]
