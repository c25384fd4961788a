"""Test anchor-based substring deduplication against a brute-force count of every sliding window."""

import hashlib
import random
from collections import Counter

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    HASH_COLLISION_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    split_on_whitespace,
)
from tillhouse.llm.queries import repeated_passages
from tillhouse.llm.substrings import difference_cover, remove_duplicate_substrings


def brute_force_substring_dedup(rows, window):
    tokenized = [split_on_whitespace(text) for _, text in rows]
    counts = Counter(
        tuple(words[i : i + window])
        for words in tokenized
        for i in range(len(words) - window + 1)
    )
    for (doc_id, _), words in zip(rows, tokenized):
        starts = [
            i
            for i in range(len(words) - window + 1)
            if counts[tuple(words[i : i + window])] > 1
        ]
        removed = {
            position for start in starts for position in range(start, start + window)
        }
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def assert_matches_brute_force(spark, rows, window, period):
    result = remove_duplicate_substrings(
        documents(spark, rows), window, period
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            " ".join(split_on_whitespace(row.text)),
        )
        for row in result
    ]
    assert_same_rows(actual, brute_force_substring_dedup(rows, window))
    assert all(
        sum(span.end - span.start for span in row.removed) == row.n_removed
        for row in result
    )
    return {row.doc_id: row for row in result}


@pytest.mark.parametrize("period", [1, 2, 7, 13, 21, 33, 50, 64])
def test_difference_cover_generates_all_residues(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 2 * period**0.5 + 1


def test_removes_minimum_length_matches_at_every_alignment_and_keeps_shorter_matches(
    spark,
):
    rows = []
    for case_id in range(21 * 21 * 2):
        passage = generate_text(case_id, 35 - case_id // (21 * 21))
        for side, offset in enumerate((case_id % 21, case_id // 21 % 21)):
            padding = [f"w{case_id}.{side}.{i}" for i in range(offset + case_id % 3)]
            rows.append(
                (
                    2 * case_id + side,
                    " ".join([*padding[:offset], passage, *padding[offset:]]),
                )
            )
    rows_by_id = assert_matches_brute_force(spark, rows, 35, 21)
    assert Counter(row.n_removed for row in rows_by_id.values()) == {35: 882, 0: 882}


def test_handles_edge_case_rows_and_high_frequency_passage(spark, as_if_large):
    passage = generate_text(1, 55)
    rows = [
        (i, f"{generate_text(i, i)}\n\nx{i} {passage} y{i}\tend") for i in range(2, 60)
    ]
    rows += [
        (70, "la " * 35),
        (71, "lo " * 36),
        (72, f"{generate_text(72, 40)} mid {generate_text(72, 40)}"),
        *make_edge_case_rows(),
    ]
    actual = assert_matches_brute_force(spark, rows, 35, 21)
    assert actual[2].text == f"{generate_text(2, 2)}\n\nx2 y2\tend"
    assert (actual[70].text, actual[71].text, actual[72].text, actual[900].text) == (
        "la " * 35,
        "",
        "mid",
        None,
    )
    assert actual[2]["odd.name"] == "odd.name" and actual[2]["_key"] == "_key"


def test_distinguishes_null_id_rows_despite_short_hash_collisions(spark):
    assert_matches_brute_force(
        spark, [(None, text) for text in HASH_COLLISION_TEXTS], 2, 1
    )


@pytest.mark.parametrize(("window", "period"), [(9, 7), (7, 7)])
def test_handles_coincidental_anchor_matches_with_small_vocabulary(
    spark, window, period
):
    rng = random.Random(window)
    rows = [(i, " ".join(rng.choices("abc", k=rng.randrange(90)))) for i in range(40)]
    assert_matches_brute_force(spark, rows, window, period)


def test_filtering_result_does_not_evaluate_udf_twice(spark, capsys):
    remove_duplicate_substrings(documents(spark, [(1, "some words")])).filter(
        "n_removed < n_words"
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_query_matches_brute_force_on_sample_and_edge_case_rows(spark, odd_data):
    expected = brute_force_substring_dedup(
        read_sample_rows(odd_data, "documents", "doc_id", "text"), 35
    )
    expected_hashed = [
        (*fields, hashlib.sha256(text.encode()).hexdigest())
        for *fields, text in expected
    ]
    assert_same_rows(repeated_passages(spark, odd_data), expected_hashed)
