"""Test that the prefix join finds exactly the same passages as a brute-force sliding-window search."""

import hashlib
import math
import random

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    HASH_COLLISION_TEXTS,
    documents,
    make_edge_case_rows,
    split_normalized_words,
    generate_text,
    read_sample_rows,
)
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.queries import benchmark_overlap


def index_benchmark_windows(items, window_size):
    item_ids_by_window = {}
    for item_id, text in items:
        words = split_normalized_words(text)
        for start in range(max(len(words) - window_size + 1, bool(words))):
            item_ids_by_window.setdefault(
                tuple(words[start : start + window_size]), set()
            ).add(item_id)
    return item_ids_by_window


def brute_force_contamination(rows, items, window_size=10, match_fn=None):
    item_ids_by_window = index_benchmark_windows(items, window_size)
    for doc_id, text in rows:
        words = split_normalized_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in {len(window) for window in item_ids_by_window}:
            for start in range(len(words) - length + 1):
                passage = tuple(words[start : start + length])
                for window in (
                    [
                        window
                        for window in item_ids_by_window
                        if match_fn(window, passage)
                    ]
                    if match_fn
                    else {passage} & item_ids_by_window.keys()
                ):
                    matched_positions.update(range(start, start + length))
                    matched_ids.update(item_ids_by_window[window])
        yield doc_id, len(words), tuple(sorted(matched_positions)), tuple(
            sorted(map(str, matched_ids - {None}))
        )


def search(spark, rows, items, **kwargs):
    benchmark_df = documents(spark, items).withColumnRenamed("doc_id", "item_id")
    return find_contamination(documents(spark, rows), benchmark_df, **kwargs).drop(
        "text_hash"
    )


def test_finds_full_partial_short_and_common_matches_with_edge_cases(
    spark, as_if_large
):
    question = generate_text(1, 30).split()
    items = [
        (10, " ".join(question)),
        (9, " ".join(question[5:20])),
        (9, "Two words"),
        (2, "one"),
        (2, "one"),
    ]
    items += [
        (3, None),
        (4, "?!"),
        (None, generate_text(909, 12)),
        (5, generate_text(905, 500)[-200:]),
        (6, generate_text(906, 10)),
    ]
    rows = [
        (
            i,
            f"{generate_text(i, i % 7)} {' -- '.join(question[i % 25 : i % 25 + 9 + i % 3])}",
        )
        for i in range(100, 190)
    ]
    rows += [(1, "TWO\nwords, two"), (2, "words two"), *make_edge_case_rows()]
    expected = list(brute_force_contamination(rows, items))
    assert_same_rows(search(spark, rows, items), expected)
    assert {("10", "9"), ("10",), ("2",), ("5",), ("6",), ()} <= {
        matched_ids for *_, matched_ids in expected
    }


@pytest.mark.parametrize("containment", [1.0, 0.6])
def test_prefix_join_matches_brute_force_at_full_and_partial_containment(
    spark, containment
):
    rng = random.Random(1)
    items = [
        (i, " ".join(rng.choices("abcde", k=rng.randrange(5, 9)))) for i in range(25)
    ]
    rows = [
        (i, " ".join(rng.choices("abcde", k=rng.randrange(5, 70)))) for i in range(25)
    ]

    def meets_containment(window, passage):
        n_shared = sum(
            window[i : i + 2] == passage[i : i + 2] for i in range(len(window) - 1)
        )
        return len(window) == len(passage) and n_shared >= math.ceil(
            round(containment * (len(window) - 1), 6)
        )

    result_df = search(
        spark, rows, items, window=6, shingle_words=2, containment=containment
    )
    assert_same_rows(
        result_df, brute_force_contamination(rows, items, 6, meets_containment)
    )


def test_distinguishes_null_id_rows_despite_32_bit_hash_collision(spark):
    rows = [(None, text) for text in HASH_COLLISION_TEXTS]
    items = [(1, "note")]
    assert_same_rows(search(spark, rows, items), brute_force_contamination(rows, items))


def test_empty_benchmark_matches_nothing(spark):
    assert_same_rows(search(spark, [(1, "some words")], []), [(1, 2, (), ())])


def test_query_on_sample_data_and_edge_cases(spark, odd_data):
    rows = read_sample_rows(odd_data, "documents", "doc_id", "text")
    items = read_sample_rows(odd_data, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            len(positions),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            bool(positions),
        )
        for doc_id, n_words, positions, item_ids in brute_force_contamination(
            rows, items
        )
    ]
    assert_same_rows(benchmark_overlap(spark, odd_data), expected)
