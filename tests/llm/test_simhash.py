"""Test SimHash grouping with the sharded byte index against a brute-force pairwise comparison."""

import random

import pytest
import xxhash

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    split_on_whitespace,
)
from tillhouse.llm.queries import simhash_groups
from tillhouse.llm.simhash import drop_near_duplicates, near_duplicate_groups


def fingerprint(text):
    words = split_on_whitespace(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_simhash_groups(rows, max_distance):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    groups = {}
    docs_with_ids = sorted(pair for pair in fingerprints if pair[0] is not None)
    for doc_id, doc_fingerprint in docs_with_ids:
        stack = [doc_fingerprint]
        while stack:
            if (current := stack.pop()) not in groups:
                groups[current] = doc_id
                stack += [
                    bits
                    for _, bits in docs_with_ids
                    if (bits ^ current).bit_count() <= max_distance
                ]
    return [(doc_id, bits, groups.get(bits)) for doc_id, bits in fingerprints]


def generate_near_duplicates(count):
    """Generate sequences of documents with successive one-word edits, to cover a range of Hamming distances."""
    rng, rows = random.Random(0), []
    for doc_id in rng.sample(range(count), count):
        words = (
            generate_text(len(rows) % 3, 400).split()
            if len(rows) % 10 == 0
            else rows[-1][1].split()
        )
        words[rng.randrange(len(words))] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    return rows


@pytest.mark.parametrize(
    ("distance", "block_size"), [(4, 256), (4, 2), (7, 32), (0, 4)]
)
def test_groups_match_brute_force_across_block_sizes(
    spark, as_if_large, distance, block_size
):
    rows = generate_near_duplicates(300) + make_edge_case_rows()
    actual = near_duplicate_groups(
        documents(spark, rows), max_distance=distance, block_size=block_size
    ).collect()
    expected = brute_force_simhash_groups(rows, distance)
    assert_same_rows(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual],
        expected,
    )
    assert 10 < len({group for _, _, group in expected}) < len(rows) - 10


def test_keeps_one_row_per_group(spark):
    text = generate_text(1, 80)
    rows = [
        (5, text),
        (3, text.upper().replace("Ö", "ö")),
        (3, text),
        (4, generate_text(2, 80)),
        (4, generate_text(2, 80)),
    ]
    docs_df = documents(
        spark, [*rows, (8, None), (9, " "), (None, text), (None, generate_text(3, 80))]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id"), [(3,), (4,), (8,), (None,)])


def test_query_matches_brute_force_on_sample_and_edge_case_rows(spark, odd_data):
    expected = brute_force_simhash_groups(
        read_sample_rows(odd_data, "documents", "doc_id", "text"), 4
    )
    expected_hex = [(doc_id, f"{bits:016x}", group) for doc_id, bits, group in expected]
    assert_same_rows(simhash_groups(spark, odd_data), expected_hex)
