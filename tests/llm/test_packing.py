"""Test that pieces contain the tokenizer's ids and that histogram-based packing matches best-fit decreasing."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tillhouse.llm.packing import assemble_sequences, pack_pieces, plan_slots
from tillhouse.llm.queries import packed_pieces
from tillhouse.llm.tokens import tokenize_documents


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(rows, path, capacity):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece), np.array(
                piece, "<u4"
            ).tobytes()


def best_fit_fills(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)


def assert_best_fit(placements, capacity):
    """Assert that (sequence_id, offset, length) placements are contiguous and match best-fit decreasing bin loads."""
    bin_loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == bin_loads[sequence_id]
        bin_loads[sequence_id] += length
    assert sorted(bin_loads.values()) == best_fit_fills(
        [length for _, _, length in placements], capacity
    )


@pytest.mark.parametrize("seed", range(30))
def test_histogram_plan_matches_per_item_best_fit(seed):
    rng = random.Random(seed)
    capacity = rng.randint(1, 60)
    fractions = (rng.random() ** rng.randint(1, 3) for _ in range(rng.randrange(300)))
    histogram = Counter(max(round(capacity * fraction), 1) for fraction in fractions)
    placements = []
    for slots in plan_slots(histogram, capacity):
        for rank_offset in range(slots.end_rank - slots.first_rank):
            sequence, slot = divmod(rank_offset, slots.per_sequence)
            placements.append(
                (
                    slots.first_sequence + sequence,
                    slots.first_offset + slot * slots.length,
                    slots.length,
                )
            )
    assert Counter(length for _, _, length in placements) == histogram
    assert_best_fit(placements, capacity)


def test_plan_stays_small_for_trillions_of_pieces():
    histogram = {length: 10**12 // length + length for length in range(1, 2049)}
    assert len(list(plan_slots(histogram, 2048))) < 2 * 2048 * 11


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_packed_sequences_preserve_all_document_tokens(
    spark, as_if_large, name, word_by_word
):
    rows = (
        [(i, generate_text(i % 40, i % 40 * 9)) for i in range(90)]
        + [(95, "a<|endoftext|>   ́b")]
        + make_edge_case_rows()
    )
    pieces_df = tokenize_documents(
        documents(spark, rows), tokenizer_path(name), 300, word_by_word=word_by_word
    )
    packed_df = pack_pieces(
        pieces_df.withColumns({"rank": pieces_df.piece, "offset": pieces_df.piece}), 300
    )
    packed_rows = packed_df.collect()
    actual_pieces = [
        (row.doc_id, row.piece, row.start, row.length, bytes(row.ids))
        for row in packed_rows
    ]
    assert_same_rows(actual_pieces, expected_pieces(rows, tokenizer_path(name), 300))
    assert_best_fit(
        [(row.sequence_id, row.offset, row.length) for row in packed_rows], 300
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_word_by_word_matches_full_text_tokenization_on_mixed_unicode(spark):
    rng = random.Random(0)
    alphabet = [*"aZs'.,!1  \n\x0b\x00\x1c\x85\xa0\u2003éİẞΣ"]
    alphabet += [
        *"\u212b\u0301\u0323\u0344\u0958\u1100\u1161\u11a8한😀",
        "<|endoftext|>",
    ]
    rows = [(i, "".join(rng.choices(alphabet, k=150))) for i in range(300)]
    pieces_df = tokenize_documents(
        documents(spark, rows), tokenizer_path(), word_by_word=True
    )
    assert_same_rows(pieces_df, expected_pieces(rows, tokenizer_path(), 2048))


def test_rejects_pieces_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, 5), (2, 0, 11)], "doc_id long, piece int, length long"
            ),
            10,
        )


def test_query_on_sample_data_and_edge_cases(spark, odd_data):
    packed_rows = packed_pieces(spark, odd_data).collect()
    expected = expected_pieces(
        read_sample_rows(odd_data, "documents", "doc_id", "text"),
        tokenizer_path(),
        2048,
    )
    assert_same_rows(
        [tuple(row)[:5] for row in packed_rows],
        [(*metadata, zlib.crc32(ids)) for *metadata, ids in expected],
    )
    assert_best_fit(
        [(row.sequence_id, row.offset, row.length) for row in packed_rows], 2048
    )
