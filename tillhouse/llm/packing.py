"""Best-fit bin packing of document pieces into training sequences, planned on a length histogram.

Best-fit decreasing treats pieces of equal length as interchangeable, so it can run on counts (Krell et al.,
"Efficient Sequence Packing without Cross-contamination"). The plan size depends only on the sequence length.
Each piece is assigned a slot by joining to the plan on its length and its rank among pieces of that length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import create_literal_df, store
from tillhouse.session import get_shuffle_partitions


class Slots(NamedTuple):
    """Slot assignments for pieces of one length with ranks in [`first_rank`, `end_rank`).

    Consecutive sequences each hold `per_sequence` pieces, starting at `first_offset`.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _OpenSequences(NamedTuple):
    """A range of consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    number: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> Iterator[Slots]:
    """Run best-fit decreasing on a histogram of piece lengths and yield the slot assignments.

    Each length adds at most two groups of sequences, and a full step at least halves a group's remaining capacity,
    so there are at most about 2 * capacity * log2(capacity) steps regardless of the number of pieces.
    """
    open_groups: list[_OpenSequences] = []
    next_sequence_id = 0
    for length, num_pieces in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < num_pieces:
            best_fit_index = bisect_left(open_groups, (length,))
            if best_fit_index < len(open_groups):
                free_space, first_sequence, num_sequences = open_groups.pop(
                    best_fit_index
                )
            else:
                free_space = capacity
                first_sequence = next_sequence_id
                num_sequences = -((rank - num_pieces) // (capacity // length))
                next_sequence_id += num_sequences
            per_sequence = min(free_space // length, num_pieces - rank)
            num_used = min(num_sequences, (num_pieces - rank) // per_sequence)
            yield Slots(
                length,
                rank,
                rank + num_used * per_sequence,
                first_sequence,
                per_sequence,
                capacity - free_space,
            )
            rank += num_used * per_sequence
            insort(
                open_groups,
                _OpenSequences(
                    free_space - per_sequence * length, first_sequence, num_used
                ),
            )
            if num_used < num_sequences:
                insort(
                    open_groups,
                    _OpenSequences(
                        free_space, first_sequence + num_used, num_sequences - num_used
                    ),
                )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row of `pieces` a `sequence_id` and an `offset` so that sequences are packed contiguously.

    Requires the `doc_id`, `piece` and `length` columns from `tokens.tokenize_documents`; others pass through.
    Duplicate rows each get their own slot. Ties on length are broken by id, not by row order.

    Raises:
        ValueError: If a length is null or not between 1 and `capacity`.
    """
    spark = pieces.sparkSession
    # Salt each length into blocks before ranking, so that a frequent length does not end up in a single task.
    block = F.pmod(
        F.xxhash64("doc_id", "piece"), F.lit(get_shuffle_partitions(spark))
    ).alias("block")
    salted = store(
        pieces.drop("sequence_id", "offset").select(
            "length", block, F.struct("*").alias("row")
        ),
        "pieces",
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(salted.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length between 1 and {capacity}"
        )
    plan = create_literal_df(
        spark,
        plan_slots(histogram, capacity),
        ", ".join(f"{name} long" for name in Slots._fields),
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("block")
    ) - F.col("count")
    block_offsets = (
        salted.groupBy("length", "block")
        .count()
        .select("length", "block", rank_offset.alias("earlier"))
    )
    block_window = Window.partitionBy("length", "block").orderBy(
        "row.doc_id", "row.piece", F.xxhash64("row")
    )
    rank = F.col("earlier") + F.row_number().over(block_window) - 1
    ranked = salted.join(block_offsets, ["length", "block"]).withColumn("rank", rank)
    assigned = ranked.join(F.broadcast(plan), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned.select(
        "row.*",
        F.expr("first_sequence + (rank - first_rank) DIV per_sequence").alias(
            "sequence_id"
        ),
        F.expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with its token `ids` and per-piece `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("members")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.offset").alias("offsets"),
        )
    )
