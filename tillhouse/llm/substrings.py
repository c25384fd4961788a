"""Exact substring deduplication of a corpus using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions can be shifted into the set
by a common offset smaller than the period (Burkhardt and Kärkkäinen, "Fast Lightweight Suffix Array
Construction and Checking"). Anchors are short word n-grams that start at the covered positions. Two identical
windows therefore contain an identical anchor at the same offset, regardless of their positions in the documents:

1. Hash only the anchors of the corpus, about one for every four words.
2. Expand each duplicate anchor in both directions into the candidate windows that contain it.
3. Remove the words of the candidate windows that are also duplicates.

Occurrences are never compared pairwise. Steps 1 and 2 count hashes and return the unique ones, so even a passage
found in a third of all documents is partially aggregated to one row per task before the shuffle.
"""

from dataclasses import dataclass
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    intervals_to_mask,
    list_array,
    sizes_to_parent_indices,
    find_true_runs,
)
from tillhouse.llm.frames import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    Columns,
    join_to_documents,
    join_results,
    select_keyed_texts,
    get_batch_keys,
    evaluate_once,
    null_to_empty,
    scan_texts,
    store,
    stored,
    slice_text_batches,
)
from tillhouse.llm.words import Words
from tillhouse.operators.joins import union_all

_POSITION_SCHEMA = f"{KEY_SCHEMA}, position int, digest long"
_RESULT_TYPE = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 35, period: int = 21
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization; windows are compared by 96-bit hashes.
    All occurrences are removed, including those within one document and those in duplicate rows. Null texts and
    texts shorter than the window are left unchanged. `period` affects only performance: a longer period produces
    fewer but shorter anchors, which match by chance more often.

    Returns:
        Every row of `docs`, with the deduplicated `text` (remaining whitespace preserved), the original word count
        `n_words`, `n_removed`, and the `removed` spans as half-open ranges of word indices.
    """
    if not 1 <= period <= window:
        raise ValueError("the period must lie between 1 and the window's length")
    deduplicator = _AnchorDeduplicator(window, period, difference_cover(period))
    texts = select_keyed_texts(docs)
    anchors = scan_texts(texts, deduplicator.hash_anchors, _POSITION_SCHEMA)
    with stored(
        _find_unique_positions(anchors, "lone_anchors"), "anchors"
    ) as unique_anchors:
        windows = scan_texts(
            join_results(texts, unique_anchors),
            deduplicator.hash_windows,
            f"{_POSITION_SCHEMA}, check int",
        )
        grouped = union_all(
            [unique_anchors, _find_unique_positions(windows, "lone_windows")]
        ).groupBy(*KEY_COLUMNS)
        bitsets = grouped.agg(
            *(
                F.first(name, ignorenulls=True).alias(name)
                for name in ("lone_anchors", "lone_windows")
            )
        )
        bitsets = store(bitsets, "windows")

    @F.arrow_udf(_RESULT_TYPE)
    def deduplicate(rows: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                deduplicator.cut(batch)
                for batch in slice_text_batches(
                    [pa.RecordBatch.from_struct_array(rows)]
                )
            ]
        )

    # Nest the intermediate columns under an output column name to avoid overwriting the caller's columns.
    joined = join_to_documents(
        docs,
        bitsets.select(
            *KEY_COLUMNS, F.struct("lone_anchors", "lone_windows").alias("removed")
        ),
    )
    result = deduplicate(
        F.struct(
            null_to_empty("text").alias("text"),
            "removed.lone_anchors",
            "removed.lone_windows",
        )
    )
    return joined.withColumn("removed", evaluate_once(result)).withColumns(
        {
            "text": F.coalesce("removed.text", "text"),
            "n_words": F.col("removed.n_words"),
            "n_removed": F.col("removed.n_removed"),
            "removed": F.col("removed.removed"),
        }
    )


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a small set of residues whose differences cover all residues modulo `period`; minimal for short periods."""
    if period > 32:
        step = round(period**0.5)
        return tuple(
            sorted(
                {
                    *range(step),
                    *(
                        multiple % period
                        for multiple in range(step, period + step, step)
                    ),
                }
            )
        )
    candidates = (
        (0, *rest) for size in count() for rest in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def _find_unique_positions(hashes: DataFrame, output_col: str) -> DataFrame:
    """Return each document's positions whose hash occurs only once in the corpus, as 64-bit bitsets."""
    position_cols = [*KEY_COLUMNS, "position"]
    hash_counts = hashes.groupBy(*hashes.drop(*position_cols).columns).agg(
        F.count("*").alias("occurrences"),
        *(F.max(name).alias(name) for name in position_cols),
    )
    unique_positions = (
        hash_counts.filter(F.col("occurrences") == 1)
        .select(*position_cols)
        .repartition(*KEY_COLUMNS)
    )
    blocks = unique_positions.groupBy(
        *KEY_COLUMNS, F.shiftright("position", 6).alias("block")
    ).agg(F.bit_or(F.expr("shiftleft(1L, position % 64)")).alias("bits"))
    return blocks.groupBy(*KEY_COLUMNS).agg(
        F.collect_list(F.struct("block", "bits")).alias(output_col)
    )


def _bitsets_to_word_mask(words: Words, bitsets: pa.ListArray) -> np.ndarray:
    """Return a mask of the words whose position is set in their text's bitsets."""
    blocks = bitsets.flatten()
    text_indices = sizes_to_parent_indices(
        bitsets.value_lengths().fill_null(0).to_numpy()
    )
    block_starts = words.bounds[text_indices] + 64 * blocks.field("block").to_numpy()
    bit_indices = np.flatnonzero(
        np.unpackbits(blocks.field("bits").to_numpy().view(np.uint8), bitorder="little")
    )
    mask = np.zeros(len(words), bool)
    mask[block_starts[bit_indices // 64] + bit_indices % 64] = True
    return mask


@dataclass(frozen=True)
class _AnchorDeduplicator:
    """Executor-side logic that runs each of the three deduplication steps on a batch of documents."""

    window: int
    period: int
    cover: tuple[int, ...]

    @property
    def anchor_length(self) -> int:
        return self.window - self.period + 1

    def hash_anchors(self, batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"])
        return self._places(
            batch, words, np.flatnonzero(self._anchors(words)), self.anchor_length
        )

    def hash_windows(self, batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"])
        window_starts = np.flatnonzero(self._extended(batch, words))
        check_hashes = words.sequence_hashes(
            window_starts, self.window, variant=1
        ).astype(np.int32)
        return {
            **self._places(batch, words, window_starts, self.window),
            "check": check_hashes,
        }

    def cut(self, batch: pa.RecordBatch) -> pa.StructArray:
        """Remove duplicate windows and return one result struct per row. Its text is null if unchanged."""
        words = Words(batch["text"])
        window_starts = np.flatnonzero(
            self._extended(batch, words)
            & ~_bitsets_to_word_mask(words, batch["lone_windows"])
        )
        # Pad each text with one extra position so that spans from adjacent texts do not merge.
        padded_starts = window_starts + words.owners[window_starts]
        starts, ends = find_true_runs(
            intervals_to_mask(
                len(words) + batch.num_rows, padded_starts, padded_starts + self.window
            )
        )
        span_rows = words.owners[window_starts[np.searchsorted(padded_starts, starts)]]
        starts, ends = starts - span_rows, ends - span_rows

        span_counts = np.bincount(span_rows, minlength=batch.num_rows)
        texts = [None] * batch.num_rows
        for row, end_offset in zip(
            np.flatnonzero(span_counts),
            np.cumsum(span_counts[span_counts > 0]),
            strict=True,
        ):
            row_spans = slice(end_offset - span_counts[row], end_offset)
            texts[row] = _remove_word_spans(
                words, row, starts[row_spans], ends[row_spans]
            )
        removed = pa.StructArray.from_arrays(
            [bound - words.bounds[span_rows] for bound in (starts, ends)],
            ["start", "end"],
        )
        n_removed = np.bincount(span_rows, ends - starts, batch.num_rows).astype(
            np.int64
        )
        return pa.StructArray.from_arrays(
            [
                pa.array(texts, pa.binary()).view(pa.string()),
                words.counts,
                n_removed,
                list_array(removed, span_counts),
            ],
            ["text", "n_words", "n_removed", "removed"],
        )

    def _anchors(self, words: Words) -> np.ndarray:
        in_cover = np.isin(np.arange(self.period), self.cover)
        return in_cover[words.positions % self.period] & (
            words.remaining >= self.anchor_length
        )

    def _extended(self, batch: pa.RecordBatch, words: Words) -> np.ndarray:
        """Return a mask of the words that start a window containing a duplicate anchor."""
        duplicate_anchors = np.flatnonzero(
            self._anchors(words) & ~_bitsets_to_word_mask(words, batch["lone_anchors"])
        )
        earliest_starts = duplicate_anchors - np.minimum(
            words.positions[duplicate_anchors], self.period - 1
        )
        return intervals_to_mask(len(words), earliest_starts, duplicate_anchors + 1) & (
            words.remaining >= self.window
        )

    @staticmethod
    def _places(
        batch: pa.RecordBatch, words: Words, starts: np.ndarray, length: int
    ) -> Columns:
        digests = words.sequence_hashes(starts, length)
        return {
            **get_batch_keys(batch, words.owners[starts]),
            "position": words.positions[starts],
            "digest": digests,
        }


def _remove_word_spans(
    words: Words, row: int, starts: np.ndarray, ends: np.ndarray
) -> bytes:
    """Return the text at `row` with the given word spans and their trailing whitespace removed."""
    text_end = words.text_starts[row + 1] - 1
    reaches_end = ends[-1] == words.bounds[row + 1]
    segment_starts = [
        words.text_starts[row],
        *words.starts[ends[:-1]],
        text_end if reaches_end else words.starts[ends[-1]],
    ]
    result = b"".join(
        words.data[a:b]
        for a, b in zip(segment_starts, [*words.starts[starts], text_end], strict=True)
    )
    return result.rstrip() if reaches_end else result
