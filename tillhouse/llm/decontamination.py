"""Benchmark contamination detection using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of shingles at known offsets. A passage that contains t of its n
shingles must contain one of its n - t + 1 rarest, the window's prefix (Chaudhuri et al., "A Primitive Operator
for Similarity Joins in Data Cleaning"). The algorithm has four steps:

1. Count the benchmark's shingles across the corpus to rank them by frequency.
2. Join only the occurrences of prefix shingles to the windows.
3. Apply length and position filters to prune candidates where the window does not fit in the document.
4. Verify the remaining passages, each the same length as its window, word by word.

Texts are never shuffled, and the benchmark need not fit in memory. Tasks receive a bounded-size Bloom filter,
used only as an optimisation to drop most non-matching shingles before the join.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import list_array, sizes_to_parent_indices, concat_ranges
from tillhouse.llm.frames import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    Columns,
    join_results,
    select_keyed_texts,
    get_batch_keys,
    null_to_empty,
    scan_texts,
    store,
    stored,
)
from tillhouse.llm.words import NON_ALPHANUMERIC, Words
from tillhouse.operators.joins import join_lookup, skew_inner_join

_WINDOW_SCHEMA = "item_id string, words array<binary>, shingles array<long>"
_OCCURRENCE_TYPE = (
    "struct<shingle: long, position: long, context_start: long, context: array<binary>>"
)
_SCAN_SCHEMA = f"{KEY_SCHEMA}, n_words long, found array<{_OCCURRENCE_TYPE}>"
_FILTER_BITS_PER_SHINGLE = 2048
_MAX_FILTER_BITS = 1 << 27


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Find passages in `docs_df` that match `window` consecutive words of a `benchmark_df` row (`item_id`, `text`).

    Matching ignores ASCII punctuation and ASCII case. An item shorter than `window` forms a single window, and
    text that is null or has no words matches nothing. Rows with the same `item_id` are treated as one item.
    Rows with a null `item_id` contribute to `hit_words` but not to `item_ids`.

    Args:
        containment: Minimum fraction of a window's shingles that a passage must contain at the same offsets.
            A value of 1 requires an exact match, in which case `shingle_words` only affects performance.

    Returns:
        One row per input row with its key, `n_words`, the sorted word positions of matching passages as
        `hit_words`, and the matched `item_ids`, sorted lexicographically.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must lie above 0 and not above 1")
    texts_df = select_keyed_texts(docs_df)
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), null_to_empty("text").alias("text")
    )
    item_windows_df = scan_texts(
        items_df, partial(_build_item_windows, window, shingle_words), _WINDOW_SCHEMA
    )
    window_id = F.unhex(F.md5(F.array_join(F.col("words").cast("array<string>"), " ")))
    width = F.size("words") - F.size("shingles") + 1
    with (
        stored(
            item_windows_df.withColumns({"window_id": window_id, "width": width}),
            "windows",
        ) as windows_df,
        stored(
            _compute_shingle_frequencies(windows_df, texts_df), "frequencies"
        ) as frequencies_df,
        stored(
            _select_prefix_shingles(windows_df, frequencies_df, containment), "prefixes"
        ) as prefixes_df,
    ):
        find_occurrences = partial(
            _find_shingle_occurrences, _ShingleFilter.of(prefixes_df), window
        )
        scanned_df = store(
            scan_texts(texts_df, find_occurrences, _SCAN_SCHEMA), "occurrences"
        )
        passages_df = _verify_candidates(
            scanned_df.select(*KEY_COLUMNS, "n_words", F.inline("found")), prefixes_df
        )
        hits_df = store(_aggregate_by_document(passages_df, windows_df), "hits")
    return join_results(scanned_df.drop("found"), hits_df).withColumns(
        {name: F.coalesce(name, F.array()) for name in ("hit_words", "item_ids")}
    )


def _compute_shingle_frequencies(
    windows_df: DataFrame, texts_df: DataFrame
) -> DataFrame:
    """Count the occurrences of each benchmark shingle in the corpus, omitting shingles that never occur."""
    shingle_filter = _ShingleFilter.of(
        windows_df.select("width", F.explode("shingles").alias("shingle"))
    )
    counts_df = scan_texts(
        texts_df.select("text"),
        partial(_count_shingles, shingle_filter),
        "shingle long, count long",
    )
    return counts_df.groupBy("shingle").agg(F.sum("count").alias("frequency"))


def _select_prefix_shingles(
    windows_df: DataFrame, frequencies_df: DataFrame, containment: float
) -> DataFrame:
    """Select enough of each distinct window's rarest shingles that any matching passage must contain at least one."""
    shingles_df = windows_df.dropDuplicates(["window_id"]).select(
        "window_id",
        "words",
        "width",
        F.size("shingles").alias("size"),
        F.greatest(F.ceil(F.size("shingles") * containment - 1e-9), F.lit(1)).alias(
            "required"
        ),
        F.posexplode("shingles").alias("offset", "shingle"),
    )
    by_frequency = Window.partitionBy("window_id").orderBy(
        F.col("frequency").asc_nulls_first(), "shingle", "offset"
    )
    ranked_df = join_lookup(shingles_df, frequencies_df, "shingle").withColumn(
        "rank", F.row_number().over(by_frequency)
    )
    in_prefix = F.col("rank") <= F.col("size") - F.col("required") + 1
    return ranked_df.filter(in_prefix & F.col("frequency").isNotNull()).drop(
        "rank", "frequency"
    )


def _verify_candidates(occurrences_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    """Return the candidate passages around prefix shingles that meet the containment threshold."""
    start = F.col("position") - F.col("offset")
    length = F.size("words")
    candidates_df = skew_inner_join(occurrences_df, prefixes_df, "shingle").filter(
        (start >= 0) & (start + length <= F.col("n_words"))
    )

    def matches_at_offset(offset: Column) -> Column:
        doc_shingle = F.slice(
            "context", (start - F.col("context_start") + offset).cast("int"), "width"
        )
        return doc_shingle == F.slice("words", offset, "width")

    meets_threshold = F.size(
        F.filter(F.sequence(F.lit(1), "size"), matches_at_offset)
    ) >= F.col("required")
    return candidates_df.filter(meets_threshold).select(
        *KEY_COLUMNS,
        "window_id",
        F.sequence(start, start + length - 1).alias("passage"),
    )


def _aggregate_by_document(passages_df: DataFrame, windows_df: DataFrame) -> DataFrame:
    """Collect `hit_words` and `item_ids` per document as sets, so duplicate rows do not inflate them."""
    words_df = passages_df.select(*KEY_COLUMNS, F.explode("passage").alias("word"))
    hit_words = F.sort_array(F.collect_set("word")).alias("hit_words")
    window_items_df = windows_df.select("window_id", "item_id").distinct()
    items_df = skew_inner_join(
        passages_df.select(*KEY_COLUMNS, "window_id").distinct(),
        window_items_df,
        "window_id",
    )
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    return join_results(
        words_df.groupBy(*KEY_COLUMNS).agg(hit_words),
        items_df.groupBy(*KEY_COLUMNS).agg(item_ids),
    )


@dataclass(frozen=True)
class _ShingleFilter:
    """Single-hash Bloom filter (no false negatives, few false positives). `widths` are shingle lengths in words."""

    bits: np.ndarray
    widths: tuple[int, ...]

    @classmethod
    def of(cls, shingles_df: DataFrame) -> "_ShingleFilter":
        num_shingles, widths = shingles_df.agg(
            F.approx_count_distinct("shingle"), F.collect_set("width")
        ).first()
        num_bits = min(
            1 << (max(num_shingles, 1) * _FILTER_BITS_PER_SHINGLE).bit_length(),
            _MAX_FILTER_BITS,
        )
        bit_indices_df = shingles_df.select(
            F.col("shingle").bitwiseAND(num_bits - 1).alias("place")
        )
        blocks = (
            bit_indices_df.groupBy(F.shiftright("place", 6))
            .agg(F.bit_or(F.expr("shiftleft(1L, place % 64)")))
            .toArrow()
        )
        bits = np.zeros(num_bits // 64, np.int64)
        bits[blocks[0].to_numpy()] = blocks[1].to_numpy()
        return cls(bits, tuple(widths))

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word indices and hashes of the shingles that pass the filter."""
        matches = [np.empty((2, 0), np.int64)]
        for width in self.widths:
            starts = np.flatnonzero(words.remaining >= width)
            hashes = words.sequence_hashes(starts, width)
            match_indices = np.flatnonzero(
                self.bits.take(hashes >> 6 & len(self.bits) - 1) >> (hashes & 63) & 1
            )
            matches.append([starts[match_indices], hashes[match_indices]])
        starts, hashes = np.hstack(matches)
        order = np.argsort(starts, kind="stable")
        return starts[order], hashes[order]


def _tokenize_batch(batch: pa.RecordBatch) -> Words:
    return Words(batch["text"], NON_ALPHANUMERIC, lower=True)


def _build_word_lists(
    words: Words, starts: np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    return list_array(
        words.encoded.take(concat_ranges(starts, lengths)).cast(pa.binary()), lengths
    )


def _build_item_windows(
    window: int, shingle_words: int, batch: pa.RecordBatch
) -> Columns:
    words = _tokenize_batch(batch)
    starts = np.flatnonzero((words.remaining >= window) | (words.positions == 0))
    lengths = np.minimum(words.remaining[starts], window)
    widths = np.minimum(lengths, shingle_words)
    shingle_counts = lengths - widths + 1
    shingle_starts = concat_ranges(starts, shingle_counts)
    shingle_widths = widths[sizes_to_parent_indices(shingle_counts)]
    shingles = np.zeros(len(shingle_starts), np.int64)
    for width in np.unique(widths):
        shingles[shingle_widths == width] = words.sequence_hashes(
            shingle_starts[shingle_widths == width], width
        )
    return {
        "item_id": batch["item_id"].take(words.owners[starts]),
        "words": _build_word_lists(words, starts, lengths),
        "shingles": list_array(shingles, shingle_counts),
    }


def _count_shingles(wanted: _ShingleFilter, batch: pa.RecordBatch) -> Columns:
    shingles, counts = np.unique(
        wanted.search(_tokenize_batch(batch))[1], return_counts=True
    )
    return {"shingle": shingles, "count": counts}


def _find_shingle_occurrences(
    wanted: _ShingleFilter, window: int, batch: pa.RecordBatch
) -> Columns:
    """Return each document's shingles that pass the filter, with enough context to cover any enclosing window."""
    words = _tokenize_batch(batch)
    starts, shingles = wanted.search(words)
    positions = words.positions[starts]
    lookback = np.minimum(positions, window - 1)
    lookahead = np.minimum(words.remaining[starts], window)
    occurrences = pa.StructArray.from_arrays(
        [
            shingles,
            positions,
            positions - lookback,
            _build_word_lists(words, starts - lookback, lookback + lookahead),
        ],
        ["shingle", "position", "context_start", "context"],
    )
    counts_per_doc = np.diff(np.searchsorted(starts, words.bounds))
    return {
        **get_batch_keys(batch),
        "n_words": words.counts,
        "found": list_array(occurrences, counts_per_doc),
    }
