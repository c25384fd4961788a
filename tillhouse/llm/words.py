"""Split texts into words, either in vectorized NumPy batches or as a column expression."""

import string
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    find_true_runs,
)

# Word separator sets: ASCII whitespace, or any ASCII character that is not a letter or digit.
WHITE_SPACE = string.whitespace.encode()
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
# Matches a word delimited by NON_ALPHANUMERIC characters. Assumes the text has no uppercase ASCII letters.
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Odd multipliers with good bit mixing, from the SplitMix64 generator. Each defines a separate hash function.
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z in `text`, leaving every other character unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def plain_words(text: Column) -> Column:
    """Lowercase A-Z and split `text` into words on non-alphanumeric ASCII characters."""
    return F.regexp_extract_all(lower_ascii(text), F.lit(PLAIN_WORD), 0)


def to_utf8_bytes(texts: pa.Array) -> Sequence[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Attributes:
        data: The texts' bytes, joined by line feeds.
        text_starts: Byte offset of each text in `data`, followed by the offset at which another text would start.
        starts, ends: Start and end byte offsets of each word in `data`.
        bounds: Index of each text's first word, followed by the total word count.
        counts: Number of words in each text.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ):
        """Split `texts` on `separators`, which must include the line feed. If `lower` is set, lowercase A-Z first."""
        text_bytes = to_utf8_bytes(texts)
        self.data = b"\n".join(text_bytes).lower() if lower else b"\n".join(text_bytes)
        self.text_starts = sizes_to_offsets(
            np.fromiter(map(len, text_bytes), np.int64, len(text_bytes)) + 1
        )
        in_word = self.data.translate(
            bytes(code not in separators for code in range(256))
        )
        self.starts, self.ends = find_true_runs(np.frombuffer(in_word, bool))
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return sizes_to_parent_indices(self.counts)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return concat_ranges(0, self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.counts, self.counts) - self.positions

    @cached_property
    def encoded(self) -> pa.DictionaryArray:
        """The words as a dictionary-encoded array."""
        offsets = np.append(np.column_stack((self.starts, self.ends)), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(self), buffers
        )
        return words_and_separators.take(
            np.arange(0, 2 * len(self), 2)
        ).dictionary_encode()

    @cached_property
    def distinct_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, in the order of `encoded.dictionary`."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_utf8_bytes(self.encoded.dictionary)),
            np.uint64,
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.distinct_hashes[self.encoded.indices.to_numpy()]

    def sequence_hashes(
        self, start_indices: np.ndarray, length: int, variant: int = 0
    ) -> np.ndarray:
        """Return a signed 64-bit hash of the `length` words at each start index. Variants 0 and 1 are independent."""
        state = np.zeros(len(start_indices), np.uint64)
        for offset in range(length):
            state ^= self.hashes[offset:].take(start_indices)
            state *= np.uint64(_MULTIPLIERS[variant])
            state ^= state >> np.uint64(31)
        return state.view(np.int64)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word `values` within each text."""
        return np.diff(sizes_to_offsets(values)[self.bounds])
