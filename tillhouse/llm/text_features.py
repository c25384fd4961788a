"""Language-agnostic text quality features: character class ratios, word lengths and repetition."""

import string

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import find_run_boundaries
from tillhouse.llm.words import Words, to_utf8_bytes

# Punctuation used in ordinary prose. Other ASCII punctuation counts as symbols.
_PROSE_PUNCTUATION = ".,;:'\"()-"
_SENTENCE_TERMINATORS = list(b".!?\"'")
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "prose_marks": _PROSE_PUNCTUATION.encode(),
    "symbols": bytes(
        set(string.punctuation.encode()) - set(_PROSE_PUNCTUATION.encode())
    ),
    "other_letters": string.ascii_lowercase.encode() + bytes(range(128, 256)),
}
FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "long_words",
    "top_word",
    "doubled_words",
    "repeated_words",
    "repeated_pairs",
    "repeated_phrases",
    "log_line_length",
    "repeated_lines",
    "finished_lines",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text. Non-log features are ratios, and all features are 0 for an empty text."""
    words = Words(texts, lower=True)
    lines = Words(texts, b"\r\n")
    n_words = np.maximum(words.counts, 1)
    n_lines = np.maximum(lines.counts, 1)
    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in to_utf8_bytes(texts)
        ]
    )
    n_bytes = np.maximum(byte_counts.sum(axis=1), 1)
    word_lengths = words.ends - words.starts
    repeats_previous = (words.hashes == np.roll(words.hashes, 1)) & (
        words.positions > 0
    )
    has_terminator = np.isin(
        np.frombuffer(lines.data, np.uint8)[lines.ends - 1], _SENTENCE_TERMINATORS
    )
    word_repeats, top_word_repeats = _count_repeated_ngrams(words, 1)
    features = {
        **{
            name: byte_counts[:, list(byte_values)].sum(axis=1) / n_bytes
            for name, byte_values in _BYTE_CLASSES.items()
        },
        "log_words": np.log1p(words.counts),
        "log_word_length": np.log1p(words.total(word_lengths) / n_words),
        "short_words": words.total((word_lengths == 2) | (word_lengths == 3)) / n_words,
        "long_words": words.total(word_lengths > 24) / n_words,
        "top_word": top_word_repeats / n_words,
        "doubled_words": words.total(repeats_previous) / n_words,
        "repeated_words": word_repeats / n_words,
        "repeated_pairs": _count_repeated_ngrams(words, 2)[0] / n_words,
        "repeated_phrases": _count_repeated_ngrams(words, 5)[0] / n_words,
        "log_line_length": np.log1p(words.counts / n_lines),
        "repeated_lines": _count_repeated_ngrams(lines, 1)[0] / n_lines,
        "finished_lines": lines.total(has_terminator) / n_lines,
    }
    return np.column_stack([features[name] for name in FEATURES])


def _count_repeated_ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Count n-gram repeats per text, in total and for the most frequent n-gram. First occurrences are excluded."""
    starts = np.flatnonzero(words.remaining >= n)
    hash_bits = 44
    keys = np.sort(
        words.owners[starts] << hash_bits
        | words.sequence_hashes(starts, n) & (1 << hash_bits) - 1
    )
    duplicate_keys = keys[1:][keys[1:] == keys[:-1]]
    bounds = find_run_boundaries(duplicate_keys)
    max_repeats = np.zeros(len(words.counts), np.int64)
    np.maximum.at(
        max_repeats, duplicate_keys[bounds[:-1]] >> hash_bits, np.diff(bounds)
    )
    return (
        np.bincount(duplicate_keys >> hash_bits, minlength=len(max_repeats)),
        max_repeats,
    )
