"""Tokenize documents and split them into chunks that fit a training sequence."""

import re
import struct
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
)
from tillhouse.llm.frames import (
    Columns,
    select_keyed_texts,
    map_batches,
    slice_text_batches,
)
from tillhouse.llm.words import Words, to_utf8_bytes

ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 600_000
_LATIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]++(?P<mark>[.,]?)")


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split documents longer than `capacity` into chunks of that length.

    A null or empty text yields one chunk containing only `end_id`. Duplicate rows yield duplicate chunks.

    Args:
        tokenizer_path: Path to a `tokenizers` file. It only needs to be readable from the driver.
        word_by_word: Tokenize each distinct word once per task, which is several times faster. Use it only with
            tokenizers that drop whitespace and split text into runs of letters; otherwise the ids may differ.

    Returns:
        One row per chunk: `doc_id`, the chunk index `piece`, its token offset `start`, its `length`, and its
        `ids` as little-endian unsigned 32-bit integers.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Broadcast the tokenizer so each worker loads it once. A per-task tokenizer would leak its cache on every task.
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    tokenize = partial(
        _tokenize_batches,
        lambda: (_CachingWordEncoder if word_by_word else _TextEncoder)(
            tokenizer_bc.value
        ),
        capacity,
        end_id,
    )
    texts = select_keyed_texts(docs).select("doc_id", "text")
    return map_batches(
        texts, tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def _tokenize_batches(
    new_encoder: Callable[[], "_TextEncoder"],
    capacity: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    encoder = None
    for batch in slice_text_batches(batches):
        encoder = encoder or new_encoder()
        ids, token_counts = encoder.encode(batch["text"])
        ids = np.insert(ids, np.cumsum(token_counts), end_id)
        token_counts = token_counts + 1
        chunk_counts = -(-token_counts // capacity)
        row_indices = sizes_to_parent_indices(chunk_counts)
        chunk_indices = concat_ranges(0, chunk_counts)
        lengths = np.minimum(
            token_counts[row_indices] - chunk_indices * capacity, capacity
        )
        yield {
            "doc_id": batch["doc_id"].take(row_indices),
            "piece": chunk_indices,
            "start": chunk_indices * capacity,
            "length": lengths,
            "ids": binary_array(ids, lengths),
        }


class _TextEncoder:
    """Encoder that passes whole texts to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        decoded = (text.decode(errors="replace") for text in to_utf8_bytes(texts))
        ids = [
            self.tokenizer.encode(text, add_special_tokens=False).ids
            for text in decoded
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), np.fromiter(
            map(len, ids), np.int64
        )


class _CachingWordEncoder(_TextEncoder):
    """Encoder that keeps a bounded cache of token ids per word and tokenizes only on a cache miss."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self.known = _TokenIdCache(tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > _WORD_CACHE_SIZE:
            self.known.clear()
        words = Words(texts)
        packed_ids = list(
            map(self.known.__getitem__, to_utf8_bytes(words.encoded.dictionary))
        )
        ids = np.frombuffer(b"".join(packed_ids), ID_TYPE)
        indices = words.encoded.indices.to_numpy()
        sizes = np.fromiter(map(len, packed_ids), np.int64) // ID_TYPE.itemsize
        return ids[
            concat_ranges(sizes_to_offsets(sizes)[indices], sizes[indices])
        ], words.total(sizes[indices])


class _TokenIdCache(dict[bytes, bytes]):
    """Lazily populated mapping from a word to its packed token ids.

    A tokenizer spends most of its time on normalization and pre-tokenization. A run of Latin letters needs no
    splitting and can be normalized letter by letter, so it is passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.encode = tokenizer.encode
        self.tokenize = tokenizer.model.tokenize
        normalize = tokenizer.normalizer.normalize_str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self.letters = {
            code: pre_tokenize(normalize(chr(code)))[0][0]
            for code in range(256)
            if _LATIN_WORD.match(chr(code))
        }

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        latin_match = _LATIN_WORD.fullmatch(text)
        if latin_match and latin_match["mark"]:
            packed_ids = self[word[:-1]] + self[word[-1:]]
        elif latin_match:
            packed_ids = _pack_token_ids(
                [token.id for token in self.tokenize(text.translate(self.letters))]
            )
        else:
            packed_ids = _pack_token_ids(
                self.encode(text, add_special_tokens=False).ids
            )
        self[word] = packed_ids
        return packed_ids


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
