"""Document scoring by masked pseudo-likelihood (Salazar et al., "Masked Language Model Scoring").

Each word is masked in turn and predicted from its left and right context; a document's score is the sum of
these conditional log-probabilities. The model is trained on all words in the corpus:

1. Word counts are computed into a table that grows with the corpus.
2. Half of the network's tokens map one-to-one to the most frequent words. All other words are bucketed into the
   other half, so they can still be distinguished as targets and as context. Words that share a token split its
   probability in proportion to their counts, which preserves the surprisal of rare words.
3. The network is trained in phases. In each phase, every task takes gradient steps on its partition of that
   phase's documents, and Spark averages the tasks' weights. Only the fixed-size average reaches the driver.

Tasks hold the counts of common words in memory. Counts of rare words are joined from the table; because these
words are rare, the join keys cannot cause partition skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import binary_array, list_array, sizes_to_parent_indices
from tillhouse.llm.frames import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    Columns,
    join_results,
    select_keyed_texts,
    get_batch_keys,
    map_batches,
    scan_texts,
    store,
    slice_text_batches,
)
from tillhouse.llm.window_network import WindowNetwork
from tillhouse.llm.words import Words, to_utf8_bytes
from tillhouse.operators.joins import join_lookup
from tillhouse.storage.scratch import temporary_path, write_parquet

# Pseudocount for words absent from the corpus, so that no word has zero probability.
_UNSEEN_COUNT = 0.1
_RUN_TOKENS = 64
_RUNS_PER_STEP = 64


@dataclass(frozen=True)
class Predictor:
    """The part of a model that tasks hold in memory.

    Attributes:
        common: Hashes of the common words, most frequent first. A word's index is its rank. These ranks are
            followed by one rank per shared token, into which rare words are bucketed by hash.
        tokens: The network's token ID for each rank.
        shares: The log of each rank's share of its token's count; for rare words, the share of one occurrence.
    """

    network: WindowNetwork
    weights: np.ndarray
    common: np.ndarray
    tokens: np.ndarray
    shares: np.ndarray

    @classmethod
    def from_counts(
        cls,
        network: WindowNetwork,
        common_hashes: np.ndarray,
        counts: np.ndarray,
        rare_totals: np.ndarray,
    ) -> "Predictor":
        """Build an untrained predictor from common-word counts and the rare-word total of each shared token."""
        ranks = np.arange(len(common_hashes))
        num_shared = len(rare_totals)
        num_dedicated = network.vocabulary - num_shared
        # Assign shared tokens round-robin so the more frequent words do not collide with each other.
        common_tokens = np.where(
            ranks < num_dedicated,
            ranks,
            num_dedicated + (ranks - num_dedicated) % num_shared,
        )
        tokens = np.append(common_tokens, num_dedicated + np.arange(num_shared)).astype(
            np.min_scalar_type(network.boundary)
        )
        token_counts = np.bincount(
            tokens, np.append(counts, rare_totals), network.vocabulary
        ).clip(_UNSEEN_COUNT)
        log_shares = np.log(
            np.append(counts, np.ones(num_shared)) / token_counts[tokens]
        ).astype(np.float32)
        return cls(
            network,
            network.initial_weights(token_counts),
            common_hashes,
            tokens,
            log_shares,
        )

    def ranks(self, words: Words) -> np.ndarray:
        """Return the rank of each word in `words`."""
        hashes = words.distinct_hashes.view(np.int64)
        rare_ranks = len(self.common) + hashes % (len(self.tokens) - len(self.common))
        distinct_ranks = pc.coalesce(
            pc.index_in(hashes, pa.array(self.common)), pa.array(rare_ranks, pa.int32())
        )
        return distinct_ranks.take(words.encoded.indices).to_numpy()

    def runs(
        self, tokens: np.ndarray, doc_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pack documents into padded input sequences. Also return each word's position among the target tokens."""
        context_size = self.network.reach
        positions = np.arange(len(tokens)) + context_size * sizes_to_parent_indices(
            doc_lengths
        )
        num_targets = (
            -(-(len(tokens) + context_size * len(doc_lengths)) // _RUN_TOKENS)
            * _RUN_TOKENS
        )
        stream = np.full(num_targets + 2 * context_size, self.network.boundary)
        stream[positions + context_size] = tokens
        return (
            sliding_window_view(stream, _RUN_TOKENS + 2 * context_size)[::_RUN_TOKENS],
            positions,
        )


class MaskedModel(NamedTuple):
    """A trained model: the in-memory `predictor` and a table with the `count` of each rare `word`, keyed by hash."""

    predictor: Predictor
    rare_counts: DataFrame


def train_masked_model(
    docs: DataFrame,
    network: WindowNetwork | None = None,
    phases: int = 3,
    epochs: int = 1,
    step_size: float = 0.1,
    common_words: int = 1 << 21,
) -> MaskedModel:
    """Train a masked language model on all words in `docs`, split on whitespace and with A-Z lowercased.

    Each epoch splits the documents into `phases` shards and averages the weights after each one. The weights
    depend slightly on how the documents are partitioned. If the corpus has no words, all words are equally likely.

    Args:
        common_words: A word is common if its relative frequency is at least 1 / `common_words`, so at most this
            many words qualify. This bounds task memory; the counts of all other words remain exact.
    """
    spark = docs.sparkSession
    texts_df = select_keyed_texts(docs)
    partial_counts_df = scan_texts(
        texts_df.select("text"), _count_words, "word long, count long"
    )
    counts_df = store(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count")), "counts"
    )
    total_words = counts_df.agg(F.sum("count")).first()[0] or 0
    is_common = F.col("count") >= total_words / common_words
    common_counts = (
        counts_df.filter(is_common)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    network = network or WindowNetwork()
    rare_totals = _sum_counts_by_bucket(
        counts_df.filter(~is_common), (network.vocabulary + 1) // 2
    )
    predictor = Predictor.from_counts(
        network, *map(np.asarray, common_counts.columns), rare_totals
    )

    sharded_df = texts_df.select(
        F.pmod(F.hash(*KEY_COLUMNS), F.lit(phases)).alias("phase"), "text"
    )
    with temporary_path(spark, "tokens") as path:
        encoded_df = scan_texts(
            sharded_df, partial(_encode_batch, predictor), "text binary, phase int"
        )
        write_parquet(encoded_df, path, ["phase"])
        encoded_df = spark.read.schema(encoded_df.schema).parquet(path)
        for step in range(phases * epochs):
            phase_df = encoded_df.filter(F.col("phase") == step % phases).select("text")
            predictor = _train_phase(predictor, phase_df, step_size / (1 + step) ** 0.5)
    return MaskedModel(predictor, counts_df.filter(~is_common))


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Score every word of every document. The documents need not come from the training corpus.

    Returns:
        For each row: its key, `n_tokens`, their summed `log_likelihood`, and the per-token `perplexity`, which
        is lower for more typical text. Null text or text with no words has log-likelihood 0 and null perplexity.
    """
    schema = f"{KEY_SCHEMA}, n_tokens long, log_likelihood double, rare array<long>"
    scored_df = store(
        scan_texts(
            select_keyed_texts(docs), partial(_score_batch, model.predictor), schema
        ),
        "scores",
    )
    rare_df = join_lookup(
        scored_df.select(*KEY_COLUMNS, F.explode("rare").alias("word")),
        model.rare_counts,
        "word",
    )
    # Aggregate with a mean, since duplicate rows would inflate a sum.
    means_df = rare_df.groupBy(*KEY_COLUMNS).agg(
        F.avg(F.log(F.coalesce("count", F.lit(_UNSEEN_COUNT)))).alias("mean")
    )
    log_likelihood = F.col("log_likelihood") + F.coalesce(
        F.col("rare") * F.col("mean"), F.lit(0.0)
    )
    return join_results(scored_df.withColumn("rare", F.size("rare")), means_df).select(
        *KEY_COLUMNS,
        "n_tokens",
        log_likelihood.alias("log_likelihood"),
        F.exp(-F.try_divide(log_likelihood, "n_tokens")).alias("perplexity"),
    )


def _sum_counts_by_bucket(counts_df: DataFrame, num_buckets: int) -> np.ndarray:
    bucket_sums = (
        counts_df.groupBy(F.pmod("word", F.lit(num_buckets))).sum("count").toArrow()
    )
    return np.bincount(
        bucket_sums[0].to_numpy(), bucket_sums[1].to_numpy(), num_buckets
    )


def _train_phase(
    predictor: Predictor, encoded_df: DataFrame, step_size: float
) -> Predictor:
    """Train on each partition and apply the average of the weight deltas, weighted by partition word count."""
    deltas_df = map_batches(
        encoded_df,
        partial(_train_partition, predictor, step_size),
        "place int, value double",
    )
    delta_sums = deltas_df.groupBy("place").sum("value").toArrow()
    totals = np.zeros(len(predictor.weights) + 1)
    totals[delta_sums[0].to_numpy()] = delta_sums[1].to_numpy()
    return replace(
        predictor,
        weights=predictor.weights + np.float32(totals[:-1] / max(totals[-1], 1)),
    )


def _count_words(batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"], lower=True)
    return {
        "word": words.distinct_hashes.view(np.int64),
        "count": np.bincount(words.encoded.indices.to_numpy()),
    }


def _encode_batch(predictor: Predictor, batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"], lower=True)
    return {
        "text": binary_array(predictor.tokens[predictor.ranks(words)], words.counts),
        "phase": batch["phase"],
    }


def _train_partition(
    predictor: Predictor, step_size: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Run AdaGrad on one partition. Yield the weight deltas scaled by the token count, followed by that count."""
    weights = predictor.weights.copy()
    squared_grad_sum = np.ones_like(predictor.weights)
    num_tokens = 0
    rng = np.random.default_rng(0)
    for batch in slice_text_batches(batches):
        encoded_docs = to_utf8_bytes(batch["text"])
        tokens = np.frombuffer(b"".join(encoded_docs), predictor.tokens.dtype)
        doc_lengths = np.fromiter(map(len, encoded_docs), np.int64) // tokens.itemsize
        sequences = rng.permutation(predictor.runs(tokens, doc_lengths)[0])
        for start in range(0, len(sequences), _RUNS_PER_STEP):
            gradient = predictor.network.gradient(
                weights, sequences[start : start + _RUNS_PER_STEP]
            )
            squared_grad_sum += gradient**2
            weights -= step_size * gradient / np.sqrt(squared_grad_sum)
        num_tokens += len(tokens)
    yield {
        "place": np.arange(len(weights) + 1),
        "value": np.append(weights - predictor.weights, 1.0) * num_tokens,
    }


def _score_batch(predictor: Predictor, batch: pa.RecordBatch) -> Columns:
    """Return each document's `rare` words and its log-likelihood, assuming a corpus count of 1 for each of them."""
    words = Words(batch["text"], lower=True)
    ranks = predictor.ranks(words)
    sequences, positions = predictor.runs(predictor.tokens[ranks], words.counts)
    minibatches = np.split(
        sequences, range(_RUNS_PER_STEP, len(sequences), _RUNS_PER_STEP)
    )
    log_probs = np.concatenate(
        [
            predictor.network.log_probabilities(predictor.weights, minibatch)
            for minibatch in minibatches
        ]
    )
    is_rare = ranks >= len(predictor.common)
    return {
        **get_batch_keys(batch),
        "n_tokens": words.counts,
        "log_likelihood": np.bincount(
            words.owners, log_probs[positions] + predictor.shares[ranks], batch.num_rows
        ),
        "rare": list_array(words.hashes[is_rare].view(np.int64), words.total(is_rare)),
    }
