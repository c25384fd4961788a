"""Test that the network outputs a valid probability distribution, has correct gradients and learns word order."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from tillhouse.llm.language_model import score_documents, train_masked_model
from tillhouse.llm.queries import pseudo_likelihoods
from tillhouse.llm.window_network import WindowNetwork

TINY_NETWORK = WindowNetwork(
    reach=2, embedding_size=3, hidden_size=5, classes=3, class_size=4
)


def random_weights():
    return np.random.default_rng(0).normal(
        size=len(TINY_NETWORK.initial_weights(np.ones(TINY_NETWORK.vocabulary)))
    )


def generate_markov_text(seed):
    """Generate words from a Markov chain with two successors per state, so both neighbours help predict a word."""
    rng, states = random.Random(seed), [seed % 40]
    for _ in range(400):
        states.append((3 * states[-1] + rng.choice([1, 8])) % 40)
    return [f"w{state}" for state in states]


def test_probabilities_sum_to_one_and_depend_on_left_and_right_context():
    def predict_probs(left, right):
        sequences = np.array(
            [
                [TINY_NETWORK.boundary, left, token, right, 0]
                for token in range(TINY_NETWORK.vocabulary)
            ]
        )
        return np.exp(TINY_NETWORK.log_probabilities(random_weights(), sequences))

    assert predict_probs(1, 2).sum() == pytest.approx(1)
    assert not np.allclose(
        predict_probs(1, 2), predict_probs(3, 2)
    ) and not np.allclose(predict_probs(1, 2), predict_probs(1, 3))


def test_gradient_matches_finite_differences():
    weights = random_weights()
    sequences = np.random.default_rng(1).integers(
        TINY_NETWORK.boundary + 1, size=(3, 12)
    )
    deltas = 1e-6 * np.eye(len(weights))
    losses = [
        [
            -TINY_NETWORK.log_probabilities(weights + sign * delta, sequences).sum()
            for delta in deltas
        ]
        for sign in (1, -1)
    ]
    assert TINY_NETWORK.gradient(weights, sequences) == pytest.approx(
        np.subtract(*losses) / 2e-6, abs=1e-5
    )


def test_held_out_text_has_lower_perplexity_than_shuffled_or_unseen_words(spark):
    corpus_df = documents(
        spark, [(seed, " ".join(generate_markov_text(seed))) for seed in range(1500)]
    )
    model = train_masked_model(corpus_df, WindowNetwork(classes=8, class_size=8))
    words = generate_markov_text(9999)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(random.Random(0).sample(words, len(words)))),
        (3, "never seen words"),
    ]
    scored_rows = score_documents(
        documents(spark, [*rows, *make_edge_case_rows(), (4, rows[0][1].upper())]),
        model,
    ).collect()
    rows_by_id = {row.doc_id: row for row in scored_rows}
    assert (
        rows_by_id[1].perplexity < 3
        and 40 < rows_by_id[2].perplexity < rows_by_id[3].perplexity
    )
    assert rows_by_id[4].log_likelihood == pytest.approx(
        rows_by_id[1].log_likelihood, rel=1e-5
    )
    assert (rows_by_id[900].log_likelihood, rows_by_id[900].perplexity) == (0, None)
    assert (
        sum(row.n_tokens for row in scored_rows)
        == sum(
            len(split_on_whitespace(text)) for _, text in rows + make_edge_case_rows()
        )
        + 401
    )


@pytest.mark.parametrize("common_words", [1, 300, 1 << 22])
def test_untrained_model_matches_exact_unigram_probabilities(
    spark, as_if_large, common_words
):
    rows = [(i, generate_text(i, 300)) for i in range(30)] + make_edge_case_rows()
    tokenized_texts = [split_on_whitespace(lower_ascii(text)) for _, text in rows]
    counts = Counter(word for words in tokenized_texts for word in words)
    docs_df = documents(spark, rows)
    total = counts.total()
    expected = sorted(
        sum(math.log(counts[word] / total) for word in words)
        for words in tokenized_texts
    )
    model = train_masked_model(
        docs_df, TINY_NETWORK, epochs=0, common_words=common_words
    )
    assert len(model.predictor.common) <= common_words
    assert len(model.predictor.common) + model.rare_counts.count() == len(counts)
    scored_rows = score_documents(docs_df, model).collect()
    assert sorted(row.log_likelihood for row in scored_rows) == pytest.approx(
        expected, rel=1e-4
    )


def test_unseen_words_score_below_seen_words_in_large_vocabulary(spark):
    corpus_df = documents(
        spark, [(i, " ".join(f"w{i}.{j}" for j in range(2000))) for i in range(100)]
    )
    model = train_masked_model(corpus_df, TINY_NETWORK, epochs=0)
    eval_df = documents(
        spark, [(0, "w7.7"), *((i, f"unseen{i}") for i in range(1, 100))]
    )
    seen_score, *unseen_scores = (
        row.log_likelihood
        for row in score_documents(eval_df, model).orderBy("doc_id").collect()
    )
    assert (
        max(unseen_scores) == pytest.approx(min(unseen_scores))
        and max(unseen_scores) < seen_score
    )


def test_query_scores_every_document(spark, small_data):
    scored_rows = pseudo_likelihoods(spark, small_data).collect()
    assert sorted(row.doc_id for row in scored_rows) == list(range(200))
    assert all(-math.inf < row.log_likelihood < 0 for row in scored_rows)


def test_learns_order_of_words_without_dedicated_tokens(spark):
    frequent_word_rows = [
        (-1 - i, "".join(f"f{j} " for j in range(64)) * 75) for i in range(200)
    ]
    markov_rows = [(seed, " ".join(generate_markov_text(seed))) for seed in range(750)]
    corpus_df = documents(
        spark, random.Random(0).sample(frequent_word_rows + markov_rows, 950)
    )
    words = generate_markov_text(9999)
    eval_df = documents(
        spark,
        [
            (1, " ".join(words)),
            (2, " ".join(random.Random(0).sample(words, len(words)))),
        ],
    )
    for common_words in (100, 1 << 21):
        model = train_masked_model(
            corpus_df, WindowNetwork(classes=8, class_size=8), common_words=common_words
        )
        ordered_ppl, shuffled_ppl = (
            row.perplexity
            for row in score_documents(eval_df, model).orderBy("doc_id").collect()
        )
        assert 2 * ordered_ppl < shuffled_ppl
