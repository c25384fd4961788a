"""A small NumPy neural network that predicts a masked token from its left and right context.

The context embeddings feed one hidden layer. The output is factored into the token's class and its index within
that class (Goodman, "Classes for Fast Maximum Entropy Training"). This gives a normalized distribution over the
vocabulary using two small softmax layers instead of one large one.
"""

from dataclasses import dataclass
from itertools import pairwise
from math import prod
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import sizes_to_offsets


class _LayerWeights(NamedTuple):
    """Per-layer views into a flat weight vector."""

    embeddings: np.ndarray
    hidden: np.ndarray
    classes: np.ndarray
    members: np.ndarray


class _ForwardPass(NamedTuple):
    """Forward pass outputs. Probability columns correspond to the target tokens at `places`, sorted by class."""

    places: np.ndarray
    tokens: np.ndarray
    spans: list[slice]
    context: np.ndarray
    hidden: np.ndarray
    class_chances: np.ndarray
    member_chances: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture. Weights are passed as one flat vector, so they are easy to average and store.

    The input `sequences` are rows of consecutive tokens, whose first and last `reach` tokens serve as context only.
    The `boundary` token separates documents and is never predicted.
    """

    reach: int = 2
    embedding_size: int = 12
    hidden_size: int = 24
    classes: int = 96
    class_size: int = 48

    @property
    def vocabulary(self) -> int:
        return self.classes * self.class_size

    @property
    def boundary(self) -> int:
        return self.vocabulary

    def initial_weights(self, token_counts: np.ndarray) -> np.ndarray:
        """Return initial weights that predict the unigram distribution."""
        weights = np.zeros(sum(map(prod, self._shapes())), np.float32)
        layers = self._layers(weights)
        rng = np.random.default_rng(0)
        layers.embeddings[:] = rng.normal(0, 0.1, layers.embeddings.shape)
        layers.hidden[:] = rng.normal(
            0, len(layers.hidden) ** -0.5, layers.hidden.shape
        )
        counts = token_counts.reshape(self.classes, self.class_size)
        layers.classes[:, -1] = np.log(counts.sum(axis=1) / counts.sum())
        layers.members[:, :, -1] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return weights

    def log_probabilities(
        self, weights: np.ndarray, sequences: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each target token given its context, in row-major order; 0 for boundaries."""
        outputs = self._forward(self._layers(weights), sequences)
        columns, (classes, members) = np.arange(len(outputs.places)), np.divmod(
            outputs.tokens, self.class_size
        )
        probs = (
            outputs.class_chances[classes, columns]
            * outputs.member_chances[members, columns]
        )
        log_probs = np.zeros(len(sequences) * (sequences.shape[1] - 2 * self.reach))
        log_probs[outputs.places] = np.log(
            np.maximum(probs, np.finfo(probs.dtype).tiny)
        )
        return log_probs

    def gradient(self, weights: np.ndarray, sequences: np.ndarray) -> np.ndarray:
        """Compute the gradient of the summed negative log-likelihood by backpropagation."""
        layers = self._layers(weights)
        gradient = np.zeros_like(weights)
        outputs = self._forward(layers, sequences)
        layer_grads = self._layers(gradient)
        columns, (classes, members) = np.arange(len(outputs.places)), np.divmod(
            outputs.tokens, self.class_size
        )
        class_grads = outputs.class_chances
        member_grads = outputs.member_chances
        class_grads[classes, columns] -= 1
        member_grads[members, columns] -= 1
        layer_grads.classes[:] = class_grads @ outputs.hidden
        hidden_grads = class_grads.T @ layers.classes
        for class_id, span in enumerate(outputs.spans):
            layer_grads.members[class_id] = member_grads[:, span] @ outputs.hidden[span]
            hidden_grads[span] += member_grads[:, span].T @ layers.members[class_id]
        preactivation_grads = np.zeros(
            (len(outputs.context), self.hidden_size), weights.dtype
        )
        preactivation_grads[outputs.places] = hidden_grads * (1 - outputs.hidden**2)
        layer_grads.hidden[:] = outputs.context.T @ preactivation_grads

        token_grads = np.zeros((self.embedding_size, *sequences.shape), weights.dtype)
        for context_slice, matrix in zip(
            self._sides(sequences), np.split(layers.hidden, 2 * self.reach), strict=True
        ):
            token_grads[:, :, context_slice] += (
                matrix @ preactivation_grads.T
            ).reshape(self.embedding_size, len(sequences), -1)
        for dim, grads in enumerate(token_grads):
            layer_grads.embeddings[:, dim] = np.bincount(
                sequences.ravel(), grads.ravel(), self.vocabulary + 1
            )
        return gradient

    def _forward(self, layers: _LayerWeights, sequences: np.ndarray) -> _ForwardPass:
        context_ids = np.stack(
            [sequences[:, context_slice] for context_slice in self._sides(sequences)],
            axis=2,
        )
        context = layers.embeddings.take(context_ids, axis=0).reshape(
            -1, len(layers.hidden)
        )
        targets = sequences[:, self.reach : -self.reach].ravel()
        classes = (targets // self.class_size).astype(np.uint16)
        offsets = sizes_to_offsets(
            np.bincount(classes, minlength=self.classes)[: self.classes]
        ).tolist()
        positions = np.argsort(classes, kind="stable")[: offsets[-1]]
        spans = [slice(*span) for span in pairwise(offsets)]
        hidden = np.tanh((context @ layers.hidden).take(positions, axis=0))
        # Fix the last unit at 1 so that its outgoing weights act as biases.
        hidden[:, -1] = 1
        member_logits = np.empty((self.class_size, len(positions)), hidden.dtype)
        for matrix, span in zip(layers.members, spans, strict=True):
            np.matmul(matrix, hidden[span].T, out=member_logits[:, span])
        probs = _softmax(layers.classes @ hidden.T), _softmax(member_logits)
        return _ForwardPass(
            positions, targets[positions], spans, context, hidden, *probs
        )

    def _sides(self, sequences: np.ndarray) -> list[slice]:
        """Return one column slice of `sequences` per context offset, aligned with the target tokens."""
        n_targets = sequences.shape[1] - 2 * self.reach
        return [
            slice(offset, offset + n_targets)
            for offset in range(2 * self.reach + 1)
            if offset != self.reach
        ]

    def _shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.vocabulary + 1, self.embedding_size),
            (2 * self.reach * self.embedding_size, self.hidden_size),
            (self.classes, self.hidden_size),
            (self.classes, self.class_size, self.hidden_size),
        ]

    def _layers(self, weights: np.ndarray) -> _LayerWeights:
        flat_layers = np.split(
            weights, np.cumsum([prod(shape) for shape in self._shapes()])[:-1]
        )
        return _LayerWeights(*map(np.reshape, flat_layers, self._shapes()))


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Apply softmax to each column in place."""
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits
