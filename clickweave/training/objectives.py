"""Loss functions for gradient training, each implemented as the gradient of one mini-batch.

``gradient`` returns the batch's mean loss, the indices of the affected vector rows and a gradient for each of
them. Gradients are taken of the summed loss, so they do not shrink as the batch size grows.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

import numpy as np

from clickweave.functions.arrays import (
    rank_within_groups,
    rowwise_dot,
    sorted_distinct,
    start_offsets,
    sum_rows_by_group,
    normalize_rows,
)
from clickweave.functions.losses import exponentiate, sample_negative_scores, softplus

Gradient = tuple[float, np.ndarray, np.ndarray]

# The scores of this many users against a batch's nodes stay in the CPU cache between passes.
_USERS_AT_ONCE = 384


class NegativeSampler:
    """Samples a node that a user has not seen, uniformly from the vector rows flagged in ``is_candidate``.

    ``users`` and ``nodes`` are the row indices of the seen pairs. No rejection sampling is needed: the r-th unseen node
    is at position r plus the number of seen nodes before it.
    """

    def __init__(self, users: np.ndarray, nodes: np.ndarray, is_candidate: np.ndarray):
        self._nodes = np.append(np.flatnonzero(is_candidate), 0)
        self._stride = len(self._nodes)
        positions = np.cumsum(is_candidate) - 1
        seen = sorted_distinct(
            (users * self._stride + positions[nodes])[is_candidate[nodes]]
        )
        self._gaps = seen - (rank_within_groups(seen // self._stride) - 1)
        self._n_seen = np.bincount(seen // self._stride, minlength=len(is_candidate))
        self._first_seen = start_offsets(self._n_seen)

    def draw(
        self, users: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a sampled vector row for each of ``users``, and a mask of the users that had a negative to sample."""
        n_choices = self._stride - 1 - self._n_seen[users]
        ranks = rng.integers(np.maximum(n_choices, 1))
        n_skipped = (
            np.searchsorted(self._gaps, users * self._stride + ranks, side="right")
            - self._first_seen[users]
        )
        return self._nodes[ranks + n_skipped], n_choices > 0


@dataclass(frozen=True)
class Batch:
    """A mini-batch of examples, with users and nodes given as vector row indices."""

    users: np.ndarray
    nodes: np.ndarray
    weights: np.ndarray
    targets: np.ndarray
    unseen: NegativeSampler | None = None
    n_nodes: int = 0


class Objective(ABC):
    """Base class for losses. If ``samples_unseen`` is set, ``Batch.unseen`` provides a negative sampler."""

    samples_unseen: ClassVar[bool] = False

    @abstractmethod
    def gradient(
        self, vectors: np.ndarray, batch: Batch, rng: np.random.Generator
    ) -> Gradient: ...


class PerExampleObjective(Objective):
    """A loss computed independently for each example, so a batch can be split across tasks."""

    @abstractmethod
    def by_example(
        self, vectors: np.ndarray, batch: Batch, scale: np.ndarray | float
    ) -> tuple[np.ndarray, ...]:
        """Return the per-example losses, the affected rows and their gradients multiplied by ``scale``."""

    def gradient(self, vectors, batch, rng):
        losses, *rows_and_gradients = self.by_example(vectors, batch, 1.0)
        return losses.mean(), *rows_and_gradients


@dataclass(frozen=True)
class Bpr(Objective):
    """BPR loss, ``-ln(sigmoid(positive score - negative score))``, with one sampled negative (Rendle et al., 2009)."""

    samples_unseen: ClassVar[bool] = True

    def gradient(self, vectors, batch, rng):
        negatives, has_negative = batch.unseen.draw(batch.users, rng)
        loss, score_grad = softplus(
            rowwise_dot(vectors[batch.users], vectors[negatives] - vectors[batch.nodes])
        )
        return (loss * has_negative).mean(), *_pairwise_gradients(
            vectors, batch, negatives, score_grad * has_negative
        )


@dataclass(frozen=True)
class Warp(Objective):
    """WARP: hinge loss against the first sampled negative that violates the margin (Weston et al., 2011).

    Finding a violation in fewer draws implies that the positive node ranks worse, so the loss gets a higher weight.
    """

    max_draws: int = 10
    samples_unseen: ClassVar[bool] = True

    def gradient(self, vectors, batch, rng):
        users = vectors[batch.users]
        threshold = rowwise_dot(users, vectors[batch.nodes]) - 1
        negatives = np.zeros_like(batch.nodes)
        weights = np.zeros_like(threshold)
        pending, loss = np.arange(len(users)), 0.0
        for attempt in range(1, self.max_draws + 1):
            candidates, has_negative = batch.unseen.draw(batch.users[pending], rng)
            violation = (
                rowwise_dot(users[pending], vectors[candidates]) - threshold[pending]
            )
            found = has_negative & (violation > 0)
            weight = np.log(max(1, (batch.n_nodes - 1) // attempt))
            negatives[pending[found]], weights[pending[found]] = (
                candidates[found],
                weight,
            )
            pending = pending[~found]
            loss = loss + weight * violation[found].sum()
        return loss / len(users), *_pairwise_gradients(
            vectors, batch, negatives, weights
        )


@dataclass(frozen=True)
class InBatchLogistic(Objective):
    """Weighted logistic loss of the positive examples, plus ``negative_weight`` times that of in-batch negatives.

    Negatives are the nodes of other randomly sampled examples, or of the batch's first ones if ``random_draws`` is off.
    """

    negatives: int = 10
    negative_weight: float = 0.1
    random_draws: bool = True

    def gradient(self, vectors, batch, rng):
        users = vectors[batch.users]
        nodes = vectors[batch.nodes]
        neg_idx, scores = sample_negative_scores(
            users, nodes, self.negatives, rng if self.random_draws else None
        )
        pos_loss, pos_grad = softplus(-rowwise_dot(users, nodes))
        neg_loss, neg_grad = softplus(scores)
        neg_scale = self.negative_weight / max(len(neg_idx) - 1, 1)
        pos_coef = (batch.weights * pos_grad)[:, None]
        gradients = [
            neg_scale * (neg_grad @ nodes[neg_idx]) - pos_coef * nodes,
            -pos_coef * users,
            neg_scale * (neg_grad.T @ users),
        ]
        loss = (batch.weights @ pos_loss + neg_scale * neg_loss.sum()) / len(users)
        return (
            loss,
            np.concatenate([batch.users, batch.nodes, batch.nodes[neg_idx]]),
            np.vstack(gradients),
        )


@dataclass(frozen=True)
class InBatchSoftmax(Objective):
    """Softmax cross-entropy over the batch's nodes, using temperature-scaled cosine similarity as logits."""

    temperature: float = 1.0

    def gradient(self, vectors, batch, rng):
        user_rows, user_idx = np.unique(batch.users, return_inverse=True)
        node_rows, node_idx = np.unique(batch.nodes, return_inverse=True)
        rows = np.concatenate([user_rows, node_rows])
        unit_vectors, norms = normalize_rows(vectors[rows])
        users, nodes = np.split(unit_vectors, [len(user_rows)])
        # Score duplicate users and nodes once, and weight them by their example counts.
        user_counts, node_counts = (
            np.bincount(ids).astype(unit_vectors.dtype)[:, None]
            for ids in (user_idx, node_idx)
        )
        scores = np.empty((len(users), len(nodes)), unit_vectors.dtype)
        pos_logits = np.empty(len(user_idx), unit_vectors.dtype)
        weighted_nodes = node_counts * nodes
        chunk_results = []
        boundaries = range(_USERS_AT_ONCE, len(users) - _USERS_AT_ONCE, _USERS_AT_ONCE)
        for chunk in map(slice, [0, *boundaries], [*boundaries, len(users)]):
            np.matmul(users[chunk] / self.temperature, nodes.T, out=scores[chunk])
            in_chunk = (chunk.start <= user_idx) & (user_idx < chunk.stop)
            pos_logits[in_chunk] = scores[user_idx[in_chunk], node_idx[in_chunk]]
            chunk_results.append(
                (
                    exponentiate(scores[chunk]),
                    scores[chunk] @ node_counts,
                    scores[chunk] @ weighted_nodes,
                )
            )
        max_logits, exp_sums, node_sums = map(np.concatenate, zip(*chunk_results))
        scale = user_counts / exp_sums
        expected = np.vstack(
            [scale * node_sums, node_counts * (scores.T @ (scale * users))]
        )
        observed = np.vstack(
            [
                sum_rows_by_group(user_idx, nodes[node_idx])[1],
                sum_rows_by_group(node_idx, users[user_idx])[1],
            ]
        )
        unit_grads = (expected - observed) / self.temperature
        gradients = (
            unit_grads - unit_vectors * rowwise_dot(unit_vectors, unit_grads)[:, None]
        ) / norms
        return (
            (max_logits[user_idx] - pos_logits + np.log(exp_sums[user_idx, 0])).mean(),
            rows,
            gradients,
        )


@dataclass(frozen=True)
class LabelledLogistic(PerExampleObjective):
    """Weighted logistic loss for examples with explicit 0/1 targets."""

    def by_example(self, vectors, batch, scale):
        users = vectors[batch.users]
        nodes = vectors[batch.nodes]
        sign = 1 - 2 * batch.targets
        loss, score_grad = softplus(sign * rowwise_dot(users, nodes))
        score_grad = (scale * batch.weights * sign * score_grad)[:, None]
        rows = np.concatenate([batch.users, batch.nodes])
        return (
            batch.weights * loss,
            rows,
            np.vstack([score_grad * nodes, score_grad * users]),
        )


def _pairwise_gradients(
    vectors: np.ndarray, batch: Batch, negatives: np.ndarray, score_grad: np.ndarray
):
    """Return the affected rows and gradients of ``score_grad * (negative score - positive score)``."""
    active = np.flatnonzero(score_grad)
    users = batch.users[active]
    nodes = batch.nodes[active]
    negatives = negatives[active]
    score_grad = score_grad[active, None]
    neg_grad = score_grad * vectors[users]
    return np.concatenate([users, nodes, negatives]), np.vstack(
        [score_grad * (vectors[negatives] - vectors[nodes]), -neg_grad, neg_grad]
    )
