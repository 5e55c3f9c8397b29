"""Single-machine reference implementation of two-tower training that shares no code with the library.

Each loss function takes the user vectors, node vectors and examples of one batch. It returns the mean batch loss and
its gradient with respect to each row of the two matrices.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from tests.support import Vectors


class Example(NamedTuple):
    cookie: int
    node: int
    weight: float = 1.0
    target: float = 1.0


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def logistic_loss(
    users,
    nodes,
    batch: Sequence[Example],
    candidates: Sequence[int],
    k: int,
    alpha: float,
):
    """Compute logistic loss and gradients. Each row's negatives are the first ``min(k, B // 2)`` other rows in ``candidates``."""
    batch_size, scores = len(batch), users @ nodes.T
    pos_weights = np.diag([example.weight for example in batch]) / batch_size
    neg_weights = np.zeros((batch_size, batch_size))
    for row in range(batch_size):
        neg_weights[
            row,
            [candidate for candidate in candidates if candidate != row][
                : min(k, batch_size // 2)
            ],
        ] = 1
    neg_weights *= alpha / max(neg_weights.sum(), 1)
    loss = (
        pos_weights * np.logaddexp(0, -scores) + neg_weights * np.logaddexp(0, scores)
    ).sum()
    score_grads = neg_weights * sigmoid(scores) - pos_weights * sigmoid(-scores)
    return loss, score_grads @ nodes, score_grads.T @ users


def softmax_loss(users, nodes, temperature: float):
    norms = [
        np.linalg.norm(vectors, axis=1, keepdims=True) for vectors in (users, nodes)
    ]
    users, nodes = users / norms[0], nodes / norms[1]
    exp_logits = np.exp(users @ nodes.T / temperature)
    probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
    score_grads = (probs - np.eye(len(users))) / (temperature * len(users))
    sides = zip((users, nodes), (score_grads @ nodes, score_grads.T @ users), norms)
    gradients = [
        (grad - unit * (unit * grad).sum(axis=1, keepdims=True)) / norm
        for unit, grad, norm in sides
    ]
    return -np.log(probs.diagonal()).mean(), *gradients


def labelled_loss(users, nodes, batch: Sequence[Example]):
    weights, targets = np.array(
        [(example.weight, example.target) for example in batch]
    ).T
    probs = sigmoid((users * nodes).sum(axis=1))
    loss = -(weights * np.log(np.where(targets, probs, 1 - probs))).mean()
    score_grads = (weights * (probs - targets) / len(batch))[:, None]
    return loss, score_grads * nodes, score_grads * users


def train(
    users: Vectors,
    nodes: Vectors,
    epochs: list[list[list[Example]]],
    loss_fn: Callable,
    steps_per_epoch: int,
    learning_rate: float,
    average: bool = False,
) -> tuple[Vectors, Vectors, dict[tuple[int, int], float]]:
    """Train with Adam and return the vectors for IDs in the examples, plus the losses keyed by epoch and batch.

    ``loss_fn`` takes the epoch and batch index before its other arguments.
    """
    keys = sorted(
        {
            key
            for batch in epochs[0]
            for example in batch
            for key in enumerate(example[:2])
        }
    )
    row_by_key = {key: row for row, key in enumerate(keys)}
    vectors, first_moment, second_moment, n_updates, losses = (
        np.array([(users, nodes)[side][id] for side, id in keys]),
        0,
        0,
        0,
        {},
    )
    for epoch, batches in enumerate(epochs, 1):
        for batch_indices in filter(
            None,
            (
                range(step, len(batches), steps_per_epoch)
                for step in range(steps_per_epoch)
            ),
        ):
            gradient = np.zeros_like(vectors)
            for batch_index in batch_indices:
                rows = [
                    [
                        row_by_key[side, example[side]]
                        for example in batches[batch_index]
                    ]
                    for side in (0, 1)
                ]
                losses[epoch, batch_index], *batch_grads = loss_fn(
                    epoch, batch_index, *vectors[rows], batches[batch_index]
                )
                np.add.at(
                    gradient,
                    np.ravel(rows),
                    np.vstack(batch_grads) / (len(batch_indices) if average else 1),
                )
            n_updates += 1
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.999 * second_moment + 0.001 * gradient**2
            vectors = vectors - learning_rate * first_moment / (
                1 - 0.9**n_updates
            ) / (np.sqrt(second_moment / (1 - 0.999**n_updates)) + 1e-8)
    return (
        *(
            {
                id: vectors[row]
                for (side, id), row in row_by_key.items()
                if side == output_side
            }
            for output_side in (0, 1)
        ),
        losses,
    )


def assert_same_vectors(
    actual: Sequence[Vectors], expected: Sequence[Vectors], tolerance: float
) -> None:
    for actual_vectors, expected_vectors in zip(actual, expected, strict=True):
        assert actual_vectors.keys() == expected_vectors.keys()
        np.testing.assert_allclose(
            [actual_vectors[id] for id in expected_vectors],
            list(expected_vectors.values()),
            rtol=0,
            atol=tolerance,
        )
