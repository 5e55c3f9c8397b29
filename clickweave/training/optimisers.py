"""Optimisers that update the vectors from a step's gradients.

An optimiser keeps one row of state per vector, stored in the ``memory`` column. Updates are row-wise, so the result
does not depend on how the vectors are partitioned across tasks.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np

from clickweave.functions.arrays import rowwise_dot


class Optimiser(ABC):
    @abstractmethod
    def first_memory(self, vectors: np.ndarray) -> np.ndarray:
        """Return the initial optimiser state for untrained vectors."""

    @abstractmethod
    def batch_weight(self, n_examples: int, n_batches: int) -> float:
        """Return the weight of a batch's summed loss in a step with ``n_batches`` batches."""

    @abstractmethod
    def move(
        self,
        vectors: np.ndarray,
        state: np.ndarray,
        gradients: np.ndarray,
        global_step: int,
    ) -> None:
        """Update ``vectors`` and ``state`` in place. ``global_step`` counts the run's updates, starting from 1."""


@dataclass(frozen=True)
class Adam(Optimiser):
    """Bias-corrected Adam (Kingma and Ba, 2015). Vectors outside the step's batches are still updated by their moments.

    A step's loss is the sum of its batches' mean losses, or their mean with ``average_batches``. The two differ only
    relative to ``epsilon``: averaged over very many batches, a rare id's gradient falls below it and the id stops
    learning. The state is the first moment estimate followed by the second moment estimate.
    """

    learning_rate: float = 0.001
    betas: tuple[float, float] = (0.9, 0.999)
    epsilon: float = 1e-8
    average_batches: bool = False

    def __post_init__(self):
        if self.epsilon <= 0 or not all(0 <= beta < 1 for beta in self.betas):
            raise ValueError(
                "epsilon must be positive, and the betas from 0 to below 1"
            )

    def first_memory(self, vectors):
        return np.zeros((len(vectors), 2 * vectors.shape[1]), vectors.dtype)

    def batch_weight(self, n_examples, n_batches):
        return 1 / (n_examples * n_batches) if self.average_batches else 1 / n_examples

    def move(self, vectors, state, gradients, global_step):
        (first_moment, second_moment), (beta1, beta2) = np.hsplit(state, 2), self.betas
        first_moment += (1 - beta1) * (gradients - first_moment)
        second_moment += (1 - beta2) * (gradients**2 - second_moment)
        denominator = np.sqrt(second_moment / (1 - beta2**global_step)) + self.epsilon
        vectors -= (
            self.learning_rate / (1 - beta1**global_step) * first_moment / denominator
        )


@dataclass(frozen=True)
class Adagrad(Optimiser):
    """Adagrad (Duchi et al., 2011) on the summed loss, with one accumulator per vector that starts at ``damping``."""

    learning_rate: float = 0.1
    damping: float = 1e-8

    def __post_init__(self):
        if self.damping <= 0:
            raise ValueError("damping must be positive")

    def first_memory(self, vectors):
        return np.full((len(vectors), 1), self.damping, vectors.dtype)

    def batch_weight(self, n_examples, n_batches):
        return 1.0

    def move(self, vectors, state, gradients, global_step):
        state[:, 0] += rowwise_dot(gradients, gradients) / vectors.shape[1]
        vectors -= self.learning_rate * gradients / np.sqrt(state)
