"""Gradient training settings and deterministic orderings of the training examples."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickweave.training.optimisers import Optimiser


class ExampleOrder(ABC):
    """An ordering derived only from the examples' integer ids, so that other implementations can reproduce it."""

    @abstractmethod
    def key(self, epoch: int) -> Column:
        """Return the sort key for a 1-based epoch. Ties are broken by user, then by node."""


@dataclass(frozen=True)
class LowBitsOrder(ExampleOrder):
    """Orders examples by the low bits of ``cookie XOR node``, identically in every epoch."""

    bits: int = 20

    def key(self, epoch):
        return F.expr(f"(cookie ^ node) & {2**self.bits - 1}")


@dataclass(frozen=True)
class LehmerOrder(ExampleOrder):
    """Orders by a Lehmer generator (Park and Miller, 1993) seeded with ``cookie XOR node`` and advanced each epoch."""

    multiplier: int = 48_271
    modulus: int = 2**31 - 1

    def key(self, epoch):
        factor = pow(self.multiplier, epoch, self.modulus)
        return F.expr(
            f"pmod(bigint(cookie ^ node), {self.modulus}) * {factor} % {self.modulus}"
        )


@dataclass(frozen=True)
class Schedule:
    """Epoch, optimiser and batching settings for a training run.

    All vectors are updated ``steps_per_epoch`` times per epoch, but at most once per batch; ``None`` updates after
    every batch. If ``order`` is not set, the examples are shuffled using ``seed``.

    The last three fields are per-task limits: the examples processed at once, the vectors stored, and the size of the
    node pool from which unseen negatives are sampled for those examples.
    """

    epochs: int
    batch_size: int
    optimiser: Optimiser
    steps_per_epoch: int | None = 2
    seed: int = 0
    order: ExampleOrder | None = None
    double_precision: bool = False
    max_task_examples: int = 250_000
    max_task_vectors: int = 100_000
    pool_nodes: int = 65_536

    def __post_init__(self):
        if (
            min(
                self.epochs,
                self.batch_size,
                1 if self.steps_per_epoch is None else self.steps_per_epoch,
            )
            < 1
        ):
            raise ValueError("epochs, batch_size and steps_per_epoch must be positive")

    @property
    def dtype(self) -> type:
        return np.float64 if self.double_precision else np.float32
