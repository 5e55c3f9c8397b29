"""Mini-batch loss helpers shared by training and loss reporting."""

import numpy as np


def softplus(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``ln(1 + exp(x))`` and its derivative, the sigmoid, without overflow."""
    value = np.maximum(x, 0) + np.log1p(np.exp(-np.abs(x)))
    return value, np.exp(x - value)


def sample_negative_scores(
    user_vectors: np.ndarray,
    node_vectors: np.ndarray,
    k: int,
    rng: np.random.Generator | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample and score ``min(k, B // 2)`` in-batch negatives for each row in a batch of size B.

    All rows share one sample plus a spare, so a single narrow matrix multiplication scores them. A row that is
    in the sample uses the spare instead of itself. Returns the sampled row indices and the scores, with each
    row's unused entry masked to ``-inf``. If ``rng`` is None, the first rows of the batch are used.
    """
    n_sampled = min(k, len(user_vectors) // 2) + 1
    negative_rows = (
        rng.choice(len(user_vectors), n_sampled, replace=False)
        if rng
        else np.arange(n_sampled)
    )
    masked_columns = np.full(len(user_vectors), len(negative_rows) - 1)
    masked_columns[negative_rows] = np.arange(len(negative_rows))
    scores = user_vectors @ node_vectors[negative_rows].T
    scores[np.arange(len(user_vectors)), masked_columns] = -np.inf
    return negative_rows, scores


def exponentiate(logits: np.ndarray) -> np.ndarray:
    """Compute ``exp(logits - row_max)`` in place and return the row maxima."""
    row_max = logits.max(axis=1)
    logits -= row_max[:, None]
    np.exp(logits, out=logits)
    return row_max
