import numpy as np
import pytest
from clickweave.training.als import fold_in
from tests.support import vectors_of


def reference_fold_in(node_vectors: dict, weights: dict[int, float]) -> np.ndarray:
    factors = np.array(list(node_vectors.values()))
    confidence = np.array([weights.get(node, 1) for node in node_vectors])
    weighted_preferences = confidence * np.isin(list(node_vectors), list(weights))
    return np.linalg.solve(
        factors.T * confidence @ factors + 0.01 * np.eye(factors.shape[1]),
        weighted_preferences @ factors,
    )


def test_fold_in_matches_reference_when_history_spans_blocks(spark):
    node_vectors = spark.range(90).selectExpr(
        "id AS node", "array(float(sin(id)), float(cos(3 * id))) AS embedding"
    )
    pairs = spark.range(60).selectExpr(
        "1L AS cookie", "id AS node", "double(1 + id % 3) AS weight"
    )
    expected = reference_fold_in(
        vectors_of(node_vectors), {node: 1 + node % 3 for node in range(60)}
    )
    np.testing.assert_allclose(
        vectors_of(fold_in(pairs, node_vectors, 2, max_block_pairs=15))[1],
        expected,
        rtol=1e-10,
    )
