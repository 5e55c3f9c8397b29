"""Tests for arithmetic on batches too large for the CPU cache."""

import numpy as np
import pytest

from clickweave.functions.arrays import sum_rows_by_group
from clickweave.training import objectives


def test_large_softmax_batch_is_tiled_and_matches_untiled_gradient(monkeypatch):
    rng = np.random.default_rng(0)
    tile_heights = []
    exponentiate = objectives.exponentiate
    vectors = rng.normal(size=(3_000, 8))
    ones = np.ones(4_096)
    batch = objectives.Batch(
        rng.integers(2_500, size=4_096),
        rng.integers(2_500, 3_000, size=4_096),
        ones,
        ones,
    )

    def exponentiate_spy(logits):
        tile_heights.append(len(logits))
        return exponentiate(logits)

    monkeypatch.setattr(objectives, "exponentiate", exponentiate_spy)
    loss, rows, gradients = objectives.InBatchSoftmax(0.05).gradient(
        vectors, batch, rng
    )
    assert max(tile_heights) < 1_000 and sum(tile_heights) == len(set(batch.users))
    monkeypatch.setattr(objectives, "_USERS_AT_ONCE", 4_096)
    untiled_loss, untiled_rows, untiled_gradients = objectives.InBatchSoftmax(
        0.05
    ).gradient(vectors, batch, rng)
    assert (
        loss == pytest.approx(untiled_loss, rel=1e-12)
        and rows.tolist() == untiled_rows.tolist()
    )
    np.testing.assert_allclose(gradients, untiled_gradients, atol=1e-10)


@pytest.mark.parametrize("n_rows", [0, 1, 500])
def test_rows_are_summed_in_input_order(n_rows):
    rng = np.random.default_rng(0)
    expected = np.zeros((90, 3), np.float32)
    groups = rng.integers(90, size=n_rows)
    rows = rng.normal(size=(n_rows, 3)).astype(np.float32)
    np.add.at(expected, groups, rows)
    unique_groups, sums = sum_rows_by_group(groups, rows)
    assert unique_groups.tolist() == sorted(set(groups)) and np.array_equal(
        sums, expected[unique_groups]
    )
