"""Tests for resident ALS, which keeps interactions and factors local to their partitions."""

import numpy as np
import pyarrow as pa
import pytest

from clickweave.operators.skew import KeyLoad
from clickweave.sources.files import TempFolderManager
from clickweave.sources.scratch import materialize
from clickweave.training import als, resident_als
from clickweave.training.als import factorise
from clickweave.training.parcels import Message, delivered
from clickweave.training.placement import assign_pairs_to_tasks
from tests.test_als import WIDTH, collect_factors, objective, solve_dense_reference


def make_pairs(spark, weights: np.ndarray):
    users, nodes = np.nonzero(weights)
    pairs = pa.table({"cookie": users, "node": nodes, "weight": weights[weights > 0]})
    return materialize(spark.createDataFrame(pairs))


def collect_task_assignments(pairs, n_tasks: int):
    loads = (KeyLoad.measure(pairs, key, 10**9) for key in ("cookie", "node"))
    return assign_pairs_to_tasks(
        pairs, *loads, n_tasks, TempFolderManager(pairs.sparkSession)
    )[0].toPandas()


@pytest.fixture
def shuffles(monkeypatch) -> list[list[Message]]:
    """Record the messages sent in each shuffle, in call order."""
    recorded = []

    def record_shuffle(messages, n_tasks):
        recorded.append([Message(*msg) for msg in messages.collect()])
        return delivered(messages, n_tasks)

    monkeypatch.setattr(resident_als, "delivered", record_shuffle)
    return recorded


def test_exchanging_vectors_totals_and_normal_equations_matches_dense_solution(
    spark, monkeypatch, shuffles
):
    rng = np.random.default_rng(0)
    weights = rng.choice([1.0, 1.0, 2.0, 11.0], (120, 70)) * (
        rng.random((120, 70)) < 0.08
    )
    weights[0], weights[1], weights[:, 0], weights[:, 1] = 1, 2, 3, 1
    pairs = make_pairs(spark, weights)
    expected = factorise(pairs, WIDTH, 2)
    n_cached = len(spark.sparkContext._jsc.getPersistentRDDs())
    monkeypatch.setattr(als, "_MAX_CARRIED_PAIRS", 0)
    monkeypatch.setattr(resident_als, "_MAX_TILE_PAIRS", 100)
    monkeypatch.setattr(resident_als, "_MAX_SLICE_NUMBERS", 40 * WIDTH)
    monkeypatch.setattr(resident_als, "_CHECKPOINT_ITERATIONS", 1)
    result = factorise(pairs, WIDTH, 2, max_block_pairs=400)
    users, nodes = collect_factors(result)
    np.testing.assert_allclose(
        np.vstack([users, nodes]), np.vstack(collect_factors(expected)), atol=1e-5
    )
    np.testing.assert_allclose(
        nodes, solve_dense_reference(weights.T, users), atol=1e-5
    )
    assert result.losses == pytest.approx(
        [expected.losses[0], objective(weights, users, nodes)]
    )
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= n_cached

    sent_messages = [msg for messages in shuffles[2:] for msg in messages]
    assert {msg.kind for msg in sent_messages} == {"message"}
    assert all(
        any(len(msg.arrays[index]) for msg in messages)
        for messages in shuffles[2:]
        for index in (0, 1)
    )


def test_supports_string_ids_and_tasks_without_nodes(spark, monkeypatch):
    views = spark.range(40).selectExpr(
        "concat('u', id) AS cookie", "'only' AS node", "1D + id % 3 AS weight"
    )
    expected = factorise(views, 2, 2)
    monkeypatch.setattr(als, "_MAX_CARRIED_PAIRS", 0)
    result = factorise(views, 2, 2, max_block_pairs=10)
    assert result.losses == pytest.approx(expected.losses, rel=1e-4)
    assert result.embeddings.users.dtypes == expected.embeddings.users.dtypes
    np.testing.assert_allclose(
        np.vstack(collect_factors(result)),
        np.vstack(collect_factors(expected)),
        atol=1e-3,
    )


def test_users_are_colocated_with_their_preferred_nodes(spark):
    rng = np.random.default_rng(0)
    is_preferred = rng.integers(8, size=(800, 1)) == rng.integers(8, size=160)
    weights = 1.0 * (rng.random(is_preferred.shape) < np.where(is_preferred, 0.5, 0.01))
    pairs = collect_task_assignments(make_pairs(spark, weights), 4)
    assert (
        len(pairs) == weights.sum()
        and (pairs.cookie_task == pairs.node_task).mean() > 0.7
    )
    assert all(
        pairs.groupby(key)[f"{key}_task"].nunique().max() == 1
        for key in ("cookie", "node")
    )


def test_crawler_does_not_skew_node_task_assignment(spark):
    pairs = collect_task_assignments(make_pairs(spark, np.ones((1, 4_000))), 4)
    assert len(pairs) == 4_000 and pairs.node_task.value_counts().max() < 1_300


def test_shuffle_size_does_not_grow_with_user_count_for_fixed_nodes(
    spark, monkeypatch, shuffles
):
    monkeypatch.setattr(als, "_MAX_CARRIED_PAIRS", 0)
    element_counts = []
    for n_pairs in (1_000, 10_000):
        pairs = spark.range(n_pairs).selectExpr(
            "id div 5 AS cookie", "id % 5 AS node", "2D + id % 3 AS weight"
        )
        factorise(pairs, 4, 1, max_block_pairs=n_pairs // 2)
        element_counts.append(
            sum(
                array.size
                for messages in shuffles[-2:]
                for msg in messages
                for array in msg.arrays
            )
        )
    # Each of the five nodes sends one vector and receives normal equations (one matrix triangle, one right-hand side).
    assert element_counts == [5 * (4 + 10 + 4)] * 2
