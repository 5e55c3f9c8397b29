"""Tests for user blocks that share a task and its negative sampling pool."""

from collections import Counter

import numpy as np

from clickweave.operators.embeddings import init_random_embeddings
from clickweave.training import dealing, descent, steps
from clickweave.training.descent import run_gradient_descent
from clickweave.training.objectives import Bpr
from clickweave.training.optimisers import Adagrad
from clickweave.training.parcels import Message, delivered, deserialize_messages
from clickweave.training.schedule import Schedule
from tests.support import collect_sorted_rows

N_PAIRS, N_USERS, N_NODES = 1_600, 400, 61
SCHEDULE = Schedule(
    1,
    20,
    Adagrad(0.3, 0.1),
    double_precision=True,
    max_task_examples=100,
    pool_nodes=31,
)


def make_pairs(spark):
    return spark.range(N_PAIRS).selectExpr(
        f"id % {N_USERS} AS cookie", f"id % {N_NODES} AS node"
    )


def test_sixteen_blocks_with_two_pools_send_each_pool_to_four_tasks(spark):
    columns = (
        "cookie AS user_slot",
        f"{N_USERS} + node AS node_slot",
        "1D AS weight",
        "1D AS target",
    )
    planner = dealing.UserBlockPlanner(
        make_pairs(spark).selectExpr("*", *columns), SCHEDULE, N_PAIRS, N_USERS, N_NODES
    )
    pools = [
        msg
        for msg in deserialize_messages(planner.work(1, range(1)).toArrow())
        if msg.kind == "negatives"
    ]
    tasks_per_pool = Counter(
        first_slot for first_slot, _ in {(msg.arrays[0][0], msg.task) for msg in pools}
    )
    assert len(pools) == 16 and tasks_per_pool == {N_USERS: 4, N_USERS + 1: 4}


def test_blocks_per_task_does_not_change_training_results(spark, monkeypatch):
    pairs, vectors, losses = make_pairs(spark), [], []
    for max_blocks in (1, 2):
        monkeypatch.setattr(dealing, "_MAX_TASK_BLOCKS", max_blocks)
        trajectory = run_gradient_descent(
            pairs, init_random_embeddings(pairs, 4), Bpr(), SCHEDULE
        )
        vectors.append(
            [
                vector
                for *_, vector in collect_sorted_rows(trajectory.embeddings.stacked())
            ]
        )
        losses.append(collect_sorted_rows(trajectory.batch_losses))
    np.testing.assert_allclose(*vectors, atol=1e-9)
    np.testing.assert_allclose(*losses, atol=1e-9)


def test_resident_blocks_match_shuffled_blocks_with_split_user_and_persisted_state(
    spark, monkeypatch
):
    pairs = spark.range(120).selectExpr(
        "if(id < 50, -1, id % 20) AS cookie", f"id % {N_NODES} AS node"
    )
    schedule = Schedule(2, 20, Adagrad(0.3, 0.1), max_task_examples=50, pool_nodes=31)
    results = []
    monkeypatch.setattr(descent, "_MAX_JOB_STEPS", 3)
    for max_shuffled_examples in (N_PAIRS, 0):
        monkeypatch.setattr(descent, "_MAX_CARRIED_EXAMPLES", max_shuffled_examples)
        trajectory = run_gradient_descent(
            pairs, init_random_embeddings(pairs, 4), Bpr(), schedule, keep_epochs=True
        )
        results.append(
            (
                collect_sorted_rows(trajectory.scores(pairs)),
                collect_sorted_rows(trajectory.batch_losses),
            )
        )
    assert results[0] == results[1]


def test_resident_steps_do_not_shuffle_examples_or_user_vectors(spark, monkeypatch):
    pairs, shuffled = make_pairs(spark), []

    def record_shuffle(messages, n_tasks):
        shuffled.extend(
            Message(*msg)
            for msg in messages.collect()
            if msg[0] not in ("block", "shard")
        )
        return delivered(messages, n_tasks)

    monkeypatch.setattr(descent, "_MAX_CARRIED_BYTES", 0)
    monkeypatch.setattr(steps, "delivered", record_shuffle)
    run_gradient_descent(
        pairs,
        init_random_embeddings(pairs, 4),
        Bpr(),
        Schedule(1, 20, Adagrad(), 1, max_task_examples=800),
    )
    assert {msg.kind for msg in shuffled} == {"request", "vectors", "gradients"}
    assert min(msg.arrays[0].min() for msg in shuffled) >= N_USERS
