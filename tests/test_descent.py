from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from clickweave.models.factors import SoftmaxTwoTower
from clickweave.operators.embeddings import init_random_embeddings
from clickweave.operators.interactions import seen_pairs, training_examples
from clickweave.sources.inputs import Inputs
from clickweave.sources.scratch import materialize
from clickweave.training import objectives
from clickweave.training.descent import run_gradient_descent
from clickweave.training.optimisers import Adagrad, Adam
from clickweave.training.schedule import Schedule
from tests.support import (
    split_user_node_vectors,
    collect_sorted_rows,
    sampled_auc,
    vectors_of,
)

OBJECTIVES = [
    objectives.Bpr(),
    objectives.Warp(),
    objectives.InBatchLogistic(negatives=3, negative_weight=0.7),
    objectives.InBatchSoftmax(temperature=0.5),
    objectives.LabelledLogistic(),
]


def make_negative_sampler(
    users: np.ndarray, nodes: np.ndarray, n_rows: int
) -> objectives.NegativeSampler:
    """Build a negative sampler for a block whose user vectors precede its node vectors."""
    return objectives.NegativeSampler(users, nodes, np.arange(n_rows) > users.max())


@pytest.mark.parametrize(
    "objective", OBJECTIVES, ids=lambda objective: type(objective).__name__
)
def test_gradients_match_finite_differences(objective):
    users = np.array([0, 0, 1, 1, 2, 2, 2])
    nodes = np.array([3, 4, 3, 5, 6, 3, 4])
    weights = np.array([1, 10, 1, 1, 0.1, 1, 2])
    targets = np.array([1, 1, 0, 1, 0, 1, 0])
    sampler = make_negative_sampler(users, nodes, 9)
    batch = objectives.Batch(users, nodes, weights, targets, sampler, n_nodes=50)
    vectors = np.random.default_rng(0).normal(size=(9, 4))

    def evaluate(params: np.ndarray) -> objectives.Gradient:
        return objective.gradient(params, batch, np.random.default_rng(1))

    analytic = np.zeros_like(vectors)
    np.add.at(analytic, *evaluate(vectors)[1:])
    steps = 1e-6 * np.eye(vectors.size).reshape(-1, *vectors.shape)
    numeric = [
        (evaluate(vectors + step)[0] - evaluate(vectors - step)[0]) * len(users) / 2e-6
        for step in steps
    ]
    assert analytic.any()
    np.testing.assert_allclose(analytic.ravel(), numeric, atol=1e-5)


def test_negatives_are_sampled_uniformly_from_unseen_nodes():
    users = np.array([0, 0, *[1] * 5])
    nodes = np.array([3, 6, 2, 3, 4, 5, 6])
    rng = np.random.default_rng(0)
    negatives, is_valid = make_negative_sampler(users, nodes, 7).draw(
        np.zeros(3_000, int), rng
    )
    assert is_valid.all() and Counter(negatives.tolist()) == pytest.approx(
        {2: 1_000, 4: 1_000, 5: 1_000}, abs=100
    )
    assert not make_negative_sampler(users, nodes, 7).draw(np.array([1]), rng)[1].any()
    negatives, _ = objectives.NegativeSampler(
        users, nodes, np.isin(range(8), [3, 4, 7])
    ).draw(np.zeros(2_000, int), rng)
    assert Counter(negatives.tolist()) == pytest.approx({4: 1_000, 7: 1_000}, abs=100)


def test_training_is_reproducible_with_split_users_and_negative_pools(spark, market):
    pairs = materialize(seen_pairs(Inputs(spark, market.path).events))
    schedule = Schedule(
        3, 128, Adagrad(0.3, damping=0.1), max_task_examples=1_200, pool_nodes=200
    )
    first, second = (
        run_gradient_descent(
            examples, init_random_embeddings(pairs, 16), objectives.Bpr(), schedule
        )
        for examples in (pairs, pairs.repartition(3))
    )
    assert collect_sorted_rows(first.embeddings.stacked()) == collect_sorted_rows(
        second.embeddings.stacked()
    )
    assert np.all(np.diff(first.losses) < 0)
    assert (
        sampled_auc(*split_user_node_vectors(first.embeddings.stacked()), market.seen())
        > 0.75
    )


@pytest.mark.parametrize(
    "objective, optimiser",
    [
        (objectives.InBatchSoftmax(0.2), Adam(0.01)),
        (objectives.Warp(), Adagrad(0.1, 5.0)),
    ],
)
def test_multi_block_auc_is_close_to_single_block_auc(
    spark, market, objective, optimiser
):
    pairs = materialize(seen_pairs(Inputs(spark, market.path).events))
    aucs = []
    for block_size in (100_000, 300):
        schedule = Schedule(3, 256, optimiser, max_task_examples=block_size)
        learned = run_gradient_descent(
            pairs, init_random_embeddings(pairs, 16), objective, schedule
        ).embeddings
        aucs.append(
            sampled_auc(*split_user_node_vectors(learned.stacked()), market.seen())
        )
    assert aucs[1] > aucs[0] - 0.05 > 0.75


def test_block_size_does_not_change_vectors_without_sampling(spark):
    examples = spark.range(1_280).selectExpr(
        "id % 97 AS cookie", "id % 31 AS node", "int(id % 3 = 0) AS target"
    )
    schedules = (
        Schedule(2, 8, Adagrad(0.1, 0.1), 1, max_task_examples=size)
        for size in (1_280, 160, 20)
    )
    initial = init_random_embeddings(examples, 4)
    objective = objectives.LabelledLogistic()
    learned = (
        run_gradient_descent(examples, initial, objective, schedule).embeddings.nodes
        for schedule in schedules
    )
    single_block, *multi_block = (
        [vector for _, vector in collect_sorted_rows(nodes)] for nodes in learned
    )
    np.testing.assert_allclose(multi_block, [single_block, single_block], atol=1e-6)


def test_core_count_does_not_change_vectors(spark, monkeypatch):
    pairs = spark.range(70_000).selectExpr("id div 20 AS cookie", "id % 501 AS node")
    results = []
    for cores in (2, 8):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        result = run_gradient_descent(
            pairs,
            init_random_embeddings(pairs, 4),
            objectives.Warp(),
            Schedule(1, 1_024, Adagrad()),
        )
        results.append(collect_sorted_rows(result.embeddings.stacked()))
    assert results[0] == results[1]


def test_hot_pair_duplicates_are_spread_across_batches(spark):
    log = spark.range(900).selectExpr(
        *(f"if(id < 300, 0, id) AS {key}" for key in ("cookie", "node")), "0 is_contact"
    )
    examples = training_examples(log, dedupe=False)
    schedule = Schedule(1, 32, Adam(), max_task_examples=120)
    batches = run_gradient_descent(
        examples,
        init_random_embeddings(examples, 4),
        objectives.InBatchLogistic(),
        schedule,
    ).batch_losses
    total, max_batch_size = batches.agg(
        F.sum("n_examples"), F.max("n_examples")
    ).first()
    assert total == 900 and max_batch_size < 2 * 32


def test_training_raises_on_vector_overflow(spark):
    pairs = spark.range(4).selectExpr("id AS cookie", "id AS node")
    initial = init_random_embeddings(pairs).map(
        lambda side, key: side.selectExpr(key, "array(1e30, 1e30) AS embedding")
    )
    with pytest.raises(PythonException, match="overflowed in epoch 1"):
        run_gradient_descent(
            pairs, initial, objectives.InBatchLogistic(), Schedule(1, 4, Adam())
        )


@pytest.mark.parametrize(
    "bounds", [{"max_task_examples": 60}, {"max_task_examples": 60, "pool_nodes": 70}]
)
def test_split_user_with_no_unseen_nodes_adds_no_loss(spark, bounds):
    pairs = spark.range(200).selectExpr("1L AS cookie", "id AS node")
    initial = init_random_embeddings(pairs, 4)
    result = run_gradient_descent(
        pairs, initial, objectives.Bpr(), Schedule(1, 16, Adagrad(0.3), **bounds)
    )
    assert result.losses == [0.0]
    assert vectors_of(result.embeddings.users)[1] == pytest.approx(
        vectors_of(initial.users)[1]
    )


def test_popularity_scaling_sets_softmax_vector_norms_and_preserves_directions(
    spark, market
):
    events = Inputs(spark, market.path).events
    settings = {"width": 8, "epochs": 1, "steps_per_epoch": 2}
    models = (
        SoftmaxTwoTower(popularity_power=power, **settings).fit(events)
        for power in (None, 0.5)
    )
    raw, scaled = (vectors_of(model.node_vectors) for model in models)
    for node, n_users in market.rows(
        "SELECT node, count(DISTINCT cookie) FROM log GROUP BY 1"
    ):
        np.testing.assert_allclose(
            scaled[node],
            n_users**0.5 * raw[node] / np.linalg.norm(raw[node]),
            rtol=1e-5,
        )
