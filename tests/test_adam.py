"""Compare the two-tower models with a single-machine reference implementation of Adam."""

import math
from collections import Counter
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickweave.models.factors import (
    HardNegativeTuning,
    LogisticTwoTower,
    SoftmaxTwoTower,
)
from clickweave.operators.batches import batch_number, training_batches
from clickweave.operators.embeddings import init_random_embeddings
from clickweave.operators.interactions import pair_counts, training_examples
from clickweave.sources.inputs import Inputs
from clickweave.sources.scratch import materialize
from clickweave.training.dealing import UserPartitionedBatchPlanner, GlobalBatchPlanner
from clickweave.training.descent import run_gradient_descent
from clickweave.training.objectives import Bpr, InBatchLogistic, LabelledLogistic
from clickweave.training.optimisers import Adagrad, Adam
from clickweave.training.parcels import deserialize_messages
from clickweave.training.schedule import LehmerOrder, Schedule
from tests import plain_adam
from tests.plain_adam import Example, assert_same_vectors
from tests.support import split_user_node_vectors, group_rows, collect_sorted_rows


def batches_by_epoch(batched_df) -> list[list[list[Example]]]:
    """Return each epoch's batches, with the examples in each batch sorted by ID."""
    columns = [name for name in Example._fields if name in batched_df.columns]
    epochs = group_rows(
        sorted(batched_df.select("epoch", "batch", *columns).collect()), "epoch"
    ).values()
    return [
        [
            [Example(*row[2:]) for row in batch]
            for batch in group_rows(rows, "batch").values()
        ]
        for rows in epochs
    ]


def sum_losses_by_epoch(losses: dict[tuple[int, int], float]) -> list[float]:
    return np.bincount(
        [epoch - 1 for epoch, _ in losses], list(losses.values())
    ).tolist()


def drawn_logistic(epoch, number, users, nodes, batch):
    sampled = np.random.default_rng([0, epoch, number]).choice(
        len(batch), min(10, len(batch) // 2) + 1, replace=False
    )
    return plain_adam.logistic_loss(users, nodes, batch, sampled, k=10, alpha=0.1)


def softmax(epoch, number, users, nodes, batch):
    return plain_adam.softmax_loss(users, nodes, temperature=0.05)


@pytest.fixture(scope="module")
def events(spark, market):
    return Inputs(spark, market.path).events


@pytest.fixture(scope="module")
def examples(events):
    return materialize(training_examples(events))


@pytest.mark.parametrize(
    "estimator, loss",
    [
        (LogisticTwoTower(), drawn_logistic),
        (SoftmaxTwoTower(popularity_power=None), softmax),
    ],
    ids=["logistic", "softmax"],
)
def test_two_tower_fit_matches_reference_adam(events, examples, estimator, loss):
    model = replace(
        estimator, width=6, epochs=2, batch_size=256, steps_per_epoch=4
    ).fit(events)
    initial = split_user_node_vectors(init_random_embeddings(examples, 6).stacked())
    epochs = batches_by_epoch(training_batches(examples, 2, 256))
    *expected, losses = plain_adam.train(
        *initial, epochs, loss, 4, estimator.learning_rate
    )
    assert_same_vectors(
        split_user_node_vectors(model.embeddings.stacked()), expected, 1e-4
    )
    assert model.history["loss"] == pytest.approx(sum_losses_by_epoch(losses), rel=1e-5)


def test_hard_negative_tuning_matches_reference_adam_on_all_events(
    spark, market, events
):
    estimator = HardNegativeTuning(epochs=1, steps_per_epoch=5)
    saved = Inputs(spark, market.path).embeddings
    pairs = materialize(saved.covering(pair_counts(events)))
    examples = materialize(estimator.examples(pairs, saved.restricted_to(pairs)))
    covered = market.rows(
        "SELECT cookie, node, 1 FROM log SEMI JOIN users USING (cookie) SEMI JOIN nodes USING (node)"
    )
    assert collect_sorted_rows(
        examples.where("target = 1"), "cookie", "node", "weight"
    ) == sorted(covered)
    assert set(collect_sorted_rows(examples.where("target = 0"), "weight", "copy")) == {
        (0.1, 1)
    }

    batch = batch_number(
        math.ceil(examples.count() / 1_024), 0, F.lit(0), "cookie", "node", "copy"
    )
    epochs = batches_by_epoch(examples.withColumns({"epoch": F.lit(0), "batch": batch}))
    *expected, losses = plain_adam.train(
        market.users,
        market.nodes,
        epochs,
        lambda epoch, number, *batch: plain_adam.labelled_loss(*batch),
        5,
        0.001,
    )
    model = estimator.fit(events, saved)
    assert_same_vectors(
        split_user_node_vectors(model.embeddings.stacked()), expected, 1e-5
    )
    assert model.history["loss"] == pytest.approx(sum_losses_by_epoch(losses), rel=1e-5)


@pytest.mark.parametrize(
    "steps, bounds",
    [(None, {}), (2, {"max_task_examples": 600}), (2, {"max_task_vectors": 60})],
    ids=["a step per batch", "many tasks", "more shards than batches"],
)
def test_training_matches_reference_adam_for_any_partitioning(examples, steps, bounds):
    initial, (batches,) = init_random_embeddings(examples, 6), batches_by_epoch(
        training_batches(examples, 1, 600)
    )
    schedule = Schedule(1, 600, Adam(0.01), steps, double_precision=True, **bounds)
    result = run_gradient_descent(
        examples.repartition(3), initial, InBatchLogistic(), schedule
    )
    *expected, losses = plain_adam.train(
        *split_user_node_vectors(initial.stacked()),
        [batches],
        drawn_logistic,
        steps or 99,
        0.01,
    )
    assert result.updates == (steps or len(batches)) and len(batches) > 12
    assert_same_vectors(
        split_user_node_vectors(result.embeddings.stacked()), expected, 1e-9
    )
    assert {
        row[:2]: row.loss for row in result.batch_losses.collect()
    } == pytest.approx(losses, rel=1e-10)


def test_multi_step_epoch_reads_examples_once_and_deletes_temp_files(spark):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    id_exprs = (
        "id AS cookie",
        "id % 7 AS node",
        "id AS user_slot",
        "300 + id % 7 AS node_slot",
    )
    df = spark.range(300).selectExpr(*id_exprs, "1D AS weight", "1D AS target")
    planner = GlobalBatchPlanner(
        df.mapInArrow(count_rows, df.schema), Schedule(1, 15, Adam(), None), 300, 300, 7
    )
    step_ranges = [range(8), range(8, 16), range(16, 20)]
    with planner.dealt(1, 8) as get_work:
        actual = [sorted(get_work(steps).collect()) for steps in step_ranges]
        files = get_work(step_ranges[0]).inputFiles()
    assert n_read.value == 300
    assert files and not any(Path(urlparse(file).path).exists() for file in files)
    assert actual == [sorted(planner.work(1, steps).collect()) for steps in step_ranges]


def test_user_partitioned_batches_request_each_non_hot_user_once_per_step(spark):
    users = spark.range(1_200).selectExpr(
        "if(id < 400, 0, 1 + id % 40) AS cookie", "id AS node"
    )
    df = users.selectExpr(
        "*",
        "cookie AS user_slot",
        "41 + node AS node_slot",
        "1D AS weight",
        "1D AS target",
    )
    planner = UserPartitionedBatchPlanner(
        df, Schedule(1, 30, Adam(), 1, max_task_examples=200), 1_200, 41, 1_200
    )
    messages = deserialize_messages(planner.work(1, range(1)).toArrow())
    request_counts = Counter(
        slot
        for message in messages
        if message.kind == "request"
        for slot in message.arrays[0].tolist()
    )
    assert request_counts[0] == planner.n_tasks == 6 and {
        request_counts[user] for user in range(1, 41)
    } == {1}
    batches, *_, sizes = map(
        np.concatenate,
        zip(*(message.arrays for message in messages if message.kind == "examples")),
    )
    assert len(batches) == 1_200 and (np.bincount(batches)[batches] == sizes).all()


def test_partitioning_batches_preserves_vectors_and_losses(spark):
    df = spark.range(900).selectExpr(
        "if(id < 300, 0, id % 47) AS cookie", "id % 311 AS node", "id % 2 AS target"
    )
    schedules = (
        Schedule(2, 50, Adam(0.01), 2, double_precision=True, max_task_examples=size)
        for size in (900, 120)
    )
    unpartitioned, partitioned = (
        run_gradient_descent(
            df, init_random_embeddings(df, 4), LabelledLogistic(), schedule
        )
        for schedule in schedules
    )
    assert_same_vectors(
        split_user_node_vectors(partitioned.embeddings.stacked()),
        split_user_node_vectors(unpartitioned.embeddings.stacked()),
        1e-9,
    )
    np.testing.assert_allclose(
        collect_sorted_rows(partitioned.batch_losses),
        collect_sorted_rows(unpartitioned.batch_losses),
        rtol=1e-10,
    )


def test_rare_id_update_size_is_independent_of_batch_count():
    def compute_first_update(optimiser: Adam, n_batches: int) -> float:
        vectors = np.zeros((1, 1))
        gradient = np.full((1, 1), -0.01 * optimiser.batch_weight(4_096, n_batches))
        optimiser.move(vectors, optimiser.first_memory(vectors), gradient, 1)
        return vectors.item()

    assert (
        compute_first_update(Adam(), 10**6)
        == compute_first_update(Adam(), 1)
        == pytest.approx(0.001, rel=0.01)
    )
    assert compute_first_update(Adam(average_batches=True), 10**6) < 1e-6


def test_rejects_invalid_settings(examples):
    for settings in ({"epochs": 0}, {"batch_size": 0}, {"steps_per_epoch": 0}):
        with pytest.raises(ValueError, match="must be positive"):
            replace(Schedule(1, 1, Adam()), **settings)
    with pytest.raises(ValueError, match="fixed order"):
        run_gradient_descent(
            examples,
            init_random_embeddings(examples),
            Bpr(),
            Schedule(1, 8, Adagrad(), order=LehmerOrder()),
        )
