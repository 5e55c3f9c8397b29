"""Tests for sampling, batching, embedding initialization and loss computation."""

import math
from collections import Counter

import numpy as np
import pytest

from clickweave.operators import batches, embeddings, losses, sampling
from clickweave.queries import evaluation, examples, vectors
from clickweave.sources.inputs import Inputs
from tests.marketplace import CRAWLER
from tests.support import (
    split_user_node_vectors,
    group_rows,
    make_events,
    collect_sorted_rows,
    vectors_of,
)

EXAMPLE_WEIGHTS_SQL = (
    "SELECT cookie, node, if(min(is_contact) = 1, 10, 1) FROM log GROUP BY ALL"
)


def example_weights(market, with_vectors: bool = False) -> dict[tuple, float]:
    return {
        (user, node): weight
        for user, node, weight in market.rows(EXAMPLE_WEIGHTS_SQL)
        if not with_vectors or (user in market.users and node in market.nodes)
    }


def validate_and_group_batches(rows, pairs, batch_size: int) -> list[list]:
    """Assert that the batches partition the pairs evenly and return the rows grouped by batch."""
    assert sorted((row.cookie, row.node) for row in rows) == sorted(pairs)
    by_batch = group_rows(rows, "batch")
    assert sorted(by_batch) == list(range(math.ceil(len(pairs) / batch_size)))
    assert max(map(len, by_batch.values())) <= 1.2 * batch_size
    return list(by_batch.values())


def test_user_sampling_is_independent_of_activity(spark, market):
    sampled_users = {
        row.cookie for row in examples.sample_users(spark, market.path).collect()
    }
    assert len(sampled_users) == 100 and sampled_users <= market.seen().keys()
    log = spark.range(2_000).selectExpr(
        "id AS cookie", "explode(sequence(0, if(id < 1000, 50, 0))) AS node"
    )
    assert sampling.sample_users(log, 400).where(
        "cookie < 1000"
    ).count() == pytest.approx(200, abs=40)


def test_active_users_are_sampled_in_proportion_to_event_count(spark, market):
    counts = dict(market.rows("SELECT cookie, count(*) FROM train GROUP BY cookie"))
    rows = examples.sample_active_users(spark, market.path).collect()
    assert sum(row.n_drawn for row in rows) == 10_000 < sum(counts.values())
    for row in rows:
        expected = 10_000 * counts[row.cookie] / sum(counts.values())
        assert 1 <= row.n_drawn <= row.n_events == counts[row.cookie]
        assert row.n_drawn == pytest.approx(expected, abs=4 * math.sqrt(expected))


def test_small_log_is_sampled_in_full(spark):
    log = make_events(spark, (1, 1, 0, 0), (1, 1, 0, 0), (2, 1, 0, 0))
    assert collect_sorted_rows(sampling.sample_active_users(log)) == [
        (1, 2, 2),
        (2, 1, 1),
    ]


def test_validation_pairs_balance_positives_with_unseen_negatives(spark, market):
    seen = market.seen()
    catalogue = sorted(set().union(*seen.values()))
    by_user = group_rows(
        examples.validation_pairs(spark, market.path).collect(), "cookie"
    )
    in_lower_half = []
    assert len(by_user) == 100
    for user, rows in by_user.items():
        unseen = [node for node in catalogue if node not in seen[user]]
        negatives = [row.node for row in rows if row.label == 0]
        assert sorted(row.node for row in rows if row.label == 1) == sorted(seen[user])
        assert (
            len(negatives)
            == len(set(negatives) & set(unseen))
            == min(len(seen[user]), len(unseen))
        )
        in_lower_half += [unseen.index(node) < len(unseen) / 2 for node in negatives]
    assert np.mean(in_lower_half) == pytest.approx(
        0.5, abs=2 / math.sqrt(len(in_lower_half))
    )


def test_all_unseen_nodes_become_negatives_when_few_remain(spark, market):
    seen = market.seen()
    pairs = sampling.validation_pairs(Inputs(spark, market.path).events, n_users=1_000)
    negatives = {
        row.node for row in pairs.where(f"cookie = {CRAWLER} AND label = 0").collect()
    }
    assert negatives == set().union(*seen.values()) - seen[CRAWLER] != set()


@pytest.mark.parametrize(
    "draw",
    [sampling.sample_users, sampling.sample_active_users, sampling.validation_pairs],
)
def test_sample_depends_on_seed_not_partitioning(spark, market, draw):
    log = Inputs(spark, market.path).events
    first = collect_sorted_rows(draw(log, 20, seed=1))
    assert (
        collect_sorted_rows(draw(log.repartition(3), 20, seed=1))
        == first
        != collect_sorted_rows(draw(log, 20, seed=2))
    )


def test_each_epoch_reshuffles_all_examples(spark, market):
    weights = example_weights(market)
    epochs = group_rows(
        examples.training_batches(spark, market.path).collect(), "epoch"
    )
    assert sorted(epochs) == [0, 1, 2, 3, 4]
    for rows in epochs.values():
        n_batches = len(validate_and_group_batches(rows, weights, 1_024))
        assert all(row.weight == weights[row.cookie, row.node] for row in rows)
    first, second = (
        {(row.cookie, row.node): row.batch for row in epochs[epoch]} for epoch in (0, 1)
    )
    transition_counts = Counter((first[pair], second[pair]) for pair in weights)
    assert max(transition_counts.values()) < 1.5 * len(weights) / n_batches**2


def test_in_batch_negatives_exclude_own_row(spark, market):
    result = examples.in_batch_negatives(spark, market.path).collect()
    for rows in validate_and_group_batches(result, example_weights(market), 1_024):
        nodes, offsets = {row.position: row.node for row in rows}, rows[0].offsets
        assert sorted(nodes) == list(range(len(rows)))
        assert offsets == sorted(set(offsets)) and len(offsets) == 10
        for row in rows:
            assert row.negatives == [
                nodes[offset + (offset >= row.position)] for offset in offsets
            ]


def test_tiny_batches_get_fewer_negatives(spark):
    rows = [(1, 1, 0, 1.0), (1, 2, 1, 1.0), (1, 3, 1, 1.0)]
    batched = spark.createDataFrame(
        rows, "cookie long, node long, batch long, weight double"
    )
    expected = [(1, []), (2, [3]), (3, [2])]
    assert (
        collect_sorted_rows(batches.in_batch_negatives(batched), "node", "negatives")
        == expected
    )
    assert (
        collect_sorted_rows(
            losses.bce_loss(batched, embeddings.init_random_embeddings(batched)),
            "node",
            "negatives",
        )
        == expected
    )


def test_logistic_loss_is_exact_given_the_sampled_negatives(spark, market):
    weights = example_weights(market, with_vectors=True)
    for rows in validate_and_group_batches(
        evaluation.bce_loss(spark, market.path).collect(), weights, 1_024
    ):
        node_counts = Counter(row.node for row in rows)
        for row in rows:
            positive_logit, *negative_logits = (
                market.nodes[node] @ market.users[row.cookie]
                for node in (row.node, *row.negatives)
            )
            assert len(negative_logits) == 10
            assert all(
                node_counts[node] >= count
                for node, count in Counter([row.node, *row.negatives]).items()
            )
            assert math.isclose(
                row.positive_loss,
                weights[row.cookie, row.node] * math.log1p(math.exp(-positive_logit)),
            )
            assert math.isclose(
                row.negative_loss, np.log1p(np.exp(negative_logits)).mean()
            )
        totals = [row.positive_loss + row.negative_loss / 10 for row in rows]
        assert rows[0].batch_loss == pytest.approx(np.mean(totals))


def test_softmax_loss_is_exact_given_the_batches(spark, market):
    def l2_normalize(matrix: list) -> np.ndarray:
        return matrix / np.maximum(
            np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300
        )

    pairs = example_weights(market, with_vectors=True)
    for rows in validate_and_group_batches(
        evaluation.softmax_loss(spark, market.path).collect(), pairs, 4_096
    ):
        users = l2_normalize([market.users[row.cookie] for row in rows])
        nodes = l2_normalize([market.nodes[row.node] for row in rows])
        logits = users @ nodes.T / 0.05
        expected = np.log(np.exp(logits).sum(axis=1)) - logits.diagonal()
        np.testing.assert_allclose(
            [row.logit for row in rows], logits.diagonal(), atol=1e-9
        )
        np.testing.assert_allclose([row.loss for row in rows], expected)
        assert rows[0].batch_loss == pytest.approx(expected.mean())


def test_cold_start_embeddings_have_orthonormal_columns(spark, market):
    users, nodes = split_user_node_vectors(
        vectors.init_embeddings_cold(spark, market.path)
    )
    assert users.keys() == market.seen().keys() and nodes.keys() == set().union(
        *market.seen().values()
    )
    for side in (users, nodes):
        matrix = np.array(list(side.values()))
        np.testing.assert_allclose(matrix.T @ matrix, np.eye(64), atol=1e-5)


@pytest.mark.parametrize("n_users", [1, 63, 64])
def test_cold_start_embeddings_have_orthonormal_rows_for_few_users(spark, n_users):
    initial = embeddings.init_orthonormal_embeddings(
        spark.range(n_users).selectExpr("id AS cookie", "0L AS node")
    )
    matrix = np.array(list(vectors_of(initial.users).values()))
    np.testing.assert_allclose(matrix @ matrix.T, np.eye(n_users), atol=1e-5)


def test_warm_start_reuses_valid_saved_embeddings(spark, market):
    rows = vectors.init_embeddings_warm(spark, market.path).collect()
    assert sorted(row.id for row in rows if row.side == "cookie") == sorted(
        market.seen()
    )
    for row in rows:
        saved = (market.users if row.side == "cookie" else market.nodes).get(row.id)
        assert row.source == ("new" if saved is None else "saved")
        assert saved is None or row.embedding == saved.tolist()
    new_vectors = np.array([row.embedding for row in rows if row.source == "new"])
    assert np.isfinite(new_vectors).all() and np.unique(new_vectors, axis=0).shape == (
        len(new_vectors),
        64,
    )
