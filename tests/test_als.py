import re

import numpy as np
import pytest
from clickweave.sources.files import exists
from clickweave.sources.scratch import IterationStateStore, materialize
from clickweave.training import als
from clickweave.training.als import factorise
from clickweave.training.bundles import bundled, deserialize_bundles
from clickweave.training.least_squares import merge_unit_confidence_pairs, solve_factors
from tests.support import final_plan, vectors_of

WIDTH, PENALTY = 6, 0.01


@pytest.fixture(scope="module")
def weights() -> np.ndarray:
    """Return a user-node weight matrix with a hot user (a crawler) in row 0 and a hot node in column 0."""
    rng = np.random.default_rng(0)
    matrix = rng.choice([1.0, 2.0, 11.0], (70, 50)) * (rng.random((70, 50)) < 0.08)
    matrix[0], matrix[:, 0] = 1, 3
    return matrix


@pytest.fixture(scope="module")
def interactions(spark, weights):
    rows = [
        (int(user), int(node), float(weights[user, node]))
        for user, node in np.argwhere(weights)
    ]
    return materialize(
        spark.createDataFrame(rows, "cookie long, node long, weight double")
    )


def collect_factors(result) -> list[np.ndarray]:
    sides = map(vectors_of, (result.embeddings.users, result.embeddings.nodes))
    return [np.array([side[key] for key in sorted(side)]) for side in sides]


def solve_dense_reference(weights: np.ndarray, fixed_factors: np.ndarray) -> np.ndarray:
    systems = [
        (fixed_factors.T * np.maximum(row, 1)) @ fixed_factors + PENALTY * np.eye(WIDTH)
        for row in weights
    ]
    return np.array(
        [
            np.linalg.solve(system, row @ fixed_factors)
            for system, row in zip(systems, weights)
        ]
    )


def objective(weights: np.ndarray, users: np.ndarray, nodes: np.ndarray) -> float:
    confidence = np.maximum(weights, 1)
    error = (confidence * ((weights > 0) - users @ nodes.T) ** 2).sum()
    return (error + PENALTY * ((users**2).sum() + (nodes**2).sum())) / confidence.sum()


@pytest.mark.parametrize(
    "max_block_pairs",
    [100_000, 300, 100],
    ids=["one block", "two blocks", "hot ids in pieces"],
)
def test_iteration_matches_dense_solution(weights, interactions, max_block_pairs):
    _, previous_nodes = collect_factors(factorise(interactions, WIDTH, 1))
    result = factorise(interactions, WIDTH, 2, max_block_pairs=max_block_pairs)
    users, nodes = collect_factors(result)
    np.testing.assert_allclose(
        users, solve_dense_reference(weights, previous_nodes), atol=1e-4
    )
    np.testing.assert_allclose(
        nodes, solve_dense_reference(weights.T, users), atol=1e-4
    )
    assert (
        result.losses[0]
        > result.losses[1]
        == pytest.approx(objective(weights, users, nodes))
    )
    assert result.zero_loss == pytest.approx(objective(weights, 0 * users, 0 * nodes))


def test_state_store_prunes_partitions_and_retains_only_latest_states(spark, configure):
    state_store = IterationStateStore(spark, keep=2)
    df = spark.range(9, numPartitions=1).selectExpr(
        "id", "if(id = 0, 'summary', 'vector') AS kind"
    )
    states = [state_store.store(df, "kind") for _ in range(3)]
    assert [exists(spark, state.inputFiles()[0]) for state in states] == [
        False,
        True,
        True,
    ]
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    summaries = states[-1].where("kind = 'summary'").agg({"id": "sum"})
    assert re.search(r"PartitionFilters: \[[^\]]*summary", final_plan(summaries))


def test_single_views_give_nonzero_vectors(spark):
    views = spark.range(8).selectExpr("id AS cookie", "id % 5 AS node", "1D AS weight")
    assert all(
        side.any(axis=1).all() for side in collect_factors(factorise(views, 60, 2))
    )


def test_vectors_are_serialized_into_one_row_per_block(spark):
    df = spark.range(900, numPartitions=1).selectExpr(
        "id", "array(float(id)) AS v", "array(int(id % 2), 2) blocks"
    )
    bundles = bundled(df).toArrow()
    assert bundles["block"].to_pylist() == [0, 1, 2]
    for ids, decoded in zip(
        [range(0, 900, 2), range(1, 900, 2), range(900)],
        deserialize_bundles(bundles.to_batches()),
    ):
        assert decoded.to_pylist() == [{"id": key, "v": [key]} for key in ids]


def test_slice_and_chaining_limits_do_not_change_factors(interactions, monkeypatch):
    baseline = factorise(interactions, WIDTH, 3)
    monkeypatch.setattr(als, "_MAX_SLICE_NUMBERS", 20 * WIDTH)
    monkeypatch.setattr(als, "_MAX_CHAINED_BYTES", 1)
    sliced = factorise(interactions, WIDTH, 3)
    assert sliced.losses == pytest.approx(baseline.losses)
    for side, expected in zip(collect_factors(sliced), collect_factors(baseline)):
        np.testing.assert_allclose(side, expected, atol=1e-5)


def test_loss_propagates_through_empty_blocks_with_string_ids(spark, monkeypatch):
    views = spark.range(40).selectExpr(
        "concat('u', id) AS cookie", "'only' AS node", "1D + id % 3 AS weight"
    )
    expected = factorise(views, 2, 3).losses
    monkeypatch.setattr(als, "_MIN_BLOCK_PAIRS", 1)
    assert factorise(views, 2, 3).losses == pytest.approx(expected, rel=1e-4)


def test_merging_unit_confidence_pairs_shrinks_systems_and_preserves_solutions(weights):
    fixed_factors = np.random.default_rng(1).normal(size=(50, WIDTH))
    base = 50 * np.eye(WIDTH)
    pairs = (
        np.nonzero(weights)[1],
        weights[weights > 0],
        np.count_nonzero(weights, axis=1),
    )
    padded_factors = np.vstack([fixed_factors, np.zeros((len(weights), WIDTH))])
    merged = merge_unit_confidence_pairs(padded_factors, *pairs)
    assert merged[2].tolist() == ((weights > 1).sum(axis=1) + 1).tolist()
    (expected, minima), (vectors, merged_minima) = solve_factors(
        base, fixed_factors, *pairs
    ), solve_factors(base, padded_factors, *merged)
    np.testing.assert_allclose(vectors, expected, atol=1e-12)
    assert merged_minima + len(pairs[0]) - len(merged[0]) == pytest.approx(minima)


@pytest.mark.parametrize(
    "max_block_pairs", [300, 100], ids=["two blocks", "hot ids in pieces"]
)
def test_merging_unit_confidence_pairs_does_not_change_factors(
    weights, interactions, monkeypatch, max_block_pairs
):
    expected = collect_factors(factorise(interactions, WIDTH, 2))
    monkeypatch.setattr(als, "_MIN_MERGED_PAIRS", 0)
    merged = factorise(interactions, WIDTH, 2, max_block_pairs=max_block_pairs)
    np.testing.assert_allclose(
        np.vstack(collect_factors(merged)), np.vstack(expected), atol=1e-5
    )
    assert merged.losses[-1] == pytest.approx(objective(weights, *expected))


def test_single_views_of_few_nodes_are_aggregated_before_shuffle(spark, monkeypatch):
    weight = "if(id % 100 = 0, 11D, 1D) AS weight"
    views = spark.range(600).selectExpr(
        "concat('u', id div 2) AS cookie", "id % 5 AS node", weight
    )
    expected = factorise(views, 2, 2)
    shuffled_counts = []

    def bundled_spy(df):
        shuffled_counts.append(
            df.where("sums IS NULL").selectExpr("sum(size(blocks))").first()[0]
        )
        return bundled(df)

    monkeypatch.setattr(als, "_MIN_MERGED_PAIRS", 0)
    monkeypatch.setattr(als, "bundled", bundled_spy)
    assert factorise(views, 2, 2).losses == pytest.approx(expected.losses, rel=1e-5)
    assert shuffled_counts == [5, 6 + 5, 5, 6 + 5]
