from functools import partial

import numpy as np
import pytest

from clickweave.operators import neighbours
from clickweave.operators.products import Tiling
from clickweave.queries import neighbours as queries
from clickweave.sources.scratch import materialize
from tests.support import ranked_lists, collect_sorted_rows

TILINGS = {
    "one tile": Tiling(),
    "hot rows in pieces": Tiling(max_products=1_500),
    "stripes and pieces": Tiling(max_products=800, max_stripe_columns=30),
}


def make_weight_matrix(seen_by_crawler: int = 55) -> np.ndarray:
    """Build a user-node matrix with three long histories, a node seen by all users and crawler-only nodes."""
    rng = np.random.default_rng(3)
    weights = rng.integers(1, 3, (120, 60)) * (rng.random((120, 60)) < 0.06)
    weights[:, 40:], weights[:, 0] = 0, 1
    weights[0, -seen_by_crawler:], weights[1, 20:], weights[2, ::2] = (
        1,
        rng.integers(1, 3, 40),
        2,
    )
    return weights[:, rng.permutation(60)].astype(float)


def as_interactions(spark, weights: np.ndarray):
    rows = [
        (int(user), int(node), float(weights[user, node]))
        for user, node in np.argwhere(weights)
    ]
    return materialize(
        spark.createDataFrame(rows, "cookie long, node long, weight double")
    )


def cosine_similarities(weights: np.ndarray, weighting: str = "tfidf") -> np.ndarray:
    """Return pairwise cosine similarities, with NaN for nodes that have no users in common."""
    values = weights
    if weighting == "tfidf":
        values = np.sqrt(weights) * np.log(
            weights.shape[1] / (1 + np.count_nonzero(weights, axis=1, keepdims=True))
        )
    unit_vectors = values / np.maximum(np.linalg.norm(values, axis=0), 1e-300)
    return np.where(weights.T @ weights > 0, unit_vectors.T @ unit_vectors, np.nan)


def top_k_per_row(scores: np.ndarray, k: int) -> list[tuple]:
    return [
        (row, rank, column, pytest.approx(values[column]))
        for row, values in enumerate(scores)
        for rank, column in enumerate(
            np.argsort(-values.round(9), kind="stable")[:k], 1
        )
        if not np.isnan(values[column])
    ]


@pytest.mark.parametrize("tiling", TILINGS.values(), ids=TILINGS)
def test_neighbours_are_exact_regardless_of_tiling(spark, tiling):
    weights = make_weight_matrix()
    result = neighbours.item_neighbours(
        as_interactions(spark, weights), 5, tiling=tiling
    )
    assert collect_sorted_rows(result) == top_k_per_row(cosine_similarities(weights), 5)


@pytest.mark.parametrize(
    "weighting, seen_by_crawler, giant_history, tiling",
    [
        ("cosine", 55, 25, Tiling()),
        ("tfidf", 59, 50, Tiling()),
        ("tfidf", 60, 3, Tiling(max_products=600)),
    ],
    ids=["three giants", "a giant with zero weight", "most users as giants"],
)
def test_long_history_optimisation_is_exact(
    spark, weighting, seen_by_crawler, giant_history, tiling
):
    weights = make_weight_matrix(seen_by_crawler)
    pairs = as_interactions(spark, weights)
    result = neighbours.item_neighbours(
        pairs, 5, weighting, giant_history=giant_history, tiling=tiling
    )
    assert collect_sorted_rows(result) == top_k_per_row(
        cosine_similarities(weights, weighting), 5
    )


@pytest.mark.parametrize("n_crawlers", [5, 20])
def test_neighbours_are_exact_regardless_of_crawler_count(spark, n_crawlers):
    rng = np.random.default_rng(n_crawlers)
    weights = np.vstack(
        [
            make_weight_matrix(),
            rng.integers(1, 3, (n_crawlers, 60)) * (rng.random((n_crawlers, 60)) < 0.7),
        ]
    )
    result = neighbours.item_neighbours(
        as_interactions(spark, weights), 5, giant_history=25
    )
    assert collect_sorted_rows(result) == top_k_per_row(cosine_similarities(weights), 5)


def test_estimated_cost_grows_smoothly_with_crawler_count():
    costs = [
        neighbours.estimate_similarity_costs(
            [20_000] * n, 1e7 + n * 20_000**2, 30_000
        ).min()
        for n in range(2, 21)
    ]
    assert max(np.divide(costs[1:], costs[:-1])) < 1.1 and costs[-1] < 20_000**2 / 10


def test_handles_history_too_long_for_pairwise_expansion(spark):
    crawler_pairs = spark.range(100_000).selectExpr(
        "0L AS cookie", "id AS node", "1D AS weight"
    )
    pairs = crawler_pairs.unionByName(
        spark.createDataFrame([(1, 0, 1.0), (1, 77, 1.0)], crawler_pairs.schema)
    )
    result = materialize(neighbours.item_neighbours(pairs, 3, "cosine"))
    assert result.count() == 300_000
    neighbours_by_node = ranked_lists(
        result.where("node IN (77, 500)").collect(), "node", "neighbour"
    )
    assert neighbours_by_node == {77: [0, 77, 1], 500: [1, 2, 3]}


@pytest.mark.parametrize(
    "tiling",
    [Tiling(), Tiling(max_products=300)],
    ids=["whole users", "hot users in pieces"],
)
def test_knn_scores_sum_weighted_similarities_and_exclude_seen_nodes(spark, tiling):
    weights = make_weight_matrix()
    cosines = cosine_similarities(weights)
    rows = [
        (node, rank, int(other), float(cosines[node, other]))
        for node, rank, other, _ in top_k_per_row(cosines, 5)
    ]
    knn_matrix = np.full_like(cosines, np.nan)
    for node, _, other, similarity in rows:
        knn_matrix[node, other] = similarity
    expected = np.where(
        (weights @ ~np.isnan(knn_matrix) > 0) & (weights == 0),
        weights @ np.nan_to_num(knn_matrix),
        np.nan,
    )
    pairs = as_interactions(spark, weights)
    neighbours_df = spark.createDataFrame(
        rows, "node long, rank int, neighbour long, similarity double"
    )
    assert collect_sorted_rows(
        neighbours.knn_scores(pairs, pairs, neighbours_df, 4, tiling)
    ) == top_k_per_row(expected, 4)


@pytest.mark.parametrize("tolerance", [0, 0.05])
def test_approximate_neighbours_stay_within_tolerance_and_retain_most_similarity(
    spark, tolerance
):
    weights = make_weight_matrix()
    cosines = cosine_similarities(weights)
    pairs = as_interactions(spark, weights)
    rows = neighbours.approx_item_neighbours(
        pairs, 5, leading=15, tolerance=tolerance, min_saving=0
    ).collect()
    assert len(ranked_lists(rows, "node", "neighbour")) == 60
    assert all(
        -1e-9 < cosines[row.node, row.neighbour] - row.similarity < tolerance + 1e-9
        for row in rows
    )
    exact_total = sum(
        cosines[node, other]
        for node, _, other, _ in top_k_per_row(cosines, 5)
        if node != other
    )
    assert (
        sum(row.similarity for row in rows if row.node != row.neighbour)
        > 0.9 * exact_total
    )


def test_approximate_neighbours_are_exact_and_skip_rescoring_for_short_histories(
    spark, monkeypatch
):
    weights = make_weight_matrix()
    monkeypatch.delattr(neighbours, "_similarities_by_leaders")
    result = neighbours.approx_item_neighbours(
        as_interactions(spark, weights), 5, leading=60, min_saving=0
    )
    assert collect_sorted_rows(result) == top_k_per_row(cosine_similarities(weights), 5)


def test_truncated_histories_skip_rescoring_when_all_pairs_are_within_tolerance(
    spark, capsys
):
    pairs = as_interactions(spark, make_weight_matrix())
    neighbours.approx_item_neighbours(
        pairs, 5, leading=15, tolerance=1.1, min_saving=0
    ).explain()
    assert "Join" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "margin, is_exact",
    [(0.01, True), (-0.01, False)],
    ids=["too little saved", "enough saved"],
)
def test_histories_are_truncated_only_when_min_saving_is_met(spark, margin, is_exact):
    weights = make_weight_matrix()
    degrees = np.count_nonzero(weights, axis=1)
    saving = 1 - degrees @ np.minimum(degrees, 8) / (degrees @ degrees)
    result = neighbours.approx_item_neighbours(
        as_interactions(spark, weights), 5, 8, min_saving=saving + margin
    )
    assert (
        collect_sorted_rows(result) == top_k_per_row(cosine_similarities(weights), 5)
    ) == is_exact


def test_approximate_neighbours_are_empty_for_empty_input(spark):
    assert (
        neighbours.approx_item_neighbours(
            as_interactions(spark, np.zeros((1, 1)))
        ).collect()
        == []
    )


@pytest.mark.parametrize("always_cut", [False, True], ids=["by cost", "always cut"])
def test_approximate_neighbours_are_close_to_exact_with_crawler_traffic(
    spark, market, monkeypatch, always_cut
):
    if always_cut:
        always_truncate = partial(neighbours.approx_item_neighbours, min_saving=0)
        monkeypatch.setattr(neighbours, "approx_item_neighbours", always_truncate)
    reference_rows = market.table(queries.TFIDF_NEIGHBOURS_SQL).to_pylist()
    exact = {
        (row["node"], row["neighbour"]): row["similarity"] for row in reference_rows
    }
    rows = queries.approx_item_neighbours(spark, market.path).collect()
    matched_rows = [row for row in rows if (row.node, row.neighbour) in exact]
    assert len(matched_rows) > 0.95 * len(exact)
    assert all(
        abs(row.similarity - exact[row.node, row.neighbour]) <= 0.05
        for row in matched_rows
    )
