import numpy as np
import pytest
from clickweave.queries import ranking
from clickweave.sources.scratch import materialize
from tests.support import group_rows, ranked_lists


def pairwise_accuracy(rows, score_column: str) -> float:
    """Return the fraction of same-user pairs with different targets that ``score_column`` orders correctly."""
    correct = total = 0
    for user_rows in group_rows(rows, "cookie").values():
        targets, scores = (
            np.array([row[name] for row in user_rows])
            for name in ("target", score_column)
        )
        is_preferred = targets[:, None] > targets
        correct = correct + (is_preferred & (scores[:, None] > scores)).sum()
        total = total + is_preferred.sum()
    return correct / total


def make_random_ranking_data(
    spark, n_rows: int, cookie_expr: str, target_expr: str, features: list[str]
):
    columns = [
        f"pmod(xxhash64(id, '{name}'), 1000) / 1000 AS {name}" for name in features
    ]
    df = spark.range(n_rows, numPartitions=1).selectExpr(
        f"{cookie_expr} AS cookie", "id AS node", *columns
    )
    return materialize(df.selectExpr("*", f"{target_expr} AS target"))


def assert_same_trees(left, right) -> None:
    assert [tree.features for tree in left.trees] == [
        tree.features for tree in right.trees
    ]
    np.testing.assert_allclose(
        *([tree.leaves for tree in forest.trees] for forest in (left, right)),
        atol=1e-12,
    )
    assert all(any(tree.leaves) for tree in left.trees)


def test_fitted_ranker_improves_pairwise_accuracy_on_input_candidates(spark, market):
    rows = ranking.ranker_fit(spark, market.path).collect()
    expected = market.table(ranking.DELIVERED_DATASET_SQL).select(
        ["cookie", "node", "score", "target"]
    )
    assert sorted(row[:4] for row in rows) == sorted(
        zip(*expected.to_pydict().values())
    )
    assert (
        pairwise_accuracy(rows, "score")
        > pairwise_accuracy(rows, "incoming_score") + 0.05
    )


def test_reranking_improves_results_for_held_out_users(spark, market):
    rows = ranking.rerank(spark, market.path).collect()
    baseline = market.table(
        f"""
        SELECT * FROM ({ranking.DELIVERED_DATASET_SQL}) SEMI JOIN test_users USING (cookie)
        QUALIFY row_number() OVER (PARTITION BY cookie ORDER BY score DESC, node) <= 40"""
    ).to_pydict()
    assert sorted(row.cookie for row in rows) == sorted(baseline["cookie"])
    rows_by_user = group_rows(
        sorted(rows, key=lambda row: (-row.score, row.node)), "cookie"
    )
    assert ranked_lists(rows) == {
        user: [row.node for row in user_rows]
        for user, user_rows in rows_by_user.items()
    }
    assert sum(row.target for row in rows) > 1.3 * sum(baseline["target"])
