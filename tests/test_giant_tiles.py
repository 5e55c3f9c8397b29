"""Tests for tile sizing when each entry holds one dense value per very long user history."""

import numpy as np

from clickweave.operators import neighbours
from clickweave.operators.products import Tiling
from tests.support import collect_sorted_rows


def test_many_hot_users_shrink_tiles_without_changing_neighbours(spark, monkeypatch):
    hot_user_pairs = spark.range(1_600).selectExpr(
        "id div 200 AS cookie", "id % 200 AS node", "1D + id * id % 11 AS weight"
    )
    regular_pairs = spark.range(600).selectExpr(
        "8 + id div 3 AS cookie", "id * 7 % 200 AS node", "1D + id % 5 AS weight"
    )
    interactions = hot_user_pairs.union(regular_pairs)
    dense_limits = []
    top_products = neighbours.top_products

    def top_products_spy(left, right, k, max_width, tiling):
        if "dense" in left.columns:
            dense_limits.append(tiling.max_products * len(left.first().dense))
        return top_products(left, right, k, max_width, tiling)

    monkeypatch.setattr(neighbours, "top_products", top_products_spy)
    tiling = Tiling(max_dense_numbers=4_000)
    actual = neighbours.item_neighbours(
        interactions, 3, "cosine", tiling=tiling, giant_history=50
    )
    assert dense_limits == [4_000]
    np.testing.assert_allclose(
        collect_sorted_rows(actual),
        collect_sorted_rows(neighbours.item_neighbours(interactions, 3, "cosine")),
    )
