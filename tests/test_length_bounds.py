"""Tests for exact search that prunes nodes whose vector norm is too small to reach the top k."""

import numpy as np
import pytest

from clickweave.functions import search
from clickweave.operators import retrieval
from clickweave.operators.retrieval import SearchConfig, nearest_nodes
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("k", [1, 7, 40, 400])
def test_norm_pruning_matches_full_scan_with_ties_and_seen_nodes(monkeypatch, k):
    rng = np.random.default_rng(0)
    nodes = rng.integers(-2, 3, (300, 4)) * rng.choice([0.0, 1.0, 8.0], (300, 1))
    users = rng.integers(-2, 3, (90, 4)).astype(float)
    is_seen = rng.random((90, 300)) < 0.2
    users[0], is_seen[1] = 0, True
    expected = search.NodeShard(np.arange(300), nodes).search(
        users, k, np.nonzero(is_seen)
    )
    monkeypatch.setattr(search, "_BAND_NODES", 16)
    monkeypatch.setattr(search, "_SCORES_AT_ONCE", 1)
    actual = search.NodeShard(np.arange(300), nodes).search(
        users, k, np.nonzero(is_seen)
    )
    np.testing.assert_array_equal(actual, expected)


def test_low_norm_nodes_are_searched_only_for_users_whose_top_k_could_change(
    spark, monkeypatch
):
    nodes = spark.range(60).selectExpr(
        "id AS node", "array(float(id * id), float(id % 3)) AS embedding"
    )
    users = spark.range(-1, 9).selectExpr(
        "id AS cookie", "array(float(id), 0F) AS embedding"
    )
    seen = spark.range(30, 60).selectExpr("8L AS cookie", "id AS node")
    users_per_call = []
    search_tiles = retrieval._search_tiles

    def search_tiles_spy(query_users, *args):
        users_per_call.append(sorted(row.cookie for row in query_users.collect()))
        return search_tiles(query_users, *args)

    monkeypatch.setattr(retrieval, "_search_tiles", search_tiles_spy)
    actual = nearest_nodes(users, nodes, 3, SearchConfig(max_shard_nodes=20), seen)
    expected = nearest_nodes(users, nodes, 3, seen=seen)
    assert collect_sorted_rows(actual.select(*expected.columns)) == collect_sorted_rows(
        expected
    )
    assert users_per_call == [list(range(-1, 9)), [-1, 0, 8]]
