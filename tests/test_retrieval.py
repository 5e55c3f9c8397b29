import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from clickweave.functions.arrays import top_k_indices
from clickweave.functions.search import NodeShard
from clickweave.operators.lists import pad_from_all_nodes, pad_lists
from clickweave.operators.popularity import popular_nodes
from clickweave.operators.retrieval import (
    SearchConfig,
    nearest_nodes,
    recommend_with_padding,
)
from clickweave.queries import retrieval
from clickweave.sources.inputs import Inputs
from tests.support import (
    assert_same_rows,
    top_n_nodes,
    group_rows,
    ranked_lists,
    collect_sorted_rows,
)

SCORES = arrays(
    float,
    array_shapes(min_dims=2, max_dims=2, max_side=60),
    elements=st.sampled_from([-np.inf, -2, 0, 1e-12, 0.5, 3]),
)


@settings(deadline=None, database=None)
@given(SCORES, st.integers(1, 12))
def test_top_k_indices_match_full_sort(scores, k):
    expected = [
        (row, column)
        for row, values in enumerate(scores)
        for column in sorted(
            np.flatnonzero(values > -np.inf), key=lambda index: -round(values[index], 9)
        )[:k]
    ]
    assert list(zip(*top_k_indices(scores, k))) == expected


@pytest.fixture
def inputs(spark, market):
    return Inputs(spark, market.path)


@pytest.fixture
def vectors(inputs):
    return inputs.embeddings.for_users(inputs.requested_users), inputs.embeddings.nodes


def test_sharded_search_by_cosine(market, vectors):
    result = nearest_nodes(*vectors, search=SearchConfig("cosine", max_shard_nodes=30))
    assert_same_rows(result.toArrow(), market.table(retrieval.COSINE_TOP_SQL))


def test_sharded_search_excludes_seen_nodes(market, inputs, vectors):
    result = nearest_nodes(
        *vectors, search=SearchConfig(max_shard_nodes=100), seen=inputs.events
    )
    assert_same_rows(result.toArrow(), market.table(retrieval.UNSEEN_TOP_SQL))


def test_sharded_search_with_padding(market, inputs, vectors):
    pool = popular_nodes(inputs.events)
    result = recommend_with_padding(
        *vectors, inputs.events, pool, search=SearchConfig(max_shard_nodes=100)
    )
    assert_same_rows(
        result.toArrow(), market.table(retrieval.PADDED_RECOMMENDATIONS_SQL)
    )


def test_sharded_search_with_users_and_nodes_from_same_table(spark):
    table = spark.range(1, 7).selectExpr(
        "id AS cookie", "id AS node", "array(float(id)) AS embedding"
    )
    result = nearest_nodes(
        table.where("cookie = 1"),
        table.where("node > 1"),
        2,
        SearchConfig(max_shard_nodes=2),
    )
    assert collect_sorted_rows(result) == [(1, 1, 6, 6.0), (1, 2, 5, 5.0)]


def test_padding_replaces_seen_candidates(market, inputs, vectors):
    rows = recommend_with_padding(
        *vectors, inputs.events, popular_nodes(inputs.events), overfetch=1
    ).collect()
    seen = market.seen()
    pool = market.commonest("log", 1_000)
    assert any(row.source == "popular" for row in rows)
    for user, nodes in ranked_lists(rows).items():
        candidates = dict.fromkeys(
            top_n_nodes(market.users[user], market.nodes, 40) + pool
        )
        assert nodes == [node for node in candidates if node not in seen[user]][:40]


def test_padding_ranks_below_negative_scores_and_stops_when_pool_is_exhausted(spark):
    requests = spark.createDataFrame([(1,), (2,)], "cookie long")
    recommendations = spark.createDataFrame(
        [(1, 1, 30, -5.0)], "cookie long, rank int, node long, score double"
    )
    pool = spark.createDataFrame([(1, 30), (2, 20), (3, 10)], "rank int, node long")
    seen = spark.createDataFrame([(1, 20), (1, 20)], "cookie long, node long")
    assert collect_sorted_rows(
        pad_lists(requests, recommendations, pool, seen, n=3)
    ) == [
        (1, 1, 30, -5.0, "model"),
        (1, 2, 10, 0.0, "popular"),
        (2, 1, 30, 0.0, "popular"),
        (2, 2, 20, 0.0, "popular"),
        (2, 3, 10, 0.0, "popular"),
    ]


def test_padding_falls_back_to_long_tail_when_top_nodes_are_seen(spark):
    users = spark.createDataFrame([(1,), (2,)], "cookie long")
    recommendations = spark.createDataFrame(
        [(1, 1, 21, 0.5)], "cookie long, rank int, node long, score double"
    )
    totals = spark.range(50).selectExpr(
        "id AS node", "double(100 - id) AS total_weight"
    )
    seen = spark.range(20).where("id != 2").selectExpr("1L AS cookie", "id AS node")
    padded = pad_from_all_nodes(users, recommendations, totals, seen, n=4, head_size=6)
    assert ranked_lists(padded.collect()) == {1: [21, 2, 20, 22], 2: [0, 1, 2, 3]}


def test_approximate_search_has_high_recall_and_exact_scores(spark, market):
    rows = retrieval.approx_embedding_topk(spark, market.path).collect()
    assert {
        user: len(nodes) for user, nodes in ranked_lists(rows).items()
    } == dict.fromkeys(market.users, 40)
    n_hits = 0
    for user, user_rows in group_rows(rows, "cookie").items():
        vector = market.users[user]
        assert [row.score for row in user_rows] == pytest.approx(
            [vector @ market.nodes[row.node] for row in user_rows]
        )
        assert [
            row.rank
            for row in sorted(
                user_rows, key=lambda row: (-round(row.score, 9), row.node)
            )
        ] == [*range(1, 41)]
        cutoff_score = vector @ market.nodes[top_n_nodes(vector, market.nodes, 40)[-1]]
        n_hits += sum(row.score >= cutoff_score - 1e-9 for row in user_rows)
    assert n_hits / len(rows) > 0.93


def test_sharded_approximate_search_has_high_recall(market, vectors):
    config = SearchConfig(recall=0.97, max_shard_nodes=len(market.nodes) // 2)
    results = ranked_lists(nearest_nodes(*vectors, 10, config).collect())
    hits = [
        len(set(nodes) & set(top_n_nodes(market.users[user], market.nodes, 10)))
        for user, nodes in results.items()
    ]
    assert {len(nodes) for nodes in results.values()} == {10} and np.mean(hits) > 9


def test_approximate_recommendations_are_close_to_exact(spark, market):
    results = ranked_lists(
        retrieval.approx_embedding_recommend(spark, market.path).collect()
    )
    seen = market.seen()
    exact = market.table(retrieval.PADDED_RECOMMENDATIONS_SQL).to_pylist()
    assert not any(seen[user] & set(nodes) for user, nodes in results.items())
    assert (
        np.mean([row["node"] in results.get(row["cookie"], ()) for row in exact]) > 0.93
    )


def test_clustered_shard_reaches_high_recall_with_few_probes():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(50, 16))
    nodes, users = (
        centroids[rng.integers(50, size=n)] + rng.normal(size=(n, 16)) / 4
        for n in (5_000, 1_500)
    )
    exact = NodeShard(np.arange(len(nodes)), nodes)
    clustered = exact.clustered(users[:200], 20, 0.95)
    assert clustered.probes < len(clustered.cells) / 5
    expected, actual = (
        set(zip(*shard.search(users[200:], 20)[:2])) for shard in (exact, clustered)
    )
    assert len(expected & actual) / len(expected) > 0.9


@pytest.mark.parametrize("options", [{"metric": "manhattan"}, {"recall": 0}])
def test_search_config_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        SearchConfig(**options)
