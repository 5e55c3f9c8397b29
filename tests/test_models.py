from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickweave.models.presets import PRESETS, load_model, preset
from clickweave.sources.scratch import materialize
from tests.support import make_events, ranked_lists, collect_sorted_rows


def make_fast_preset(name: str):
    settings = {"width": 4, "epochs": 1, "iterations": 1, "validation_users": 3}
    return preset(
        name,
        **{key: value for key, value in settings.items() if hasattr(preset(name), key)}
    )


@pytest.fixture(scope="module")
def log(spark):
    """Return an event log with string user IDs and node IDs that require 64 bits."""
    rows = [
        (user, 2**40 + (user + step) % 12, step % 2, step)
        for user in range(10)
        for step in range(4)
    ]
    events = make_events(spark, *rows, (None, 1, 0, 0), (1, None, 1, 0))
    segment_columns = {"location": F.col("node") % 2, "category": F.col("node") % 3}
    return materialize(
        events.withColumns({"cookie": F.expr("'user ' || cookie"), **segment_columns})
    )


@pytest.mark.parametrize("name", PRESETS)
def test_loaded_model_matches_fitted_model(spark, log, tmp_path, name):
    fit_args = (
        [make_fast_preset("als").fit(log).embeddings]
        if name == "hard-negatives"
        else []
    )
    model = make_fast_preset(name).fit(log, *fit_args)
    model.save(tmp_path)
    restored = load_model(spark, tmp_path, name)
    users = spark.createDataFrame(
        [("user 1",), ("user 1",), ("user 2",), ("stranger",), (None,)], "cookie string"
    )
    rows = restored.recommend(users, 5).collect()
    assert sorted(row[:3] for row in rows) == collect_sorted_rows(
        model.recommend(users, 5), "cookie", "rank", "node"
    )
    assert (restored.settings, restored.history) == (model.settings, model.history)

    recommendations = ranked_lists(rows)
    expected_users = (
        {"user 1", "user 2", "stranger"}
        if name.startswith("popular")
        else {"user 1", "user 2"}
    )
    assert {
        user: len(nodes) for user, nodes in recommendations.items()
    } == dict.fromkeys(expected_users, 5)
    if name not in ("popular", "bpr", "warp"):
        assert not set(recommendations["user 1"]) & {
            2**40 + step for step in range(1, 5)
        }


def test_pairwise_models_can_exclude_seen_nodes(log):
    model = preset("bpr", width=4, epochs=1, validation_users=0, exclude_seen=True).fit(
        log
    )
    assert {
        len(nodes) for nodes in ranked_lists(model.recommend(log).collect()).values()
    } == {12 - 4}


def test_load_model_rejects_unknown_and_mismatched_types(spark, log, tmp_path):
    preset("popular").fit(log).save(tmp_path)
    with pytest.raises(ValueError, match="unknown model type 'horoscope'"):
        load_model(spark, tmp_path, "horoscope")
    with pytest.raises(ValueError, match="holds a 'popular' model"):
        load_model(spark, tmp_path, "tfidf")


def test_segment_popularity_takes_precedence_over_global_popularity(spark):
    local_pairs = [(1, 10), (2, 10), (2, 11)]
    remote_pairs = [(user, 20) for user in range(3, 9)]
    log = make_events(spark, *[(*pair, 0, 0) for pair in local_pairs + remote_pairs])
    model = preset("popular-by-place").fit(
        log.selectExpr("*", "node div 10 AS location", "bigint(NULL) AS category")
    )
    users = spark.createDataFrame([(1,), (99,)], "cookie long")
    assert ranked_lists(model.recommend(users).collect()) == {
        1: [11, 20],
        99: [20, 10, 11],
    }


def test_segment_recommendations_match_brute_force_when_user_has_seen_top_nodes(spark):
    pairs = [
        (user, node)
        for node in range(400)
        for user in range(10, 10 + (400 - node) // 25 + 1)
    ]
    pairs += [(1, node) for node in range(0, 260, 2)] + [(1, 3), (2, 5), (2, 8)]
    log = make_events(spark, *[(*pair, 0, 0) for pair in pairs])
    model = preset("popular-by-place").fit(
        log.selectExpr("*", "node % 2 AS location", "node % 3 AS category")
    )

    def get_segments(node: int) -> list[tuple]:
        return [(node % 2, None), (None, node % 3), (node % 2, node % 3)]

    sizes = Counter(s for _, node in pairs for s in get_segments(node))
    reach = Counter(node for _, node in pairs)
    expected = {}
    for user in (1, 2):
        seen = {node for pair_user, node in pairs if pair_user == user}
        visits = Counter(s for node in seen for s in get_segments(node))
        scores = {
            node: max(
                visits[s] * reach[node] / (sizes[s] + 50) for s in get_segments(node)
            )
            for node in reach
        }
        expected[user] = sorted(
            reach.keys() - seen, key=lambda node: (-round(scores[node], 9), node)
        )[:40]
    assert (
        ranked_lists(
            model.recommend(
                spark.createDataFrame([(1,), (2,)], "cookie long")
            ).collect()
        )
        == expected
    )


def test_popular_model_rejects_request_exceeding_list_size(log):
    with pytest.raises(ValueError, match="size=5"):
        preset("popular", size=5).fit(log).recommend(log, 6)
