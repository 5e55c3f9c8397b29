from collections import Counter, defaultdict

import numpy as np
import pytest

from clickweave.models.popular import PopularBySegment
from tests.support import collect_sorted_rows

N = 5


@pytest.fixture(scope="module")
def visits() -> list[tuple]:
    rng = np.random.default_rng(0)
    nodes = rng.zipf(1.2, 3_000) % 400
    return list(
        zip(
            *(
                column.tolist()
                for column in (
                    rng.zipf(1.1, 3_000) % 90,
                    nodes,
                    rng.integers(12, size=3_000),
                )
            )
        )
    )


@pytest.fixture(scope="module")
def model(spark, visits):
    events = spark.createDataFrame(visits, "cookie long, node long, location long")
    return PopularBySegment().fit(events.selectExpr("*", "node % 2 AS category"))


def test_prunes_candidates_without_changing_recommendations(model, visits):
    pairs_by_segment = defaultdict(set)
    seen = defaultdict(set)
    for user, node, location in visits:
        seen[user].add(node)
        for segment in ((location, None), (None, node % 2), (location, node % 2)):
            pairs_by_segment[segment].add((user, node))
    scores, n_within_depth = defaultdict(Counter), 0
    for pairs in pairs_by_segment.values():
        user_counts, node_counts = map(Counter, zip(*pairs))
        for user, n_visits in user_counts.items():
            n_within_depth += min(len(node_counts), N + len(seen[user]))
            for node in node_counts.keys() - seen[user]:
                scores[user][node] = max(
                    scores[user][node],
                    round(n_visits * (node_counts[node] / (len(pairs) + 50)) * 1e9),
                )
    expected = [
        (user, rank, node)
        for user, node_scores in scores.items()
        for rank, node in enumerate(
            sorted(sorted(node_scores), key=node_scores.get, reverse=True)[:N], 1
        )
    ]
    assert collect_sorted_rows(
        model.recommend(model.seen, N), "cookie", "rank", "node"
    ) == sorted(expected)
    assert model.votes(model.seen, N).count() < n_within_depth / 2
