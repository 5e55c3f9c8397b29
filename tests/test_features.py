import pytest

from clickweave.operators import features
from tests.support import make_events, collect_sorted_rows


@pytest.fixture
def catalogue(spark):
    rows = [
        (1, 1, 7),
        (2, 2, 7),
        (3, 3, 0),
        (4, 4, None),
        (40, 4, 0),
        (10, 1, 0),
        (6, 6, 9),
    ]
    return spark.createDataFrame(rows, "item long, node long, category long")


@pytest.fixture
def log(spark):
    contacts = [(1, 1), (1, 1), (2, 2), (1, 3), (None, 3), (1, 4), (1, 5)]
    views = [(1, 1), (1, 2), (2, 2), (1, 4), (1, 5)]
    return make_events(
        spark, *[(*pair, 1, 0) for pair in contacts], *[(*pair, 0, 0) for pair in views]
    )


def test_node_features(log, catalogue):
    assert collect_sorted_rows(features.node_features(log, catalogue)) == [
        (1, 7, 2.0, 3 / 6),
        (2, 7, 0.5, 3 / 6),
        (3, 0, None, 2 / 6),
        (4, None, 1.0, None),
        (6, 9, None, None),
    ]


def test_shares_are_null_without_any_contact(spark, catalogue):
    assert collect_sorted_rows(
        features.category_contact_share(make_events(spark, (1, 1, 0, 0)), catalogue)
    ) == [(7, 0, None)]


def test_user_category_share_joins_on_item_without_node_column(log, catalogue):
    shares = features.user_category_share(log.drop("node"), catalogue)
    assert collect_sorted_rows(shares) == [
        (1, 0, 1, 1, 1.0),
        (1, 7, 4, 2, 0.5),
        (2, 7, 2, 1, 0.5),
    ]


def test_node_without_category_does_not_get_category_zero_features(
    spark, log, catalogue
):
    rows = [(1, 1, 0.9), (1, 3, float("nan")), (1, 4, None), (1, 5, -1.0), (8, 2, 0.1)]
    candidates = spark.createDataFrame(rows, "cookie long, node long, score double")
    assert collect_sorted_rows(
        features.enrich_candidates(candidates, log, catalogue)
    ) == [
        (1, 1, 0.9, 7, 2.0, 0.5, 0.5),
        (1, 3, 0.0, 0, 0.0, 2 / 6, 1.0),
        (1, 4, 0.0, 0, 0.0, 0.0, 0.0),
        (1, 5, -1.0, 0, 0.0, 0.0, 0.0),
        (8, 2, 0.1, 7, 0.5, 0.5, 0.0),
    ]


def test_add_target_grades_relevance_and_keeps_duplicate_candidates(spark, log):
    candidates = spark.createDataFrame(
        [(1, 1), (1, 1), (1, 2), (2, 1)], "cookie long, node long"
    )
    assert collect_sorted_rows(features.add_target(candidates, log)) == [
        (1, 1, 10),
        (1, 1, 10),
        (1, 2, 1),
        (2, 1, 0),
    ]
