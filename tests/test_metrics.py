import numpy as np
import pytest

from clickweave.operators import metrics
from clickweave.queries import evaluation
from tests.support import group_rows, pairwise_auc, collect_sorted_rows


@pytest.fixture
def truth(spark):
    return spark.createDataFrame([(1, 10), (1, 20), (2, 30)], "cookie long, node long")


@pytest.fixture
def predictions(spark):
    rows = [
        (1, 10, 1, 0.5),
        (1, 10, 2, 0.7),
        (1, 99, 3, 0.2),
        (1, 20, 4, None),
        (3, 30, 1, 0.9),
    ]
    return spark.createDataFrame(rows, "cookie long, node long, rank int, score double")


def test_recall_counts_duplicates_once_and_users_without_predictions_as_zero(
    truth, predictions
):
    assert collect_sorted_rows(metrics.recall_at_k(truth, predictions, [2, 4])) == [
        (2, 2, 1, 0.25),
        (4, 2, 2, 0.5),
    ]


def test_recall_with_empty_truth_or_predictions(truth, predictions):
    assert collect_sorted_rows(metrics.recall_at_k(truth.limit(0), predictions)) == [
        (40, 0, 0, None)
    ]
    assert collect_sorted_rows(metrics.recall_at_k(truth, predictions.limit(0))) == [
        (40, 2, 0, 0.0)
    ]


def test_hits_and_recall_by_bucket(spark, truth, predictions):
    bucket_rows = [(10, 9, "high"), (20, 1, "low"), (30, 1, "low")]
    buckets = spark.createDataFrame(bucket_rows, "node long, freq long, bucket string")
    hits = metrics.hit_table(truth, predictions, buckets)
    assert collect_sorted_rows(hits, "node", "pred", "score") == [
        (10, 1, 0.7),
        (20, 1, None),
        (30, 0, None),
    ]
    by_bucket = metrics.bucket_recall(truth, predictions, buckets)
    assert collect_sorted_rows(by_bucket) == [
        ("high", 1, 1, 1.0),
        ("low", 2, 1, 0.5),
        ("medium", 0, 0, None),
    ]


def test_roc_auc_matches_pairwise_auc_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = np.random.default_rng(0)
    rows = [
        (f"group {n % 3}", int(rng.integers(2)), float(rng.integers(25)))
        for n in range(600)
    ]
    rows += [("group 0", 1, None), ("one label", 1, 1.0)]
    scored = spark.createDataFrame(rows, "name string, label int, score double")
    auc_by_group = dict(
        collect_sorted_rows(metrics.roc_auc(scored, ["name"]), "name", "auc")
    )
    assert auc_by_group.pop("one label") is None
    groups = group_rows(scored.dropna().collect(), "name")
    assert auc_by_group == pytest.approx(
        {name: pairwise_auc(groups[name]) for name in auc_by_group}
    )


def test_sampled_auc_is_exact_for_sampled_rows(spark, market):
    rows = evaluation.sampled_auc(spark, market.path).collect()
    seen = market.seen()
    assert len({row.cookie for row in rows}) == 100
    for row in rows:
        assert row.label == (row.node in seen[row.cookie])
        assert row.score == pytest.approx(
            market.users[row.cookie] @ market.nodes[row.node]
        )
    (auc,) = {row.auc for row in rows}
    assert auc == pytest.approx(pairwise_auc(rows))
