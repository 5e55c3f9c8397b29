"""Queries for ranking datasets, the reranker and the two-stage jobs. First-stage retrieval uses saved embeddings."""

from pyspark.sql import DataFrame, SparkSession

from clickweave.models.factors import VECTORS
from clickweave.models.ranker import Ranker
from clickweave.plans.ranking import (
    RankingSetup,
    build_ranking_dataset,
    delivered_ranking_dataset,
    train_ranker,
)
from clickweave.queries import common_sql as sql
from clickweave.sources.inputs import Inputs
from clickweave.sources.scratch import new_scratch_path

_LEAK_FREE_SETUP = RankingSetup(leak_free=True, sample_events=None)


def ranking_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dataset of 40 unseen candidates per sampled active user, with features and labels from the full log."""
    return build_ranking_dataset(
        spark, data_dir, data_dir, VECTORS, new_scratch_path(spark)
    )


def ranking_dataset_leak_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candidates and features for all users from an earlier period, with labels from the next 14 days."""
    return build_ranking_dataset(
        spark, data_dir, data_dir, VECTORS, new_scratch_path(spark), _LEAK_FREE_SETUP
    )


LEAK_FREE_DATASET_SQL = f"""WITH {sql.SPLIT}, {sql.VECTORS},
early AS (SELECT * FROM train WHERE event_date <= (SELECT instant - INTERVAL 14 DAY FROM cutoff)),
late AS (SELECT * FROM train WHERE event_date > (SELECT instant - INTERVAL 14 DAY FROM cutoff)),
{sql.nearest_nodes_cte("best", "early", 40, unseen_in="early")},
{sql.enriched_candidates_cte("(SELECT cookie, node, score FROM best)", "early")}
{sql.labelled_candidates_query("enriched", "late")}"""


def ranking_dataset_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated input candidates with features and labels, then read them back."""
    return delivered_ranking_dataset(spark, data_dir, new_scratch_path(spark))


DELIVERED_DATASET_SQL = f"""WITH {sql.EVENTS},
{sql.enriched_candidates_cte(f"(SELECT cookie, node, {sql.BEST_SCORE} AS score FROM candidate_lists GROUP BY ALL)", "flagged")}
{sql.labelled_candidates_query("enriched", "log")}"""


def ranker_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a ranker on all input candidates and return their in-sample scores."""
    dataset = ranking_dataset_io(spark, data_dir)
    return (
        _fit_and_reload_ranker(dataset)
        .score(dataset)
        .select("cookie", "node", "incoming_score", "target", "score")
    )


def rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested user's top 40 candidates, using a ranker trained on the remaining users."""
    dataset = ranking_dataset_io(spark, data_dir)
    requested_users = Inputs(spark, data_dir).requested_users
    ranker = _fit_and_reload_ranker(
        dataset.join(requested_users, "cookie", "left_anti")
    )
    reranked = ranker.rerank(dataset.join(requested_users, "cookie", "left_semi"))
    return reranked.select(
        "cookie", "rank", "node", "score", "incoming_score", "target"
    )


def two_stage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank 120 candidates to 40 per evaluated user. The holdout leaks into training, so recall is optimistic."""
    return train_ranker(spark, data_dir, data_dir, VECTORS, "two-stage").report()


def two_stage_leak_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``two_stage_job`` with no holdout events in features or labels, so leakage does not inflate recall."""
    return train_ranker(
        spark, data_dir, data_dir, VECTORS, "two-stage", setup=_LEAK_FREE_SETUP
    ).report()


def _fit_and_reload_ranker(dataset: DataFrame) -> Ranker:
    spark = dataset.sparkSession
    path = new_scratch_path(spark)
    Ranker.fit(dataset).save(spark, path)
    return Ranker.load(spark, path)
