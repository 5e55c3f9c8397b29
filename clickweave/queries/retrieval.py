"""Queries for top-k retrieval from saved embeddings, and for truncating and padding input candidate lists."""

from pyspark.sql import DataFrame, SparkSession

from clickweave.operators import lists
from clickweave.operators.interactions import seen_pairs
from clickweave.operators.popularity import popular_nodes
from clickweave.operators.retrieval import (
    SearchConfig,
    nearest_nodes,
    recommend_with_padding,
)
from clickweave.operators.skew import lookup_join
from clickweave.queries import common_sql as sql
from clickweave.sources.inputs import Inputs

_APPROXIMATE_SEARCH = SearchConfig(recall=0.97)


def embedding_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 40 nodes for each requested user by inner product."""
    return nearest_nodes(*_requested_vectors(Inputs(spark, data_dir)))


INNER_PRODUCT_TOP_SQL = f"WITH {sql.VECTORS}, {sql.nearest_nodes_cte('best', 'test_users', 40)} SELECT * FROM best"


def cosine_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 40 nodes for each requested user by cosine similarity."""
    return nearest_nodes(
        *_requested_vectors(Inputs(spark, data_dir)), search=SearchConfig("cosine")
    )


COSINE_TOP_SQL = f"WITH {sql.VECTORS}, {sql.nearest_nodes_cte('best', 'test_users', 40, sql.COSINE)} SELECT * FROM best"


def unseen_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 40 unseen nodes for each requested user."""
    inputs = Inputs(spark, data_dir)
    return nearest_nodes(*_requested_vectors(inputs), seen=_requested_history(inputs))


UNSEEN_TOP_SQL = f"""WITH {sql.EVENTS}, {sql.VECTORS}, {sql.nearest_nodes_cte("best", "test_users", 40, unseen_in="log")}
SELECT * FROM best"""


def embedding_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve each requested user's top 120 nodes, drop seen nodes, and truncate or pad to 40."""
    return _recommend(Inputs(spark, data_dir), SearchConfig())


PADDED_RECOMMENDATIONS_SQL = f"""WITH {sql.EVENTS}, {sql.VECTORS}, {sql.pool("log")},
{sql.overfetch_lists_cte("served", "test_users", "log")}
SELECT * FROM served"""


def approx_embedding_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 40 nodes per saved user embedding, searching only the nearest node clusters."""
    embeddings = Inputs(spark, data_dir).embeddings
    return nearest_nodes(
        embeddings.users, embeddings.nodes, search=_APPROXIMATE_SEARCH
    ).select("cookie", "node", "score", "rank")


def approx_embedding_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``embedding_recommend`` with cluster-based approximate search."""
    return _recommend(Inputs(spark, data_dir), _APPROXIMATE_SEARCH)


def popular_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unseen input candidates for each run and requested user, padded to 40 with popular nodes."""
    inputs = Inputs(spark, data_dir)
    users = inputs.requested_users
    seen = _requested_history(inputs)
    candidates = lists.delivered_lists(
        lookup_join(inputs.candidates, users, "cookie", "left_semi"),
        lists.LIST_SIZE,
        seen,
    )
    return lists.pad_lists(
        lists.replicate_per_run(users, inputs.candidates),
        candidates,
        popular_nodes(inputs.events),
        seen,
    )


BACKFILLED_LISTS_SQL = f"""WITH {sql.EVENTS}, {sql.pool("log")},
requests AS (SELECT * FROM (SELECT DISTINCT run_name FROM candidate_lists), (SELECT DISTINCT cookie FROM test_users)),
delivered AS (
    SELECT run_name, cookie, node, min(slot) AS rank, {sql.BEST_SCORE} AS score
    FROM candidate_lists SEMI JOIN test_users USING (cookie) GROUP BY ALL
),
{sql.padded_lists_cte("complete", "SELECT * FROM requests", "delivered", "log", "run_name, cookie")}
SELECT * FROM complete"""


def top_n_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 40 distinct nodes by score from each input candidate list."""
    return lists.top_n_per_user(
        Inputs(spark, data_dir).candidates, by=["run_name", "cookie"]
    )


BEST_SCORED_SQL = f"""
SELECT run_name, cookie,
       row_number() OVER (PARTITION BY run_name, cookie ORDER BY score DESC NULLS LAST, node)::INTEGER AS rank,
       node, score
FROM (SELECT run_name, cookie, node, {sql.BEST_SCORE} AS score FROM candidate_lists GROUP BY ALL)
QUALIFY rank <= 40"""


def _requested_vectors(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    return inputs.embeddings.for_users(inputs.requested_users), inputs.embeddings.nodes


def _requested_history(inputs: Inputs) -> DataFrame:
    return lookup_join(
        seen_pairs(inputs.events), inputs.requested_users, "cookie", "left_semi"
    )


def _recommend(inputs: Inputs, search_config: SearchConfig) -> DataFrame:
    seen = _requested_history(inputs)
    popular_pool = popular_nodes(inputs.events)
    return recommend_with_padding(
        *_requested_vectors(inputs), seen, popular_pool, search=search_config
    )
