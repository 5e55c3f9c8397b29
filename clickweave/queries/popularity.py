"""Queries for popularity rankings and buckets."""

from pyspark.sql import DataFrame, SparkSession

from clickweave.operators import popularity
from clickweave.operators.interactions import (
    NEIGHBOUR_CONTACT_WEIGHT,
    event_weight,
    interaction_max,
)
from clickweave.queries import common_sql as sql
from clickweave.sources.inputs import Inputs


def popular_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1,000 nodes by event count, used to pad short recommendation lists."""
    return popularity.popular_nodes(Inputs(spark, data_dir).events)


POPULAR_NODES_SQL = f"WITH {sql.EVENTS}, {sql.pool('log')} SELECT * FROM pool"


def weighted_popular_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all nodes by total interaction weight. User-node pairs with a contact count double."""
    interactions = interaction_max(
        Inputs(spark, data_dir).events, event_weight(NEIGHBOUR_CONTACT_WEIGHT)
    )
    return popularity.weighted_popular_nodes(interactions)


WEIGHTED_POPULAR_NODES_SQL = f"""WITH {sql.EVENTS}, {sql.matrix("log")}
SELECT node, sum(weight) AS total_weight, row_number() OVER (ORDER BY sum(weight) DESC, node) AS rank
FROM pairs GROUP BY node"""


def node_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's exact distinct user count over the full event log."""
    return popularity.node_reach(Inputs(spark, data_dir).events)


NODE_REACH_SQL = f"WITH {sql.EVENTS} SELECT node, count(DISTINCT cookie) AS freq FROM log GROUP BY node"


def popularity_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's distinct user count and popularity bucket (high, medium or low) in the training split."""
    return popularity.popularity_buckets(Inputs(spark, data_dir).split().train)


POPULARITY_BUCKETS_SQL = f"WITH {sql.SPLIT}, {sql.BUCKETS} SELECT * FROM buckets"


def approx_popularity_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's approximate distinct user count and popularity bucket over the full event log."""
    return popularity.approx_popularity_buckets(Inputs(spark, data_dir).events)
