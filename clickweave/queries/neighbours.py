"""Queries for TF-IDF weights, item neighbours and item-kNN scores."""

from pyspark.sql import DataFrame, SparkSession

from clickweave.models.knn import ItemKnn
from clickweave.operators import neighbours
from clickweave.operators.interactions import (
    NEIGHBOUR_CONTACT_WEIGHT,
    event_weight,
    interaction_max,
)
from clickweave.queries import common_sql as sql
from clickweave.sources.inputs import Inputs
from clickweave.sources.scratch import materialize


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each user-node pair, treating nodes as documents and users as terms."""
    return neighbours.tfidf_weights(_load_interactions(spark, data_dir))


TFIDF_WEIGHTS_SQL = f"""WITH {sql.EVENTS}, {sql.matrix("log")}
SELECT cookie, node, weight, idf, unit AS tfidf FROM entries"""


def item_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's 40 nearest neighbours by TF-IDF-weighted user overlap."""
    return neighbours.item_neighbours(_load_interactions(spark, data_dir))


TFIDF_NEIGHBOURS_SQL = (
    f"WITH {sql.EVENTS}, {sql.matrix('log')}, {sql.NEIGHBOURS} SELECT * FROM neighbours"
)


def item_neighbours_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's 40 nearest neighbours by cosine similarity, without down-weighting very active users."""
    return neighbours.item_neighbours(
        _load_interactions(spark, data_dir), weighting="cosine"
    )


COSINE_NEIGHBOURS_SQL = f"""WITH {sql.EVENTS}, {sql.matrix("log", tfidf=False)}, {sql.NEIGHBOURS}
SELECT * FROM neighbours"""


def approx_item_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's 40 approximate nearest neighbours. Cost grows only linearly with crawler activity."""
    approx_neighbours = neighbours.approx_item_neighbours(
        _load_interactions(spark, data_dir)
    )
    return approx_neighbours.select("node", "neighbour", "similarity", "rank")


def knn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested user's top 40 unseen nodes by item-kNN score, summing the weights of repeated events."""
    inputs = Inputs(spark, data_dir)
    model = ItemKnn(dedupe=False).fit(inputs.events)
    return neighbours.knn_scores(
        inputs.requested_users, model.interactions, model.neighbours
    )


NEIGHBOUR_SCORES_SQL = f"""WITH {sql.EVENTS}, {sql.matrix("log", "sum")}, {sql.neighbour_scores_cte("test_users")}
SELECT * FROM scored"""


def _load_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        interaction_max(
            Inputs(spark, data_dir).events, event_weight(NEIGHBOUR_CONTACT_WEIGHT)
        )
    )
