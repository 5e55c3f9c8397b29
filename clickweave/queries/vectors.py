"""Queries that store, score, normalise and initialise embeddings."""

from pyspark.sql import DataFrame, SparkSession

from clickweave.functions.columns import PAIR_COLUMNS
from clickweave.operators import embeddings
from clickweave.plans.runs import Run
from clickweave.queries import common_sql as sql
from clickweave.sources.inputs import Inputs
from clickweave.sources.vectors import export_embeddings, import_embeddings

_USER_AND_NODE_VECTORS = """(
    SELECT 'cookie' AS side, cookie AS id, embedding, v FROM users
    UNION ALL SELECT 'node', node, embedding, v FROM nodes
)"""


def embedding_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the saved embeddings under a run name and import them again, dropping invalid vectors."""
    path = Run(spark, "exported").path("embeddings")
    export_embeddings(
        embeddings.Embeddings(
            *Inputs(spark, data_dir).read("user_vectors", "node_vectors")
        ),
        path,
    )
    return import_embeddings(spark, path).stacked()


USABLE_VECTORS_SQL = (
    f"WITH {sql.VECTORS} SELECT side, id, embedding FROM {_USER_AND_NODE_VECTORS}"
)


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct user-node candidate pair by the inner product of its saved embeddings."""
    inputs = Inputs(spark, data_dir)
    return embeddings.score_pairs(
        inputs.candidates.select(*PAIR_COLUMNS).distinct(), inputs.embeddings
    )


PAIR_SCORES_SQL = f"""WITH {sql.VECTORS}
SELECT cookie, node, {sql.DOT} AS score
FROM (SELECT DISTINCT cookie, node FROM candidate_lists) LEFT JOIN users USING (cookie) LEFT JOIN nodes USING (node)"""


def normalize_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalise all saved embeddings and return them with their original norms."""
    return embeddings.normalize(Inputs(spark, data_dir).embeddings.stacked())


UNIT_VECTORS_SQL = f"""WITH {sql.VECTORS}
SELECT side, id, norm, [if(norm > 0, x / norm, 0) FOR x IN v] AS embedding
FROM (SELECT *, sqrt(list_dot_product(v, v)) AS norm FROM {_USER_AND_NODE_VECTORS})"""


def init_embeddings_warm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start embeddings for the log's users and nodes from saved vectors, initialising missing ones randomly."""
    inputs = Inputs(spark, data_dir)
    return embeddings.warm_start(inputs.events, inputs.embeddings).stacked()


def init_embeddings_cold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise random embeddings with orthonormal columns for the log's users and nodes."""
    return embeddings.init_orthonormal_embeddings(
        Inputs(spark, data_dir).events
    ).stacked()
