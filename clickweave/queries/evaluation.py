"""Evaluation queries for delivered recommendations and saved embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.columns import PAIR_COLUMNS, score_sort_key
from clickweave.operators import losses, metrics
from clickweave.operators.batches import with_batch
from clickweave.operators.embeddings import score_pairs
from clickweave.operators.interactions import (
    seen_pairs,
    training_examples,
    training_matrix,
)
from clickweave.operators.lists import delivered_lists
from clickweave.operators.popularity import popularity_buckets
from clickweave.operators.sampling import validation_pairs
from clickweave.queries import common_sql as sql
from clickweave.sources.inputs import Inputs
from clickweave.sources.scratch import materialize, materialize_all

_RUNS = "(SELECT DISTINCT run_name FROM candidate_lists)"
_BUCKET_NAMES = "(VALUES ('high'), ('medium'), ('low')) AS names(bucket)"

_WITH_HITS = f"""WITH {sql.SPLIT}, {sql.BUCKETS},
delivered AS (SELECT run_name, cookie, node, 1 AS pred, {sql.BEST_SCORE} AS score FROM candidate_lists GROUP BY ALL),
hits AS (
    SELECT run_name, cookie, node, coalesce(pred, 0) AS pred, score, freq, bucket
    FROM (SELECT * FROM {_RUNS}, truth) LEFT JOIN delivered USING (run_name, cookie, node) JOIN buckets USING (node)
)"""


def recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's macro recall@40 and recall@120. The latter is the upper bound for a reranker."""
    inputs = Inputs(spark, data_dir)
    truth = materialize(inputs.split().truth())
    return metrics.recall_at_k(
        truth, delivered_lists(inputs.candidates, 120), [40, 120], ["run_name"]
    )


RUN_RECALL_SQL = f"""WITH {sql.SPLIT},
ranked AS (
    SELECT run_name, cookie, node, row_number() OVER (PARTITION BY run_name, cookie ORDER BY min(slot), node) AS rank
    FROM candidate_lists GROUP BY run_name, cookie, node
),
cuts AS (SELECT * FROM {_RUNS}, (VALUES (40), (120)) AS sizes(k)),
per_user AS (
    SELECT run_name, k, cookie, count(*) FILTER (rank <= k) AS hits, count(*) AS wanted
    FROM (SELECT * FROM cuts, truth) LEFT JOIN ranked USING (run_name, cookie, node) GROUP BY ALL
)
SELECT run_name, k, count(cookie) AS n_cookies, coalesce(sum(hits), 0)::BIGINT AS n_hits, avg(hits / wanted) AS recall
FROM cuts LEFT JOIN per_user USING (run_name, k) GROUP BY ALL"""


def hit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit flag, score and node popularity for each run and ground-truth pair."""
    inputs = Inputs(spark, data_dir)
    split = inputs.split()
    return metrics.hit_table(
        split.truth(), inputs.candidates, popularity_buckets(split.train)
    )


HIT_TABLE_SQL = f"{_WITH_HITS} SELECT * FROM hits"


def bucket_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's micro recall for the high, medium and low popularity buckets."""
    inputs = Inputs(spark, data_dir)
    split = inputs.split()
    truth, buckets = materialize_all(split.truth(), popularity_buckets(split.train))
    return metrics.bucket_recall(truth, inputs.candidates, buckets, ["run_name"])


BUCKET_RECALL_SQL = f"""{_WITH_HITS}
SELECT run_name, bucket, count(pred) AS n_truth, coalesce(sum(pred), 0)::BIGINT AS n_hits, avg(pred) AS recall
FROM (SELECT * FROM {_RUNS}, {_BUCKET_NAMES}) LEFT JOIN hits USING (run_name, bucket) GROUP BY ALL"""


def bucket_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total nodes, training events, ground-truth pairs and user reach per popularity bucket."""
    split = Inputs(spark, data_dir).split()
    return metrics.bucket_volume(
        split.train, split.truth(), popularity_buckets(split.train)
    )


BUCKET_VOLUME_SQL = f"""WITH {sql.SPLIT}, {sql.BUCKETS}
SELECT bucket, count(node) AS n_nodes, coalesce(sum(n_train), 0)::BIGINT AS n_train,
       coalesce(sum(n_eval), 0)::BIGINT AS n_eval, coalesce(sum(freq), 0)::BIGINT AS freq
FROM {_BUCKET_NAMES} LEFT JOIN buckets USING (bucket)
LEFT JOIN (SELECT node, count(*) AS n_train FROM train GROUP BY node) USING (node)
LEFT JOIN (SELECT node, count(*) AS n_eval FROM truth GROUP BY node) USING (node)
GROUP BY bucket"""


def sampled_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score seen and random unseen pairs for 100 users with the saved embeddings, and add the pooled ROC AUC."""
    inputs = Inputs(spark, data_dir)
    pairs = materialize(inputs.embeddings.covering(seen_pairs(inputs.events)))
    scored = materialize(score_pairs(validation_pairs(pairs), inputs.embeddings))
    return scored.withColumn("auc", metrics.roc_auc(scored).select("auc").scalar())


def pooled_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's ROC AUC for seen versus unseen candidates, scored with the saved embeddings."""
    inputs = Inputs(spark, data_dir)
    seen = seen_pairs(inputs.events).withColumn("label", F.lit(1))
    pairs = (
        inputs.candidates.select("run_name", *PAIR_COLUMNS)
        .distinct()
        .join(seen, PAIR_COLUMNS, "left")
        .fillna(0, ["label"])
    )
    scored = score_pairs(pairs, inputs.embeddings).withColumn(
        "score", score_sort_key("score")
    )
    return metrics.roc_auc(scored, ["run_name"])


POOLED_AUC_SQL = f"""WITH {sql.EVENTS}, {sql.VECTORS},
scored AS (
    SELECT run_name, round({sql.DOT}, 9) AS score, target > 0 AS seen
    FROM ({sql.labelled_candidates_query("(SELECT DISTINCT run_name, cookie, node FROM candidate_lists)", "log")})
    JOIN users USING (cookie) JOIN nodes USING (node)
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_name ORDER BY score)
              + (count(*) OVER (PARTITION BY run_name, score) - 1) / 2 AS midrank
    FROM scored
)
SELECT run_name, count(*) FILTER (seen) AS n_positive, count(*) FILTER (NOT seen) AS n_negative,
       (sum(midrank) FILTER (seen) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM {_RUNS} LEFT JOIN ranked USING (run_name) GROUP BY run_name"""


def bce_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved embeddings' weighted logistic loss with in-batch negatives, per example and batch."""
    inputs = Inputs(spark, data_dir)
    return losses.bce_loss(with_batch(_examples(inputs)), inputs.embeddings)


def softmax_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved embeddings' in-batch softmax loss, per example and batch of about 4,096."""
    inputs = Inputs(spark, data_dir)
    return losses.softmax_loss(with_batch(_examples(inputs), 4_096), inputs.embeddings)


def als_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved embeddings' implicit-feedback ALS objective over all user-node combinations in the log."""
    inputs = Inputs(spark, data_dir)
    matrix = materialize(inputs.embeddings.covering(training_matrix(inputs.events)))
    return losses.als_objective(matrix, inputs.embeddings)


ALS_OBJECTIVE_SQL = f"""WITH {sql.EVENTS}, {sql.VECTORS},
pairs AS (
    SELECT cookie, node, sum(1 + 9 * is_contact) AS confidence
    FROM log SEMI JOIN users USING (cookie) SEMI JOIN nodes USING (node) GROUP BY ALL
),
active_users AS (SELECT * FROM users SEMI JOIN pairs USING (cookie)),
active_nodes AS (SELECT * FROM nodes SEMI JOIN pairs USING (node)),
lengths AS (
    SELECT coalesce(sum(list_dot_product(v, v)), 0) AS squared
    FROM (SELECT v FROM active_users UNION ALL SELECT v FROM active_nodes)
),
totals AS (
    SELECT count(DISTINCT cookie) AS n_cookies, count(DISTINCT node) AS n_nodes, count(confidence) AS n_pairs,
           coalesce(sum(coalesce(confidence * (1 - score) ** 2, score ** 2)), 0) AS squared_error,
           0.01 * (SELECT squared FROM lengths) AS penalty, sum(coalesce(confidence, 1)) AS mass
    FROM (SELECT cookie, node, {sql.DOT} AS score FROM active_users users, active_nodes nodes)
    LEFT JOIN pairs USING (cookie, node)
)
SELECT * EXCLUDE (mass), (squared_error + penalty) / mass AS loss FROM totals"""


def _examples(inputs: Inputs) -> DataFrame:
    return materialize(inputs.embeddings.covering(training_examples(inputs.events)))
