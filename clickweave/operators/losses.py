"""Loss functions evaluated on fixed embeddings, to compare runs without training."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.arrays import (
    from_matrix,
    rowwise_dot,
    sort_table,
    to_matrix,
    normalize_rows,
)
from clickweave.functions.columns import PAIR_COLUMNS, VECTOR_WIDTH
from clickweave.functions.losses import exponentiate, sample_negative_scores, softplus
from clickweave.operators.batches import IN_BATCH_NEGATIVES, NEGATIVE_WEIGHT
from clickweave.operators.embeddings import Embeddings, gram_matrix, score_pairs
from clickweave.session import run_concurrently, get_compute_parallelism

ALS_REGULARIZATION = 0.01
TEMPERATURE = 0.05


def bce_loss(
    batched: DataFrame,
    embeddings: Embeddings,
    k: int = IN_BATCH_NEGATIVES,
    negative_weight: float = NEGATIVE_WEIGHT,
    seed: int = 0,
) -> DataFrame:
    """Compute weighted binary cross-entropy per example and per batch, using ``k`` in-batch negatives.

    ``batched`` has columns ``(cookie, node, weight, batch)``. The batch loss is the mean positive loss plus
    ``negative_weight`` times the mean negative loss.
    """

    def compute_loss(batch: pa.Table) -> pa.Table:
        rng = np.random.default_rng([seed, batch["batch"][0].as_py()])
        batch = sort_table(batch, *PAIR_COLUMNS)
        users = to_matrix(batch["user_vector"])
        nodes = to_matrix(batch["node_vector"])
        sampled_idx, scores = sample_negative_scores(users, nodes, k, rng)
        negative_idx = sampled_idx[np.nonzero(scores > -np.inf)[1]].reshape(
            batch.num_rows, len(sampled_idx) - 1
        )
        positive_loss = (
            np.asarray(batch["weight"]) * softplus(-rowwise_dot(users, nodes))[0]
        )
        negative_loss = softplus(scores)[0].sum(axis=1) / max(len(sampled_idx) - 1, 1)
        return _build_loss_table(
            batch,
            positive_loss.mean() + negative_weight * negative_loss.mean(),
            negatives=from_matrix(np.asarray(batch["node"])[negative_idx], np.int64),
            positive_loss=positive_loss,
            negative_loss=negative_loss,
        )

    loss_schema = "negatives array<bigint>, positive_loss double, negative_loss double"
    return _apply_per_batch(batched, embeddings, compute_loss, loss_schema)


def softmax_loss(
    batched: DataFrame, embeddings: Embeddings, temperature: float = TEMPERATURE
) -> DataFrame:
    """Compute in-batch softmax cross-entropy per example, using cosine similarity / temperature as logits."""

    def compute_loss(batch: pa.Table) -> pa.Table:
        batch = sort_table(batch, *PAIR_COLUMNS)
        _, first_user_rows, user_idx = np.unique(
            batch["cookie"], return_index=True, return_inverse=True
        )
        _, first_node_rows, node_idx = np.unique(
            batch["node"], return_index=True, return_inverse=True
        )
        users = normalize_rows(to_matrix(batch["user_vector"].take(first_user_rows)))[0]
        nodes = normalize_rows(to_matrix(batch["node_vector"].take(first_node_rows)))[0]
        logits = users / temperature @ nodes.T
        positive_logits = logits[user_idx, node_idx]
        max_logits = exponentiate(logits)
        loss = (
            max_logits[user_idx]
            - positive_logits
            + np.log(logits @ np.bincount(node_idx))[user_idx]
        )
        return _build_loss_table(batch, loss.mean(), logit=positive_logits, loss=loss)

    return _apply_per_batch(
        batched, embeddings, compute_loss, "logit double, loss double"
    )


def als_objective(
    interactions: DataFrame,
    embeddings: Embeddings,
    width: int = VECTOR_WIDTH,
    regularization: float = ALS_REGULARIZATION,
) -> DataFrame:
    """Compute the implicit-feedback ALS objective over all combinations of the users and nodes in ``interactions``.

    Observed pairs have preference 1 and confidence ``weight``; unobserved pairs have preference 0 and
    confidence 1. The sum of all squared scores is derived from two Gram matrices, so only observed pairs
    are scored. Every interaction must have both a user and a node embedding.
    """
    active = embeddings.restricted_to(interactions)
    (user_gram, n_cookies), (node_gram, n_nodes) = run_concurrently(
        interactions.sparkSession,
        lambda: gram_matrix(active.users, width),
        lambda: gram_matrix(active.nodes, width),
    )
    weight, score = F.col("weight"), F.col("score")
    observed_correction = F.coalesce(
        F.sum(weight * (1 - score) ** 2 - score**2), F.lit(0.0)
    )
    squared_error = observed_correction + float((user_gram * node_gram).sum())
    penalty = F.lit(regularization * float(user_gram.trace() + node_gram.trace()))
    return score_pairs(interactions, embeddings).agg(
        F.lit(n_cookies).cast("long").alias("n_cookies"),
        F.lit(n_nodes).cast("long").alias("n_nodes"),
        F.count("*").alias("n_pairs"),
        squared_error.alias("squared_error"),
        penalty.alias("penalty"),
        F.try_divide(
            squared_error + penalty, F.sum(weight - 1) + float(n_cookies * n_nodes)
        ).alias("loss"),
    )


def _apply_per_batch(
    batched: DataFrame, embeddings: Embeddings, loss_fn, loss_schema: str
) -> DataFrame:
    dtypes = dict(batched.dtypes)
    key_schema = ", ".join(f"{key} {dtypes[key]}" for key in (*PAIR_COLUMNS, "batch"))
    examples = embeddings.attach(batched).repartition(
        get_compute_parallelism(batched.sparkSession), "batch"
    )
    return examples.groupBy("batch").applyInArrow(
        loss_fn, f"{key_schema}, {loss_schema}, batch_loss double"
    )


def _build_loss_table(batch: pa.Table, batch_loss: float, **columns) -> pa.Table:
    key_columns = {key: batch[key] for key in (*PAIR_COLUMNS, "batch")}
    return pa.table(
        {**key_columns, **columns, "batch_loss": np.full(batch.num_rows, batch_loss)}
    )
