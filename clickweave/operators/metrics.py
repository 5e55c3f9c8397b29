"""Offline evaluation metrics: recall (overall and by popularity bucket) and ROC AUC."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from clickweave.functions.columns import PAIR_COLUMNS
from clickweave.operators.lists import (
    LIST_SIZE,
    deduplicate_candidates,
    replicate_per_run,
)
from clickweave.operators.ordering import with_exclusive_prefix_sum
from clickweave.operators.popularity import BUCKETS
from clickweave.operators.skew import lookup_join


def recall_at_k(
    truth: DataFrame,
    predictions: DataFrame,
    ks: Sequence[int] = (LIST_SIZE,),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute macro-averaged recall@k for each cutoff in ``ks`` and each ``by`` group.

    Per-user recall is averaged over all users in the ground truth. The denominator is not
    capped at k, users without predictions score 0 and duplicate predictions count once.
    """
    truth_counts = truth.groupBy("cookie").agg(F.count("*").alias("n_truth"))
    weights = lookup_join(truth, truth_counts, "cookie").select(
        *PAIR_COLUMNS, (1 / F.col("n_truth")).alias("credit")
    )
    cutoff_metrics = []
    for k in ks:
        hit_weight = F.when(F.col("rank") <= k, F.col("credit"))
        total = F.coalesce(F.sum(hit_weight), F.lit(0.0))
        cutoff_metrics.append(
            F.struct(
                F.lit(k).alias("k"),
                F.count(hit_weight).alias("n_hits"),
                total.alias("earned"),
            )
        )
    return (
        _group_by_truth_pair(predictions, weights, "credit", by)
        .agg(F.min("rank").alias("rank"))
        .groupBy(*by)
        .agg(F.array(*cutoff_metrics).alias("cuts"))
        .select(*by, F.inline("cuts"))
        .withColumn("n_cookies", truth_counts.agg(F.count("*")).scalar())
        .select(
            *by,
            "k",
            "n_cookies",
            "n_hits",
            F.try_divide("earned", "n_cookies").alias("recall"),
        )
    )


def hit_table(
    truth: DataFrame, predictions: DataFrame, buckets: DataFrame
) -> DataFrame:
    """Return each ground-truth pair with its hit flag ``pred``, maximum score, node frequency and bucket.

    Predictions count at any rank. If they have a ``run_name`` column, the pairs are replicated per run.
    """
    pairs = lookup_join(truth, buckets.select("node", "freq", "bucket"), "node", "left")
    by = ["cookie"]
    if "run_name" in predictions.columns:
        pairs = replicate_per_run(pairs, predictions)
        by = ["run_name", "cookie"]
    predicted = deduplicate_candidates(predictions, by).withColumn("pred", F.lit(1))
    joined = pairs.join(predicted, [*by, "node"], "left").fillna(0, ["pred"])
    return joined.select(*by, "node", "pred", "score", "freq", "bucket")


def bucket_recall(
    truth: DataFrame, predictions: DataFrame, buckets: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute micro-averaged recall per popularity bucket and ``by`` group; null for buckets without ground truth."""
    bucketed = lookup_join(truth, buckets.select("node", "bucket"), "node")
    bucket_counts = F.array(*(F.count_if(F.col("bucket") == name) for name in BUCKETS))
    hits = (
        _group_by_truth_pair(predictions, bucketed, "bucket", by)
        .count()
        .groupBy(*by)
        .agg(bucket_counts.alias("n_hits"))
    )
    return (
        hits.withColumns(
            {
                "bucket": F.lit(list(BUCKETS)),
                "n_truth": bucketed.agg(bucket_counts).scalar(),
            }
        )
        .select(*by, F.inline(F.arrays_zip("bucket", "n_truth", "n_hits")))
        .withColumn("recall", F.try_divide("n_hits", "n_truth"))
    )


def bucket_volume(train: DataFrame, truth: DataFrame, buckets: DataFrame) -> DataFrame:
    """Count nodes, training events and ground-truth pairs, and sum ``freq``, per popularity bucket."""
    nodes = buckets.withColumn("n_nodes", F.lit(1))
    for name, df in (("n_train", train), ("n_eval", truth)):
        nodes = nodes.join(
            df.groupBy("node").agg(F.count("*").alias(name)), "node", "left"
        )
    summaries = [
        F.struct(
            F.lit(name).alias("bucket"),
            *(
                F.coalesce(
                    F.sum(F.when(F.col("bucket") == name, F.col(metric))), F.lit(0)
                ).alias(metric)
                for metric in ("n_nodes", "n_train", "n_eval", "freq")
            ),
        )
        for name in BUCKETS
    ]
    return nodes.agg(F.array(*summaries).alias("summaries")).select(
        F.inline("summaries")
    )


def roc_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC of ``score`` against a 0/1 ``label``, pooled within each ``by`` group.

    Ties count as 0.5, null scores are ignored, and the result is null unless both classes are present.
    A prefix sum counts the negatives scored below each positive, avoiding a pairwise join.
    """
    has_score = F.isnotnull("score")
    score_counts = scored.groupBy(*by, "score").agg(
        F.count_if(has_score & (F.col("label") == 1)).alias("positives"),
        F.count_if(has_score & (F.col("label") == 0)).alias("negatives"),
    )
    score_counts = with_exclusive_prefix_sum(
        score_counts, [*by, "score"], "negatives", "below"
    )
    n_positive, n_negative = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("positives", "negatives")
    )
    raw_u_statistic = F.sum(
        F.col("positives") * (F.col("below") + F.col("negatives") / 2)
    )
    # The prefix sum spans all groups, so subtract the offset contributed by preceding groups.
    u_statistic = raw_u_statistic - n_positive.cast("double") * F.min("below")
    return score_counts.groupBy(*by).agg(
        n_positive.alias("n_positive"),
        n_negative.alias("n_negative"),
        F.try_divide(u_statistic, n_positive.cast("double") * n_negative).alias("auc"),
    )


def _group_by_truth_pair(
    predictions: DataFrame, truth: DataFrame, value_column: str, by: Sequence[str]
) -> GroupedData:
    """Group predictions by matching ground-truth pair. Unmatched rows form one group with a null ``value_column``."""
    hit_keys = (
        F.when(F.isnotnull(value_column), F.col(key)).alias(f"hit_{key}")
        for key in PAIR_COLUMNS
    )
    return predictions.join(truth, PAIR_COLUMNS, "left").groupBy(
        *by, *hit_keys, value_column
    )
