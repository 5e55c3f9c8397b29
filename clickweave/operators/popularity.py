"""Node popularity by event count, interaction weight and distinct users."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.operators.ordering import with_row_number
from clickweave.operators.skew import MAX_BROADCAST_ROWS, bounded_join

POOL_SIZE = 1_000
TOP_NODES = 40_000

BUCKETS = ("high", "medium", "low")

# Nodes at or above these quantiles of reach are 'high' and 'medium': the top 10% and the top 30%.
BUCKET_QUANTILES = (0.9, 0.7)


def rank_nodes(totals: DataFrame, metric: str, n: int | None = None) -> DataFrame:
    """Add ``rank`` by descending ``metric``, breaking ties by the smaller node id, and keep the top ``n``."""
    order_by = [F.desc(metric), F.asc("node")]
    if n is None or n > MAX_BROADCAST_ROWS:
        ranked = with_row_number(
            totals.select("node", metric), order_by, "rank", start=1
        )
        return ranked if n is None else ranked.where(F.col("rank") <= n)
    entry = F.struct((-F.col(metric)).alias("order"), "node", metric)
    top_nodes = (
        totals.orderBy(*order_by)
        .limit(n)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    exploded = top_nodes.select(F.posexplode("entries").alias("place", "entry"))
    return exploded.select(
        "entry.node", f"entry.{metric}", (F.col("place") + 1).alias("rank")
    )


def popular_nodes(
    events: DataFrame, n: int = POOL_SIZE, count: str | None = None
) -> DataFrame:
    """Return the ``n`` nodes with the most events. ``count`` names a column of pre-aggregated event counts."""
    totals = events.groupBy("node").agg(
        (F.sum(count) if count else F.count("*")).alias("n_events")
    )
    return rank_nodes(totals, "n_events", n).select(
        F.col("rank").cast("int"), "node", "n_events"
    )


def keep_top_nodes(
    df: DataFrame,
    n: int = TOP_NODES,
    count: str | None = None,
    ranked_by: DataFrame | None = None,
) -> DataFrame:
    """Filter ``df`` to the ``n`` most popular nodes and add their ``node_rank``.

    Popularity is computed from ``ranked_by`` if given, otherwise from ``df``.
    """
    top_nodes = popular_nodes(df if ranked_by is None else ranked_by, n, count)
    top_nodes = top_nodes.select("node", F.col("rank").alias("node_rank"))
    return bounded_join(df, top_nodes, n, "node").select(*df.columns, "node_rank")


def node_weights(interactions: DataFrame) -> DataFrame:
    """Sum each node's interaction weights as ``total_weight``."""
    return interactions.groupBy("node").agg(F.sum("weight").alias("total_weight"))


def weighted_popular_nodes(interactions: DataFrame) -> DataFrame:
    """Rank all nodes by total interaction weight."""
    return rank_nodes(node_weights(interactions), "total_weight")


def node_reach(events: DataFrame) -> DataFrame:
    """Count each node's distinct users as ``freq``."""
    return events.groupBy("node").agg(F.count_distinct("cookie").alias("freq"))


def popularity_buckets(events: DataFrame) -> DataFrame:
    """Bucket each node as 'high', 'medium' or 'low' by reach. Nodes with equal reach share a bucket."""
    # The exact quantile keeps one counter per distinct reach value, and p user-node pairs yield fewer than sqrt(2p).
    thresholds = [
        F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY freq)")
        for q in BUCKET_QUANTILES
    ]
    return _assign_buckets(node_reach(events), thresholds)


def approx_popularity_buckets(events: DataFrame, sketch_bits: int = 12) -> DataFrame:
    """Approximate ``popularity_buckets`` with HyperLogLog sketches to avoid shuffling user-node pairs.

    Reach has a relative standard error of about ``1.04 / sqrt(2 ** sketch_bits)``, and is nearly exact
    for rare nodes, whose sketches stay sparse.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("cookie", sketch_bits))
    reach = events.groupBy("node").agg(F.greatest(estimate, F.lit(1)).alias("freq"))
    return _assign_buckets(
        reach,
        [F.percentile_approx("freq", q, accuracy=1_000) for q in BUCKET_QUANTILES],
    )


def _assign_buckets(reach: DataFrame, thresholds: list[Column]) -> DataFrame:
    high_threshold, medium_threshold = (
        threshold.cast("long") for threshold in thresholds
    )
    bounds = reach.agg(
        F.struct(
            high_threshold.alias("high_from"), medium_threshold.alias("medium_from")
        )
    )
    high, medium, low = BUCKETS
    bucket = (
        F.when(F.col("freq") >= F.col("bounds.high_from"), high)
        .when(F.col("freq") >= F.col("bounds.medium_from"), medium)
        .otherwise(low)
    )
    return reach.withColumn("bounds", bounds.scalar()).select(
        "node", "freq", bucket.alias("bucket"), "bounds.*"
    )
