"""Item-based collaborative filtering: node-to-node cosine similarity and k-NN scoring."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.arrays import rank_within_groups, to_matrix
from clickweave.functions.columns import PAIR_COLUMNS, score_sort_key, norm
from clickweave.operators.lists import LIST_SIZE, top_n_per_group
from clickweave.operators.products import Tiling, top_products
from clickweave.operators.retrieval import nearest_nodes
from clickweave.operators.skew import lookup_join
from clickweave.sources.scratch import materialize, materialize_all

NEIGHBOURS = 40
WEIGHTINGS = ("tfidf", "cosine")

# Users with more nodes than this may be treated as heavy users, who take a faster path with identical results.
HEAVY_USER_THRESHOLD = 4_000
# Each heavy user is one column of a dense matrix. About this many dense operations cost as much as one sparse product.
_DENSE_SPEEDUP = 64
_MAX_DENSE_COLUMNS = 1_024


def tfidf_weights(interactions: DataFrame) -> DataFrame:
    """Compute TF-IDF with nodes as documents and users as terms, L2-normalized per node.

    A pair's raw value is ``sqrt(weight) * idf``, with ``idf = ln(total nodes / (1 + the user's node count))``.
    """
    entries = _normalized_entries(interactions, "tfidf")
    return entries.select(*PAIR_COLUMNS, "weight", "idf", F.col("value").alias("tfidf"))


def item_neighbours(
    interactions: DataFrame,
    k: int = NEIGHBOURS,
    weighting: str = "tfidf",
    *,
    tiling: Tiling = Tiling(),
    giant_history: int = HEAVY_USER_THRESHOLD,
) -> DataFrame:
    """Return each node's ``k`` most cosine-similar nodes among those that share a user with it, including itself.

    The result is exact: no user history is truncated. ``weighting`` is 'tfidf', which down-weights very
    active users, or 'cosine', which uses the raw weights. Weights must be positive, and ``interactions``
    is read more than once.
    """
    entries = materialize(
        _normalized_entries(interactions, weighting).select(
            *PAIR_COLUMNS, "weight", "value", "degree"
        )
    )
    degree_threshold = min(giant_history, tiling.max_stripe_columns)
    high_degree_users = (
        entries.where(f"degree > {degree_threshold}")
        .select("cookie", "degree")
        .distinct()
    )
    top_users = high_degree_users.orderBy(F.desc("degree"), "cookie").take(
        _MAX_DENSE_COLUMNS + 1
    )
    degrees, n_heavy_users = [
        user.degree
        for user in top_users[:_MAX_DENSE_COLUMNS]
        if user.degree > giant_history
    ], 0
    if degrees:
        n_products, n_nodes = entries.agg(
            F.sum(F.col("degree").cast("double")), F.count_distinct("node")
        ).first()
        n_heavy_users = int(
            estimate_similarity_costs(degrees, n_products, n_nodes).argmin()
        )
    max_degree = max(
        (user.degree for user in top_users[n_heavy_users:]), default=degree_threshold
    )
    if not n_heavy_users:
        return _similarities(entries, entries, k, max_degree, tiling)
    return _similarities_with_heavy_users(
        entries,
        [user.cookie for user in top_users[:n_heavy_users]],
        k,
        max_degree,
        tiling,
    )


def estimate_similarity_costs(
    degrees: Sequence[int], n_products: float, n_nodes: int
) -> np.ndarray:
    """Estimate the worst-case cost, in sparse products, of treating the first 0, 1, 2, ... users as heavy users."""
    history_sizes = np.array([0, *degrees], np.float64)
    dense_overhead = np.arange(len(history_sizes)) / _DENSE_SPEEDUP
    sparse_cost = (n_products - np.cumsum(history_sizes**2)) * (1 + dense_overhead)
    return (
        sparse_cost
        + np.minimum(np.cumsum(history_sizes), n_nodes) ** 2
        * (1 + dense_overhead)
        / _DENSE_SPEEDUP
    )


def approx_item_neighbours(
    interactions: DataFrame,
    k: int = NEIGHBOURS,
    leading: int = 96,
    tolerance: float = 0.05,
    min_saving: float = 0.5,
) -> DataFrame:
    """Approximate TF-IDF ``item_neighbours`` at a cost that is linear, not quadratic, in each user's history length.

    Each user contributes only their top ``leading`` nodes, by absolute TF-IDF value, as candidate neighbours. A pair's
    similarity therefore omits the users whose entry for the neighbour was truncated. By Cauchy-Schwarz, the error is
    at most the norm of the neighbour's truncated entries times the norm of the node's entries from long histories.
    Only pairs whose bound exceeds ``tolerance`` are corrected, so no similarity is underestimated by more than that.

    Truncation and correction need extra shuffles, so histories are truncated only if that saves more than the fraction
    ``min_saving`` of all products. Otherwise full histories are used, which is exact and stays within a factor of
    ``1 / (1 - min_saving)`` of the same linear bound.
    """
    if not 0 <= min_saving < 1:
        raise ValueError("min_saving must be from 0 to below 1")
    entries = materialize(
        _normalized_entries(interactions, "tfidf").select(
            *PAIR_COLUMNS, "value", "degree"
        )
    )
    stat_exprs = (
        "sum(double(degree))",
        f"sum(double(least(degree, {leading})))",
        "max(degree)",
    )
    full_cost, truncated_cost, max_degree = (
        stat or 0 for stat in entries.selectExpr(*stat_exprs).first()
    )
    if truncated_cost >= (1 - min_saving) * full_cost:
        return _similarities(entries, entries, k, max_degree, Tiling())
    return _similarities_by_leaders(entries, k, leading, tolerance)


def knn_scores(
    users: DataFrame,
    interactions: DataFrame,
    neighbours: DataFrame,
    n: int = LIST_SIZE,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Return each user's top ``n`` unseen nodes, scored by the sum of weight times similarity over their history.

    ``neighbours`` is read more than once.
    """
    width = (neighbours.agg(F.max("rank")).first()[0] or 0) + 1
    history = lookup_join(
        interactions, users.select("cookie").distinct(), "cookie", "left_semi"
    )
    history = materialize(
        history.selectExpr(
            "cookie AS row", "node AS link", "weight AS value", f"{width} AS width"
        )
    )
    similarities = neighbours.selectExpr(
        "node AS link", "neighbour AS column", "similarity AS value"
    )
    return top_products(history, similarities, n, width, tiling, skip_links=True).toDF(
        "cookie", "rank", "node", "score"
    )


def _normalized_entries(interactions: DataFrame, weighting: str) -> DataFrame:
    """Return matrix entries with ``value`` L2-normalized per node and the user's node count as ``degree``."""
    if weighting not in WEIGHTINGS:
        raise ValueError(f"unknown weighting {weighting!r}; choose from {WEIGHTINGS}")
    degrees = interactions.groupBy("cookie").agg(F.count("*").alias("degree"))
    raw_value = F.col("weight")
    if weighting == "tfidf":
        n_nodes = interactions.agg(F.count_distinct("node")).scalar()
        degrees = degrees.withColumn("idf", F.log(n_nodes / (F.col("degree") + 1)))
        raw_value = F.expr("sqrt(weight) * idf")
    entries = lookup_join(interactions, degrees, "cookie").withColumn("raw", raw_value)
    norms = entries.groupBy("node").agg(F.expr("sqrt(sum(raw * raw)) AS length"))
    return lookup_join(entries, norms, "node").selectExpr(
        "*", "coalesce(try_divide(raw, length), 0) AS value"
    )


def _similarities(
    entries: DataFrame, partners: DataFrame, k: int, max_partners: int, tiling: Tiling
) -> DataFrame:
    """Find the top ``k`` neighbours for ``entries`` in ``partners``, which has at most ``max_partners`` rows per user."""
    value_columns = [name for name in ("value", "dense") if name in entries.columns]
    left = entries.selectExpr(
        "node AS row",
        "cookie AS link",
        *value_columns,
        f"least(degree, {max_partners}) AS width",
    )
    right = partners.selectExpr("cookie AS link", "node AS column", *value_columns)
    return top_products(left, right, k, max_partners, tiling).toDF(
        "node", "rank", "neighbour", "similarity"
    )


def _similarities_by_leaders(
    entries: DataFrame, k: int, leading: int, tolerance: float
) -> DataFrame:
    """Find neighbours among each user's top ``leading`` nodes, correcting pairs whose error may exceed ``tolerance``."""
    long_histories = entries.where(f"degree > {leading}")
    top_entries = materialize(
        top_n_per_group(
            long_histories, leading, ["cookie"], [F.abs("value").desc(), "node"]
        ).drop("rank")
    )
    tail_entries = long_histories.join(
        top_entries, PAIR_COLUMNS, "left_anti"
    ).selectExpr("cookie", "node AS neighbour", "value AS other")
    squared_values = long_histories.selectExpr(
        "node", "value * value AS long", "value * value AS unproposed"
    ).unionByName(
        top_entries.selectExpr("node", "0D AS long", "-value * value AS unproposed")
    )
    candidates, squared_norms = materialize_all(
        _similarities(
            entries,
            entries.where(f"degree <= {leading}").unionByName(top_entries),
            k,
            leading,
            Tiling(),
        ),
        squared_values.groupBy("node").agg(
            F.sum("long").alias("long"), F.sum("unproposed").alias("unproposed")
        ),
    )

    squared_tolerance = tolerance**2
    cells = candidates.drop("rank").unionByName(
        squared_norms.selectExpr(
            "node", "node AS neighbour", "unproposed AS similarity"
        )
    )
    high_residual_nodes = squared_norms.where(
        f"unproposed > {squared_tolerance}"
    ).selectExpr("node AS neighbour", "unproposed")
    if high_residual_nodes.isEmpty():
        return _top_k_neighbours(cells, F.sum("similarity"), k)

    pairs_to_correct = lookup_join(
        candidates.where("node != neighbour"), high_residual_nodes, "neighbour"
    )
    pairs_to_correct = pairs_to_correct.join(
        squared_norms.select("node", "long"), "node"
    ).where(f"long * unproposed > {squared_tolerance}")
    neighbours_to_correct = pairs_to_correct.groupBy("node").agg(
        F.collect_list("neighbour").alias("neighbours")
    )
    corrections = (
        lookup_join(long_histories, neighbours_to_correct, "node")
        .withColumn("neighbour", F.explode("neighbours"))
        .join(tail_entries, ["cookie", "neighbour"])
        .selectExpr("node", "neighbour", "value * other AS similarity")
    )
    return _top_k_neighbours(cells.unionByName(corrections), F.sum("similarity"), k)


def _similarities_with_heavy_users(
    entries: DataFrame, heavy_users: Sequence, k: int, max_degree: int, tiling: Tiling
) -> DataFrame:
    """Compute exact neighbours without enumerating all node pairs in heavy users' histories.

    Each node's heavy-user values form a dense vector. For pairs that share a regular user, the inner product of
    these vectors is added to the sparse sum. For pairs that share only heavy users, it is the entire similarity,
    which is therefore bounded by the product of the two norms. Nodes whose ``k`` neighbours already exceed that
    bound need no further search. The others search the candidates by blocked matrix multiplication.
    """
    is_heavy_user = F.col("cookie").isin(heavy_users)
    heavy_entries = entries.where(is_heavy_user)
    entries_by_user = F.map_from_entries(
        F.collect_list(F.struct("cookie", F.struct("value", "weight")))
    )
    pivoted = heavy_entries.groupBy("node").agg(entries_by_user.alias("held"))
    pivoted = pivoted.withColumn(
        "held",
        F.transform(F.lit(list(heavy_users)), lambda cookie: F.col("held")[cookie]),
    )
    node_vectors = materialize(
        pivoted.selectExpr(
            "node",
            "transform(held, entry -> coalesce(entry.value, 0D)) AS dense",
            "transform(held, entry -> coalesce(double(entry.weight), 0D)) AS weights",
        ).withColumn("length", norm("dense"))
    )
    regular_entries = lookup_join(
        entries.where(~is_heavy_user),
        node_vectors.select("node", "dense"),
        "node",
        "left",
    )
    regular_entries = materialize(
        regular_entries.withColumn(
            "dense", F.coalesce("dense", F.lit([0.0] * len(heavy_users)))
        )
    )
    regular_neighbours = _similarities(
        regular_entries,
        regular_entries,
        k,
        max_degree,
        tiling.for_dense(len(heavy_users)),
    )
    regular_neighbours, candidates = materialize_all(
        regular_neighbours, _heavy_user_candidates(node_vectors, k)
    )

    thresholds = regular_neighbours.where(f"rank = {k}").selectExpr(
        "node", "similarity AS floor"
    )
    upper_bound = F.col("length") * node_vectors.agg(F.max("length")).first()[0]
    queries = node_vectors.join(thresholds, "node", "left").where(
        F.isnull("floor") | (upper_bound + 1e-9 >= F.col("floor"))
    )
    queries = queries.selectExpr("node AS cookie", "dense AS embedding")
    dense_neighbours = nearest_nodes(
        queries, candidates.toDF("node", "embedding"), k
    ).toDF(*regular_neighbours.columns)
    # A zero inner product does not show whether two nodes share a heavy user. Among those that do, only that
    # user's k smallest node ids can win the tie-break.
    smallest_ids = top_n_per_group(heavy_entries, k, ["cookie"], ["node"]).drop("rank")
    ties = _similarities(heavy_entries, smallest_ids, k, k, tiling)
    return _top_k_neighbours(
        regular_neighbours.unionByName(
            dense_neighbours.where("similarity > 0")
        ).unionByName(ties),
        F.max("similarity"),
        k,
    )


def _heavy_user_candidates(node_vectors: DataFrame, k: int) -> DataFrame:
    """Return the nodes that could be a top-``k`` neighbour through heavy users alone.

    Nodes with proportional heavy-user weights have parallel vectors, so every query ranks them by descending
    norm, with ties broken by the smaller id. A node is pruned once ``k`` such nodes dominate it on both criteria,
    which leaves about ``k * log(n)`` of n. Each partition is pruned locally first to reduce the shuffle.
    """

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*buffered, batch])
            group_ids = np.cumsum(
                np.diff(to_matrix(rows["mix"]), axis=0, prepend=np.nan).any(axis=1)
            )
            is_candidate = _top_k_candidate_mask(group_ids, np.asarray(rows["node"]), k)
            yield rows.filter(is_candidate & (group_ids < group_ids[-1]))
            buffered = [rows.filter(is_candidate & (group_ids == group_ids[-1]))]
        yield from buffered

    def prune_partitions(nodes: DataFrame) -> DataFrame:
        return nodes.sortWithinPartitions("mix", F.desc("length"), "node").mapInArrow(
            prune_batches, nodes.schema
        )

    nodes = node_vectors.selectExpr(
        "node",
        "dense",
        "length",
        "transform(weights, w -> w / array_max(weights)) AS mix",
    )
    return prune_partitions(prune_partitions(nodes).repartition("mix")).select(
        "node", "dense"
    )


def _top_k_candidate_mask(group_ids: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return a mask that excludes rows known to follow ``k`` smaller ids in their run of ``group_ids``.

    Each run is split into buckets of ``k``, ``2k``, ``4k``, ... rows, and each row is compared with the ``k``-th
    smallest id of the previous bucket.
    """
    level = np.log2((rank_within_groups(group_ids) - 1) // k + 1).astype(np.int64)
    buckets = np.cumsum(np.diff(group_ids * 64 + level, prepend=-1) != 0)
    order = np.lexsort((ids, buckets))
    kth_indices = order[rank_within_groups(buckets) == k]
    thresholds = np.zeros(buckets[-1] + 1, ids.dtype)
    thresholds[buckets[kth_indices]] = ids[kth_indices]
    return (level == 0) | (ids < thresholds[buckets - 1])


def _top_k_neighbours(cells: DataFrame, similarity: Column, k: int) -> DataFrame:
    aggregated = cells.groupBy("node", "neighbour").agg(similarity.alias("similarity"))
    ranked = top_n_per_group(
        aggregated, k, ["node"], [score_sort_key("similarity").desc(), "neighbour"]
    )
    return ranked.select("node", "rank", "neighbour", "similarity")
