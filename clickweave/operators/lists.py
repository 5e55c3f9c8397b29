"""Top-N selection, deduplication and padding of ranked recommendation lists."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.columns import PAIR_COLUMNS, score_sort_key, nan_to_null
from clickweave.operators.indexing import IdIndex
from clickweave.operators.popularity import POOL_SIZE, rank_nodes
from clickweave.operators.skew import bounded_join, expand_range

LIST_SIZE = 40
MAX_INLINE_RUNS = 1_000


def top_n_per_group(
    df: DataFrame, n: int, by: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based ``rank``.

    Spark applies the limit in each task before the shuffle, so even a skewed group shuffles few rows.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= n)


def top_n_by_score(scored: DataFrame, n: int = LIST_SIZE) -> DataFrame:
    """Return each user's top ``n`` nodes by computed score, compared to nine decimal places."""
    top_n = top_n_per_group(
        scored, n, ["cookie"], [score_sort_key("score").desc(), "node"]
    )
    return top_n.select("cookie", "rank", "node", "score")


def deduplicate_candidates(
    candidates: DataFrame, by: Sequence[str] = ("cookie",)
) -> DataFrame:
    """Keep one row per list and node with its maximum score, or null if all its scores are null or NaN."""
    return candidates.groupBy(*by, "node").agg(
        F.max(nan_to_null("score")).alias("score")
    )


def top_n_per_user(
    candidates: DataFrame, n: int = LIST_SIZE, by: Sequence[str] = ("cookie",)
) -> DataFrame:
    """Return the top ``n`` distinct nodes per list by score, with null scores last."""
    top_n = top_n_per_group(
        deduplicate_candidates(candidates, by),
        n,
        by,
        [F.desc_nulls_last("score"), "node"],
    )
    return top_n.select(*by, "rank", "node", "score")


def delivered_lists(
    candidates: DataFrame, n: int, seen: DataFrame | None = None
) -> DataFrame:
    """Return the first ``n`` distinct nodes per run and user in slot order, after excluding ``seen`` pairs."""
    by = ["run_name", "cookie"]
    deduped = candidates.groupBy(*by, "node").agg(
        F.min("slot").alias("slot"), F.max(nan_to_null("score")).alias("score")
    )
    if seen is not None:
        deduped = deduped.join(seen, PAIR_COLUMNS, "left_anti")
    return top_n_per_group(deduped, n, by, ["slot", "node"]).select(
        *by, "rank", "node", "score"
    )


def replicate_per_run(
    df: DataFrame, candidates: DataFrame, max_inline: int = MAX_INLINE_RUNS
) -> DataFrame:
    """Replicate ``df`` for each ``run_name`` in ``candidates``.

    Explodes an array literal for up to ``max_inline`` runs, and otherwise joins on a run index.
    """
    run_names = [
        row.run_name
        for row in candidates.select("run_name").distinct().take(max_inline + 1)
    ]
    if len(run_names) <= max_inline:
        return df.select(
            F.explode(F.lit(sorted(run_names)).cast("array<string>")).alias("run_name"),
            "*",
        )
    index = IdIndex.build(candidates, "run_name")
    replicated = expand_range(df, F.lit(0), F.lit(index.size() - 1), index.column)
    return index.decode(replicated).select("run_name", *df.columns)


def union_with_source(source_column: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, prepending ``source_column`` with the name of each row's source table."""
    tagged = (
        df.select(F.lit(name).alias(source_column), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, tagged)


def assign_global_list(users: DataFrame, ranked: DataFrame, n: int) -> DataFrame:
    """Assign the top ``n`` rows of a global ``(rank, node, score)`` list to every user."""
    entries = ranked.where(F.col("rank") <= n).agg(
        F.collect_list(F.struct("rank", "node", "score"))
    )
    return users.withColumn("entries", entries.scalar()).select(
        "cookie", F.inline("entries")
    )


def pad_lists(
    requests: DataFrame,
    ranked: DataFrame,
    pool: DataFrame,
    seen: DataFrame,
    n: int = LIST_SIZE,
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Pad each requested list to ``n`` nodes from the top ``pool_size`` nodes of a ranked fallback pool.

    ``requests`` holds the distinct list keys, including ``cookie``, and ``ranked`` the existing recommendations.
    Padding excludes seen and already recommended nodes, has score 0 and ranks last, even after negative scores.
    A list stays short if the pool is exhausted. Array sizes are bounded by ``n + pool_size``.
    """
    keys = requests.columns
    entries = (
        ranked.where(f"rank <= {n}")
        .groupBy(*keys)
        .agg(_collect_sorted_by_rank("node", "score").alias("entries"))
    )
    pool_nodes = pool.where(f"rank <= {pool_size}").select("node")
    seen_in_pool = bounded_join(seen, pool_nodes, pool_size, "node", "left_semi")
    lists = (
        requests.join(entries, keys, "left")
        .join(
            seen_in_pool.groupBy("cookie").agg(F.collect_set("node").alias("seen")),
            "cookie",
            "left",
        )
        .selectExpr(
            *keys,
            "nvl(entries.node, array()) AS nodes",
            "nvl(entries.score, array()) AS scores",
            "seen",
        )
    )
    return pad_array_lists(lists, pool, n, pool_size)


def pad_array_lists(
    lists: DataFrame, pool: DataFrame, n: int = LIST_SIZE, pool_size: int = POOL_SIZE
) -> DataFrame:
    """Pad lists stored as ``nodes``, ``scores`` and ``seen`` arrays, like ``pad_lists`` but without a shuffle."""
    keys = [
        column for column in lists.columns if column not in ("nodes", "scores", "seen")
    ]
    sorted_pool = pool.where(f"rank <= {pool_size}").agg(
        _collect_sorted_by_rank("node")["node"]
    )
    lists = lists.withColumns(
        {"pool": sorted_pool.scalar(), "seen": F.expr("nvl(seen, array())")}
    )
    padding_expr = f"slice(array_except(slice(pool, 1, {n} + size(seen)), concat(nodes, seen)), 1, {n} - size(nodes))"
    padded_nodes_expr = f"if(size(nodes) < {n}, concat(nodes, {padding_expr}), nodes)"
    return lists.selectExpr(
        *keys, "scores", f"posexplode({padded_nodes_expr}) AS (place, node)"
    ).selectExpr(
        *keys,
        "place + 1 AS rank",
        "node",
        "if(place < size(scores), scores[place], 0) AS score",
        "if(place < size(scores), 'model', 'popular') AS source",
    )


def pad_from_all_nodes(
    users: DataFrame,
    ranked: DataFrame,
    node_totals: DataFrame,
    seen: DataFrame,
    n: int = LIST_SIZE,
    head_size: int = POOL_SIZE,
) -> DataFrame:
    """Pad lists like ``pad_lists``, using all nodes ranked by ``total_weight`` as the fallback pool.

    The top ``head_size`` nodes are enough for most users. A user who has seen ``s`` nodes needs at
    most the top ``s + n``, so the few users who may need more are joined to only those extra ranks.
    """
    padded = pad_lists(
        users,
        ranked,
        rank_nodes(node_totals, "total_weight", head_size),
        seen,
        n,
        head_size,
    )
    depths = (
        seen.groupBy("cookie")
        .agg((F.count("*") + n).alias("depth"))
        .where(F.col("depth") > head_size)
    )
    if depths.isEmpty():
        return padded
    tail_ranks = expand_range(
        depths.join(users, "cookie"), F.lit(head_size + 1), F.col("depth"), "rank"
    )
    fallback = tail_ranks.join(rank_nodes(node_totals, "total_weight"), "rank").join(
        seen, PAIR_COLUMNS, "left_anti"
    )
    fallback = fallback.select(
        *PAIR_COLUMNS,
        (F.col("rank") + n).alias("rank"),
        F.lit(0.0).alias("score"),
        F.lit("popular").alias("source"),
    )
    min_rank_entry = F.min(F.struct("rank", "score", "source")).alias("entry")
    merged = (
        padded.unionByName(fallback)
        .groupBy(*PAIR_COLUMNS)
        .agg(min_rank_entry)
        .select(*PAIR_COLUMNS, "entry.*")
    )
    return top_n_per_group(merged, n, ["cookie"], ["rank"]).select(*padded.columns)


def _collect_sorted_by_rank(*columns: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("rank", *columns)))
