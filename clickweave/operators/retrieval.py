"""Top-n similarity join of user vectors with node vectors.

The full user-node score matrix is never materialized as rows: each task multiplies a batch of users by a
bounded shard of nodes and emits only each user's top results. If all nodes fit in one shard, it is broadcast.
Otherwise blocks of users are cogrouped with each shard, and a window merges the per-shard results.

An inner product is bounded by the product of the two norms. Exact search therefore scores the highest-norm
nodes first, and prunes only those whose norm is too small to reach a user's top n.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.arrays import (
    list_parent_indices,
    flatten_lists,
    rank_within_groups,
    to_lists,
    to_matrix,
    normalize_rows,
)
from clickweave.functions.columns import PAIR_COLUMNS, norm, seeded_hash
from clickweave.functions.search import BOUND_FACTOR, TIE_MARGIN, NodeShard
from clickweave.operators.lists import (
    LIST_SIZE,
    pad_array_lists,
    top_n_by_score,
    pad_lists,
)
from clickweave.operators.popularity import POOL_SIZE
from clickweave.operators.skew import (
    block_count,
    hash_to_block,
    bounded_join,
    group_by_block,
    repartition_across_cores,
)
from clickweave.sources.scratch import store

METRICS = ("dot", "cosine")

# A shard of 100,000 nodes takes 51 MB at 64 dimensions.
MAX_SHARD_NODES = 100_000
OVERFETCH = 3

_MAX_BLOCK_USERS = 100_000
_MIN_BLOCK_USERS = 1_000
_CALIBRATION_USERS = 256
# Fill this fraction of a shard with the highest-norm nodes, leaving headroom for approximate quantile error.
_LEADING_FILL = 0.9


@dataclass(frozen=True)
class SearchConfig:
    """Nearest-neighbour search settings.

    ``recall`` below 1 enables approximate search: nodes are clustered, and each user is scored against
    the closest clusters. The number of clusters probed is calibrated on a sample of users to reach that
    recall. Returned scores are exact in both modes.
    """

    metric: str = "dot"
    recall: float = 1.0
    max_shard_nodes: int = MAX_SHARD_NODES

    def __post_init__(self):
        if self.metric not in METRICS:
            raise ValueError(f"unknown metric {self.metric!r}; choose from {METRICS}")
        if not 0 < self.recall <= 1:
            raise ValueError("recall must be above 0 and at most 1")

    def matrix(self, table: pa.Table | pa.RecordBatch) -> np.ndarray:
        vectors = to_matrix(table["embedding"])
        return normalize_rows(vectors)[0] if self.metric == "cosine" else vectors


def nearest_nodes(
    users: DataFrame,
    nodes: DataFrame,
    n: int = LIST_SIZE,
    search: SearchConfig = SearchConfig(),
    seen: DataFrame | None = None,
) -> DataFrame:
    """Return each user's top ``n`` nodes as ``(cookie, rank, node, score)``, breaking ties by the smaller node id.

    ``users`` and ``nodes`` must contain valid embeddings. All pairs in ``seen`` are excluded before the top ``n``
    are selected, so passing ``seen`` forces an exact search.
    """
    request = _SearchRequest(
        n, None, search, _calibration_sample(users, search) if seen is None else None
    )
    n_nodes = nodes.count()
    if not 0 < n_nodes <= search.max_shard_nodes:
        return _search_sharded(users, nodes, n_nodes, request, seen)
    if seen is not None:
        users = _with_seen(
            users,
            bounded_join(seen, nodes.select("node"), n_nodes, "node", "left_semi"),
            "cookie",
        )
    return _explode_lists(_search_broadcast(users, nodes, request))


def recommend_with_padding(
    users: DataFrame,
    nodes: DataFrame,
    seen: DataFrame,
    pool: DataFrame,
    n: int = LIST_SIZE,
    search: SearchConfig = SearchConfig(),
    overfetch: int = OVERFETCH,
) -> DataFrame:
    """Fetch ``overfetch * n`` nodes per user, drop seen nodes, keep the top ``n`` and pad short lists from ``pool``."""
    sample = _calibration_sample(users, search)
    n_nodes = nodes.count()
    if not 0 < n_nodes <= search.max_shard_nodes:
        candidates = _search_sharded(
            users, nodes, n_nodes, _SearchRequest(overfetch * n, None, search, sample)
        )
        unseen = candidates.join(
            seen.select(*PAIR_COLUMNS).distinct(), PAIR_COLUMNS, "left_anti"
        )
        return pad_lists(
            users.select("cookie"), top_n_by_score(unseen, n), pool, seen, n
        )
    eligible_nodes = nodes.select("node").union(
        pool.where(f"rank <= {POOL_SIZE}").select("node")
    )
    users = _with_seen(
        users,
        bounded_join(seen, eligible_nodes, n_nodes + POOL_SIZE, "node", "left_semi"),
        "cookie",
    )
    return pad_array_lists(
        _search_broadcast(
            users, nodes, _SearchRequest(n, overfetch * n, search, sample)
        ),
        pool,
        n,
    )


@dataclass(frozen=True)
class _SearchRequest:
    """A request for ``n`` unseen nodes per user, from their top ``fetch`` nodes or, if that is None, from all nodes."""

    n: int
    fetch: int | None
    search: SearchConfig
    sample: np.ndarray | None

    def shard(self, nodes: pa.Table) -> NodeShard:
        nodes = nodes.sort_by("node")
        shard = NodeShard(
            np.asarray(nodes["node"], dtype=np.int64), self.search.matrix(nodes)
        )
        if self.sample is None:
            return shard
        return shard.clustered(self.sample, self.fetch or self.n, self.search.recall)

    def answer(self, users: pa.RecordBatch, shard: NodeShard) -> pa.RecordBatch:
        vectors = self.search.matrix(users)
        has_seen = "seen" in users.column_names
        seen = (
            shard.locate(
                list_parent_indices(users["seen"]), flatten_lists(users["seen"])
            )
            if has_seen
            else None
        )
        if self.fetch is None:
            thresholds = (
                np.asarray(users["floor"].fill_null(-np.inf))
                if "floor" in users.column_names
                else None
            )
            rows, nodes, scores = shard.search(vectors, self.n, seen, thresholds)
        else:
            rows, nodes, scores = shard.search(vectors, self.fetch)
            selected = np.flatnonzero(
                ~np.isin(
                    rows << 32 | nodes, seen[0] << 32 | seen[1], assume_unique=True
                )
            )
            selected = selected[rank_within_groups(rows[selected]) <= self.n]
            rows = rows[selected]
            nodes = nodes[selected]
            scores = scores[selected]
        sizes = np.bincount(rows, minlength=users.num_rows)
        lists = {
            "nodes": to_lists(shard.ids[nodes], sizes),
            "scores": to_lists(scores, sizes),
        }
        return pa.record_batch(
            {"cookie": users["cookie"]}
            | lists
            | ({"seen": users["seen"]} if self.fetch else {})
        )

    def schema(self, users: DataFrame) -> str:
        base_schema = f"cookie {dict(users.dtypes)['cookie']}, nodes array<bigint>, scores array<double>"
        return f"{base_schema}, seen array<bigint>" if self.fetch else base_schema


def _search_broadcast(
    users: DataFrame, nodes: DataFrame, request: _SearchRequest
) -> DataFrame:
    broadcast_shard = users.sparkSession.sparkContext.broadcast(
        vars(request.shard(nodes.select("node", "embedding").toArrow()))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = NodeShard(**broadcast_shard.value)
        return (request.answer(batch, shard) for batch in batches if batch.num_rows)

    return repartition_across_cores(users, "cookie").mapInArrow(
        search_partition, request.schema(users)
    )


def _search_sharded(
    users: DataFrame,
    nodes: DataFrame,
    n_nodes: int,
    request: _SearchRequest,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Search a shard of the highest-norm nodes, then search the rest for users whose top n could still change."""
    users = users.select("cookie", "embedding")
    nodes = nodes.select("node", "embedding")
    if not n_nodes or request.sample is not None or request.search.metric != "dot":
        return top_n_by_score(
            _search_tiles(users, nodes, n_nodes, request, seen), request.n
        )
    high_norm_fraction = _LEADING_FILL * request.search.max_shard_nodes / n_nodes
    nodes = store(nodes.withColumn("length", norm("embedding")))
    (norm_cutoff,) = nodes.approxQuantile(
        "length", [1 - high_norm_fraction], high_norm_fraction * (1 - _LEADING_FILL)
    )
    is_high_norm = F.col("length") > norm_cutoff
    n_high_norm = nodes.where(is_high_norm).count()
    initial_results = store(
        top_n_by_score(
            _search_tiles(users, nodes.where(is_high_norm), n_high_norm, request, seen),
            request.n,
        )
    )

    thresholds = initial_results.where(F.col("rank") == request.n).selectExpr(
        "cookie", "score AS floor"
    )
    can_improve = F.isnull("floor") | (
        norm("embedding") * (norm_cutoff * BOUND_FACTOR) >= F.col("floor") - TIE_MARGIN
    )
    remaining_users = store(users.join(thresholds, "cookie", "left").where(can_improve))
    remaining_results = _search_tiles(
        remaining_users,
        nodes.where(~is_high_norm),
        n_nodes - n_high_norm,
        request,
        seen,
    )
    return top_n_by_score(initial_results.unionByName(remaining_results), request.n)


def _search_tiles(
    users: DataFrame,
    nodes: DataFrame,
    n_nodes: int,
    request: _SearchRequest,
    seen: DataFrame | None,
) -> DataFrame:
    """Return each user's top nodes per shard. An optional ``floor`` column gives the minimum score a user needs."""
    n_shards = max(1, math.ceil(n_nodes / request.search.max_shard_nodes))
    n_user_blocks = block_count(
        users.sparkSession, users.count(), _MAX_BLOCK_USERS, _MIN_BLOCK_USERS
    )
    n_tiles = n_user_blocks * n_shards
    shard_id = hash_to_block(F.col("node").cast("long"), n_shards)
    users = users.selectExpr("*", f"explode(sequence(0, {n_shards - 1})) AS shard")
    if seen is not None:
        users = _with_seen(
            users,
            seen.join(nodes, "node", "left_semi").withColumn("shard", shard_id),
            "cookie",
            "shard",
        )
    users = users.withColumn(
        "block", hash_to_block("cookie", n_user_blocks) * n_shards + F.col("shard")
    )
    tile_ids = F.explode(F.sequence(shard_id, F.lit(n_tiles - 1), F.lit(n_shards)))
    nodes = nodes.select("node", "embedding", tile_ids.alias("block"))

    def search_tile(block_users: pa.Table, block_nodes: pa.Table) -> pa.Table:
        if not (block_users.num_rows and block_nodes.num_rows):
            return pa.table({})
        shard = request.shard(block_nodes)
        return pa.Table.from_batches(
            [request.answer(batch, shard) for batch in block_users.to_batches()]
        )

    tile_results = (
        group_by_block(users, n_tiles)
        .cogroup(group_by_block(nodes, n_tiles))
        .applyInArrow(search_tile, request.schema(users))
    )
    return _explode_lists(tile_results)


def _with_seen(users: DataFrame, seen: DataFrame, *join_keys: str) -> DataFrame:
    """Add seen nodes as an array column. Callers restrict them to one shard and the pool, which bounds the array size."""
    return users.join(
        seen.groupBy(*join_keys).agg(F.expr("collect_set(bigint(node)) AS seen")),
        list(join_keys),
        "left",
    )


def _explode_lists(lists: DataFrame) -> DataFrame:
    exploded = lists.selectExpr(
        "cookie", "scores", "posexplode(nodes) AS (place, node)"
    )
    return exploded.selectExpr(
        "cookie", "place + 1 AS rank", "node", "scores[place] AS score"
    )


def _calibration_sample(users: DataFrame, search: SearchConfig) -> np.ndarray | None:
    if search.recall == 1:
        return None
    randomized_users = users.where("exists(embedding, x -> x != 0)").orderBy(
        seeded_hash(0, "calibration", "cookie")
    )
    return search.matrix(
        randomized_users.limit(_CALIBRATION_USERS).select("embedding").toArrow()
    )
