"""Implicit-feedback matrix factorisation by alternating least squares (Hu, Koren and Volinsky, 2008).

MLlib's ALS scales regularization by each id's rating count, supports only 32-bit ids, puts all ratings of
an id into one task and reports no loss. This implementation minimises the unscaled objective, supports ids
of any type and computes the loss at every iteration.

Users and nodes are each hash-partitioned into blocks, whose pairs are packed once. Each half-step is one shuffle:
every vector is sent once to each block containing one of its partners (the ids it is paired with), and each block
solves exactly for its own ids. A hot key, with too many partners for one block, is split into pieces whose partial
normal equations are summed and then solved.

More blocks mean more vector replication, so blocks are as large as memory allows. A task holds a single copy of
its input and solves its ids one slice at a time. Unit-confidence pairs need only the sum of their vectors, so a
block sends pre-aggregated totals whenever that shuffles fewer rows than sending the individual vectors.

This approach needs few Spark jobs, which suits small datasets. On large ones the replicated vectors would exceed
the input size, so the same iterations run on task-resident pairs and vectors instead: see ``resident_als``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from clickweave.functions.arrays import (
    from_matrix,
    list_parent_indices,
    flatten_lists,
    pack_block,
    lookup_indices,
    sorted_distinct,
    start_offsets,
    sum_rows_by_group,
    to_lists,
    to_matrix,
)
from clickweave.functions.columns import PAIR_COLUMNS, random_vector
from clickweave.operators.embeddings import Embeddings, gram_matrix
from clickweave.operators.losses import ALS_REGULARIZATION
from clickweave.operators.reduction import tree_sum
from clickweave.operators.skew import (
    KeyLoad,
    block_count,
    group_by_block,
    repartition_across_cores,
)
from clickweave.session import run_concurrently
from clickweave.sources.files import TempFolderManager
from clickweave.sources.scratch import IterationStateStore, materialize, materialize_all
from clickweave.training.bundles import (
    BUNDLE_SCHEMA,
    serialize_bundle,
    bundled,
    deserialize_bundles,
)
from clickweave.training.least_squares import (
    accumulate_partner_vectors,
    merge_unit_confidence_pairs,
    build_normal_equations,
    solve_factors,
    select_pairs_to_aggregate,
)
from clickweave.training.placement import assign_pairs_to_tasks
from clickweave.training.resident_als import run_als_iterations

# Upper bound on pairs * width per block, which limits the total size of the vectors a task receives.
MAX_BLOCK_ELEMENTS = 128_000_000

_OPPOSITE_SIDE = {"cookie": "node", "node": "cookie"}
_MIN_BLOCK_PAIRS = 10_000
_MAX_BLOCK_PAIRS = 2_500_000
# Up to this many pairs are shuffled with the vectors. Larger inputs stay task-resident, with a higher per-task limit.
_MAX_CARRIED_PAIRS = 1_000_000
_MAX_RESIDENT_PAIRS = 10_000_000
# Merging unit-confidence pairs is not worth the overhead for blocks with fewer pairs than this.
_MIN_MERGED_PAIRS = 50_000
# Upper bound on pairs * width per slice of ids, since solving a slice makes several double-precision copies.
_MAX_SLICE_NUMBERS = 4_000_000
# Up to this many blocks exchange Gram matrices through the shuffle, which lets several half-steps be
# chained between checkpoints. With more blocks, the matrices are tree-aggregated after every half-step.
_MAX_CHAINED_BLOCKS = 32
# Shuffle files stay on disk until a chain ends, so the chain is shortened if it could exceed the byte limit.
_MAX_CHAINED_ITERATIONS = 5
_MAX_CHAINED_BYTES = 4 << 30

_ROW_KIND_SQL = """CASE WHEN receiver IS NOT NULL THEN 'total' WHEN sums IS NULL THEN 'vector'
WHEN id IS NULL THEN 'summary' ELSE 'piece' END"""


@dataclass(frozen=True)
class Factorisation:
    """ALS result: embeddings, per-iteration losses, the all-zero baseline loss and the interaction matrix size.

    Losses are normalised by the total confidence over all user-node combinations.
    """

    embeddings: Embeddings
    losses: list[float]
    zero_loss: float | None
    n_pairs: int = 0
    total_weight: float = 0.0


def factorise(
    interactions: DataFrame,
    width: int = 60,
    iterations: int = 10,
    regularization: float = ALS_REGULARIZATION,
    seed: int = 0,
    max_block_pairs: int | None = None,
) -> Factorisation:
    """Factorise ``(cookie, node, weight)`` pairs, using the weight as the confidence.

    ``interactions`` is read more than once.
    """
    if iterations < 1 or regularization <= 0:
        raise ValueError("iterations and regularization must be positive")
    pairs = interactions.select(*PAIR_COLUMNS, "weight")
    block_pairs = max_block_pairs or _max_pairs_per_block(width)
    users, nodes, total_weight = run_concurrently(
        pairs.sparkSession,
        *(
            partial(KeyLoad.measure, interactions, key, block_pairs // 3)
            for key in PAIR_COLUMNS
        ),
        lambda: interactions.agg(F.sum("weight")).first()[0],
    )
    als_args = pairs, users, nodes, width, iterations, regularization, seed
    if users.total > _MAX_CARRIED_PAIRS:
        embeddings, loss_reductions = _run_resident_als(
            *als_args, max_block_pairs or _MAX_RESIDENT_PAIRS
        )
        objectives = total_weight - loss_reductions
    else:
        embeddings, objectives = _run_shuffled_als(*als_args, block_pairs)
    if not users.total:
        return Factorisation(embeddings, [], None)
    scale = total_weight + users.n_keys * nodes.n_keys - users.total
    return Factorisation(
        embeddings,
        (objectives / scale).tolist(),
        total_weight / scale,
        users.total,
        total_weight,
    )


def fold_in(
    interactions: DataFrame,
    nodes: DataFrame,
    width: int,
    regularization: float = ALS_REGULARIZATION,
    max_block_pairs: int | None = None,
) -> DataFrame:
    """Solve for double-precision vectors of the users in ``interactions``, holding the node vectors fixed.

    Every node in ``interactions`` must have a vector. Both DataFrames are read more than once.
    """
    max_block_pairs = max_block_pairs or _max_pairs_per_block(width)
    users = KeyLoad.measure(interactions, "cookie", max_block_pairs // 3)
    n_blocks = block_count(
        interactions.sparkSession, users.total, max_block_pairs, _MIN_BLOCK_PAIRS
    )
    edges = _assign_blocks(
        interactions.select(*PAIR_COLUMNS, "weight"), users, n_blocks
    ).withColumn("node_block", F.lit(0))
    routes = (
        edges.groupBy("node")
        .agg(F.collect_set("cookie_block").alias("blocks"))
        .join(nodes, "node")
    )
    state = routes.selectExpr(
        "node AS id", "embedding", "cast(NULL AS array<double>) AS sums", "blocks"
    )
    step = _HalfStep(
        "cookie",
        edges.schema,
        0,
        1,
        n_blocks,
        regularization,
        gram_matrix(nodes, width)[0],
        "double",
    )
    state = step.solve(
        _pack_blocks(edges, "cookie", n_blocks, sends_totals=False), state
    )
    state = _store_partitioned_by_kind(
        state, IterationStateStore(interactions.sparkSession, keep=1)
    )
    if users.n_hot:
        state = step.solve_pieces(state)
    return state.where("kind = 'vector'").selectExpr("id AS cookie", "embedding")


def _run_resident_als(
    pairs: DataFrame,
    users: KeyLoad,
    nodes: KeyLoad,
    width: int,
    iterations: int,
    regularization: float,
    seed: int,
    max_task_pairs: int,
) -> tuple[Embeddings, np.ndarray]:
    """Return the final embeddings and each iteration's objective reduction from the all-zero baseline."""
    spark = pairs.sparkSession
    temp_folders = TempFolderManager(pairs.sparkSession)
    n_tasks = block_count(spark, users.total, max_task_pairs, _MIN_BLOCK_PAIRS)
    # Each node costs one vector per pair, capped at roughly one set of normal equations per task.
    n_sent = (
        pairs.groupBy("node")
        .count()
        .agg(F.sum(F.least("count", F.lit(n_tasks * (width + 3) // 2))))
        .first()[0]
    )
    n_in_memory = max(n_sent, 2 * (users.n_keys + nodes.n_keys))
    n_tasks = max(
        n_tasks,
        block_count(spark, n_in_memory * width, MAX_BLOCK_ELEMENTS, MAX_BLOCK_ELEMENTS),
    )
    try:
        assigned_pairs, node_assignments = assign_pairs_to_tasks(
            pairs, users, nodes, n_tasks, temp_folders
        )
        initial_nodes = node_assignments.withColumn(
            "embedding", _init_vector("node", width, seed)
        )
        return run_als_iterations(
            assigned_pairs,
            initial_nodes,
            users.total,
            n_tasks,
            width,
            iterations,
            regularization,
        )
    finally:
        temp_folders.remove_all()


def _run_shuffled_als(
    pairs: DataFrame,
    users: KeyLoad,
    nodes: KeyLoad,
    width: int,
    iterations: int,
    regularization: float,
    seed: int,
    max_block_pairs: int,
) -> tuple[Embeddings, np.ndarray]:
    """Return the final embeddings and the objective after each iteration."""
    spark = pairs.sparkSession
    n_blocks = block_count(spark, users.total, max_block_pairs, _MIN_BLOCK_PAIRS)
    edges = _assign_blocks(_assign_blocks(pairs, users, n_blocks), nodes, n_blocks)
    state, *blocks = materialize_all(
        _init_state(edges, width, seed),
        *(_pack_blocks(edges, key, n_blocks) for key in PAIR_COLUMNS),
    )

    gram = gram_matrix(state, width)[0]
    vectors = {}
    objectives = np.zeros(iterations)
    can_chain = n_blocks <= _MAX_CHAINED_BLOCKS and not (users.n_hot or nodes.n_hot)
    iteration_bytes = (
        4
        * width
        * sum(min(side.total, n_blocks * side.n_keys) for side in (users, nodes))
    )
    checkpoint_interval = 2 * max(
        1, min(_MAX_CHAINED_ITERATIONS, _MAX_CHAINED_BYTES // max(1, iteration_bytes))
    )
    state_store = IterationStateStore(spark, keep=len(PAIR_COLUMNS))
    for step_index in range(2 * iterations):
        iteration, side = divmod(step_index, 2)
        step = _HalfStep(
            PAIR_COLUMNS[side],
            edges.schema,
            iteration,
            iterations,
            n_blocks,
            regularization,
            gram,
        )
        state = step.solve(blocks[side], state)
        gram = np.zeros_like(gram)
        if (
            can_chain
            and iteration < iterations - 1
            and (step_index + 1) % checkpoint_interval
        ):
            continue
        state = _store_partitioned_by_kind(state, state_store)
        if (users, nodes)[side].n_hot:
            state = step.solve_pieces(state)
        gram, partial_objectives = step.gather(state)
        objectives += partial_objectives
        state = state.where("kind IN ('vector', 'total')")
        vectors[step.key] = state.where("kind = 'vector'").selectExpr(
            f"id AS {step.key}", "embedding"
        )
    return Embeddings(vectors["cookie"], vectors["node"]), objectives


def _max_pairs_per_block(width: int) -> int:
    return min(_MAX_BLOCK_PAIRS, MAX_BLOCK_ELEMENTS // width)


def _store_partitioned_by_kind(
    state: DataFrame, state_store: IterationStateStore
) -> DataFrame:
    """Store the state partitioned by ``kind``, so summaries and pieces can be read without scanning the vectors."""
    return state_store.store(state.withColumn("kind", F.expr(_ROW_KIND_SQL)), "kind")


def _assign_blocks(edges: DataFrame, key_load: KeyLoad, n_blocks: int) -> DataFrame:
    """Add the block id for one side of each pair, and a flag that is true if its key is not split."""
    assigned = key_load.place(edges, _OPPOSITE_SIDE[key_load.key], n_blocks)
    return assigned.selectExpr(
        *edges.columns,
        f"block AS {key_load.key}_block",
        f"pieces = 1 AS {key_load.key}_whole",
    )


def _init_vector(key: str, width: int, seed: int) -> Column:
    return random_vector(seed, "factors", key, width, 1 / math.sqrt(width))


def _init_state(edges: DataFrame, width: int, seed: int) -> DataFrame:
    routes = edges.groupBy(F.col("node").alias("id")).agg(
        F.collect_set("cookie_block").alias("blocks")
    )
    embedding = _init_vector("id", width, seed)
    return repartition_across_cores(routes, "id").withColumns(
        {"embedding": embedding, "sums": F.lit(None).cast("array<double>")}
    )


def _pack_blocks(
    edges: DataFrame, key: str, n_blocks: int, sends_totals: bool = True
) -> DataFrame:
    """Pack each block of side ``key`` into one bundle, so iterations need not re-sort or re-index the pairs.

    A bundle contains the block's ``ids`` (unsplit ids first) with their degrees and destination blocks; the
    distinct ``partners``; and each pair's partner index and confidence, in id order. For each pre-aggregated total
    the block sends, it also stores the receiving partner, that partner's block and the indices of the ids to sum.
    """
    min_pairs_to_merge = _MIN_MERGED_PAIRS if sends_totals else math.inf

    def serialize_block(pairs: pa.Table) -> pa.Table:
        order = pc.sort_indices(
            pairs, [(name, "ascending") for name in ("divided", "id", "partner")]
        )
        ids, degrees = pc.value_counts(pairs["id"].take(order)).flatten()
        partners = pc.unique(pairs["partner"]).sort()
        is_split = np.asarray(
            pairs["divided"].take(order.take(start_offsets(np.asarray(degrees))))
        )
        partner_indices = np.asarray(
            pc.index_in(pairs["partner"], value_set=partners).take(order)
        )
        confidences = np.asarray(pairs["weight"].take(order), dtype=np.float64)
        id_indices = np.repeat(np.arange(len(ids)), degrees)
        routes = np.asarray(pairs["route"].take(order))
        vector_keys = id_indices * n_blocks + routes
        total_keys = routes.astype(np.int64) * len(partners) + partner_indices
        is_aggregated = select_pairs_to_aggregate(
            vector_keys,
            total_keys,
            (confidences == 1)
            & ~is_split[id_indices]
            & (len(id_indices) >= min_pairs_to_merge),
        )
        sender_indices, target_blocks = np.divmod(
            sorted_distinct(vector_keys[~is_aggregated]), n_blocks
        )
        terms = id_indices[is_aggregated][
            np.argsort(total_keys[is_aggregated], kind="stable")
        ]
        total_keys, n_terms = np.unique(total_keys[is_aggregated], return_counts=True)
        block = pack_block(
            pairs["block"][0],
            ids=ids,
            divided=is_split,
            degrees=degrees,
            routes=to_lists(
                target_blocks.astype(np.int32),
                np.bincount(sender_indices, minlength=len(ids)),
            ),
            partners=partners,
            places=partner_indices,
            confidences=confidences,
            receivers=(total_keys % len(partners)).astype(np.int32),
            receiver_blocks=(total_keys // len(partners)).astype(np.int32),
            terms=to_lists(terms.astype(np.int32), n_terms),
        )
        return pa.table(
            serialize_bundle(pairs["block"][0].as_py(), block, compression="zstd")
        )

    partner_key = _OPPOSITE_SIDE[key]
    side_edges = edges.selectExpr(
        f"{key}_block AS block",
        f"{key} AS id",
        f"NOT {key}_whole AS divided",
        f"{partner_key} AS partner",
        f"{partner_key}_block AS route",
        "weight",
    )
    return group_by_block(side_edges, n_blocks).applyInArrow(
        serialize_block, BUNDLE_SCHEMA
    )


@dataclass(frozen=True)
class _HalfStep:
    """One ALS half-step, which solves for side ``key`` with the other side's vectors fixed.

    State rows are ``(id, receiver, embedding, sums, blocks)``, where ``blocks`` lists the row's destinations. A row is
    a vector, a pre-aggregated total for an id on the other side (``receiver`` and ``embedding``), the partial normal
    equations for one piece of a hot key (``id`` and ``sums``), or a block summary (``sums`` only).
    A summary holds the Gram matrix of the block's vectors, followed by its contribution to each iteration's objective.
    ``gram`` accounts for the summaries already aggregated and removed from the incoming state.
    """

    key: str
    pair_schema: StructType
    iteration: int
    iterations: int
    n_blocks: int
    regularization: float
    gram: np.ndarray
    precision: str = "float"

    def solve(self, blocks: DataFrame, state: DataFrame) -> DataFrame:
        pairs_per_slice = max(1, _MAX_SLICE_NUMBERS // len(self.gram))
        min_pairs_to_merge = _MIN_MERGED_PAIRS

        def solve_block(bundles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return self._solve_block(bundles, pairs_per_slice, min_pairs_to_merge)

        state_bundles = bundled(state.drop("kind"))
        value_fields = (
            f"embedding array<{self.precision}>, sums array<double>, blocks array<int>"
        )
        id_type, receiver_type = (
            self.pair_schema[key].dataType.simpleString()
            for key in (self.key, _OPPOSITE_SIDE[self.key])
        )
        schema = f"id {id_type}, receiver {receiver_type}, {value_fields}"
        return (
            state_bundles.unionByName(blocks)
            .repartitionById(self.n_blocks, "block")
            .mapInArrow(solve_block, schema)
        )

    def solve_pieces(self, state: DataFrame) -> DataFrame:
        def solve_hot_key(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, blocks = 0, np.empty(0, np.int32)
            for batch in pieces:
                sums = sums + _reduce_partial_sums(batch)
                blocks = np.union1d(blocks, flatten_lists(batch["blocks"]))
            lhs, rest = self._split(sums)
            rhs, total_confidence = rest[:-1], rest[-1]
            vector = np.linalg.solve(lhs + self._base(self.gram), rhs)
            yield self._rows(pa.array([blocks]), batch["id"][:1], vectors=vector[None])
            yield self._summary(
                _compute_gram_matrix(vector[None]), total_confidence - vector @ rhs
            )

        solved = (
            state.where("kind = 'piece'")
            .groupBy("id")
            .applyInArrow(solve_hot_key, state.drop("kind").schema)
        )
        return state.where("kind != 'piece'").unionByName(
            materialize(solved).withColumn("kind", F.expr(_ROW_KIND_SQL))
        )

    def gather(self, state: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        summaries = state.where("kind = 'summary'").select("sums")
        return self._split(
            tree_sum(
                summaries, _reduce_partial_sums, (self.gram.size + self.iterations,)
            )
        )

    def _solve_block(
        self,
        bundles: Iterator[pa.RecordBatch],
        pairs_per_slice: int,
        min_pairs_to_merge: int,
    ) -> Iterator[pa.RecordBatch]:
        block, senders, receivers, summaries, vector_buffer = (
            None,
            [],
            [],
            [],
            bytearray(),
        )
        for rows in deserialize_bundles(bundles):
            if "partners" in rows.column_names:
                block = rows
                continue
            senders += rows["id"].take(np.flatnonzero(rows["sums"].is_null())).chunks
            if "receiver" in rows.column_names:
                receivers += (
                    rows["receiver"]
                    .take(np.flatnonzero(rows["receiver"].is_valid()))
                    .chunks
                )
            summaries.append(
                rows.select(["sums"]).take(np.flatnonzero(rows["sums"].is_valid()))
            )
            values = flatten_lists(rows["embedding"])
            vector_buffer += values.data
        if not summaries:
            return
        sums = _reduce_partial_sums(pa.concat_tables(summaries))
        gram, prior_objectives = self._split(
            np.append(self.gram, np.zeros(self.iterations)) + sums
        )
        forwarded_objectives = (
            prior_objectives if TaskContext.get().partitionId() == 0 else 0
        )
        if block is None:
            yield self._summary(np.zeros_like(gram), 0.0, forwarded_objectives)
            return
        ids, routes = (
            pc.list_flatten(block[name]).combine_chunks() for name in ("ids", "routes")
        )
        degrees = flatten_lists(block["degrees"])
        confidences = flatten_lists(block["confidences"])
        senders = pa.chunked_array(senders)
        should_merge = len(confidences) >= min_pairs_to_merge or senders.null_count > 0
        n_merged = np.zeros_like(degrees)
        vector_buffer += bytes(
            should_merge * len(degrees) * len(gram) * values.itemsize
        )
        partner_vectors = np.frombuffer(vector_buffer, values.dtype).reshape(
            -1, len(gram)
        )
        partner_indices = pc.index_in(
            pc.list_flatten(block["partners"]), value_set=senders
        ).fill_null(-1)
        partner_indices = np.asarray(partner_indices, dtype=np.int64)[
            flatten_lists(block["places"])
        ]
        if senders.null_count:
            receiver_indices = lookup_indices(pa.chunked_array(receivers), ids)
            order = np.argsort(receiver_indices)
            accumulate_partner_vectors(
                partner_vectors[-len(ids) :],
                receiver_indices[order],
                partner_vectors,
                np.flatnonzero(senders.is_null())[order],
            )
        if should_merge:
            partner_indices, confidences, merged_degrees = merge_unit_confidence_pairs(
                partner_vectors, partner_indices, confidences, degrees
            )
            degrees, n_merged = merged_degrees, degrees - merged_degrees

        n_unsplit = np.count_nonzero(~flatten_lists(block["divided"]))
        offsets = start_offsets(np.append(degrees, 0))
        slice_boundaries = (
            np.flatnonzero(np.diff(offsets[:n_unsplit] // pairs_per_slice)) + 1
        )
        block_gram = np.zeros_like(gram)
        loss = float(n_merged[:n_unsplit].sum())
        solved = np.empty((n_unsplit, len(gram)), np.float32)
        for start, end in pairwise([0, *slice_boundaries.tolist(), n_unsplit]):
            span = slice(offsets[start], offsets[end])
            vectors, slice_loss = solve_factors(
                self._base(gram),
                partner_vectors,
                partner_indices[span],
                confidences[span],
                degrees[start:end],
            )
            block_gram = block_gram + _compute_gram_matrix(vectors)
            loss = loss + slice_loss
            solved[start:end] = vectors
            yield self._rows(routes[start:end], ids[start:end], vectors=vectors)
        yield from self._totals(block, solved, pairs_per_slice)
        yield self._summary(block_gram, loss, forwarded_objectives)
        for piece in range(n_unsplit, len(ids)):
            span = slice(offsets[piece], offsets[piece] + degrees[piece])
            lhs, rhs = build_normal_equations(
                partner_vectors, partner_indices[span], confidences[span]
            )
            sums = np.concatenate(
                [lhs.ravel(), rhs, [confidences[span].sum() + n_merged[piece]]]
            )
            yield self._rows(
                routes[piece : piece + 1], ids[piece : piece + 1], sums=sums[None]
            )

    def _totals(
        self, block: pa.Table, vectors: np.ndarray, chunk_size: int
    ) -> Iterator[pa.RecordBatch]:
        receivers = (
            pc.list_flatten(block["partners"])
            .combine_chunks()
            .take(flatten_lists(block["receivers"]))
        )
        routes = flatten_lists(block["receiver_blocks"])
        terms = pc.list_flatten(block["terms"])
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(routes), chunk_size)
        ):
            totals = np.zeros((len(routes[chunk]), vectors.shape[1]))
            accumulate_partner_vectors(
                totals,
                list_parent_indices(terms[chunk]),
                vectors,
                flatten_lists(terms[chunk]),
            )
            yield self._rows(
                from_matrix(routes[chunk, None], np.int32),
                receivers=receivers[chunk],
                vectors=totals,
            )

    def _summary(
        self, gram: np.ndarray, loss: float, forwarded_objectives: np.ndarray | int = 0
    ) -> pa.RecordBatch:
        # The node step's loss covers the full objective except for the user regularization term.
        objectives = np.zeros(self.iterations) + forwarded_objectives
        objectives[self.iteration] += (
            loss if self.key == "node" else self.regularization * gram.trace()
        )
        blocks = pa.array(
            [np.arange(min(self.n_blocks, _MAX_CHAINED_BLOCKS), dtype=np.int32)]
        )
        return self._rows(blocks, sums=np.append(gram, objectives)[None])

    def _split(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return sums[: self.gram.size].reshape(self.gram.shape), sums[self.gram.size :]

    def _base(self, gram: np.ndarray) -> np.ndarray:
        return gram + self.regularization * np.eye(len(gram))

    def _rows(
        self,
        blocks: pa.Array,
        ids: pa.Array | None = None,
        receivers: pa.Array | None = None,
        vectors: np.ndarray | None = None,
        sums: np.ndarray | None = None,
    ) -> pa.RecordBatch:
        def build_list_column(matrix: np.ndarray | None, precision: str) -> pa.Array:
            list_type = pa.list_(pa.type_for_alias(precision))
            return (
                pa.nulls(len(blocks), list_type)
                if matrix is None
                else from_matrix(matrix, np.float64).cast(list_type)
            )

        def build_key_column(values: pa.Array | None, key: str) -> pa.Array:
            return (
                pa.nulls(len(blocks), to_arrow_type(self.pair_schema[key].dataType))
                if values is None
                else values
            )

        key_columns = build_key_column(ids, self.key), build_key_column(
            receivers, _OPPOSITE_SIDE[self.key]
        )
        columns = [
            *key_columns,
            build_list_column(vectors, self.precision),
            build_list_column(sums, "double"),
            blocks,
        ]
        return pa.record_batch(
            columns, names=["id", "receiver", "embedding", "sums", "blocks"]
        )


def _compute_gram_matrix(vectors: np.ndarray) -> np.ndarray:
    rounded = vectors.astype(np.float32).astype(np.float64)
    return rounded.T @ rounded


def _reduce_partial_sums(rows: pa.Table | pa.RecordBatch) -> np.ndarray | int:
    # Sort first so the floating-point sum is deterministic regardless of shuffle order.
    return np.sort(to_matrix(rows["sums"]), axis=0).sum(axis=0) if rows.num_rows else 0
