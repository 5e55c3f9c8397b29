"""Distributed ALS iterations for large logs, with interaction pairs and factor vectors cached per task.

Each task owns a partition of the users and of the nodes. A tile holds the pairs between one task's users and one
task's nodes. If both are the same task, nothing is shuffled. Otherwise a one-time plan picks the smallest of three
exact representations: a copy of a vector, shared by all its partners in the tile; the sum of the vectors of an id's
unit-confidence partners; or an id's normal equations, whose size is independent of its degree. Hot ids therefore
need no salting, and for a fixed set of nodes the shuffle volume stays bounded as the number of users grows.

============  ========================================================================================
Message kind  Arrays
============  ========================================================================================
cookie, node  one side of a tile: the peer task, the ids, their ``_ReceivePlan``, and a ``_SendPlan``
<key> pairs   a slice of a task's ids, their degrees, and the index and confidence of each partner
<key> owners  the row index of the id that each incoming set of normal equations belongs to
<key> route   a ``_SendPlan`` for the vectors of that side
vectors       a slice of a task's ids, and their vectors
message       the output of a route: vector copies followed by sums, and normal equations
summary       the Gram matrix of a task's vectors, followed by their reduction of the objective
============  ========================================================================================
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.arrays import (
    from_matrix,
    factorize_ids,
    sort_table,
    start_offsets,
    to_matrix,
)
from clickweave.functions.columns import PAIR_COLUMNS
from clickweave.operators.embeddings import Embeddings
from clickweave.operators.skew import hash_to_block, group_by_block
from clickweave.sources.scratch import get_checkpoint_dir, store
from clickweave.training.least_squares import (
    accumulate_partner_vectors,
    merge_unit_confidence_pairs,
    build_normal_equations,
    solve_factors,
    select_pairs_to_aggregate,
)
from clickweave.training.parcels import (
    MESSAGE_SCHEMA,
    Message,
    handle_messages_locally,
    from_tuple_rdd,
    to_tuple_rdd,
    delivered,
    cache_and_release_shuffles,
    serialize_messages,
    unpack_messages,
)

# Tiles that may exceed this many pairs are split before planning.
_MAX_TILE_PAIRS = 1_000_000
# Limit on pair count times vector width for a slice of ids solved together.
_MAX_SLICE_NUMBERS = 4_000_000
# Checkpoint interval for the node vectors, so that losing an executor recomputes at most this many iterations.
_CHECKPOINT_ITERATIONS = 5
# Above this many tasks, summaries are combined with a multi-level tree reduction.
_MAX_GATHERED_TASKS = 32


class _SendPlan(NamedTuple):
    """How to build a tile's message from a task's vectors. ``rows`` lists copies, sum terms, then equation terms."""

    rows: np.ndarray
    total_sizes: np.ndarray
    equation_sizes: np.ndarray
    equation_confidences: np.ndarray


class _ReceivePlan(NamedTuple):
    """A tile's pairs after aggregation, each with its vector's index in the message, and the equations' owners."""

    owners: np.ndarray
    places: np.ndarray
    confidences: np.ndarray
    equation_owners: np.ndarray


def run_als_iterations(
    pairs: DataFrame,
    start: DataFrame,
    n_pairs: int,
    n_tasks: int,
    width: int,
    iterations: int,
    regularization: float,
) -> tuple[Embeddings, np.ndarray]:
    """Return the final embeddings and each iteration's reduction of the objective relative to all-zero vectors.

    ``pairs`` must have ``weight``, ``cookie_task`` and ``node_task`` columns. ``start`` lists every node in ``pairs``
    with its ``node_task`` and initial ``embedding``.
    """
    get_checkpoint_dir(pairs.sparkSession)
    build_routes = partial(_build_routing_tables, max(1, _MAX_SLICE_NUMBERS // width))
    plans = handle_messages_locally(
        delivered(to_tuple_rdd(_build_tiles(pairs, n_pairs, n_tasks, width)), n_tasks),
        PAIR_COLUMNS,
        build_routes,
    )
    initial_vectors = group_by_block(start, n_tasks, "node_task").applyInArrow(
        _pack_initial_vectors, MESSAGE_SCHEMA
    )
    state = prev_state = delivered(to_tuple_rdd(initial_vectors), n_tasks)
    try:
        cache_and_release_shuffles(plans)
        gram, _ = _collect_summaries(cache_and_release_shuffles(state), width)
        gains, vectors = np.zeros(iterations), []
        for iteration in range(1, iterations + 1):
            for key, partner_key in (PAIR_COLUMNS, PAIR_COLUMNS[::-1]):
                base, prev_state = gram + regularization * np.eye(width), state
                sent = handle_messages_locally(
                    plans.union(prev_state),
                    [f"{partner_key} route", "vectors"],
                    partial(_build_outgoing_messages, base),
                )
                received = delivered(sent.values(), n_tasks)
                kinds = [f"{key} pairs", f"{key} owners", "vectors", "message"]
                state = handle_messages_locally(
                    plans.union(prev_state).union(received),
                    kinds,
                    partial(_solve_task_factors, base),
                )
                state.persist(StorageLevel.MEMORY_AND_DISK_DESER)
                if (
                    key == "node"
                    and iteration < iterations
                    and not iteration % _CHECKPOINT_ITERATIONS
                ):
                    state.checkpoint()
                gram, gain = _collect_summaries(state, width)
                received.cleanShuffleDependencies(blocking=True)
                prev_state.unpersist()
                # The node-side gain covers the whole objective except the user regularization term.
                gains[iteration - 1] += (
                    gain if key == "node" else -regularization * gram.trace()
                )
                if iteration == iterations:
                    vectors.append(store(_unpack_vectors(state, pairs, key)))
        return Embeddings(*vectors), gains
    finally:
        for cached_rdd in (plans, prev_state, state):
            cached_rdd.unpersist()


def _build_tiles(pairs: DataFrame, n_pairs: int, n_tasks: int, width: int) -> DataFrame:
    """Build two messages per tile: one for its user task and one for its node task."""

    def plan_tile(tile: pa.Table) -> pa.Table:
        ids, rows = zip(*(factorize_ids(tile[key]) for key in PAIR_COLUMNS))
        order = np.argsort(rows[0] * len(ids[1]) + rows[1])
        rows, confidences = [side_rows[order] for side_rows in rows], np.asarray(
            tile["weight"], np.float64
        )[order]
        tasks = [tile[f"{key}_task"][0].as_py() for key in PAIR_COLUMNS]
        messages = []
        plans = [
            _plan_tile_transfer(*sides, confidences, width, tasks[0] == tasks[1])
            for sides in (rows, rows[::-1])
        ]
        for side, other_side in ((0, 1), (1, 0)):
            arrays = (
                np.array([tasks[other_side]]),
                _serialize_ids(ids[side]),
                *plans[side][0],
                *plans[other_side][1],
            )
            messages.append(
                Message(
                    PAIR_COLUMNS[side], tasks[side], 0, tile["tile"][0].as_py(), arrays
                )
            )
        return pa.table(serialize_messages(messages))

    local_split, remote_split = (
        hash_to_block("cookie", math.ceil(n_pairs / n / _MAX_TILE_PAIRS))
        for n in (n_tasks, n_tasks**2)
    )
    split_id = F.when(F.expr("cookie_task = node_task"), local_split).otherwise(
        remote_split
    )
    tile_id = (split_id * n_tasks + F.col("node_task")) * n_tasks + F.col("cookie_task")
    return group_by_block(
        pairs.withColumn("tile", tile_id), n_tasks, "tile"
    ).applyInArrow(plan_tile, MESSAGE_SCHEMA)


def _plan_tile_transfer(
    owners: np.ndarray,
    partners: np.ndarray,
    confidences: np.ndarray,
    width: int,
    is_local: bool,
) -> tuple[_ReceivePlan, _SendPlan]:
    """Plan the transfer of a tile's partner vectors to its ``owners``. Pairs that need the same copy share its cost."""
    has_unit_confidence, (uses_equations, is_summed) = confidences == 1, np.zeros(
        (2, len(owners)), bool
    )
    if not is_local:
        copy_costs = (
            ~has_unit_confidence
            / np.maximum(np.bincount(partners, ~has_unit_confidence), 1)[partners]
        )
        uses_equations = (np.bincount(owners, copy_costs) > (width + 3) / 2)[owners]
        is_summed[~uses_equations] = select_pairs_to_aggregate(
            partners[~uses_equations],
            owners[~uses_equations],
            has_unit_confidence[~uses_equations],
        )

    def group_by_owner(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        indices = np.flatnonzero(mask)[np.argsort(owners[mask], kind="stable")]
        return indices, *np.unique(owners[indices], return_counts=True)

    sum_pairs, sum_owners, sum_sizes = group_by_owner(is_summed)
    equation_pairs, equation_owners, equation_sizes = group_by_owner(uses_equations)
    is_copied = ~(uses_equations | is_summed)
    copy_rows, positions = np.unique(partners[is_copied], return_inverse=True)
    receive_plan = _ReceivePlan(
        np.concatenate([owners[is_copied], sum_owners], dtype=np.int32),
        np.concatenate(
            [positions, len(copy_rows) + np.arange(len(sum_owners))], dtype=np.int32
        ),
        np.concatenate([confidences[is_copied], np.ones(len(sum_owners))]),
        equation_owners,
    )
    rows = np.concatenate(
        [copy_rows, partners[sum_pairs], partners[equation_pairs]], dtype=np.int32
    )
    return receive_plan, _SendPlan(
        rows, sum_sizes, equation_sizes, confidences[equation_pairs]
    )


def _build_routing_tables(slice_pairs: int, *sides: list[Message]) -> Iterator[Message]:
    """Merge a task's per-tile plans into routing tables, so that iterations need no id lookups.

    A task's ids are sorted ascending. Positions index its received vectors, in tile order, followed by its local ones.
    """
    ids, rows = [], []
    for tiles in sides:
        id_arrays = [_deserialize_ids(tile.arrays[1]) for tile in tiles]
        distinct_ids, codes = (
            factorize_ids(pa.chunked_array(id_arrays)) if tiles else ([], np.empty(0))
        )
        codes = np.split(
            codes.astype(np.int32),
            np.cumsum([len(id_array) for id_array in id_arrays], dtype=int),
        )
        ids.append(distinct_ids)
        rows.append(dict(zip((tile.source for tile in tiles), codes)))

    for key, tiles, owner_ids, owner_rows, partner_rows in zip(
        PAIR_COLUMNS, sides, ids, rows, rows[::-1]
    ):
        receive_plans, n_received = [], 0
        for _, task, _, tile_id, ((peer_task,), _, *arrays) in sorted(
            tiles, key=lambda msg: msg.source in partner_rows
        ):
            receive_plan = _ReceivePlan(*arrays[:4])
            send_plan = _SendPlan(*arrays[4:])
            tile_rows = owner_rows[tile_id]
            positions = n_received + (
                partner_rows[tile_id][receive_plan.places]
                if peer_task == task
                else receive_plan.places
            )
            receive_plans.append(
                _ReceivePlan(
                    tile_rows[receive_plan.owners],
                    positions,
                    receive_plan.confidences,
                    tile_rows[receive_plan.equation_owners],
                )
            )
            if peer_task != task:
                n_received += int(receive_plan.places.max(initial=-1)) + 1
                yield Message(
                    f"{key} route",
                    int(peer_task),
                    0,
                    tile_id,
                    (tile_rows[send_plan.rows], *send_plan[1:]),
                )
        if tiles:
            receive_plans = _ReceivePlan(*map(np.concatenate, zip(*receive_plans)))
            yield from _build_slice_messages(
                key, tiles[0].task, owner_ids, receive_plans, slice_pairs
            )


def _build_slice_messages(
    key: str, task: int, ids: pa.Array, plan: _ReceivePlan, slice_pairs: int
) -> Iterator[Message]:
    yield Message(f"{key} owners", task, 0, task, [plan.equation_owners])
    order = np.argsort(plan.owners, kind="stable")
    degrees = np.bincount(plan.owners, minlength=len(ids))
    offsets = start_offsets(np.append(degrees, 0))
    boundaries = np.flatnonzero(np.diff(start_offsets(degrees + 1) // slice_pairs)) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(ids)]):
        indices = order[offsets[start] : offsets[end]]
        arrays = (
            _serialize_ids(ids[start:end]),
            degrees[start:end],
            plan.places[indices],
            plan.confidences[indices],
        )
        yield Message(f"{key} pairs", task, 0, start, arrays)


def _pack_initial_vectors(nodes: pa.Table) -> pa.Table:
    task = nodes["node_task"][0].as_py()
    messages = []
    gram = 0
    batch_size = max(1, _MAX_SLICE_NUMBERS // 4 // len(nodes["embedding"][0]))
    for batch in sort_table(nodes, "node").to_batches(batch_size):
        vectors = to_matrix(batch["embedding"])
        gram = gram + vectors.T @ vectors
        messages.append(
            Message(
                "vectors",
                task,
                0,
                len(messages),
                (_serialize_ids(batch["node"]), np.float32(vectors)),
            )
        )
    return pa.table(
        serialize_messages(
            [*messages, Message("summary", task, 0, task, [np.append(gram, 0)])]
        )
    )


def _build_outgoing_messages(
    base: np.ndarray, routes: list[Message], own: list[Message]
) -> Iterator[Message]:
    """Yield one message per route. Equations are whitened so rounding is safe even if ``base`` is ill-conditioned."""
    if not routes:
        return
    vectors = np.concatenate([msg.arrays[1] for msg in own])
    width = len(base)
    whitening = np.linalg.inv(np.linalg.cholesky(base))
    upper = np.triu_indices(width)
    for _, task, _, tile_id, (rows, sum_sizes, equation_sizes, confidences) in routes:
        n_equation_rows = len(confidences)
        copy_rows, sum_rows, equation_rows = np.split(
            rows,
            [
                len(rows) - n_equation_rows - sum_sizes.sum(),
                len(rows) - n_equation_rows,
            ],
        )
        sums = np.zeros((len(sum_sizes), width), np.float32)
        accumulate_partner_vectors(
            sums, np.repeat(np.arange(len(sums)), sum_sizes), vectors, sum_rows
        )
        equations = np.empty((len(equation_sizes), len(upper[0]) + width), np.float32)
        for row, (start, end) in enumerate(
            pairwise([0, *np.cumsum(equation_sizes).tolist()])
        ):
            matrix, rhs = build_normal_equations(
                vectors, equation_rows[start:end], confidences[start:end]
            )
            equations[row] = np.append(
                (whitening @ matrix @ whitening.T)[upper], whitening @ rhs
            )
        yield Message(
            "message",
            task,
            0,
            tile_id,
            (np.vstack([vectors.take(copy_rows, axis=0), sums]), equations),
        )


def _solve_task_factors(
    base: np.ndarray,
    slices: list[Message],
    owners: list[Message],
    own: list[Message],
    messages: list[Message],
) -> Iterator[Message]:
    """Solve for a task's user or node factors, and yield them followed by their summary."""
    if not slices:
        return
    width = len(base)
    task = slices[0].task
    equations_by_owner = defaultdict(list)
    for owner, equations in zip(
        owners[0].arrays[0].tolist(), (row for msg in messages for row in msg.arrays[1])
    ):
        equations_by_owner[owner].append(equations)
    cholesky_factor = np.linalg.cholesky(base)
    upper = np.triu_indices(width)

    def merge_equations(row: int) -> tuple[np.ndarray, np.ndarray]:
        total = np.sum(equations_by_owner[row], axis=0, dtype=np.float64)
        matrix = np.empty_like(base)
        matrix[upper] = matrix.T[upper] = total[:-width]
        return (
            cholesky_factor @ matrix @ cholesky_factor.T,
            cholesky_factor @ total[-width:],
        )

    scratch = np.empty((max(len(msg.arrays[1]) for msg in slices), width), np.float32)
    partners = np.concatenate(
        [*(msg.arrays[0] for msg in messages), *(msg.arrays[1] for msg in own), scratch]
    )
    gram = np.zeros_like(base)
    gain = 0.0
    equation_owners = np.array(sorted(equations_by_owner), int)
    for *_, start, (ids, degrees, positions, confidences) in slices:
        slice_partners = partners[: len(partners) - len(scratch) + len(degrees)]
        slice_partners[-len(degrees) :] = 0
        positions, confidences, degrees = merge_unit_confidence_pairs(
            slice_partners, positions, confidences, degrees
        )
        rows = equation_owners[
            slice(*np.searchsorted(equation_owners, [start, start + len(degrees)]))
        ].tolist()
        remote_equations = {row - start: partial(merge_equations, row) for row in rows}
        vectors, minima = solve_factors(
            base, slice_partners, positions, confidences, degrees, remote_equations
        )
        vectors_f32 = vectors.astype(np.float32)
        vectors[:] = vectors_f32
        gram = gram + vectors.T @ vectors
        gain = gain + confidences.sum() - minima
        yield Message("vectors", task, 0, start, (ids, vectors_f32))
    yield Message("summary", task, 0, task, [np.append(gram, gain)])


def _collect_summaries(state: RDD, width: int) -> tuple[np.ndarray, float]:
    summaries = (
        state.values().map(Message._make).filter(lambda msg: msg.kind == "summary")
    )
    depth = 1 if state.getNumPartitions() <= _MAX_GATHERED_TASKS else 2
    total = summaries.map(lambda msg: msg.arrays[0]).treeReduce(np.add, depth)
    return total[:-1].reshape(width, width), total[-1]


def _unpack_vectors(state: RDD, pairs: DataFrame, key: str) -> DataFrame:
    def to_columns(ids: np.ndarray, vectors: np.ndarray) -> dict:
        return {key: _deserialize_ids(ids), "embedding": from_matrix(vectors)}

    schema = f"{key} {dict(pairs.dtypes)[key]}, embedding array<float>"
    return unpack_messages(
        from_tuple_rdd(state.values(), pairs.sparkSession),
        "vectors",
        to_columns,
        schema,
    )


def _serialize_ids(ids: pa.Array) -> np.ndarray:
    """Serialize ids of any type to Arrow IPC bytes for use in a message."""
    batch = pa.record_batch({"id": ids})
    stream = pa.BufferOutputStream()
    with pa.ipc.new_stream(stream, batch.schema) as writer:
        writer.write(batch)
    return np.frombuffer(stream.getvalue(), np.uint8)


def _deserialize_ids(id_bytes: np.ndarray) -> pa.Array:
    return pa.ipc.open_stream(id_bytes.tobytes()).read_next_batch()["id"]
