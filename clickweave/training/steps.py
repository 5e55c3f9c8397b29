"""Distributed gradient training steps, with two shuffles per step.

Every user and node has a ``slot``, and task ``slot % n_tasks`` stores its vector in a shard. In the first shuffle,
the shards send each task the deduplicated vectors that its batches need. In the second, the tasks return the summed
gradients, and each shard updates all its vectors. A hot id therefore costs one vector per task and step. With
``ResidentBlockRunner``, a user's vector is co-located with that user's examples and is never shuffled.

=========  ===========================================================================================
Message    Arrays
=========  ===========================================================================================
shard      slots, their vectors, and the optimiser state
examples   the batch number, user slot, node slot, weight and target of each of a task's examples, and
           the full batch size if the batch is split across tasks
negatives  the slots of a pool of nodes, and the user and node slots of the seen pairs within it
block      the user slot, node slot, weight and target of all examples for a group of users, and which
           of those users are split across blocks
seen       the user and node slots of the pairs that a block's split users have within its pool
request    the slots that a task needs from a shard
vectors    the requested slots, and their vectors
gradients  slots, and their gradients
losses     the epoch, number, size and mean loss of each reported batch
=========  ===========================================================================================
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import groupby, zip_longest

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.arrays import (
    from_matrix,
    sorted_distinct,
    sum_rows_by_group,
    to_matrix,
)
from clickweave.operators.skew import group_by_block
from clickweave.training.objectives import Batch, Objective, NegativeSampler
from clickweave.training.optimisers import Optimiser
from clickweave.training.parcels import (
    MESSAGE_SCHEMA,
    Message,
    handle_messages_locally,
    from_tuple_rdd,
    to_tuple_rdd,
    delivered,
    exchange_messages,
    cache_and_release_shuffles,
    materialize_shuffle,
    serialize_messages,
    unpack_messages,
)

BATCH_LOSS_SCHEMA = "epoch int, batch long, n_examples long, loss double"

# Shards are split into messages of this many vectors, so that no row exceeds a few megabytes.
_VECTORS_PER_MESSAGE = 4_096
# Process this many vectors at a time, so that temporary arrays fit in the CPU cache.
_CHUNK_ROWS = 1_024


@dataclass(frozen=True)
class Step:
    """Step ``number`` of an ``epoch``, which processes ``n_batches`` and applies the run's ``update``-th update."""

    objective: Objective
    optimiser: Optimiser
    seed: int
    n_nodes: int
    epoch: int
    number: int
    update: int
    n_batches: int

    def differentiate(
        self, examples: list[Message], negatives: list[Message], sent: list[Message]
    ) -> Iterator[Message]:
        """Yield the batch losses and, for each shard, the gradients of the vectors that it sent."""
        slots = np.sort(np.concatenate([msg.arrays[0] for msg in sent]))
        positions = [np.searchsorted(slots, msg.arrays[0]) for msg in sent]
        vectors = np.empty_like(
            sent[0].arrays[1], shape=(len(slots), sent[0].arrays[1].shape[1])
        )
        for rows, msg in zip(positions, sent):
            vectors[rows] = msg.arrays[1]
        grad_sum = np.zeros_like(vectors)
        losses = [
            self._add_gradients(grad_sum, slots, vectors, *work)
            for work in zip_longest(examples, negatives)
        ]
        if not (
            np.isfinite(grad_sum).all()
            and all(np.isfinite(msg.arrays[-1]).all() for msg in losses)
        ):
            raise FloatingPointError(
                f"vectors overflowed in epoch {self.epoch}; check the start and the rate"
            )

        del vectors
        yield from losses
        has_gradient = grad_sum.any(axis=1)
        for rows, msg in zip(positions, sent):
            rows = rows[has_gradient[rows]]
            yield Message(
                "gradients",
                msg.source,
                self.number,
                msg.task,
                (slots[rows], grad_sum.take(rows, axis=0)),
            )

    def _add_gradients(
        self,
        grad_sum: np.ndarray,
        slots: np.ndarray,
        vectors: np.ndarray,
        examples: Message,
        negatives: Message | None,
    ) -> Message:
        """Accumulate the gradients of one examples message into ``grad_sum``, and return its batch losses."""
        (
            _,
            task,
            _,
            _,
            (batch_ids, users, nodes, weights, targets, *full_batch_sizes),
        ) = examples
        users, nodes = np.searchsorted(slots, [users, nodes])
        sampler = None
        if negatives:
            pool, *seen = negatives.arrays
            sampler = NegativeSampler(
                *np.searchsorted(slots, seen), np.isin(slots, pool)
            )

        def make_batch(chunk: slice) -> Batch:
            return Batch(
                users[chunk],
                nodes[chunk],
                weights[chunk],
                targets[chunk],
                sampler,
                self.n_nodes,
            )

        losses = []
        batch_ids, starts, sizes = np.unique(
            batch_ids, return_index=True, return_counts=True
        )
        if full_batch_sizes:
            example_losses = np.empty(len(users))
            for chunk in _chunk_slices(len(users), _CHUNK_ROWS):
                scale = self.optimiser.batch_weight(
                    full_batch_sizes[0][chunk], self.n_batches
                )
                example_losses[chunk], *sparse_grads = self.objective.by_example(
                    vectors, make_batch(chunk), scale
                )
                rows, gradients = sum_rows_by_group(*sparse_grads)
                grad_sum[rows] += gradients
            losses = np.add.reduceat(example_losses, starts) / sizes
        else:
            for batch_id, start, size in zip(batch_ids, starts, sizes.tolist()):
                rng = np.random.default_rng([self.seed, self.epoch, batch_id])
                loss, *sparse_grads = self.objective.gradient(
                    vectors, make_batch(slice(start, start + size)), rng
                )
                rows, gradients = sum_rows_by_group(*sparse_grads)
                grad_sum[rows] += (
                    self.optimiser.batch_weight(size, self.n_batches) * gradients
                )
                losses.append(float(loss))
        return Message(
            "losses",
            task,
            0,
            task,
            (np.full(len(batch_ids), self.epoch, np.int32), batch_ids, sizes, losses),
        )

    def move(
        self,
        shard: list[Message],
        requests: list[Message],
        grad_messages: list[Message],
    ) -> Iterator[Message]:
        """Apply the gradients to a shard, and serve the next step's requests from it."""
        slots, vectors, memory = _concat_sorted_by_slot(shard)
        grad_sum = np.zeros_like(vectors)
        for grad_slots, gradients in (msg.arrays for msg in grad_messages):
            grad_sum[np.searchsorted(slots, grad_slots)] += gradients
        for chunk in _chunk_slices(len(slots), _CHUNK_ROWS):
            self.optimiser.move(
                vectors[chunk], memory[chunk], grad_sum[chunk], self.update
            )
        return _emit_shard_and_responses(
            shard[0].task, slots, vectors, memory, requests
        )


def run_steps(parcels: DataFrame, steps: Sequence[Step], n_tasks: int) -> DataFrame:
    """Chain consecutive steps into one query plan. ``parcels`` holds the shards and those steps' work messages."""
    parcels = exchange_messages(
        parcels, n_tasks, steps[0].number, ["shard", "request"], _serve_and_retain_shard
    )
    for step in steps:
        parcels = exchange_messages(
            parcels,
            n_tasks,
            step.number,
            ["examples", "negatives", "vectors"],
            step.differentiate,
        )
        parcels = exchange_messages(
            parcels,
            n_tasks,
            step.number + 1,
            ["shard", "request", "gradients"],
            step.move,
        )
    return parcels


@contextmanager
def steps_in_place(
    parcels: DataFrame, work: Sequence[DataFrame], steps: Sequence[Step], n_tasks: int
) -> Iterator[DataFrame]:
    """Run steps like ``run_steps``, but keep large shards cached per task and shuffle only vectors and gradients.

    ``work`` holds each step's ``build_work_messages`` output. After each update, the step's shuffle files and the
    previous shards are released, so only one step is on disk at a time. Store the result inside the ``with`` block.
    """
    state = prev_state = delivered(to_tuple_rdd(parcels), n_tasks)
    try:
        cache_and_release_shuffles(state)
        for step, work_df in zip(steps, work):
            work_rdd = delivered(to_tuple_rdd(work_df), n_tasks)
            responses = delivered(
                handle_messages_locally(
                    state.union(work_rdd), ["shard", "request"], _serve_requests
                ).values(),
                n_tasks,
            )
            grad_messages = handle_messages_locally(
                responses.union(work_rdd),
                ["examples", "negatives", "vectors"],
                step.differentiate,
            )
            prev_state, received = state, delivered(grad_messages.values(), n_tasks)
            state = handle_messages_locally(
                prev_state.union(received),
                ["shard", "request", "gradients"],
                step.move,
                kept="losses",
            )
            if step is not steps[-1]:
                cache_and_release_shuffles(state)
                prev_state.unpersist()
        # Free the vector shuffle early: two stored states will soon coexist, and the last update needs only gradients.
        materialize_shuffle(received)
        responses.cleanShuffleDependencies(blocking=True)
        yield from_tuple_rdd(state.values(), parcels.sparkSession)
    finally:
        state.unpersist().cleanShuffleDependencies()
        prev_state.unpersist()


class ResidentBlockRunner:
    """Runs steps on blocks of examples that are cached per task, co-located with the shards.

    Each task builds its own work messages, and only messages for other tasks are shuffled.
    """

    def __init__(self, blocks: DataFrame, n_tasks: int):
        self._spark = blocks.sparkSession
        self._n_tasks = n_tasks
        self._blocks = cache_and_release_shuffles(
            delivered(to_tuple_rdd(blocks), n_tasks)
        )
        self._state = None
        self.n_unstored = 0

    def run(
        self,
        parcels: DataFrame,
        steps: Sequence[Step],
        build_work: Callable,
        seen: DataFrame | None,
    ) -> DataFrame:
        """Run the steps and return the shards and losses. ``parcels`` is read only initially and after ``drop_state``.

        ``build_work`` creates a task's work messages from the step number, its blocks and its partition of ``seen``.
        """
        if self._state is None:
            self._state = cache_and_release_shuffles(
                delivered(to_tuple_rdd(parcels), self._n_tasks)
            )
        task_data = (
            self._blocks
            if seen is None
            else self._blocks.union(delivered(to_tuple_rdd(seen), self._n_tasks))
        )
        for step in steps:
            prev_state = self._state
            work = handle_messages_locally(
                task_data, ["block", "seen"], partial(build_work, step.number)
            )
            responses = handle_messages_locally(
                prev_state.union(self._from_others(work)),
                ["shard", "request"],
                _serve_requests,
            )
            step_inputs = prev_state.union(work.filter(_is_local_message)).union(
                self._from_others(responses)
            )
            kinds = ["shard", "request", "examples", "negatives", "vectors"]
            grad_messages = handle_messages_locally(
                step_inputs, kinds, partial(_compute_gradients_with_local_shard, step)
            )
            grad_messages.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            received = prev_state.union(grad_messages.filter(_is_local_message)).union(
                self._from_others(grad_messages)
            )
            self._state = handle_messages_locally(
                received, ["shard", "request", "gradients"], step.move, kept="losses"
            )
            try:
                cache_and_release_shuffles(self._state)
                grad_messages.cleanShuffleDependencies(blocking=True)
            finally:
                grad_messages.unpersist()
                prev_state.unpersist()
        self.n_unstored += len(steps)
        return from_tuple_rdd(self._state.values(), self._spark)

    def drop_state(self) -> None:
        """Unpersist the cached shards. Call this only after the last result has been stored."""
        if self._state is not None:
            self._state.unpersist()
        self._state, self.n_unstored = None, 0

    def release(self) -> None:
        self.drop_state()
        self._blocks.unpersist()

    def _from_others(self, parcels: RDD) -> RDD:
        return delivered(
            parcels.filter(lambda keyed: not _is_local_message(keyed)).values(),
            self._n_tasks,
        )


def build_work_messages(
    task: int,
    step: int,
    n_tasks: int,
    examples: Sequence[np.ndarray],
    negatives: Sequence[np.ndarray] = (),
    block: int = 0,
    local_slots: np.ndarray | None = None,
) -> Iterator[Message]:
    """Yield a task's work for a step: its ``examples``, which must be sorted by batch, and its requests to the shards.

    A task may have several blocks of examples, each with its own ``negatives``. ``local_slots`` lists slots stored in
    the task's own shard.
    """
    yield Message("examples", task, step, block, examples)
    if negatives:
        yield Message("negatives", task, step, block, negatives)
    required_slots = sorted_distinct(np.concatenate([*examples[1:3], *negatives[:1]]))
    owner_tasks = (
        required_slots % n_tasks
        if local_slots is None
        else np.where(
            np.isin(required_slots, local_slots), task, required_slots % n_tasks
        )
    )
    order = np.argsort(owner_tasks, kind="stable")
    shards, starts = np.unique(owner_tasks[order], return_index=True)
    for shard, slots in zip(
        shards.tolist(), np.split(required_slots[order], starts[1:])
    ):
        yield Message("request", shard, step, task, [slots])


def pack_shards(
    state: DataFrame, optimiser: Optimiser, dtype: type, n_tasks: int
) -> DataFrame:
    """Pack ``(slot, embedding)`` rows into shard messages.

    The optional ``keeper`` and ``memory`` columns give the owning task and the optimiser state from earlier steps.
    """

    def pack_shard(table: pa.Table) -> pa.Table:
        vectors = to_matrix(table["embedding"], dtype)
        memory = (
            to_matrix(table["memory"], dtype)
            if "memory" in table.column_names
            else optimiser.first_memory(vectors)
        )
        return pa.table(
            serialize_messages(
                _emit_shard_and_responses(
                    table["block"][0].as_py(),
                    np.asarray(table["slot"]),
                    vectors,
                    memory,
                    [],
                )
            )
        )

    owner_task = F.expr(
        "keeper" if "keeper" in state.columns else f"int(slot % {n_tasks})"
    )
    return group_by_block(state.withColumn("block", owner_task), n_tasks).applyInArrow(
        pack_shard, MESSAGE_SCHEMA
    )


def unpack_shards(parcels: DataFrame, dtype: type) -> DataFrame:
    """Unpack shard messages into one ``(slot, embedding, memory)`` row per vector."""

    def to_columns(slots: np.ndarray, vectors: np.ndarray, memory: np.ndarray) -> dict:
        return {
            "slot": slots,
            "embedding": from_matrix(vectors, dtype),
            "memory": from_matrix(memory, dtype),
        }

    array_type = "array<double>" if dtype == np.float64 else "array<float>"
    return unpack_messages(
        parcels,
        "shard",
        to_columns,
        f"slot long, embedding {array_type}, memory {array_type}",
    )


def unpack_losses(parcels: DataFrame) -> DataFrame:
    """Return the batch losses of all steps applied to ``parcels``, as ``BATCH_LOSS_SCHEMA`` rows."""
    columns = "epoch", "batch", "n_examples", "loss"
    return unpack_messages(
        parcels, "losses", lambda *arrays: dict(zip(columns, arrays)), BATCH_LOSS_SCHEMA
    )


def merge_batch_losses(losses: DataFrame) -> DataFrame:
    """Merge the tasks' partial ``BATCH_LOSS_SCHEMA`` rows into one weighted mean loss per batch."""
    agg_exprs = (
        "sum(n_examples) AS n_examples",
        "sum(n_examples * loss) / sum(n_examples) AS loss",
    )
    return losses.groupBy("epoch", "batch").agg(*map(F.expr, agg_exprs))


def _is_local_message(keyed: tuple[int, tuple]) -> bool:
    return keyed[0] == Message(*keyed[1]).task


def _compute_gradients_with_local_shard(
    step: Step,
    shard: list[Message],
    requests: list[Message],
    examples: list[Message],
    negatives: list[Message],
    sent: list[Message],
) -> Iterator[Message]:
    if examples:
        yield from step.differentiate(
            examples,
            negatives,
            [*sent, *(_serve_requests(shard, requests) if requests else ())],
        )


def _serve_and_retain_shard(
    shard: list[Message], requests: list[Message]
) -> Iterator[Message]:
    return _emit_shard_and_responses(
        shard[0].task, *_concat_sorted_by_slot(shard), requests
    )


def _serve_requests(shard: list[Message], requests: list[Message]) -> Iterator[Message]:
    slots, vectors = _concat_sorted_by_slot(
        [msg._replace(arrays=msg.arrays[:2]) for msg in shard]
    )
    return _build_responses(shard[0].task, slots, vectors, requests)


def _emit_shard_and_responses(
    task: int,
    slots: np.ndarray,
    vectors: np.ndarray,
    memory: np.ndarray,
    requests: list[Message],
) -> Iterator[Message]:
    """Yield the shard as messages to its own task, followed by the responses to ``requests``."""
    for chunk in _chunk_slices(len(slots), _VECTORS_PER_MESSAGE):
        yield Message(
            "shard", task, 0, task, (slots[chunk], vectors[chunk], memory[chunk])
        )
    yield from _build_responses(task, slots, vectors, requests)


def _build_responses(
    task: int, slots: np.ndarray, vectors: np.ndarray, requests: list[Message]
) -> Iterator[Message]:
    """Yield the requested vectors, deduplicated across each task's blocks. ``requests`` must be sorted by source."""
    for (source, step), task_requests in groupby(
        requests, lambda msg: (msg.source, msg.step)
    ):
        requested_slots = sorted_distinct(
            np.concatenate([msg.arrays[0] for msg in task_requests])
        )
        yield Message(
            "vectors",
            source,
            step,
            task,
            (
                requested_slots,
                vectors.take(np.searchsorted(slots, requested_slots), axis=0),
            ),
        )


def _concat_sorted_by_slot(parcels: list[Message]) -> list[np.ndarray]:
    """Concatenate the messages' corresponding arrays and sort them by the first array, which holds the slots."""
    arrays = [
        np.concatenate(chunks) for chunks in zip(*(msg.arrays for msg in parcels))
    ]
    if (np.diff(arrays[0]) > 0).all():
        return arrays
    order = np.argsort(arrays[0])
    return [array[order] for array in arrays]


def _chunk_slices(n_rows: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, n_rows, size))
