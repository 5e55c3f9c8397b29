"""Batch planners that partition an epoch's examples into steps, tasks and batches.

Each example has its id columns, a ``user_slot``, a ``node_slot``, a ``weight`` and a ``target``. User slots come
first, followed by node slots. The number of tasks is derived from the data, never from the cluster size.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.arrays import sort_table
from clickweave.functions.columns import PAIR_COLUMNS
from clickweave.operators.batches import batch_number
from clickweave.operators.ordering import with_row_number
from clickweave.operators.skew import KeyLoad, bounded_join, group_by_block
from clickweave.session import rebind_to_session, clone_session
from clickweave.sources.scratch import (
    LARGE_ROW_PARQUET_OPTIONS,
    IterationStateStore,
    stored_in_parts,
)
from clickweave.training.parcels import MESSAGE_SCHEMA, Message, serialize_messages
from clickweave.training.schedule import Schedule
from clickweave.training.steps import build_work_messages

_EXAMPLE_COLUMNS = ("user_slot", "node_slot", "weight", "target")

# Small datasets still use up to this many tasks, provided each gets the minimum number of examples per step.
_SMALL_TASK_COUNT = 8
_MIN_TASK_EXAMPLES = 4_096
# Up to this many user blocks run sequentially in one task and share the node vectors it receives.
_MAX_TASK_BLOCKS = 6


class BatchPlanner(ABC):
    """Base planner: computes ``n_steps`` per epoch and ``n_tasks`` per step, and builds their work messages."""

    def __init__(
        self,
        examples: DataFrame,
        schedule: Schedule,
        n_examples: int,
        n_users: int,
        n_nodes: int,
    ):
        self._examples = examples
        self._schedule = schedule
        self._n_users = n_users
        self._n_nodes = n_nodes
        self._identity = [
            *PAIR_COLUMNS,
            *(["copy"] if "copy" in examples.columns else []),
        ]
        self._n_batches = math.ceil(n_examples / schedule.batch_size)
        self.n_steps = min(schedule.steps_per_epoch or self._n_batches, self._n_batches)
        self.n_tasks = max(
            1,
            min(
                _SMALL_TASK_COUNT,
                self.n_batches(0) * schedule.batch_size // _MIN_TASK_EXAMPLES,
            ),
            math.ceil(self._examples_at_once() / schedule.max_task_examples),
            math.ceil((n_users + n_nodes) / schedule.max_task_vectors),
        )

    def n_batches(self, step: int) -> int:
        return len(range(step, self._n_batches, self.n_steps or 1))

    def max_step_vectors(self) -> int:
        """Estimate the maximum number of vectors requested across all tasks in one step."""
        n_examples = self.n_batches(0) * self._schedule.batch_size
        return sum(
            min(n_examples, self.n_tasks * n_ids)
            for n_ids in (self._n_users, self._n_nodes)
        )

    @contextmanager
    def dealt(
        self, epoch: int, steps_per_job: int
    ) -> Iterator[Callable[[range], DataFrame]]:
        """Yield a function, valid within the context, that returns the ``work`` for each job of ``steps_per_job`` steps.

        A multi-job epoch is planned once and stored partitioned by job, so extra updates need no extra data scans.
        """
        if self.n_steps <= steps_per_job:
            yield partial(self.work, epoch)
            return
        work_df = self.work(epoch, range(self.n_steps)).withColumn(
            "job", F.expr(f"step div {steps_per_job}")
        )
        with stored_in_parts(
            rebind_to_session(
                work_df, clone_session(work_df.sparkSession, LARGE_ROW_PARQUET_OPTIONS)
            ),
            "job",
        ) as stored_df:
            yield lambda steps: stored_df.where(
                F.col("job") == steps.start // steps_per_job
            ).drop("job")

    @abstractmethod
    def work(self, epoch: int, steps: range) -> DataFrame:
        """Build the work messages of all tasks for a range of consecutive steps in an epoch."""

    @abstractmethod
    def _examples_at_once(self) -> int:
        """Return the number of examples that must be in memory at once across all tasks."""


class GlobalBatchPlanner(BatchPlanner):
    """Reshuffles all examples every epoch, so each batch is a sample of the full dataset.

    Step ``s`` processes the batches where ``batch % n_steps == s``. Neither the batches nor their
    random draws depend on the number of tasks.
    """

    def work(self, epoch, steps):
        n_tasks = self.n_tasks
        dtype = self._schedule.dtype

        def serialize_work(examples: pa.Table) -> pa.Table:
            task, step = (examples[name][0].as_py() for name in ("task", "step"))
            examples = sort_table(examples, "batch", "place", *_EXAMPLE_COLUMNS)
            batch_sizes = (
                [np.asarray(examples["batch_size"], dtype)]
                if "batch_size" in examples.column_names
                else []
            )
            arrays = (
                np.asarray(examples["batch"]),
                *_examples_to_arrays(examples, dtype),
                *batch_sizes,
            )
            return pa.table(
                serialize_messages(build_work_messages(task, step, n_tasks, arrays))
            )

        assigned_df = self._with_task(self._batched(epoch)).withColumn(
            "step", F.expr(f"int(batch % {self.n_steps})")
        )
        assigned_df = assigned_df.where(F.col("step").between(steps[0], steps[-1]))
        return (
            assigned_df.repartitionById(n_tasks, "task")
            .groupBy("task", "step")
            .applyInArrow(serialize_work, MESSAGE_SCHEMA)
        )

    def _examples_at_once(self):
        return self.n_batches(0) * self._schedule.batch_size

    def _batched(self, epoch: int) -> DataFrame:
        """Add the ``batch`` and ``place`` (sort position) columns. Random batching needs only a hash, not a sort."""
        batch = batch_number(
            self._n_batches, self._schedule.seed, F.lit(epoch - 1), *self._identity
        )
        return self._examples.withColumns({"batch": batch, "place": F.lit(0)})

    def _with_task(self, batched_df: DataFrame) -> DataFrame:
        task_expr = f"int(batch div {self.n_steps} % {self.n_tasks}) AS task"
        return batched_df.selectExpr("batch", "place", *_EXAMPLE_COLUMNS, task_expr)


class UserPartitionedBatchPlanner(GlobalBatchPlanner):
    """Builds the same global batches for a ``PerExampleObjective``, but partitions examples across tasks by user.

    Each user's vector is sent to one task per step, regardless of the task count. Only hot users, those with too many
    examples, are split across tasks. Each example carries the ``batch_size`` of its full batch.
    """

    def __init__(self, examples, schedule, n_examples, n_users, n_nodes):
        super().__init__(examples, schedule, n_examples, n_users, n_nodes)
        self._users = KeyLoad.measure(
            examples,
            "user_slot",
            max(1, self.n_steps * schedule.max_task_examples // 4),
        )

    def _with_task(self, batched_df):
        batch_sizes = batched_df.groupBy("batch").agg(F.count("*").alias("batch_size"))
        joined_df = bounded_join(batched_df, batch_sizes, self._n_batches, "batch")
        assigned_df = self._users.place(
            joined_df, F.struct(*self._identity), self.n_tasks
        )
        return assigned_df.selectExpr(
            "batch", "place", *_EXAMPLE_COLUMNS, "batch_size", "block AS task"
        )


class OrderedBatchPlanner(GlobalBatchPlanner):
    """Assigns examples to consecutive batches in the schedule's sort order."""

    _sorted: tuple[int, DataFrame] | None = None

    def __init__(self, examples, schedule, n_examples, n_users, n_nodes):
        super().__init__(examples, schedule, n_examples, n_users, n_nodes)
        self._copies = IterationStateStore(examples.sparkSession, keep=1)

    @contextmanager
    def dealt(self, epoch, steps_per_job):
        """Yield the epoch's work function and discard the sorted copy of the examples on exit."""
        try:
            with super().dealt(epoch, steps_per_job) as get_work:
                yield get_work
        finally:
            self._sorted = None
            self._copies.discard()

    def _batched(self, epoch):
        if self._sorted is None or self._sorted[0] != epoch:
            sort_keys = [
                self._schedule.order.key(epoch),
                *self._identity,
                "weight",
                "target",
            ]
            self._sorted = epoch, with_row_number(
                self._examples, sort_keys, "place", keep=self._copies.store
            )
        return self._sorted[1].withColumn(
            "batch", F.expr(f"place div {self._schedule.batch_size}")
        )


class UserBlockPlanner(BatchPlanner):
    """Assigns users to fixed blocks, so each block can sample negatives from nodes its users have not seen.

    Nodes are partitioned into pools of bounded size, and each block gets a uniformly random pool every epoch. A user
    with too many examples for one block is split across several, each receiving the user's seen nodes in its pool.

    Blocks that share a pool are colocated in a task, so the pool and its gradients are transferred once for all of them.
    """

    def __init__(self, examples, schedule, n_examples, n_users, n_nodes):
        if schedule.order:
            raise ValueError(
                "a loss that samples unseen nodes cannot follow a fixed order"
            )
        super().__init__(examples, schedule, n_examples, n_users, n_nodes)
        self._n_pools = max(1, math.ceil(n_nodes / schedule.pool_nodes))
        self._users = KeyLoad.measure(
            examples, "user_slot", max(1, schedule.max_task_examples // 4)
        )
        self._n_blocks = self.n_tasks
        self.n_tasks = max(
            min(_SMALL_TASK_COUNT, self._n_blocks),
            math.ceil(self._n_blocks / _MAX_TASK_BLOCKS),
            math.ceil((n_users + n_nodes) / schedule.max_task_vectors),
        )
        self._placed = self._users.place(
            examples, F.struct(*self._identity), self._n_blocks
        )
        rank_by_pool = np.argsort(
            np.argsort(np.arange(self._n_blocks) % self._n_pools, kind="stable")
        )
        self._task_of = (rank_by_pool * self.n_tasks // self._n_blocks).tolist()

    def max_step_vectors(self):
        n_pools_sent = min(self._n_blocks, self.n_tasks + self._n_pools - 1)
        n_nodes = (
            self.n_batches(0) * self._schedule.batch_size
            + n_pools_sent * self._schedule.pool_nodes
        )
        return self._n_users + min(n_nodes, self.n_tasks * self._n_nodes)

    def work(self, epoch, steps):
        plan_block = self._block_dealer(epoch)
        dtype = self._schedule.dtype

        def serialize_work(rows: pa.Table) -> pa.Table:
            examples = _examples_to_arrays(
                sort_table(rows.drop_null(), *_EXAMPLE_COLUMNS), dtype
            )
            seen_pairs = np.array([rows["user_slot"], rows["node_slot"]])
            return pa.table(
                serialize_messages(
                    plan_block(rows["block"][0].as_py(), steps, examples, seen_pairs)
                )
            )

        block_df = self._placed.select("block", *_EXAMPLE_COLUMNS)
        if self._users.n_hot:
            block_df = block_df.unionByName(
                self._seen_by_divided_users(self._turn(epoch)), allowMissingColumns=True
            )
        return group_by_block(block_df, self._n_blocks).applyInArrow(
            serialize_work, MESSAGE_SCHEMA
        )

    def blocks(self) -> DataFrame:
        """Build one message per block, from which its task can plan every training step via ``deal_in_place``."""
        block_to_task = self._task_of
        dtype = self._schedule.dtype

        def serialize_block(rows: pa.Table) -> pa.Table:
            block = rows["block"][0].as_py()
            examples = _examples_to_arrays(sort_table(rows, *_EXAMPLE_COLUMNS), dtype)
            split_users = np.unique(rows["user_slot"].filter(rows["divided"]))
            return pa.table(
                serialize_messages(
                    [
                        Message(
                            "block",
                            block_to_task[block],
                            0,
                            block,
                            (*examples, split_users),
                        )
                    ]
                )
            )

        block_df = self._placed.selectExpr(
            "block", *_EXAMPLE_COLUMNS, "pieces > 1 AS divided"
        )
        return group_by_block(block_df, self._n_blocks).applyInArrow(
            serialize_block, MESSAGE_SCHEMA
        )

    def deal_in_place(
        self, epoch: int
    ) -> tuple[Callable[..., Iterator[Message]], DataFrame | None]:
        """Return a function for ``ResidentBlockRunner`` to build ``work`` from ``blocks``, and any missing seen pairs."""
        plan_block = self._block_dealer(epoch)
        block_to_task = self._task_of

        def plan_task(
            step: int, blocks: list[Message], seen_messages: list[Message]
        ) -> Iterator[Message]:
            for *_, block, (*examples, split_users) in blocks:
                seen_pairs = np.hstack(
                    [
                        examples[:2],
                        *(
                            message.arrays
                            for message in seen_messages
                            if message.source == block
                        ),
                    ]
                )
                yield from plan_block(
                    block,
                    [step],
                    examples,
                    seen_pairs,
                    np.setdiff1d(examples[0], split_users),
                )

        def serialize_seen_pairs(rows: pa.Table) -> pa.Table:
            block = rows["block"][0].as_py()
            pairs = [np.asarray(rows[name]) for name in _EXAMPLE_COLUMNS[:2]]
            return pa.table(
                serialize_messages(
                    [Message("seen", block_to_task[block], 0, block, pairs)]
                )
            )

        if not self._users.n_hot:
            return plan_task, None
        seen_df = self._seen_by_divided_users(self._turn(epoch))
        return plan_task, group_by_block(seen_df, self._n_blocks).applyInArrow(
            serialize_seen_pairs, MESSAGE_SCHEMA
        )

    def with_keeper(self, state: DataFrame) -> DataFrame:
        """Add ``keeper``, the task that owns each ``slot``. Unsplit users are colocated with their examples."""
        assigned_df = self._users.place(
            state.withColumn("user_slot", F.col("slot")), "slot", self._n_blocks
        )
        colocated_task = F.when(
            F.expr(f"slot < {self._n_users} AND pieces = 1"),
            F.lit(self._task_of)[F.col("block")],
        )
        return assigned_df.select(
            *state.columns,
            colocated_task.otherwise(F.expr(f"int(slot % {self.n_tasks})")).alias(
                "keeper"
            ),
        )

    def _turn(self, epoch: int) -> int:
        return int(
            np.random.default_rng([self._schedule.seed, epoch]).integers(self._n_pools)
        )

    def _block_dealer(self, epoch: int) -> Callable[..., Iterator[Message]]:
        """Return a function that builds a block's per-step work messages from its sorted examples and seen pairs."""
        schedule = self._schedule
        n_steps = self.n_steps
        n_tasks = self.n_tasks
        n_pools = self._n_pools
        node_start = self._n_users
        node_end = self._n_users + self._n_nodes
        pool_offset = self._turn(epoch)
        n_blocks = self._n_blocks
        block_to_task = self._task_of

        def plan_block(
            block: int,
            steps: Sequence[int],
            examples: list,
            seen_pairs: np.ndarray,
            local_users: np.ndarray | None = None,
        ) -> Iterator[Message]:
            pool = np.arange(
                node_start + (block + pool_offset) % n_pools, node_end, n_pools
            )
            seen_pairs = seen_pairs[:, np.isin(seen_pairs[1], pool)]
            permutation = np.random.default_rng(
                [schedule.seed, epoch, block, 1]
            ).permutation(len(examples[0]))
            for step in steps:
                if len(indices := permutation[step::n_steps]):
                    batch_ids = (
                        np.arange(len(indices))
                        * math.ceil(len(indices) / schedule.batch_size)
                        // len(indices)
                    )
                    step_examples = [
                        (batch_ids * n_blocks + block) * n_steps + step,
                        *(array[indices] for array in examples),
                    ]
                    sampling_inputs = [
                        pool,
                        *seen_pairs[:, np.isin(seen_pairs[0], step_examples[1])],
                    ]
                    yield from build_work_messages(
                        block_to_task[block],
                        step,
                        n_tasks,
                        step_examples,
                        sampling_inputs,
                        block,
                        local_users,
                    )

        return plan_block

    def _examples_at_once(self):
        return self._n_batches * self._schedule.batch_size

    def _seen_by_divided_users(self, pool_offset: int) -> DataFrame:
        """For each ``block`` containing a split user, return that user's seen pairs within the block's pool."""
        split_examples = self._placed.where("pieces > 1")
        user_blocks = split_examples.selectExpr(
            "user_slot", "block", f"(block + {pool_offset}) % {self._n_pools} AS pool"
        ).distinct()
        pairs = split_examples.selectExpr(
            "user_slot",
            "node_slot",
            f"(node_slot - {self._n_users}) % {self._n_pools} AS pool",
        )
        seen_df = bounded_join(
            pairs, user_blocks, self._users.n_hot * self.n_tasks, ["user_slot", "pool"]
        )
        return seen_df.select("block", "user_slot", "node_slot")


def _examples_to_arrays(examples: pa.Table, dtype: type) -> list[np.ndarray]:
    return [
        np.asarray(examples[name], np.int64 if name.endswith("slot") else dtype)
        for name in _EXAMPLE_COLUMNS
    ]
