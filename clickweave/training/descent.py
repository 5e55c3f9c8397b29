"""Synchronous data-parallel training of user and node embeddings, with parameters sharded across tasks.

All gradient-based models share this trainer. An ``Objective`` computes the gradient of a batch, and a ``Schedule``
configures the optimiser and batching. All gradients in a step are computed from the same vectors, and every step sees
all earlier updates, so the result matches single-machine training on any number of cores.

Ids are indexed once. After that, each step is two shuffles of packed arrays with no join. A few steps run as one Spark
job whose result is checkpointed, so losing an executor costs at most those steps. The job's shuffle files and the
previous state are then released, so disk usage does not grow with the number of steps.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, fields
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.columns import PAIR_COLUMNS, dot
from clickweave.operators.embeddings import Embeddings
from clickweave.operators.ordering import with_row_number
from clickweave.operators.skew import bounded_join
from clickweave.session import run_concurrently, rebind_to_session, clone_session
from clickweave.sources.files import TempFolderManager
from clickweave.sources.scratch import (
    LARGE_ROW_PARQUET_OPTIONS,
    IterationStateStore,
    materialize,
    store,
)
from clickweave.training.dealing import (
    BatchPlanner,
    UserPartitionedBatchPlanner,
    GlobalBatchPlanner,
    OrderedBatchPlanner,
    UserBlockPlanner,
)
from clickweave.training.objectives import PerExampleObjective, Objective
from clickweave.training.schedule import Schedule
from clickweave.training.snapshots import Snapshot, SnapshotStore
from clickweave.training.steps import (
    ResidentBlockRunner,
    Step,
    pack_shards,
    run_steps,
    steps_in_place,
    unpack_losses,
    unpack_shards,
    merge_batch_losses,
)

# A job that shuffles its shards retains all shuffle files until it ends. It runs fewer steps to fit the byte limit.
_MAX_JOB_STEPS = 8
_MAX_JOB_BYTES = 8 << 30
# Shards up to this total size are included in the shuffles, which needs fewer tasks than keeping them in place.
_MAX_CARRIED_BYTES = 64 << 20
# Likewise, user blocks with up to this many examples in total are reshuffled every epoch.
_MAX_CARRIED_EXAMPLES = 1_000_000


@dataclass(frozen=True)
class TrainingHistory:
    """Losses and embeddings of a training run. Epochs are 1-based; this call trained those after ``resumed_after``.

    ``batch_losses`` has the ``epoch``, ``batch``, ``n_examples`` and mean ``loss`` of every batch, measured before its
    update, and ``losses`` is their sum per epoch. ``states`` holds the embeddings after each retained epoch.
    """

    losses: list[float]
    batch_losses: DataFrame
    states: dict[int, DataFrame]
    updates: int
    resumed_after: int

    @property
    def embeddings(self) -> Embeddings:
        """The embeddings after the final epoch."""
        state = self.states[len(self.losses)]
        return Embeddings(
            *(
                state.where(F.isnotnull(key)).select(key, "embedding")
                for key in PAIR_COLUMNS
            )
        )

    def scores(self, pairs: DataFrame) -> DataFrame:
        """Return ``pairs`` once per retained ``epoch``, with the dot product of that epoch's vectors as ``score``."""
        epoch_states = (
            state.withColumn("epoch", F.lit(epoch))
            for epoch, state in self.states.items()
        )
        states = reduce(DataFrame.unionByName, epoch_states)
        users = states.selectExpr(
            "epoch AS epoch", "cookie AS cookie", "embedding AS user_vector"
        )
        nodes = states.selectExpr(
            "epoch AS epoch", "node AS node", "embedding AS node_vector"
        )
        joined = pairs.join(users, "cookie").join(nodes, ["epoch", "node"])
        return joined.select(
            "epoch", *pairs.columns, dot("user_vector", "node_vector").alias("score")
        )


def run_gradient_descent(
    examples: DataFrame,
    start: Embeddings,
    objective: Objective,
    schedule: Schedule,
    keep_epochs: bool = False,
    snapshot_path: str | None = None,
    watched: DataFrame | None = None,
) -> TrainingHistory:
    """Train on ``(cookie, node)`` examples, with optional ``weight`` and ``target`` columns.

    Duplicate pairs should have distinct ``copy`` numbers so that they can be assigned to different batches.
    ``start`` must contain a vector for every id in ``examples``, which is read more than once. Only the final state is
    retained unless ``keep_epochs`` is set. If ``watched`` pairs are given, earlier states may contain only their ids.

    With a ``snapshot_path``, the state is saved after every epoch. A run that finds completed epochs there resumes
    after them and gives the same result as an uninterrupted run. Only the number of epochs may change when resuming.
    """
    trainer = _Trainer(examples, objective, schedule)
    snapshots = snapshot_path and SnapshotStore(
        examples.sparkSession, snapshot_path, trainer.identity(start)
    )
    resume_snapshot = snapshots.latest(schedule.epochs) if snapshots else None
    trainer.begin(resume_snapshot or start)
    resumed_after, states = trainer.epoch, {}
    get_current_vectors = trainer.watch(watched)
    if keep_epochs:
        states = {
            epoch: snapshots.latest(epoch).state.drop("memory")
            for epoch in range(1, resumed_after + 1)
        }
    while trainer.epoch < schedule.epochs:
        trainer.run_epoch()
        if snapshots:
            snapshots.save(trainer.snapshot())
        if keep_epochs and trainer.epoch < schedule.epochs:
            states[trainer.epoch] = materialize(get_current_vectors())

    final_snapshot = trainer.snapshot()
    states[final_snapshot.epoch], batch_losses = run_concurrently(
        examples.sparkSession,
        lambda: store(final_snapshot.state.drop("memory")),
        lambda: materialize(final_snapshot.losses),
    )
    trainer.release()
    loss_by_epoch = dict(batch_losses.groupBy("epoch").sum("loss").collect())
    losses = [loss_by_epoch.get(epoch, 0.0) for epoch in range(1, schedule.epochs + 1)]
    return TrainingHistory(
        losses, batch_losses, states, final_snapshot.updates, resumed_after
    )


class _Trainer:
    """Training state between epochs: the id-to-slot mapping, batch planner, and shards and losses as stored messages."""

    def __init__(self, examples: DataFrame, objective: Objective, schedule: Schedule):
        defaults = {
            name: F.lit(1.0)
            for name in ("weight", "target")
            if name not in examples.columns
        }
        self._examples = examples.withColumns(defaults)
        self._objective = objective
        self._schedule = schedule
        self.epoch = 0
        self._updates = 0
        self._earlier_losses = []
        # Disable AQE: a chain of steps has only one possible plan, so replanning after every shuffle is pure overhead.
        self._step_session = clone_session(
            examples.sparkSession,
            {"spark.sql.adaptive.enabled": "false", **LARGE_ROW_PARQUET_OPTIONS},
        )
        self.generations = IterationStateStore(examples.sparkSession, keep=1)
        self._tables = TempFolderManager(examples.sparkSession)
        self._resident: ResidentBlockRunner | None = None

    def identity(self, start: Embeddings) -> dict[str, str]:
        """Return the fingerprint of the settings and data, which must match to resume a run."""
        digest = F.sum(
            F.xxhash64(*PAIR_COLUMNS, "weight", "target").cast("decimal(38)")
        )
        n_examples, digest = self._examples.agg(F.count("*"), digest).first()
        settings = {
            field.name: getattr(self._schedule, field.name)
            for field in fields(self._schedule)
        }
        width = [size for (size,) in start.nodes.select(F.size("embedding")).take(1)]
        metadata = {
            "objective": self._objective,
            "width": width,
            "example count": n_examples,
            "example digest": digest,
        }
        return {
            name: str(value)
            for name, value in (settings | metadata).items()
            if name != "epochs"
        }

    def begin(self, start: Embeddings | Snapshot) -> None:
        """Assign each id a slot index and partition the initial vectors into shards."""
        examples = self._examples
        store_temp = partial(store, owner=self._tables)
        ids = (
            examples.select("cookie")
            .unionByName(examples.select("node"), allowMissingColumns=True)
            .distinct()
        )
        self._slots, n_examples = run_concurrently(
            examples.sparkSession,
            lambda: with_row_number(ids, ["node", "cookie"], "slot", keep=store_temp),
            examples.count,
        )
        n_users, self._n_nodes = self._slots.agg(*map(F.count, PAIR_COLUMNS)).first()
        for key, slot_col, n_ids in (
            ("cookie", "user_slot", n_users),
            ("node", "node_slot", self._n_nodes),
        ):
            examples = bounded_join(
                examples,
                self._slots.select(key, F.col("slot").alias(slot_col)),
                n_ids,
                key,
            )
        planner_class = self._dealer_class(n_examples)
        self._dealer = planner_class(
            store_temp(examples), self._schedule, n_examples, n_users, self._n_nodes
        )

        if isinstance(start, Snapshot):
            self.epoch, self._updates, self._earlier_losses = (
                start.epoch,
                start.updates,
                [start.losses],
            )
            tables, columns = (start.state, start.state), ["embedding", "memory"]
        else:
            tables, columns = (start.users, start.nodes), ["embedding"]
        indexed_tables = (
            self._slots.join(table.select(key, *columns), key)
            for key, table in zip(PAIR_COLUMNS, tables)
        )
        state = reduce(DataFrame.unionByName, indexed_tables).select("slot", *columns)
        widths = (
            tables[1].where("embedding IS NOT NULL").select(F.size("embedding")).take(1)
        )
        self._plan_jobs(n_users + self._n_nodes, widths[0][0] if widths else 0)
        if planner_class is UserBlockPlanner and (
            self._in_place or n_examples > _MAX_CARRIED_EXAMPLES
        ):
            self._resident = ResidentBlockRunner(
                self._dealer.blocks(), self._dealer.n_tasks
            )
            state = self._dealer.with_keeper(state)
        self._parcels = pack_shards(
            state, self._schedule.optimiser, self._schedule.dtype, self._dealer.n_tasks
        )

    def run_epoch(self) -> None:
        self.epoch += 1
        if self._resident:
            self._run_resident()
        else:
            self._run_dealt()
        self._updates += self._dealer.n_steps
        if isinstance(self._dealer, UserPartitionedBatchPlanner):
            self._earlier_losses.append(
                store(merge_batch_losses(unpack_losses(self._parcels)))
            )
            self._parcels = self._parcels.where("kind != 'losses'")

    def snapshot(self) -> Snapshot:
        state = self._slots.join(
            unpack_shards(self._parcels, self._schedule.dtype), "slot"
        ).drop("slot")
        losses = reduce(
            DataFrame.unionByName, self._earlier_losses, unpack_losses(self._parcels)
        )
        return Snapshot(self.epoch, self._updates, state, losses)

    def watch(self, pairs: DataFrame | None) -> Callable[[], DataFrame]:
        """Return a function that gets the current vectors of the ids in ``pairs``, or of all ids if it is None."""
        if pairs is None:
            return lambda: self.snapshot().state.drop("memory")
        slot_tables = (
            self._slots.join(pairs.select(key), key, "left_semi")
            for key in PAIR_COLUMNS
        )
        slots = store(reduce(DataFrame.unionByName, slot_tables), self._tables)
        join_slots = partial(
            bounded_join, lookup=slots, max_rows=slots.count(), on="slot"
        )
        return lambda: join_slots(
            unpack_shards(self._parcels, self._schedule.dtype)
        ).select(*PAIR_COLUMNS, "embedding")

    def release(self) -> None:
        """Delete the run's temporary tables. Store any ``snapshot`` data that is still needed before calling this."""
        if self._resident:
            self._resident.release()
        self.generations.discard()
        self._tables.remove_all()

    def _run_dealt(self) -> None:
        planner = self._dealer
        with planner.dealt(
            self.epoch, 1 if self._in_place else self._job_steps
        ) as get_step_inputs:
            for first_step in range(0, planner.n_steps, self._job_steps):
                step_numbers = range(
                    first_step, min(first_step + self._job_steps, planner.n_steps)
                )
                steps = [self._step(n) for n in step_numbers]
                if self._in_place:
                    step_inputs = [
                        get_step_inputs(range(n, n + 1)) for n in step_numbers
                    ]
                    with steps_in_place(
                        self._parcels, step_inputs, steps, planner.n_tasks
                    ) as messages:
                        self._store(rebind_to_session(messages, self._step_session))
                else:
                    messages = rebind_to_session(
                        self._parcels.unionByName(get_step_inputs(step_numbers)),
                        self._step_session,
                    )
                    self._store(run_steps(messages, steps, planner.n_tasks))

    def _run_resident(self) -> None:
        """Run an epoch on shards that stay cached across epochs and are checkpointed only every few steps."""
        batch_plan = self._dealer.deal_in_place(self.epoch)
        for step_number in range(self._dealer.n_steps):
            if self._resident.n_unstored >= _MAX_JOB_STEPS:
                self._store(rebind_to_session(self._parcels, self._step_session))
                self._resident.drop_state()
            self._parcels = self._resident.run(
                self._parcels, [self._step(step_number)], *batch_plan
            )

    def _step(self, number: int) -> Step:
        common_args = (
            self._objective,
            self._schedule.optimiser,
            self._schedule.seed,
            self._n_nodes,
            self.epoch,
        )
        return Step(
            *common_args,
            number,
            self._updates + number + 1,
            self._dealer.n_batches(number),
        )

    def _store(self, messages: DataFrame) -> None:
        self._parcels = rebind_to_session(
            self.generations.store(messages), self._slots.sparkSession
        )

    def _plan_jobs(self, n_ids: int, width: int) -> None:
        """Decide whether shards stay in place, and split an epoch into equal jobs based on shuffle size per step."""
        vector = np.zeros((1, width), self._schedule.dtype)
        shard_bytes = n_ids * (
            vector.nbytes + self._schedule.optimiser.first_memory(vector).nbytes
        )
        self._in_place = shard_bytes > _MAX_CARRIED_BYTES
        step_bytes = 2 * (self._dealer.max_step_vectors() * vector.nbytes + shard_bytes)
        step_budget = (
            _MAX_JOB_STEPS if self._in_place else _MAX_JOB_BYTES // max(1, step_bytes)
        )
        max_steps = max(1, min(_MAX_JOB_STEPS, step_budget))
        n_steps = max(1, self._dealer.n_steps)
        self._job_steps = math.ceil(n_steps / math.ceil(n_steps / max_steps))

    def _dealer_class(self, n_examples: int) -> type[BatchPlanner]:
        if self._objective.samples_unseen:
            return UserBlockPlanner
        if self._schedule.order:
            return OrderedBatchPlanner
        # Splitting batches across tasks adds two jobs per epoch, which is not worthwhile if a step fits in one task.
        is_large = (
            n_examples
            > (self._schedule.steps_per_epoch or math.inf)
            * self._schedule.max_task_examples
        )
        return (
            UserPartitionedBatchPlanner
            if is_large and isinstance(self._objective, PerExampleObjective)
            else GlobalBatchPlanner
        )
