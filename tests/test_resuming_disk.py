"""Tests for disk cleanup after fixed-order epochs and snapshot saves."""

import time

from clickweave.training.dealing import OrderedBatchPlanner
from clickweave.training.optimisers import Adam
from clickweave.training.schedule import LehmerOrder, Schedule
from clickweave.training.snapshots import Snapshot, SnapshotStore
from tests.test_training_disk import file_sizes

N_ROWS = 50_000


def wait_for_disk_cleanup(spark, initial_files: dict, max_bytes: int) -> bool:
    """Poll until new files total at most ``max_bytes``, since deletion may lag. Return False on timeout."""
    deadline = time.monotonic() + 5
    while (
        sum(
            size
            for path, size in file_sizes(spark).items()
            if path not in initial_files
        )
        > max_bytes
    ):
        if time.monotonic() > deadline:
            return False
        time.sleep(0.2)
    return True


def test_sorted_examples_are_deleted_when_epoch_ends(spark):
    id_columns = (
        "id AS cookie",
        "id % 7 AS node",
        "id AS user_slot",
        f"{N_ROWS} + id % 7 AS node_slot",
    )
    examples = spark.range(N_ROWS).selectExpr(
        *id_columns, "1D AS weight", "1D AS target"
    )
    planner = OrderedBatchPlanner(
        examples, Schedule(1, 1_000, Adam(), 2, order=LehmerOrder()), N_ROWS, N_ROWS, 7
    )
    initial_files = file_sizes(spark)
    with planner.dealt(1, 1) as get_work:
        assert get_work(range(1)).where("kind = 'examples'").count() == planner.n_tasks
    assert wait_for_disk_cleanup(spark, initial_files, N_ROWS)


def test_saving_snapshot_cleans_up_shuffle_files(spark, tmp_path):
    state = (
        spark.range(N_ROWS)
        .selectExpr("id AS cookie", "array(rand(0)) AS embedding")
        .repartition(3)
    )
    store = SnapshotStore(spark, tmp_path, {})
    initial_files = file_sizes(spark)
    store.save(Snapshot(1, 1, state, spark.range(1)))
    assert wait_for_disk_cleanup(spark, initial_files, N_ROWS)
    assert store.latest(1).state.count() == N_ROWS
