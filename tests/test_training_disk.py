"""Tests for disk usage during gradient descent training."""

import time
from contextlib import contextmanager
from pathlib import Path

import pytest

from clickweave.models.factors import LogisticTwoTower, Warp
from clickweave.models.presets import preset
from clickweave.operators.embeddings import init_random_embeddings
from clickweave.sources.scratch import get_checkpoint_dir
from clickweave.training import descent
from clickweave.training.objectives import Bpr, InBatchLogistic
from clickweave.training.optimisers import Adagrad, Adam
from clickweave.training.schedule import Schedule
from tests.support import collect_sorted_rows

N_USERS, WIDTH = 2_000, 64
STATE_BYTES = N_USERS * WIDTH * 3 * 4


@pytest.fixture(scope="module")
def pairs(spark):
    return spark.range(2 * N_USERS).selectExpr("id div 2 AS cookie", "id % 31 AS node")


def file_sizes(spark) -> dict[Path, int]:
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    sizes = {}
    for path in (
        path
        for folder in (get_checkpoint_dir(spark), *local_dirs)
        for path in Path(folder).rglob("*")
    ):
        try:
            sizes[path] = path.stat().st_size * path.is_file()
        except FileNotFoundError:
            continue
    return sizes


@pytest.mark.parametrize(
    "max_carried", [2 * STATE_BYTES, 0], ids=["carried", "in place"]
)
def test_completed_steps_clean_up_shuffle_files_and_state(
    spark, pairs, monkeypatch, max_carried
):
    monkeypatch.setattr(descent, "_MAX_CARRIED_BYTES", max_carried)
    files_before = file_sizes(spark)

    def count_new_bytes() -> int:
        return sum(
            size for path, size in file_sizes(spark).items() if path not in files_before
        )

    descent.run_gradient_descent(
        pairs,
        init_random_embeddings(pairs, WIDTH),
        InBatchLogistic(),
        Schedule(3, 500, Adam(), 2),
    )
    deadline = time.monotonic() + 5
    while count_new_bytes() > 3 * STATE_BYTES and time.monotonic() < deadline:
        time.sleep(0.2)
    assert count_new_bytes() <= 3 * STATE_BYTES


def test_job_byte_limit_splits_steps_across_jobs_with_same_result(pairs, monkeypatch):
    steps_per_job = []
    results = []
    original_run_steps = descent.run_steps

    def spy_run_steps(state, steps, n_tasks):
        steps_per_job.append(len(steps))
        return original_run_steps(state, steps, n_tasks)

    monkeypatch.setattr(descent, "run_steps", spy_run_steps)
    for max_job_bytes in (100 * STATE_BYTES, 5 * STATE_BYTES):
        monkeypatch.setattr(descent, "_MAX_JOB_BYTES", max_job_bytes)
        trajectory = descent.run_gradient_descent(
            pairs,
            init_random_embeddings(pairs, WIDTH),
            InBatchLogistic(),
            Schedule(1, 500, Adam(), 4),
        )
        results.append(
            (
                collect_sorted_rows(trajectory.embeddings.stacked()),
                collect_sorted_rows(trajectory.batch_losses),
            )
        )
    assert steps_per_job == [4, 2, 2] and results[0] == results[1]


@pytest.mark.parametrize(
    "objective, optimiser", [(InBatchLogistic(), Adam()), (Bpr(), Adagrad())]
)
def test_in_place_and_shuffled_shards_give_same_result(
    pairs, monkeypatch, objective, optimiser
):
    schedule = Schedule(2, 500, optimiser, 2, max_task_vectors=700)
    results = []
    for max_carried in (STATE_BYTES, 0):
        monkeypatch.setattr(descent, "_MAX_CARRIED_BYTES", max_carried)
        trajectory = descent.run_gradient_descent(
            pairs, init_random_embeddings(pairs, 4), objective, schedule
        )
        results.append(
            (
                collect_sorted_rows(trajectory.embeddings.stacked()),
                collect_sorted_rows(trajectory.batch_losses),
            )
        )
    assert results[0] == results[1]


def test_in_place_job_retains_shuffle_files_and_cache_for_only_one_step(
    spark, pairs, monkeypatch
):
    storage_usage = []
    original_steps_in_place = descent.steps_in_place
    jsc = spark.sparkContext._jsc

    @contextmanager
    def spy_steps_in_place(*args):
        files_before = file_sizes(spark)
        cached_before = set(jsc.getPersistentRDDs())
        with original_steps_in_place(*args) as state:
            yield state
            new_shuffle_sizes = (
                size
                for path, size in file_sizes(spark).items()
                if path not in files_before and "shuffle" in path.name
            )
            storage_usage.append(
                (
                    sum(new_shuffle_sizes),
                    len(set(jsc.getPersistentRDDs()) - cached_before),
                )
            )

    monkeypatch.setattr(descent, "_MAX_CARRIED_BYTES", 0)
    monkeypatch.setattr(descent, "steps_in_place", spy_steps_in_place)
    descent.run_gradient_descent(
        pairs,
        init_random_embeddings(pairs, WIDTH),
        InBatchLogistic(),
        Schedule(1, 500, Adam(), 8),
    )
    ((shuffle_bytes, n_cached),) = storage_usage
    assert 0 < shuffle_bytes < STATE_BYTES / 2 and n_cached == 1


def stored_tables(spark) -> set[Path]:
    return set(Path(get_checkpoint_dir(spark)).glob("clickweave-*"))


def test_fit_retains_only_tables_referenced_by_model(spark, pairs):
    tables_before = stored_tables(spark)
    model = LogisticTwoTower(width=4, epochs=1, steps_per_epoch=1).fit(
        pairs.selectExpr("*", "0 AS is_contact")
    )
    referenced_tables = {
        Path(file).parent.name
        for table in (model.user_vectors, model.seen)
        for file in table.inputFiles()
    }
    assert (
        len(referenced_tables) == 2
        and {table.name for table in stored_tables(spark) - tables_before}
        == referenced_tables
    )


def test_earlier_epochs_retain_only_validation_sample_vectors(pairs):
    trajectory, scores = Warp(width=4, epochs=2, validation_users=3).validated_descent(
        pairs
    )
    first_epoch_scores = scores.where("epoch = 1")
    n_nodes = first_epoch_scores.select("node").distinct().count()
    assert [state.count() for state in trajectory.states.values()] == [
        3 + n_nodes,
        N_USERS + 31,
    ]
    assert collect_sorted_rows(first_epoch_scores) == collect_sorted_rows(
        Warp(width=4, epochs=1, validation_users=3).validated_descent(pairs)[1]
    )
