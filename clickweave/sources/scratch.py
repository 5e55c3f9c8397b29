"""Intermediate results, persisted to the cluster's shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickweave.session import run_concurrently, rebind_to_session, clone_session
from clickweave.sources.files import TempFolderManager, join_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Session settings for tables whose rows hold megabytes of packed numbers. By default Parquet would buffer 100
# such rows before checking their size, and copy them into dictionaries and column statistics.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}

# The folder manager that owns the tables stored within the innermost ``temporary_tables`` block.
_active_folder_manager: ContextVar[TempFolderManager | None] = ContextVar(
    "temporary", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="clickweave-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return join_path(get_checkpoint_dir(spark), f"clickweave-{uuid.uuid4().hex}")


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage, truncating its lineage."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    spark = frames[0].sparkSession
    get_checkpoint_dir(spark)
    return run_concurrently(spark, *(partial(materialize, frame) for frame in frames))


def store(frame: DataFrame, owner: TempFolderManager | None = None) -> DataFrame:
    """Materialize ``frame`` as a Parquet table, which is smaller than a checkpoint and supports column pruning.

    Upstream shuffle files are cleaned up once the table is written. The table itself remains until its
    ``owner`` deletes it, by default at the end of the enclosing ``temporary_tables`` block.
    """
    spark = frame.sparkSession
    return _write_and_reload(
        frame,
        None,
        (owner or get_folder_manager(spark)).new(
            get_checkpoint_dir(spark), "clickweave"
        ),
    )


def with_shuffle_cleanup(frame: DataFrame) -> DataFrame:
    """Rebind ``frame`` to a cloned session that cleans up shuffle files as soon as a write completes."""
    return rebind_to_session(
        frame, clone_session(frame.sparkSession, _SHUFFLE_CLEANUP_SETTINGS)
    )


def get_folder_manager(spark: SparkSession) -> TempFolderManager:
    """Return the active folder manager, or a new one. Pass it to ``store`` so a table outlives an inner block."""
    return _active_folder_manager.get() or TempFolderManager(spark)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables stored within the block on exit. Write out all results before the block ends."""
    owner = TempFolderManager(spark)
    token = _active_folder_manager.set(owner)
    try:
        yield
    finally:
        _active_folder_manager.reset(token)
        owner.remove_all()


@contextmanager
def stored_in_parts(frame: DataFrame, partition_by: str) -> Iterator[DataFrame]:
    """Yield ``frame`` as a partitioned table that is deleted on exit. Filters on ``partition_by`` prune partitions."""
    owner = TempFolderManager(frame.sparkSession)
    try:
        yield _write_and_reload(
            frame,
            partition_by,
            owner.new(get_checkpoint_dir(frame.sparkSession), "clickweave"),
        )
    finally:
        owner.remove_all()


class IterationStateStore:
    """Stores the state of each iteration as a Parquet table, retaining only the last ``keep`` states."""

    def __init__(self, spark: SparkSession, keep: int):
        self._spark = spark
        self._keep = keep
        self._own = TempFolderManager(spark)
        self._folders = []

    def store(self, frame: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write the next state and clean up its shuffle files. Filters on ``partition_by`` prune partitions."""
        folder = self._own.new(get_checkpoint_dir(self._spark), "clickweave")
        state = _write_and_reload(frame, partition_by, folder)
        self._folders.append(folder)
        if len(self._folders) > self._keep:
            self._own.remove(self._folders.pop(0))
        return state

    def discard(self) -> None:
        """Delete all retained states."""
        self._own.remove_all()
        self._folders.clear()


def _write_and_reload(
    frame: DataFrame, partition_by: str | None, folder: str
) -> DataFrame:
    spark = frame.sparkSession
    writer = with_shuffle_cleanup(frame).write
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)
