"""Read and write job outputs as plain Parquet folders, readable by any program and replaced on rerun.

Each table is first staged in a hidden folder under its output path, so a failed write leaves the previous output
intact. On commit, the part files move to the output path with a prefix that identifies them as managed by this library,
and the ``_SUCCESS`` marker is written last. Managed files from the previous output are not deleted: they are archived
in ``_replaced``, which Parquet readers ignore.
"""

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickweave.session import run_concurrently
from clickweave.sources import files
from clickweave.sources.files import join_path

_PREFIX = "clickweave-"
_SUCCESS = "_SUCCESS"


def write_output(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, replacing any previous output, and return the stored copy."""
    return write_outputs({str(path): df})[0]


def write_outputs(dfs_by_path: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Write multiple tables like ``write_output``, staging all of them before replacing any existing output."""
    spark = next(iter(dfs_by_path.values())).sparkSession
    for path in dfs_by_path:
        if any(
            name.endswith(".parquet") and not _is_managed_part_file(name)
            for name in files.list_names(spark, path)
        ):
            raise FileExistsError(f"{path} holds Parquet files of another program")
    temp_folders = files.TempFolderManager(spark)
    staging_dirs = {path: temp_folders.new(path, "_staging") for path in dfs_by_path}
    try:
        run_concurrently(
            spark,
            *(
                partial(df.write.parquet, staging_dirs[path])
                for path, df in dfs_by_path.items()
            ),
        )
        for path, staging_dir in staging_dirs.items():
            _commit_staged_output(spark, staging_dir, path)
    finally:
        for staging_dir in staging_dirs.values():
            temp_folders.remove(staging_dir)
    read_options = {"pathGlobFilter": f"{_PREFIX}*.parquet"}
    return [
        spark.read.schema(df.schema).parquet(path, **read_options)
        for path, df in dfs_by_path.items()
    ]


def is_output_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file or a folder with a ``_SUCCESS`` marker."""
    return files.is_file(spark, path) or files.exists(spark, join_path(path, _SUCCESS))


def read_output(spark: SparkSession, path: str) -> DataFrame:
    if not is_output_complete(spark, path):
        raise FileNotFoundError(f"nothing finished is stored at {path}")
    return spark.read.parquet(str(path))


def _is_managed_part_file(name: str) -> bool:
    return name.startswith(f"{_PREFIX}part-") and name.endswith(".parquet")


def _commit_staged_output(spark: SparkSession, staging_dir: str, path: str) -> None:
    existing_names = files.list_names(spark, path)
    archive_dir = join_path(path, "_replaced", uuid.uuid4().hex)
    for name in [_SUCCESS] * (_SUCCESS in existing_names) + list(
        filter(_is_managed_part_file, existing_names)
    ):
        files.move(spark, join_path(path, name), join_path(archive_dir, name))
    for name in files.list_names(spark, staging_dir):
        if name.endswith(".parquet"):
            files.move(
                spark, join_path(staging_dir, name), join_path(path, _PREFIX + name)
            )
    files.write_text(spark, join_path(path, _SUCCESS), "")
