"""Versioned storage for models and streaming tables, so a new version can be published while the old one is read.

Each write goes to a new subfolder ``v<number>-<attempt>`` and is committed with a marker file. Readers use
the highest committed version number. As a result, readers never see a partial write, a failed rerun leaves the
previous output in place, and a number written twice (a replayed micro-batch) counts as one version.
"""

import json
import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from clickweave.sources import files

PUBLISHED_MARKER = "_PUBLISHED"
_VERSION_NAME = re.compile(r"v(\d+)-[0-9a-f]+")


def new_version_path(
    spark: SparkSession,
    path: str,
    number: int | None = None,
    owner: files.TempFolderManager | None = None,
) -> str:
    """Return the folder for a new version of ``path``. ``number`` defaults to the highest existing number plus one."""
    if number is None:
        number = (
            max(
                (existing for existing, _ in _list_version_folders(spark, path)),
                default=0,
            )
            + 1
        )
    return (owner or files.TempFolderManager(spark)).new(path, f"v{number:08d}")


def mark_complete(spark: SparkSession, version_path: str) -> None:
    """Write the commit marker that makes a fully written version visible to readers."""
    files.write_text(spark, files.join_path(version_path, PUBLISHED_MARKER), "")


def iter_complete_versions(spark: SparkSession, path: str) -> Iterator[tuple[int, str]]:
    """Yield the number and folder of each committed version, newest first."""
    previous_number = None
    for number, folder in _list_version_folders(spark, path):
        if number != previous_number and files.exists(
            spark, files.join_path(folder, PUBLISHED_MARKER)
        ):
            previous_number = number
            yield number, folder


def find_version_by_number(spark: SparkSession, path: str, number: int) -> str | None:
    """Return the folder of the committed version with the given number, or None."""
    markers = files.matching(
        spark, files.join_path(path, f"v{number:08d}-*", PUBLISHED_MARKER)
    )
    return max(
        (marker.removesuffix(f"/{PUBLISHED_MARKER}") for marker in markers),
        default=None,
    )


def find_current_version(spark: SparkSession, path: str) -> str | None:
    """Return the folder of the latest committed version of ``path``, or None.

    ``path`` may also point to a specific version, or to a completed Parquet output of another program.
    """
    for _, folder in iter_complete_versions(spark, path):
        return folder
    is_complete = files.is_file(spark, path) or {PUBLISHED_MARKER, "_SUCCESS"} & set(
        files.list_names(spark, path)
    )
    return str(path) if is_complete else None


def require_version(spark: SparkSession, path: str) -> str:
    """Return the result of ``find_current_version``, raising ``FileNotFoundError`` if there is none."""
    version_path = find_current_version(spark, path)
    if version_path is None:
        raise FileNotFoundError(f"nothing finished is stored at {path}")
    return version_path


class VersionPublisher:
    """Publishes versions of one table during one run. Only the versions it wrote are eligible for cleanup."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._own = files.TempFolderManager(spark)
        self._numbers = {}

    def publish(self, frame: DataFrame, number: int | None = None) -> None:
        """Write ``frame`` as Parquet and commit it as a version."""
        version_path = new_version_path(self._spark, self._path, number, self._own)
        frame.write.parquet(version_path)
        mark_complete(self._spark, version_path)
        self._numbers[version_path] = int(
            _VERSION_NAME.fullmatch(version_path.rpartition("/")[2])[1]
        )

    def publish_once(self, frame: DataFrame, number: int) -> None:
        """Publish ``frame`` unless version ``number`` is already committed."""
        if find_version_by_number(self._spark, self._path, number) is None:
            self.publish(frame, number)

    def retire(self, is_obsolete: Callable[[int], bool]) -> None:
        """Delete the versions written by this publisher whose number satisfies ``is_obsolete``."""
        for version_path in [
            version_path
            for version_path, number in self._numbers.items()
            if is_obsolete(number)
        ]:
            self._own.remove(version_path)
            del self._numbers[version_path]


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a published table."""
    return spark.read.parquet(require_version(spark, path))


def publish_json(
    spark: SparkSession, path: str, file_name: str, document: dict
) -> None:
    """Publish ``document`` as a small JSON file in a new version of ``path``."""
    version_path = new_version_path(spark, path)
    files.write_text(
        spark, files.join_path(version_path, file_name), json.dumps(document, indent=2)
    )
    mark_complete(spark, version_path)


def read_json(spark: SparkSession, path: str, file_name: str) -> dict:
    """Read the JSON file ``file_name`` from the current version of ``path``."""
    return json.loads(
        files.read_text(spark, files.join_path(require_version(spark, path), file_name))
    )


def write_table(frame: DataFrame, folder: str) -> DataFrame:
    """Write ``frame`` as Parquet and read it back. ``folder`` must not already exist."""
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def _list_version_folders(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    matches = filter(None, map(_VERSION_NAME.fullmatch, files.list_names(spark, path)))
    return sorted(
        ((int(match[1]), files.join_path(path, match[0])) for match in matches),
        reverse=True,
    )
