"""Small-file utilities built on the Hadoop FileSystem API, so they work with any path Spark supports."""

import uuid

from pyspark.sql import SparkSession


def join_path(folder: str, *segments: str) -> str:
    """Join path segments with slashes. Unlike ``pathlib``, this preserves URI schemes such as ``hdfs://``."""
    return "/".join([str(folder).rstrip("/"), *segments])


def validate_folder_name(name: str) -> str:
    """Return ``name`` if it is safe to use as a single, non-hidden folder name; otherwise raise ``ValueError``."""
    if not name or name[0] in "._" or any(char in name for char in "/\\:*?[]{}"):
        raise ValueError(f"{name!r} cannot be used as a folder name")
    return name


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the entries in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a new file, creating parent folders. Fail without overwriting if the file exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file, creating the target's parent folder. Fail without overwriting if the target exists."""
    (fs, src_path), (_, dst_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"cannot move {source} to {target}")


class TempFolderManager:
    """Allocates unique temporary paths. Only those paths can be deleted, which protects unrelated data."""

    def __init__(self, spark: SparkSession):
        self._spark, self._paths = spark, set()

    def new(self, parent: str, prefix: str) -> str:
        path = join_path(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._paths.add(path)
        return path

    def remove(self, path: str) -> None:
        self._paths.remove(path)
        fs, hadoop_path = _get_filesystem_and_path(self._spark, path)
        fs.delete(hadoop_path, True)

    def remove_all(self) -> None:
        for path in list(self._paths):
            self.remove(path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
