"""Per-epoch snapshots of gradient training state, used to resume a run."""

import json
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickweave.session import run_concurrently
from clickweave.sources import files, versions
from clickweave.sources.scratch import with_shuffle_cleanup

_MANIFEST = "snapshot.json"
_TABLES = ("state", "losses")


@dataclass(frozen=True)
class Snapshot:
    """All state needed to resume training after an epoch.

    Each ``state`` row has a ``cookie`` or a ``node``, its ``embedding`` and the optimiser state in ``memory``.
    ``losses`` has one row per completed batch, and ``updates`` counts the optimiser updates so far.
    """

    epoch: int
    updates: int
    state: DataFrame
    losses: DataFrame


class SnapshotStore:
    """Stores the snapshots of one run as versions of ``path``, numbered by epoch.

    A version is valid only once its completion marker is written, so a run that fails while saving resumes from the
    previous epoch. ``identity`` holds values that must match on resume, such as the loss and a digest of the examples.
    """

    def __init__(self, spark: SparkSession, path: str, identity: dict[str, str]):
        self._spark = spark
        self._path = str(path)
        self._identity = identity

    def save(self, snapshot: Snapshot) -> None:
        version_dir = versions.new_version_path(self._spark, self._path, snapshot.epoch)
        tables = {
            files.join_path(version_dir, name): with_shuffle_cleanup(
                getattr(snapshot, name)
            )
            for name in _TABLES
        }
        writes = (partial(table.write.parquet, path) for path, table in tables.items())
        run_concurrently(self._spark, *writes)
        manifest = {"updates": snapshot.updates, "identity": self._identity}
        files.write_text(
            self._spark,
            files.join_path(version_dir, _MANIFEST),
            json.dumps(manifest, indent=2),
        )
        versions.mark_complete(self._spark, version_dir)

    def latest(self, max_epoch: int) -> Snapshot | None:
        """Return the latest complete snapshot up to ``max_epoch``, if any. Raise ValueError on an identity mismatch."""
        for epoch, version_dir in versions.iter_complete_versions(
            self._spark, self._path
        ):
            manifest = json.loads(
                files.read_text(self._spark, files.join_path(version_dir, _MANIFEST))
            )
            for name, value in self._identity.items():
                if (saved := manifest["identity"].get(name)) != value:
                    raise ValueError(
                        f"cannot resume {self._path}: its {name} was {saved}, and is now {value}"
                    )
            if epoch <= max_epoch:
                tables = (
                    self._spark.read.parquet(files.join_path(version_dir, name))
                    for name in _TABLES
                )
                return Snapshot(epoch, manifest["updates"], *tables)
        return None
