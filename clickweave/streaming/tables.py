"""Keyed Parquet tables for streaming upserts. Any job can open and read one by its path."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.columns import PAIR_COLUMNS
from clickweave.operators.events import dedupe_pairs
from clickweave.operators.features import with_user_share
from clickweave.sources import versions

# Number of batches for which a superseded version is retained, so that in-flight reads can finish.
GRACE_BATCHES = 10


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as parts that are combined by ``merge``.

    To avoid a full table rewrite per batch, each batch is published as a part with its own version number,
    which also makes replays idempotent. With the default ``fan_in``, every tenth part compacts the previous nine,
    every hundredth the previous 99 and so on, which limits the number of parts to read. A compacted part
    is deleted ``grace`` batches later, provided the same run wrote it.

    ``merge`` reduces rows to one per key and must be able to re-aggregate its own output, as sum and max can.
    """

    spark: SparkSession
    path: str
    merge: Callable[[DataFrame], DataFrame]
    fan_in: int = 10
    grace: int = GRACE_BATCHES

    def seed(self, rows: DataFrame) -> None:
        """Publish the initial rows as version 0, unless the table is already seeded."""
        self._publisher.publish_once(rows, 0)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch that has one row per key. Batch ids must be consecutive, starting at 0."""
        version = batch_id + 1
        if versions.find_version_by_number(self.spark, self.path, version):
            return
        if parts_to_compact := self._parts(
            version - 1, after=version - self._span(version)
        ):
            rows = self.merge(
                rows.unionByName(
                    self.spark.read.schema(rows.schema).parquet(*parts_to_compact)
                )
            )
        self._publisher.publish(rows, version)
        self._publisher.retire(
            lambda part: part > 0 and self._successor(part) + self.grace < version
        )

    def read(self) -> DataFrame:
        latest = next(versions.iter_complete_versions(self.spark, self.path), None)
        if latest is None:
            raise FileNotFoundError(f"no batch has been stored at {self.path}")
        seed_path = versions.find_version_by_number(self.spark, self.path, 0)
        part_paths = self._parts(latest[0], after=0) + (
            [seed_path] if seed_path else []
        )
        rows = self.spark.read.parquet(*part_paths)
        return self.merge(rows) if len(part_paths) > 1 else rows

    @cached_property
    def _publisher(self) -> versions.VersionPublisher:
        return versions.VersionPublisher(self.spark, self.path)

    def _successor(self, version: int) -> int:
        """Return the version that the given version is compacted into."""
        return version + -version % (self.fan_in * self._span(version))

    def _parts(self, version: int, after: int) -> list[str]:
        """Return the folders of the parts covering versions ``after`` (exclusive) to ``version`` (inclusive)."""
        folders = []
        while version > after:
            folder = versions.find_version_by_number(self.spark, self.path, version)
            if folder is None:
                raise FileNotFoundError(f"part {version} is missing from {self.path}")
            folders.append(folder)
            version -= self._span(version)
        return folders

    def _span(self, version: int) -> int:
        """Return the number of batches covered by the part with the given version."""
        return (
            self.fan_in * self._span(version // self.fan_in)
            if version % self.fan_in == 0
            else 1
        )


def interaction_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of ``n_events`` and ``weight``, keyed by user and node."""
    return KeyedTable(spark, path, partial(_sum_by, PAIR_COLUMNS))


def deduped_pair_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of top-ranked events, keyed by user and node."""
    return KeyedTable(spark, path, dedupe_pairs)


def user_category_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of counts and contact share, keyed by user and category."""

    def merge(rows: DataFrame) -> DataFrame:
        return with_user_share(
            _sum_by(["cookie", "category"], rows.drop("user_category_contact_share"))
        )

    return KeyedTable(spark, path, merge)


def target_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of the running maximum ``target``, keyed by user and node."""
    return KeyedTable(
        spark,
        path,
        lambda rows: rows.groupBy(*PAIR_COLUMNS).agg(F.max("target").alias("target")),
    )


def seen_pair_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of user-node pairs and their first-seen ``batch``. Pairs are unique, so merging is a no-op."""
    return KeyedTable(spark, path, lambda rows: rows)


def node_count_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of ``n_contacts`` and ``n_views``, keyed by node."""
    return KeyedTable(spark, path, partial(_sum_by, ["node"]))


def _sum_by(keys: list[str], rows: DataFrame) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in rows.columns if column not in keys)
    )
