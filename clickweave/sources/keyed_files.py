"""Write-once tables hash-partitioned by key, so that lookups can use partition pruning."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.operators.skew import hash_to_block, bounded_join
from clickweave.sources.scratch import materialize, new_scratch_path

PART_ROWS = 50_000

# Cap the partition count: lookups collect partition IDs to the driver, and each partition adds a directory listing.
_MAX_PARTS = 16_384


@dataclass(frozen=True)
class KeyedFiles:
    """A partitioned table. ``rows`` holds its columns plus the partition column ``_part``, a hash of ``key``."""

    rows: DataFrame
    key: str
    n_parts: int

    @classmethod
    def write(cls, df: DataFrame, key: str, part_rows: int = PART_ROWS) -> "KeyedFiles":
        """Write a partitioned copy of ``df`` to shared scratch storage. Skewed partitions are split across tasks."""
        spark = df.sparkSession
        n_partitions = min(max(1, math.ceil(df.count() / part_rows)), _MAX_PARTS)
        partitioned_df = df.withColumn("_part", hash_to_block(key, n_partitions))
        path = new_scratch_path(spark)
        partitioned_df.hint("rebalance", "_part").write.partitionBy("_part").parquet(
            path
        )
        return cls(
            spark.read.schema(partitioned_df.schema).parquet(path), key, n_partitions
        )

    def read(self) -> DataFrame:
        return self.rows.drop("_part")

    def parts_for(self, keys: DataFrame) -> DataFrame:
        """Return all rows in the partitions that ``keys`` hash to."""
        partition_expr = hash_to_block(
            F.col(self.key).try_cast(self.rows.schema[self.key].dataType), self.n_parts
        )
        partition_ids = [
            partition_id
            for (partition_id,) in keys.select(partition_expr).distinct().collect()
        ]
        return self.rows.where(F.col("_part").isin(partition_ids)).drop("_part")

    def matching(self, batch: DataFrame) -> DataFrame:
        """Return the rows whose key occurs in ``batch``. For a small batch, unmatched rows are not shuffled."""
        keys = materialize(batch.select(self.key).distinct())
        return bounded_join(
            self.parts_for(keys), keys, keys.count(), self.key, "left_semi"
        )
