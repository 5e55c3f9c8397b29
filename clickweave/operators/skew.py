"""Joins, groupings and range expansions that keep tasks balanced under key skew."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.columns import seeded_hash, seeded_uniform
from clickweave.session import get_compute_parallelism

# Row limit for broadcast hints. Callers check or cap the size of the broadcast side first.
MAX_BROADCAST_ROWS = 1_000_000

_EXPANSION_CHUNK = 100_000


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to an aggregate that has few rows per key.

    Adaptive query execution splits a skewed partition only if both sides of the join read directly from a
    shuffle, and Spark skips the shuffle for an aggregate that is already partitioned by the join key. Passing
    the key through ``explode`` hides that partitioning. Spark then uses the aggregate's runtime size to either
    broadcast it or split the hot key's rows across tasks.
    """
    for key in [on] if isinstance(on, str) else on:
        lookup = lookup.withColumn(key, F.expr(f"explode(array({key}))"))
    return rows.join(lookup, on, how)


def bounded_join(
    rows: DataFrame,
    lookup: DataFrame,
    max_rows: int,
    on: str | list[str],
    how: str = "inner",
) -> DataFrame:
    """Join a lookup of at most ``max_rows`` rows: broadcast it if small enough, otherwise use ``lookup_join``."""
    if max_rows <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), on, how)
    return lookup_join(rows, lookup, on, how)


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows across all cores before a compute-heavy or high fan-out step.

    Partitions by a hash of the keys, because Spark optimises away a repartition on the keys themselves
    after a join on them, even if it later runs that join as a broadcast in a single task.
    """
    return rows.repartition(
        get_compute_parallelism(rows.sparkSession), F.xxhash64(*keys)
    )


def expand_range(
    rows: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Emit one row per integer from ``start`` to ``end`` inclusive, splitting long ranges across tasks."""
    chunks = rows.where(start <= end).withColumn(
        "_from",
        F.explode(
            F.sequence(start.cast("long"), end.cast("long"), F.lit(_EXPANSION_CHUNK))
        ),
    )
    values = F.sequence("_from", F.least(F.col("_from") + (_EXPANSION_CHUNK - 1), end))
    return (
        repartition_across_cores(chunks, *chunks.columns)
        .withColumn(output_col, F.explode(values))
        .drop("_from")
    )


@dataclass(frozen=True)
class KeyLoad:
    """Load statistics for the ``key`` column, including the hot keys that are too large for one task."""

    key: str
    total: int
    n_keys: int
    n_hot: int
    hot: DataFrame

    @classmethod
    def measure(
        cls, rows: DataFrame, key: str, max_load: int, cost: str = "1"
    ) -> "KeyLoad":
        """Sum the SQL expression ``cost`` per key, treating keys that exceed ``max_load`` as hot."""
        loads = rows.groupBy(key).agg(F.expr(f"sum({cost}) AS load"))
        is_hot = f"load > {max_load}"
        total, n_keys, n_hot = loads.selectExpr(
            "coalesce(sum(load), 0)", "count(*)", f"count_if({is_hot})"
        ).first()
        hot_keys = loads.where(is_hot).selectExpr(
            key, f"ceil(load / {max_load}) AS pieces"
        )
        return cls(key, total, n_keys, n_hot, hot_keys)

    def divide(
        self, rows: DataFrame, salt_by: str | Column, max_salts: int = 2**31 - 1
    ) -> DataFrame:
        """Salt hot keys by hashing ``salt_by``, adding ``pieces`` (salts per key) and ``piece`` (the row's salt)."""
        if not self.n_hot:
            return rows.selectExpr("*", "1 AS pieces", "0 AS piece")
        n_salts = F.expr(f"int(least(coalesce(pieces, 1), {max_salts}))")
        joined = bounded_join(rows, self.hot, self.n_hot, self.key, "left").withColumn(
            "pieces", n_salts
        )
        return joined.withColumn(
            "piece", F.floor(salt_fraction(salt_by) * F.col("pieces")).cast("int")
        )

    def place(self, rows: DataFrame, salt_by: str | Column, n_blocks: int) -> DataFrame:
        """Salt rows with ``divide`` and assign each a ``block``. A hot key's salts map to consecutive blocks."""
        block = (hash_to_block(self.key, n_blocks) + F.col("piece")) % n_blocks
        return self.divide(rows, salt_by, n_blocks).withColumn("block", block)


def salt_fraction(salt_by: str | Column) -> Column:
    """Hash ``salt_by`` to a value in [0, 1) that selects the salt for a row of a hot key."""
    return seeded_uniform(0, "piece", salt_by)


def block_count(
    spark: SparkSession, total_load: int, max_per_block: int, min_per_block: int
) -> int:
    """Choose a block count that keeps each block within memory and uses all cores if the load justifies it."""
    n_cores = spark.sparkContext.defaultParallelism
    min_blocks = math.ceil(total_load / max_per_block)
    if min_blocks > n_cores:
        return math.ceil(min_blocks / n_cores) * n_cores
    return max(1, min_blocks, min(n_cores, math.ceil(total_load / min_per_block)))


def hash_to_block(key: str | Column, n_blocks: int) -> Column:
    """Hash a key to a zero-based block id."""
    return F.pmod(seeded_hash(0, "block", key), F.lit(n_blocks)).cast("int")


def group_by_block(
    rows: DataFrame, n_blocks: int, block_col: str = "block"
) -> GroupedData:
    """Group rows by block id, with one partition per block."""
    # toDF assigns new expression ids to the columns, so two views of the same table can be cogrouped.
    return (
        rows.toDF(*rows.columns).repartitionById(n_blocks, block_col).groupBy(block_col)
    )
