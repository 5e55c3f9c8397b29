"""SparkSession configuration and helpers for parallelism and concurrent actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("clickweave")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with config ``overrides``, so they do not affect concurrent jobs in the original session."""
    cloned_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - cloned_session.conf.getAll.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def rebind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind ``df`` to ``spark`` so that it is computed with that session's settings.

    This relies on a union running in the session of its left operand.
    """
    empty_df = (
        spark.range(0).select(F.inline(F.lit(None).cast(ArrayType(df.schema)))).limit(0)
    )
    return empty_df.union(df)


def get_compute_parallelism(spark: SparkSession) -> int:
    """Return the partition count for CPU-bound stages, where size-based partitioning would create too few tasks."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
