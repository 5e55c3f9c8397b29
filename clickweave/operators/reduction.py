"""Tree aggregation of fixed-size NumPy arrays, such as Gram matrices and histograms, over a DataFrame."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

_PARTIAL_SUM_SCHEMA = "part int, parent int, total binary"

# Partial sums with more values than this in total are merged on an executor, so the driver collects only the result.
_MAX_COLLECTED_VALUES = 500_000


def tree_sum(
    df: DataFrame,
    aggregate_batch: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    max_partitions: int = 2**31 - 1,
    fan_in: int = 32,
) -> np.ndarray:
    """Sum the results of ``aggregate_batch`` over all record batches of ``df``.

    One partial sum is computed per core, up to ``max_partitions``. They are merged by tree reduction, so no process
    receives more than ``fan_in`` of them.
    """

    def serialize_partial(partition_id: int, total: np.ndarray) -> pa.RecordBatch:
        id_arrays = [
            pa.array([index], pa.int32())
            for index in (partition_id, partition_id // fan_in)
        ]
        return pa.record_batch(
            [*id_arrays, pa.array([total.tobytes()])], names=["part", "parent", "total"]
        )

    def sum_partials(partials: pa.Table) -> np.ndarray:
        totals = partials.sort_by("part")["total"]
        return sum(
            (np.frombuffer(total.as_buffer()).reshape(shape) for total in totals),
            np.zeros(shape),
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            (aggregate_batch(batch) for batch in batches if batch.num_rows),
            np.zeros(shape),
        )
        yield serialize_partial(TaskContext.get().partitionId(), total)

    def merge_group(partials: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [serialize_partial(partials["parent"][0].as_py(), sum_partials(partials))]
        )

    n_partitions = min(max_partitions, df.sparkSession.sparkContext.defaultParallelism)
    partials = df.coalesce(n_partitions).mapInArrow(
        aggregate_partition, _PARTIAL_SUM_SCHEMA
    )
    while n_partitions > fan_in or (
        n_partitions > 1 and n_partitions * math.prod(shape) > _MAX_COLLECTED_VALUES
    ):
        partials = partials.groupBy("parent").applyInArrow(
            merge_group, _PARTIAL_SUM_SCHEMA
        )
        n_partitions = math.ceil(n_partitions / fan_in)
    return sum_partials(partials.toArrow())
