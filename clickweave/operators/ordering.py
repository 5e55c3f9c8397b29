"""Global row numbers and prefix sums, without shuffling the table into a single partition.

The table is range-partitioned, and only one total per partition is collected to compute the partition offsets.
"""

import json
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.sources.scratch import materialize

# monotonically_increasing_id stores the row index within a partition in its low 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_column: str,
    start: int = 0,
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add consecutive row numbers ordered by ``order_by``, which should have no ties.

    The sorted rows are checkpointed, unless the caller passes its own persistence function as ``keep``.
    """
    partitioned = (keep or materialize)(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                output_column: F.monotonically_increasing_id().bitwiseAND(
                    _ROW_INDEX_MASK
                ),
            }
        )
    )
    return partitioned.withColumn(
        output_column,
        F.col(output_column) + _range_offset(partitioned, F.lit(1)) + start,
    ).drop("_range")


def with_exclusive_prefix_sum(
    df: DataFrame,
    order_by: Sequence[str | Column],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add the sum of an integer column over all preceding rows. ``order_by`` must have no ties."""
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = (
        _range_offset(partitioned, F.col(value_column))
        + F.sum(value_column).over(window)
        - F.col(value_column)
    )
    return partitioned.withColumn(output_column, prefix_sum).drop("_range")


def _range_offset(partitioned: DataFrame, value: Column) -> Column:
    totals = dict(partitioned.groupBy("_range").agg(F.sum(value)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    return F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
        F.col("_range")
    ]
