"""Serialization of rows destined for the same block into a single binary row, called a bundle.

Spark converts arrays between Arrow and its internal row format element by element. Bundling avoids that cost:
vectors replicated to different blocks cross the shuffle and the Arrow boundary as raw bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickweave.functions.arrays import list_parent_indices, flatten_lists

BUNDLE_SCHEMA = "block int, payload binary"


def serialize_bundle(
    block_id: int, rows: pa.Table | pa.RecordBatch, compression: str | None = None
) -> pa.RecordBatch:
    """Serialize ``rows`` into a single ``BUNDLE_SCHEMA`` row for the given block."""
    stream = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        stream, rows.schema, options=pa.ipc.IpcWriteOptions(compression=compression)
    ) as writer:
        writer.write(rows)
    return pa.record_batch(
        {
            "block": pa.array([block_id], pa.int32()),
            "payload": [stream.getvalue().to_pybytes()],
        }
    )


def bundled(df: DataFrame) -> DataFrame:
    """Replicate each row into a bundle for each of its ``blocks``, omitting that column from the payload."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            target_blocks = flatten_lists(batch["blocks"])
            payload = batch.drop_columns("blocks")
            order = np.argsort(target_blocks, kind="stable")
            block_ids, offsets = np.unique(target_blocks[order], return_index=True)
            for block_id, row_indices in zip(
                block_ids.tolist(),
                np.split(list_parent_indices(batch["blocks"])[order], offsets[1:]),
            ):
                yield serialize_bundle(block_id, payload.take(row_indices))

    return df.mapInArrow(serialize_batches, BUNDLE_SCHEMA)


def deserialize_bundles(bundles: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield each bundle's payload as an Arrow table."""
    for batch in bundles:
        yield from (
            pa.ipc.open_stream(payload.as_py()).read_all()
            for payload in batch["payload"]
        )
