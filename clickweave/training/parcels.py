"""Messages that pass NumPy arrays between the tasks of a training run.

A step transfers millions of short vectors. Packing them into one row per sender and receiver lets them cross the
shuffle and the Arrow boundary as raw bytes.
"""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

MESSAGE_SCHEMA = "kind string, task int, step int, source int, payload binary"

_ARROW_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "task": pa.int32(),
        "step": pa.int32(),
        "source": pa.int32(),
        "payload": pa.binary(),
    }
)
_MIN_ELEMENTS_TO_COMPRESS = 1_024


class Message(NamedTuple):
    """Arrays sent from task ``source`` to ``task``, to be processed no earlier than ``step``."""

    kind: str
    task: int
    step: int
    source: int
    arrays: Sequence[np.ndarray]


def serialize_messages(messages: Iterable[Message]) -> pa.RecordBatch:
    rows = [
        message._asdict() | {"payload": _encode_payload(message.arrays)}
        for message in messages
    ]
    return pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)


def deserialize_messages(batch: pa.RecordBatch) -> list[Message]:
    return [
        Message(*header, _decode_payload(payload))
        for *header, payload in zip(*batch.to_pydict().values())
    ]


def exchange_messages(
    messages: DataFrame,
    n_tasks: int,
    step: int,
    kinds: Sequence[str],
    handler: Callable[..., Iterable[Message]],
) -> DataFrame:
    """Shuffle all messages to their tasks, and replace those of ``kinds`` due by ``step`` with the handler's output.

    ``handler`` receives one list per kind, sorted by source, so sums do not depend on arrival order.
    """

    def process_due_messages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        due_messages = []
        for batch in batches:
            is_due = pc.and_(
                pc.less_equal(batch["step"], step),
                pc.is_in(batch["kind"], pa.array(kinds)),
            )
            due_messages += deserialize_messages(batch.filter(is_due))
            yield batch.filter(pc.invert(is_due))
        if due_messages:
            yield serialize_messages(_apply_handler(due_messages, kinds, handler))

    return messages.repartitionById(n_tasks, "task").mapInArrow(
        process_due_messages, MESSAGE_SCHEMA
    )


def unpack_messages(
    messages: DataFrame, kind: str, to_columns: Callable[..., dict], schema: str
) -> DataFrame:
    """Expand messages of one kind into regular rows. ``to_columns`` receives the arrays of one message."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                pa.record_batch(to_columns(*message.arrays))
                for message in deserialize_messages(batch)
            )

    return messages.where(f"kind = '{kind}'").mapInArrow(unpack, schema)


def to_tuple_rdd(messages: DataFrame) -> RDD:
    """Convert messages to tuples. Unlike DataFrames, RDDs co-partitioned by ``delivered`` union without a shuffle."""
    return messages.rdd.map(lambda row: (*row[:-1], _decode_payload(row[-1])))


def from_tuple_rdd(messages: RDD, spark: SparkSession) -> DataFrame:
    """Convert message tuples back to a DataFrame. This is the inverse of ``to_tuple_rdd``."""
    return spark.createDataFrame(
        messages.map(lambda message: (*message[:-1], _encode_payload(message[-1]))),
        MESSAGE_SCHEMA,
    )


def delivered(messages: RDD, n_tasks: int) -> RDD:
    """Partition tuples by destination task, as ``(task, tuple)``. Arrays are losslessly compressed for the shuffle."""
    keyed = messages.map(
        lambda message: (
            Message(*message).task,
            (*message[:-1], [*map(_compress_array, message[-1])]),
        )
    )
    return keyed.partitionBy(n_tasks, int).mapValues(
        lambda message: (*message[:-1], [*map(_decompress_array, message[-1])])
    )


def handle_messages_locally(
    messages: RDD,
    kinds: Sequence[str],
    handler: Callable[..., Iterable[Message]],
    kept: str = "",
) -> RDD:
    """Apply ``handler`` to ``delivered`` messages of the given kinds, without a shuffle.

    Messages of kind ``kept`` pass through unchanged, and any remaining kinds are dropped.
    """

    def process_partition(
        task: int, keyed: Iterator[tuple[int, tuple]]
    ) -> Iterator[tuple[int, tuple]]:
        local_messages = [
            Message(*message) for _, message in keyed if message[0] in (*kinds, kept)
        ]
        if to_process := [
            message for message in local_messages if message.kind != kept
        ]:
            yield from (
                (task, tuple(message))
                for message in _apply_handler(to_process, kinds, handler)
            )
        yield from (
            (task, tuple(message)) for message in local_messages if message.kind == kept
        )

    return messages.mapPartitionsWithIndex(
        process_partition, preservesPartitioning=True
    )


def cache_eagerly(messages: RDD) -> None:
    """Compute and cache the messages. Counting in the JVM avoids passing them through Python."""
    messages.persist(StorageLevel.MEMORY_AND_DISK_DESER)._jrdd.count()


def cache_and_release_shuffles(messages: RDD) -> RDD:
    """Cache the messages, and delete the shuffle files between them and their cached ancestors."""
    cache_eagerly(messages)
    messages.cleanShuffleDependencies(blocking=True)
    return messages


def materialize_shuffle(messages: RDD) -> None:
    """Write the shuffle files of ``delivered`` messages, so their upstream RDDs are not read again."""
    messages._jrdd.isEmpty()


def _apply_handler(
    messages: list[Message],
    kinds: Sequence[str],
    handler: Callable[..., Iterable[Message]],
) -> Iterable[Message]:
    messages.sort(key=lambda message: message.source)
    return handler(
        *([message for message in messages if message.kind == kind] for kind in kinds)
    )


def _compress_array(array: np.ndarray) -> np.ndarray | tuple:
    """Compress each byte plane separately (byte stream split), as exponent bytes compress well only in isolation."""
    array = np.asarray(array)
    if array.size < _MIN_ELEMENTS_TO_COMPRESS:
        return array
    planes = array.ravel().view(np.uint8).reshape(array.size, -1).T
    return (
        array.dtype,
        array.shape,
        [pa.compress(plane.copy(), "zstd", asbytes=True) for plane in planes],
    )


def _decompress_array(compressed: np.ndarray | tuple) -> np.ndarray:
    if isinstance(compressed, np.ndarray):
        return compressed
    dtype, shape, planes = compressed
    array = np.empty(shape, dtype)
    for plane, compressed_plane in zip(
        array.ravel().view(np.uint8).reshape(array.size, -1).T, planes
    ):
        plane[:] = np.frombuffer(
            pa.decompress(compressed_plane, array.size, "zstd"), np.uint8
        )
    return array


def _encode_payload(arrays: Sequence[np.ndarray]) -> bytes:
    stream = io.BytesIO()
    for array in arrays:
        np.save(stream, array, allow_pickle=False)
    return stream.getvalue()


def _decode_payload(payload: bytes) -> list[np.ndarray]:
    stream, arrays = io.BytesIO(payload), []
    while stream.tell() < len(payload):
        arrays.append(np.load(stream))
    return arrays
