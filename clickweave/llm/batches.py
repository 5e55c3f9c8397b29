"""Task-side helpers for slicing Arrow batches to a bounded size and splitting their texts into words."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickweave.functions.arrays import start_offsets

# A task's working memory is a small multiple of this size or of its longest text, whichever is larger.
SLICE_BYTES = 1 << 20


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into consecutive slices whose total size, excluding each slice's last row, is below ``limit``."""
    split_points = np.flatnonzero(np.diff(start_offsets(sizes) // limit)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(sizes)])
    ]


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Return row slices with about ``limit`` bytes of text each. Individual texts are never split."""
    return slice_by_size(np.asarray(pc.binary_length(texts), dtype=np.int64) + 1, limit)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches already sorted by ``key`` so that all rows with the same key are in one table."""
    pending = []
    for batch in filter(len, batches):
        keys = np.asarray(batch[key])
        last_group_start = int(np.argmax(keys == keys[-1]))
        if last_group_start:
            yield pa.Table.from_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def concat_text_bytes(
    texts: pa.Array, terminator: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts as UTF-8, each followed by ``terminator``, and return the bytes and boundary offsets."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) + len(terminator)
    return np.frombuffer(terminator.join([*encoded, b""]), np.uint8), np.append(
        0, np.cumsum(sizes)
    )


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract ranges of ``data`` as binary values. The ranges must be ascending and non-overlapping."""
    offsets = np.append(0, np.column_stack([starts, ends])) * data.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    with_gaps = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return with_gaps.take(np.arange(1, len(with_gaps), 2))


@dataclass(frozen=True)
class Words:
    """Words delimited by ASCII whitespace, stored as offsets into a buffer of concatenated texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte ``text_bounds[t]`` and word ``bounds[t]``.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_bounds = concat_text_bytes(texts, b" ")
        in_word = (data != 32) & ((data < 9) | (data > 13))
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def values(self) -> pa.Array:
        return extract_byte_ranges(self.data, self.starts, self.ends)
