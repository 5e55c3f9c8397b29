"""Conversions between Arrow columns and NumPy arrays, and operations on ragged arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickweave.functions.columns import SCORE_SCALE

ArrowColumn = pa.Array | pa.ChunkedArray


def to_matrix(vectors: ArrowColumn, dtype: type = np.float64) -> np.ndarray:
    """Convert equal-length lists to a writable matrix with one row per list."""
    values = flatten_lists(vectors).astype(dtype)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def from_matrix(matrix: np.ndarray, dtype: type = np.float32) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, width = matrix.shape
    return to_lists(
        np.ascontiguousarray(matrix, dtype=dtype).ravel(), np.full(n_rows, width)
    )


def to_lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def flatten_lists(lists: ArrowColumn) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return np.asarray(pc.list_flatten(lists))


def list_sizes(lists: ArrowColumn) -> np.ndarray:
    """Return the length of each list, treating null lists as empty."""
    return np.asarray(pc.list_value_length(lists).fill_null(0), dtype=np.int64)


def list_parent_indices(lists: ArrowColumn) -> np.ndarray:
    """Return the parent list index of each element returned by ``flatten_lists``."""
    return np.repeat(np.arange(len(lists)), list_sizes(lists))


def pack_block(block_id: pa.Scalar, **columns: np.ndarray | pa.Array) -> pa.Table:
    """Build a single-row table with the block id and each column packed into a list."""
    lists = {name: to_lists(values, [len(values)]) for name, values in columns.items()}
    return pa.table({"block": pa.array([block_id]), **lists})


def sort_table(table: pa.Table, *columns: str) -> pa.Table:
    """Sort ascending by ``columns`` so that a task's result does not depend on shuffle order."""
    return table.sort_by([(column, "ascending") for column in columns])


def lookup_indices(ids: ArrowColumn, known_ids: ArrowColumn) -> np.ndarray:
    """Return the index of each id in ``known_ids``, which must contain every id."""
    return np.asarray(pc.index_in(ids, value_set=known_ids), dtype=np.int64)


def factorize_ids(ids: ArrowColumn) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct ids in ascending order and the index of each input id in that array."""
    distinct_ids = pc.unique(ids).sort()
    return distinct_ids, lookup_indices(ids, distinct_ids)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate by sorting, several times faster than hash-based ``np.unique`` on high-cardinality integers."""
    values = np.sort(values)
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])


def start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes."""
    return np.cumsum(sizes) - sizes


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    return np.arange(sizes.sum()) + np.repeat(starts - start_offsets(sizes), sizes)


def rank_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's 1-based position within its group. ``group_ids`` must be sorted ascending."""
    return (
        np.arange(len(group_ids)) - start_offsets(np.bincount(group_ids))[group_ids] + 1
    ).astype(np.int32)


def sum_rows_by_group(
    group_ids: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct group ids and the sum of the matrix rows in each group."""
    distinct_ids, first_idx, inverse = np.unique(
        group_ids, return_index=True, return_inverse=True
    )
    width = rows.shape[1]
    sums = rows.take(first_idx, axis=0)
    rest_idx = np.delete(np.arange(len(rows)), first_idx)
    np.add.at(
        sums.ravel(),
        (inverse[rest_idx, None] * width + np.arange(width)).ravel(),
        rows.take(rest_idx, axis=0).ravel(),
    )
    return distinct_ids, sums


def top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` scores, highest first, excluding ``-inf``.

    Scores are compared to nine decimal places, with ties broken by the lower column index.
    """
    n_rows, n_columns = scores.shape
    thresholds = np.full(n_rows, np.finfo(scores.dtype).min)
    if n_columns > k:
        # The k-th largest column-group maximum is a cheap lower bound on the k-th highest score.
        # Filtering on it leaves only slightly more than k entries per row to sort.
        n_groups = min(n_columns, 4 * k)
        grouped = scores[:, : n_columns - n_columns % n_groups].reshape(
            n_rows, -1, n_groups
        )
        lower_bound = np.partition(grouped.max(axis=1), n_groups - k, axis=1)[
            :, n_groups - k
        ]
        thresholds = np.maximum(thresholds, lower_bound - 2 / SCORE_SCALE)
    rows, columns = np.divmod(
        np.flatnonzero(scores >= thresholds[:, None]), max(n_columns, 1)
    )
    order = np.lexsort((-np.rint(scores[rows, columns] * SCORE_SCALE), rows))
    order = order[rank_within_groups(rows) <= k]
    return rows[order], columns[order]


def normalize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and their divisors as a column vector. Zero rows stay zero."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    norms[norms == 0] = 1
    return matrix / norms, norms


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the inner product of each pair of corresponding rows."""
    return np.einsum("ij,ij->i", left, right)
