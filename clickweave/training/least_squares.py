"""Weighted least-squares solvers for one ALS block.

An id's partners are the ids it is paired with. Given their vectors Y and confidences c, its optimal vector x solves
``(base + Y'(C - I)Y) x = Y'c``. ``base`` is the Gram matrix of all fixed factors plus the regularisation term, and
accounts for all unobserved pairs. The minimum loss is ``sum(c) - x'Y'c``.

A unit-confidence pair (c = 1) adds nothing to the left-hand side. All unit-confidence partners of an id can therefore
be merged into one, whose vector is their sum.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np

from clickweave.functions.arrays import concat_ranges, start_offsets

_MAX_CHUNK_ELEMENTS = 100_000


def build_normal_equations(
    partners: np.ndarray, partner_idx: np.ndarray, confidences: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``Y'(C - I)Y`` and ``Y'c`` for the partners at ``partner_idx``. Partial results for an id can be summed."""
    width = partners.shape[1]
    lhs = np.zeros((width, width))
    rhs = np.zeros(width)
    for chunk in _chunk_slices(len(partner_idx), width):
        y = partners[partner_idx[chunk]].astype(np.float64)
        c = confidences[chunk]
        lhs += (y.T * (c - 1)) @ y
        rhs += c @ y
    return lhs, rhs


def accumulate_partner_vectors(
    totals: np.ndarray, rows: np.ndarray, partners: np.ndarray, partner_idx: np.ndarray
) -> None:
    """Add each partner vector at ``partner_idx`` to its row of ``totals`` in place. ``rows`` must be ascending."""
    width = partners.shape[1]
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    sizes = np.diff(starts, append=len(rows))
    for size in np.unique(sizes).tolist():
        group_starts = starts[sizes == size]
        for chunk in _chunk_slices(len(group_starts), size * width):
            term_idx = partner_idx[group_starts[chunk] + np.arange(size)[:, None]]
            # Sum each group in double precision and round once, so summation order does not affect the result.
            partial_sums = (
                partners[term_idx[span]].sum(axis=0, dtype=np.float64)
                for span in _chunk_slices(size, width)
            )
            totals[rows[group_starts[chunk]]] += sum(partial_sums)


def merge_unit_confidence_pairs(
    partners: np.ndarray,
    partner_idx: np.ndarray,
    confidences: np.ndarray,
    degrees: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each id's unit-confidence pairs into one, and return the new partner indices, confidences and degrees.

    ``partners`` ends with an accumulator row per id, to which its unit-confidence partners are added. Those with index
    -1 are already included. The optimal vectors are unchanged; each id's loss and degree drop by the same amount.
    """
    sum_idx = np.arange(len(partners) - len(degrees), len(partners))
    rows = np.repeat(np.arange(len(degrees)), degrees)
    is_unit = confidences == 1
    should_add = is_unit & (partner_idx >= 0)
    accumulate_partner_vectors(
        partners[sum_idx[0] :], rows[should_add], partners, partner_idx[should_add]
    )
    degrees = np.bincount(rows[~is_unit], minlength=len(degrees))
    ends = np.cumsum(degrees)
    return (
        np.insert(partner_idx[~is_unit], ends, sum_idx),
        np.insert(confidences[~is_unit], ends, 1),
        degrees + 1,
    )


def select_pairs_to_aggregate(
    replica_ids: np.ndarray, sum_ids: np.ndarray, is_unit: np.ndarray
) -> np.ndarray:
    """Return a mask of pairs to pre-aggregate, given the vector replica and the partial sum that each could use.

    Unit-confidence pairs share the cost of their sum. A replica is skipped if all its pairs have unit confidence and
    are cheaper to aggregate.
    """
    replica_idx = np.unique(replica_ids, return_inverse=True)[1]
    is_eligible = (np.bincount(replica_idx, ~is_unit) == 0)[replica_idx]
    _, sum_idx, n_terms = np.unique(
        sum_ids[is_eligible], return_inverse=True, return_counts=True
    )
    return (
        is_eligible
        & (
            np.bincount(
                replica_idx[is_eligible], 1 / n_terms[sum_idx], len(replica_idx)
            )
            < 1
        )[replica_idx]
    )


def solve_factors(
    base: np.ndarray,
    partners: np.ndarray,
    partner_idx: np.ndarray,
    confidences: np.ndarray,
    degrees: np.ndarray,
    extra_equations: (
        Mapping[int, Callable[[], tuple[np.ndarray, np.ndarray]]] | None
    ) = None,
) -> tuple[np.ndarray, float]:
    """Return the optimal vector for each consecutive group of ``degrees`` pairs, and the total loss.

    For some groups, ``extra_equations`` supplies the ``build_normal_equations`` result for additional pairs. The loss
    omits the ``sum(c)`` term of those pairs.
    """
    width = len(base)
    starts = start_offsets(degrees)
    extra_equations = extra_equations or {}
    vectors = np.empty((len(degrees), width))
    is_low_degree = degrees < width
    is_low_degree[list(extra_equations)] = False
    pair_idx = concat_ranges(starts[is_low_degree], degrees[is_low_degree])
    vectors[is_low_degree], loss = _solve_low_degree_factors(
        base,
        partners,
        partner_idx[pair_idx],
        confidences[pair_idx],
        degrees[is_low_degree],
    )
    for row in np.flatnonzero(~is_low_degree):
        group = slice(starts[row], starts[row] + degrees[row])
        lhs, rhs = build_normal_equations(
            partners, partner_idx[group], confidences[group]
        )
        if row in extra_equations:
            lhs, rhs = map(np.add, (lhs, rhs), extra_equations[row]())
        vectors[row] = np.linalg.solve(base + lhs, rhs)
        loss += confidences[group].sum() - vectors[row] @ rhs
    return vectors, loss


def _solve_low_degree_factors(
    base: np.ndarray,
    partners: np.ndarray,
    partner_idx: np.ndarray,
    confidences: np.ndarray,
    degrees: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fast path of ``solve_factors`` for the common case of ids with fewer partners than dimensions.

    Whitening turns ``base`` into the identity, which reduces each id's system to the size of its
    degree. Ids of similar degree are padded to the same length and solved as a batch.
    """
    width, starts = len(base), start_offsets(degrees)
    whitening = np.linalg.inv(np.linalg.cholesky(base))
    unique_idx, partner_idx = np.unique(partner_idx, return_inverse=True)
    whitened = np.empty((len(unique_idx), width))
    for chunk in _chunk_slices(len(unique_idx), width):
        whitened[chunk] = partners[unique_idx[chunk]] @ whitening.T

    vectors = np.empty((len(degrees), width))
    loss = 0.0
    degree_buckets = np.ceil(3 * np.log2(degrees))
    for bucket in np.unique(degree_buckets):
        bucket_rows = np.flatnonzero(degree_buckets == bucket)
        max_degree = degrees[bucket_rows].max()
        for chunk in _chunk_slices(len(bucket_rows), max_degree * width):
            rows = bucket_rows[chunk]
            is_valid = np.arange(max_degree) < degrees[rows, None]
            pair_idx = np.where(is_valid, starts[rows, None] + np.arange(max_degree), 0)
            y = whitened[partner_idx[pair_idx]]
            c = (confidences[pair_idx] * is_valid)[..., None]
            x = y.mT @ np.linalg.solve(
                np.eye(max_degree) + (c - is_valid[..., None]) * (y @ y.mT), c
            )
            vectors[rows] = x[..., 0] @ whitening
            loss += c.sum() - (x * (y.mT @ c)).sum()
    return vectors, loss


def _chunk_slices(n_items: int, elements_per_item: int) -> Iterator[slice]:
    """Return slices small enough for their temporary arrays to fit in the CPU cache."""
    chunk_size = max(1, _MAX_CHUNK_ELEMENTS // elements_per_item)
    return (slice(start, start + chunk_size) for start in range(0, n_items, chunk_size))
