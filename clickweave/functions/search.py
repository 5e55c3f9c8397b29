"""Maximum inner product search over a bounded shard of node vectors within a single task."""

import math
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from clickweave.functions.arrays import (
    top_k_indices,
    concat_ranges,
    rank_within_groups,
    start_offsets,
    sum_rows_by_group,
)
from clickweave.functions.columns import SCORE_SCALE

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]

# Score bounds are relaxed by this factor and margin to allow for rounding error and ties.
BOUND_FACTOR = 1 + 1e-9
TIE_MARGIN = 2 / SCORE_SCALE

_SCORES_AT_ONCE = 1_000_000
_BAND_NODES = 2_048
_MIN_BANDS = 4
_PROBE_SAMPLE_SIZE = 1_024
_KMEANS_ITERATIONS = 6
_NODES_PER_CELL = 32


@dataclass(frozen=True)
class NodeShard:
    """Node ids in ascending order with their vectors and an optional inverted file (IVF) index.

    The index groups similar nodes into cells. ``cells`` has one row of node positions per cell, padded with -1.
    An indexed shard scores a user only against the ``probes`` cells whose centroids score highest.
    """

    ids: np.ndarray
    vectors: np.ndarray
    cells: np.ndarray | None = None
    centroids: np.ndarray | None = None
    probes: int = 0

    def clustered(self, sample_users: np.ndarray, k: int, recall: float) -> "NodeShard":
        """Build the IVF index, using the fewest probes that reach the target ``recall`` at ``k`` on the sampled users."""
        if len(self.ids) <= k or not len(sample_users):
            return self
        cells = _cluster_into_cells(self.vectors.astype(np.float32))
        node_to_cell = np.empty(len(self.ids), np.int64)
        node_to_cell[cells[cells >= 0]] = np.nonzero(cells >= 0)[0]
        cell_sizes = np.bincount(node_to_cell)
        centroids = (
            sum_rows_by_group(node_to_cell, self.vectors)[1] / cell_sizes[:, None]
        )
        rows, top_nodes, _ = self.search(sample_users, k)
        cell_ranks = np.argsort(
            np.argsort(-(sample_users @ centroids.T), axis=1), axis=1
        )
        rank_for_recall = math.ceil(
            np.quantile(cell_ranks[rows, node_to_cell[top_nodes]], recall)
        )
        rank_for_k_results = np.searchsorted(np.cumsum(np.sort(cell_sizes)), k)
        return replace(
            self,
            cells=cells,
            centroids=centroids,
            probes=int(max(rank_for_recall, rank_for_k_results)) + 1,
        )

    def locate(
        self, rows: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map (user row, node id) pairs to (user row, position), dropping nodes that are not in this shard."""
        positions = np.searchsorted(self.ids, ids).clip(max=len(self.ids) - 1)
        in_shard = self.ids[positions] == ids
        return rows[in_shard], positions[in_shard]

    def search(
        self,
        user_vectors: np.ndarray,
        k: int,
        excluded: tuple[np.ndarray, np.ndarray] | None = None,
        thresholds: np.ndarray | None = None,
    ) -> Matches:
        """Return the user row, node position and score of each user's top ``k`` nodes, highest score first.

        ``excluded`` holds pairs from ``locate`` to skip, sorted by ascending row; passing it forces an exact search.
        ``thresholds`` holds a minimum score per user. Nodes that score below it may be pruned.
        """
        use_ivf = self.probes > 0 and excluded is None
        use_bands = len(self.ids) > _MIN_BANDS * _BAND_NODES
        chunk_size = (
            _PROBE_SAMPLE_SIZE
            if use_ivf
            else max(
                32, _SCORES_AT_ONCE // (_BAND_NODES if use_bands else len(self.ids))
            )
        )
        thresholds = (
            np.full(len(user_vectors), -np.inf) if thresholds is None else thresholds
        )
        results = []
        for first in range(0, len(user_vectors), chunk_size):
            chunk = user_vectors[first : first + chunk_size]
            if use_ivf:
                rows, nodes, scores = self._probe(chunk, k)
            elif use_bands:
                rows, nodes, scores = self._scan_bands(
                    chunk, k, excluded, first, thresholds[first : first + chunk_size]
                )
            else:
                rows, nodes, scores = self._scan(chunk, k, excluded, first)
            results.append((rows + first, nodes, scores))
        return tuple(map(np.concatenate, zip(*results)))

    def _scan(
        self,
        user_vectors: np.ndarray,
        k: int,
        excluded: tuple[np.ndarray, np.ndarray] | None,
        first: int,
    ) -> Matches:
        scores = user_vectors @ self.vectors.T
        if excluded is not None:
            span = slice(
                *np.searchsorted(excluded[0], [first, first + len(user_vectors)])
            )
            scores[excluded[0][span] - first, excluded[1][span]] = -np.inf
        rows, nodes = top_k_indices(scores, k)
        return rows, nodes, scores[rows, nodes]

    @cached_property
    def _bands(self) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, float]]]:
        """Each node's band index and each band's (positions, vectors, max norm), with bands in descending norm order."""
        norms = np.linalg.norm(self.vectors, axis=1)
        order = np.argsort(-norms, kind="stable")
        bands = map(
            np.sort, np.split(order, range(_BAND_NODES, len(order), _BAND_NODES))
        )
        return np.argsort(order) // _BAND_NODES, [
            (band, self.vectors[band], norms[band].max()) for band in bands
        ]

    def _scan_bands(
        self,
        user_vectors: np.ndarray,
        k: int,
        excluded: tuple[np.ndarray, np.ndarray] | None,
        first: int,
        thresholds: np.ndarray,
    ) -> Matches:
        """Scan bands by descending norm, stopping for each user once the product of norms is below the k-th score."""
        (node_to_band, bands), empty = self._bands, np.empty(0, np.int64)
        seen_rows, seen_nodes = excluded or (empty, empty)
        span = slice(*np.searchsorted(seen_rows, [first, first + len(user_vectors)]))
        seen_rows, seen_nodes, seen_bands = (
            seen_rows[span] - first,
            seen_nodes[span],
            node_to_band[seen_nodes[span]],
        )
        user_norm_bounds = np.linalg.norm(user_vectors, axis=1) * BOUND_FACTOR
        thresholds = np.maximum(thresholds - TIE_MARGIN, np.finfo(np.float64).min)
        matches = [(empty, empty, np.empty(0))]
        n_unmerged = 0
        for band_idx, (positions, vectors, max_norm) in enumerate(bands):
            is_active = user_norm_bounds * max_norm >= thresholds
            if not len(active_rows := np.flatnonzero(is_active)):
                break
            scores = user_vectors[active_rows] @ vectors.T
            seen_mask = (seen_bands == band_idx) & is_active[seen_rows]
            scores[
                np.searchsorted(active_rows, seen_rows[seen_mask]),
                np.searchsorted(positions, seen_nodes[seen_mask]),
            ] = -np.inf
            meets_threshold = scores >= thresholds[active_rows, None]
            if np.count_nonzero(meets_threshold) > 2 * k * len(active_rows):
                rows, columns = top_k_indices(scores, k)
            else:
                rows, columns = np.divmod(
                    np.flatnonzero(meets_threshold), len(positions)
                )
            matches.append(
                (active_rows[rows], positions[columns], scores[rows, columns])
            )
            if (n_unmerged := n_unmerged + len(rows)) >= k * len(active_rows) // 2:
                rows, nodes, scores = _merge_top_k(matches, k)
                matches = [(rows, nodes, scores)]
                n_unmerged = 0
                is_kth = rank_within_groups(rows) == k
                thresholds[rows[is_kth]] = np.maximum(
                    thresholds[rows[is_kth]], scores[is_kth] - TIE_MARGIN
                )
        return _merge_top_k(matches, k)

    def _probe(self, user_vectors: np.ndarray, k: int) -> Matches:
        probed_cells = np.argpartition(
            user_vectors @ self.centroids.T, -self.probes, axis=1
        )[:, -self.probes :]
        slots_by_cell = np.split(
            np.argsort(probed_cells, axis=None),
            np.cumsum(np.bincount(probed_cells.ravel())),
        )
        scores = np.full((probed_cells.size, _NODES_PER_CELL), -np.inf)
        for cell, slots in zip(self.cells, slots_by_cell):
            members = cell[cell >= 0]
            scores[slots, : len(members)] = (
                user_vectors[slots // self.probes] @ self.vectors[members].T
            )
        scores = scores.reshape(len(user_vectors), -1)
        rows = np.arange(len(user_vectors))[:, None]
        top_idx = np.argpartition(scores, -k, axis=1)[:, -k:]
        nodes = self.cells[
            probed_cells[rows, top_idx // _NODES_PER_CELL], top_idx % _NODES_PER_CELL
        ]
        scores = scores[rows, top_idx]
        order = np.lexsort((nodes, -np.rint(scores * SCORE_SCALE)))
        return (
            np.repeat(rows, k),
            nodes[rows, order].ravel(),
            scores[rows, order].ravel(),
        )


def _merge_top_k(matches: list[Matches], k: int) -> Matches:
    """Merge partial matches into each user's top ``k``, highest score first, breaking ties by the lower position."""
    rows, nodes, scores = map(np.concatenate, zip(*matches))
    order = np.argsort(nodes)
    order = order[np.argsort(-np.rint(scores[order] * SCORE_SCALE), kind="stable")]
    order = order[
        np.argsort(
            rows[order].astype(np.min_scalar_type(rows.max(initial=0))), kind="stable"
        )
    ]
    order = order[rank_within_groups(rows[order]) <= k]
    return rows[order], nodes[order], scores[order]


def _cluster_into_cells(points: np.ndarray) -> np.ndarray:
    """Run k-means and split each cluster into fixed-size cells by descending vector norm."""
    centroids = points[:: math.isqrt(len(points))]
    for _ in range(_KMEANS_ITERATIONS):
        nearest = (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)
        _, labels, sizes = np.unique(nearest, return_inverse=True, return_counts=True)
        centroids = sum_rows_by_group(labels, points)[1] / sizes[:, None].astype(
            np.float32
        )
    padded_sizes = -(-sizes // _NODES_PER_CELL) * _NODES_PER_CELL
    cells = np.full(padded_sizes.sum(), -1)
    cells[concat_ranges(start_offsets(padded_sizes), sizes)] = np.lexsort(
        (-np.linalg.norm(points, axis=1), labels)
    )
    return cells.reshape(-1, _NODES_PER_CELL)
