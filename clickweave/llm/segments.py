"""Task-local pigeonhole filter for partition-based similarity joins (Deng, Li, Wen and Feng, 2015).

Sets are grouped into *bands* by floor(log2(size)), and each band partitions the token space into its own number of
*segments*. A set belongs to its base band and is replicated to each higher band that may contain a similar set.

Let H be the maximum Hamming distance between similar sets. Allocate 0, 1 or 2 units to each segment, H + 1 in total.
Then in at least one segment the two sets differ by fewer tokens than it has units: their subsets there are equal or
differ by one deletion. A subset's *signature* is the sum of its tokens and a per-segment salt, so deleting a token
is a subtraction.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from clickweave.functions.arrays import concat_ranges, rank_within_groups, start_offsets
from clickweave.llm.shingles import TokenSets, splitmix64_finalize

# Multiplier on the segment count required by a band's largest set, so that allocation can skip expensive segments.
_HEADROOM = 1.25


@dataclass(frozen=True)
class Subsets:
    """Per-segment subset ``signatures``, including empty subsets, for the sets indexed by ``members`` in ``bands``.

    Member ``m`` has the next ``n_segments[m]`` signatures, and ``tokens[i]`` contributes to ``signatures[places[i]]``.
    """

    members: np.ndarray
    bands: np.ndarray
    n_segments: np.ndarray
    signatures: np.ndarray
    tokens: np.ndarray
    places: np.ndarray

    def less_one(self) -> np.ndarray:
        """Return the one-deletion signatures: for each token, the signature of its subset with that token removed."""
        return self.signatures[self.places] - self.tokens


@dataclass(frozen=True)
class PigeonholeScheme:
    """Distance bounds and token partitioning for a Jaccard similarity of at least ``threshold``."""

    threshold: Fraction

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def units_against_any(self, sizes: np.ndarray) -> np.ndarray:
        """Return H + 1 for each set size when comparing against a set of any size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return sizes * (denominator - numerator) // numerator + 1

    def units_against_smaller(self, sizes: np.ndarray) -> np.ndarray:
        """Return H + 1 for each set size when comparing against a set of equal or smaller size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return 2 * sizes * (denominator - numerator) // (denominator + numerator) + 1

    def n_segments(self, bands: np.ndarray) -> np.ndarray:
        return np.ceil(_HEADROOM * self.units_against_any(2 ** (bands + 1) - 1)).astype(
            np.int64
        )

    def subsets(self, sets: TokenSets) -> Iterator[Subsets]:
        """Yield the subsets of all non-empty sets, first in their base bands and then in eligible higher bands."""
        base_bands = _size_band(sets.sizes)
        max_bands = _size_band(sets.sizes + self.units_against_any(sets.sizes) - 1)
        for band_offset in range(1 + math.ceil(-math.log2(self.threshold))):
            is_member = (sets.sizes > 0) & (base_bands + band_offset <= max_bands)
            members = sets.where(is_member)
            bands = base_bands[is_member] + band_offset
            segment_counts = self.n_segments(bands)
            segments = (members.tokens >> 32) * np.repeat(
                segment_counts.view(np.uint64), members.sizes
            ) >> 32
            subset_indices = np.repeat(
                start_offsets(segment_counts), members.sizes
            ) + segments.view(np.int64)
            signatures = splitmix64_finalize(
                concat_ranges((bands + 1) << 40, segment_counts).view(np.uint64)
            )
            np.add.at(signatures, subset_indices, members.tokens)
            yield Subsets(
                np.flatnonzero(is_member),
                bands,
                segment_counts,
                signatures,
                members.tokens,
                subset_indices,
            )

    def allocate(
        self, set_ids: np.ndarray, sizes: np.ndarray, costs: np.ndarray
    ) -> np.ndarray:
        """Allocate 0 to 2 units to each of the given base-band segments. All other segments get 2 at no cost.

        Segment ``i`` belongs to set ``set_ids[i]``, which has ``sizes[i]`` tokens. ``costs[i]`` holds the number of
        candidates generated by its first and second unit. Greedily selecting the cheapest available unit is equivalent
        to dropping the most expensive ones, with a second unit treated as costing at least as much as the first.
        """
        surplus_units = 2 * self.n_segments(
            _size_band(sizes)
        ) - self.units_against_smaller(sizes)
        unit_costs = np.maximum.accumulate(costs, axis=1).ravel()
        by_cost_desc = np.lexsort((unit_costs, -np.repeat(set_ids, 2)))[::-1] // 2
        is_selected = (
            rank_within_groups(set_ids[by_cost_desc]) > surplus_units[by_cost_desc]
        )
        return np.bincount(by_cost_desc[is_selected], minlength=len(set_ids))


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64) - 1
