"""Bit-sliced Hamming distance search, where each machine word operation updates 64 distances at once."""

from collections.abc import Iterator

import numpy as np

from clickweave.functions.arrays import concat_ranges
from clickweave.llm.batches import slice_by_size

_BLOCKS_PER_BATCH = 16_384
_PLANES_BETWEEN_CHECKS = 8


def find_hamming_pairs(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Find all ``(i, j)`` with ``starts[i] <= j < ends[i]`` whose 64-bit values differ in at most ``radius`` bits.

    Pairs are yielded in batches of bounded size.
    """
    planes = to_bit_planes(values)
    query_rows = np.flatnonzero(starts < ends)
    first_block = starts[query_rows] // 64
    n_blocks = (ends[query_rows] - 1) // 64 - first_block + 1
    for batch in slice_by_size(n_blocks, _BLOCKS_PER_BATCH):
        queries = np.repeat(query_rows[batch], n_blocks[batch])
        blocks = concat_ranges(first_block[batch], n_blocks[batch])
        lane_masks = _lane_mask_from(starts[queries] - 64 * blocks) & ~_lane_mask_from(
            ends[queries] - 64 * blocks
        )
        matched_idx, lane_masks = match_lanes_within_radius(
            planes, values[queries], blocks, lane_masks, radius
        )
        rows, lanes = np.nonzero(to_bits(lane_masks))
        yield queries[matched_idx[rows]], 64 * blocks[matched_idx[rows]] + lanes


def match_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the selected lanes of its block. Return the matching query indices and lane masks.

    ``counters[k]`` holds bit ``k`` of 64 distances. The counters are initialized so that a distance above the
    radius overflows the top bit, which clears the lane. Blocks with no active lanes are pruned.
    """
    counter_bits = max(radius.bit_length(), 1)
    initial_count = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(queries), -((initial_count >> bit) & 1))
        for bit in range(counter_bits)
    ]
    active_idx = np.arange(len(queries))
    for plane in range(0, 64, 2):
        low_diff, high_diff = (
            planes[bit][blocks] ^ -((queries >> bit) & 1) for bit in (plane, plane + 1)
        )
        parity = low_diff ^ high_diff
        counters[0], carry = counters[0] ^ parity, (counters[0] & parity) | (
            low_diff & high_diff
        )
        for bit in range(1, counter_bits):
            counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            remaining_idx = np.flatnonzero(lane_masks)
            state = (active_idx, queries, blocks, lane_masks, *counters)
            active_idx, queries, blocks, lane_masks, *counters = (
                column[remaining_idx] for column in state
            )
            if not len(active_idx):
                break
    return active_idx, lane_masks


def to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: bit ``k`` of ``planes[b, block]`` is bit ``b`` of ``values[64 * block + k]``."""
    bits = to_bits(np.pad(values, (0, -len(values) % 64)))
    return from_bits(bits.T.reshape(-1, 64)).reshape(64, -1)


def to_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        np.ascontiguousarray(values).view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def from_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits.ravel(), bitorder="little").view(np.int64)


def _lane_mask_from(start_lane: np.ndarray) -> np.ndarray:
    return np.where(start_lane < 64, -1 << np.clip(start_lane, 0, 63), 0)
