"""Tiled candidate verification for the Jaccard join, which avoids exploding near-duplicate groups into row pairs.

Sets in the same large bucket are grouped into *blocks* of bounded size, and a *tile* is a pair of blocks. A set is
shuffled to a tile only if it has a candidate in the other block. Each pair of sets maps to exactly one tile, so no
edge is counted twice.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.batches import rebatch_by_key
from clickweave.llm.components import merge_trees
from clickweave.llm.segments import PigeonholeScheme
from clickweave.llm.shingles import TokenSets
from clickweave.operators.skew import KeyLoad, lookup_join, repartition_across_cores
from clickweave.sources.scratch import store

# Fixed cost added to each set's token count when sizing blocks, which also bounds the number of sets per block.
_SET_OVERHEAD = 512

# Intersection sizes are computed by multiplying binary incidence matrices, this many token columns at a time.
_COLUMNS_PER_BATCH = 2_048


def assign_tiles(entries: DataFrame, sets: DataFrame, block_tokens: int) -> DataFrame:
    """Replicate each set to every ``tile`` that needs it, add its ``side``, and sort each partition by tile.

    ``entries`` has a row for each ``node`` that is indexed in, or is ``probing``, a ``bucket`` of size ``n_listed``.
    In a two-block tile, side -1 is compared with side 1. In a single-block tile, all sets are on side 0.
    """
    largest_bucket = F.expr(
        f"max(shiftleft(least(n_listed, {2**22}), 40) | shiftrightunsigned(bucket, 24)) AS home"
    )
    node_buckets = store(
        entries.groupBy("node")
        .agg(largest_bucket)
        .join(sets.select("node", "n_shingles"), "node")
    )
    load = KeyLoad.measure(
        node_buckets, "home", block_tokens, cost=f"n_shingles + {_SET_OVERHEAD}"
    )
    blocks = load.divide(node_buckets, "node").select(
        "node", F.xxhash64("home", "piece").alias("block")
    )

    block_entries = entries.join(blocks, "node")
    candidate_blocks = block_entries.selectExpr(
        "bucket", "NOT probing AS probing", "block AS other"
    ).distinct()
    assignments = lookup_join(
        block_entries, candidate_blocks, ["bucket", "probing"]
    ).selectExpr(
        "node",
        "xxhash64(least(block, other), greatest(block, other)) AS tile",
        "int(block > other) - int(block < other) AS side",
    )
    return repartition_across_cores(
        assignments.distinct().join(sets, "node"), "tile"
    ).sortWithinPartitions("tile", "node")


def tile_forests(
    batches: Iterator[pa.RecordBatch], pigeonhole: PigeonholeScheme
) -> Iterator[pa.RecordBatch]:
    """Yield ``(node, parent, n_links)`` for each set that has an edge in a tile.

    ``parent`` is the minimum node of its connected component in the tile, and ``n_links`` counts the rows it matches.
    """
    for table in rebatch_by_key(batches, "tile"):
        nodes = np.asarray(table["node"])
        row_counts = np.asarray(table["n_rows"])
        roots = np.arange(len(table))
        n_links = np.zeros(len(table), np.int64)
        for tile, left, right, _ in _find_tile_links(table, pigeonhole):
            roots[tile] = tile.start + merge_trees(
                np.arange(tile.stop - tile.start), left, right
            )
            np.add.at(n_links[tile], left, row_counts[tile][right])
            np.add.at(n_links[tile], right, row_counts[tile][left])
        yield pa.record_batch(
            {"node": nodes, "parent": nodes[roots], "n_links": n_links}
        ).filter(n_links > 0)


def tile_pairs(
    batches: Iterator[pa.RecordBatch], pigeonhole: PigeonholeScheme
) -> Iterator[pa.RecordBatch]:
    """Yield the ``first_id`` of both sets in each matching pair, with their Jaccard similarity."""
    for table in rebatch_by_key(batches, "tile"):
        ids = table["first_id"].combine_chunks()
        for tile, left, right, similarity in _find_tile_links(table, pigeonhole):
            endpoints = {"one": ids[tile].take(left), "other": ids[tile].take(right)}
            yield pa.record_batch(endpoints | {"similarity": similarity})


def _find_tile_links(
    table: pa.Table, pigeonhole: PigeonholeScheme
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each tile's row slice, the tile-relative left and right indices of its matches, and their similarities."""
    tiles = np.asarray(table["tile"])
    all_sides = np.asarray(table["side"])
    numerator, denominator = pigeonhole.threshold.as_integer_ratio()
    for start, end in pairwise(
        [0, *(np.flatnonzero(tiles[1:] != tiles[:-1]) + 1).tolist(), len(table)]
    ):
        sets = TokenSets.of_binary(table["tokens"][start:end])
        sides = all_sides[start:end]
        left = np.flatnonzero(sides <= 0)
        right = np.flatnonzero(sides >= 0)
        intersection_sizes = _count_intersections(sets, left, right)
        union_sizes = sets.sizes[left, None] + sets.sizes[right] - intersection_sizes
        is_match = denominator * intersection_sizes >= numerator * union_sizes
        rows, cols = np.nonzero(is_match if sides[0] else np.triu(is_match, 1))
        yield slice(start, end), left[rows], right[cols], intersection_sizes[
            rows, cols
        ] / union_sizes[rows, cols]


def _count_intersections(
    sets: TokenSets, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes of the ``left`` and ``right`` sets. Entries for self-pairs are not valid."""
    order = np.argsort(sets.tokens)
    tokens = sets.tokens[order]
    set_ids = sets.owners[order]
    is_duplicate = np.append(False, tokens[1:] == tokens[:-1])
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_ids = set_ids[is_shared]
    cols = np.cumsum(~is_duplicate[is_shared]) - 1

    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for start_col in range(0, cols.max(initial=-1) + 1, _COLUMNS_PER_BATCH):
        chunk = slice(
            *np.searchsorted(cols, [start_col, start_col + _COLUMNS_PER_BATCH])
        )
        incidence = np.zeros(
            (len(sets.sizes), cols[chunk][-1] - start_col + 1), np.float32
        )
        incidence[set_ids[chunk], cols[chunk] - start_col] = 1
        intersection_sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersection_sizes
