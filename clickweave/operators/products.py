"""Sparse matrix multiplication that keeps the top-k cells of each row.

Joining the two matrices would emit one row per scalar product, so a single crawler's history could blow up
the join. Instead, the output is partitioned into tiles of roughly equal cost. Each task receives the entries
for its tile, sums their products in memory and emits only the top cells of each row. Very wide matrices are
split into column stripes, and rows too expensive for one task are split and their partial sums merged.

Each task packs incoming entries batch by batch, at twelve bytes per entry, and streams out finished cells.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.arrays import (
    top_k_indices,
    list_sizes,
    flatten_lists,
    factorize_ids,
    lookup_indices,
    concat_ranges,
    rank_within_groups,
    rowwise_dot,
    sorted_distinct,
    start_offsets,
    to_lists,
    to_matrix,
)
from clickweave.functions.columns import score_sort_key
from clickweave.operators.lists import top_n_per_group
from clickweave.operators.ordering import with_exclusive_prefix_sum
from clickweave.operators.skew import KeyLoad, block_count, hash_to_block, bounded_join
from clickweave.sources.scratch import materialize

_CHUNK_PRODUCTS = 100_000
_CHUNK_LINKS = 2_000
_MIN_TILE_PRODUCTS = 250_000
# Beyond this many blocks' worth of work, hash partitioning is likely to put several heavy rows in the same block.
_MAX_HASHED_BLOCKS = 4
# A row is heavy if fewer than this many rows of the same cost would fill a block.
_LIGHT_ROWS_PER_BLOCK = 64


@dataclass(frozen=True)
class Tiling:
    """Per-task limits on the products summed, the columns per link and the dense values received."""

    max_products: int = 8_000_000
    max_stripe_columns: int = 65_536
    max_dense_numbers: int = 16_000_000

    def for_dense(self, width: int) -> "Tiling":
        """Return limits adjusted for entries that each have a dense vector of size ``width``."""
        return replace(
            self,
            max_products=min(
                self.max_products, max(2, self.max_dense_numbers // width)
            ),
        )


def top_products(
    left: DataFrame,
    right: DataFrame,
    k: int,
    max_width: int,
    tiling: Tiling = Tiling(),
    *,
    skip_links: bool = False,
) -> DataFrame:
    """Return each row's top ``k`` columns by the sum of left value times right value over the join key ``link``.

    ``left`` is ``(row, link, value, width)`` and ``right`` is ``(link, column, value)``. ``width`` is an upper bound
    on the link's entry count in ``right``, and ``max_width`` is the bound across all links. Only cells whose row
    and column share a link are ranked. If both sides have a ``dense`` vector, one per row and one per column, their
    inner product is added to each cell. Otherwise ``skip_links`` can exclude columns that are among a row's own links.

    The result is ``(row, rank, column, value)``, ranked by value rounded to nine decimals, with ties broken by the
    smaller column. ``left`` is read more than once.
    """
    n_stripes = max(1, math.ceil(max_width / tiling.max_stripe_columns))
    load = KeyLoad.measure(
        left, "row", n_stripes * tiling.max_products // 2, cost="width"
    )
    n_blocks = block_count(
        left.sparkSession,
        load.total // n_stripes,
        tiling.max_products,
        _MIN_TILE_PRODUCTS,
    )
    value_columns = [name for name in ("value", "dense") if name in left.columns]

    if load.total > _MAX_HASHED_BLOCKS * n_stripes * tiling.max_products:
        assigned = assign_balanced_blocks(left, load, n_blocks)
    else:
        assigned = load.place(left, "link", n_blocks)
    assigned = assigned.selectExpr(
        "*", f"explode(sequence(0, {n_stripes - 1})) AS stripe"
    )
    tile_expr = f"block * {n_stripes} + stripe AS tile"
    # Pad with empty arrays, because Spark takes quadratic time to convert a run of null arrays to Arrow.
    padding = (f"array() AS right_{name}" for name in ("column", *value_columns))
    rows = assigned.selectExpr(
        tile_expr, "row", "link", *value_columns, "pieces = 1 AS whole", *padding
    )
    stripes = right.groupBy(
        "link", hash_to_block("column", n_stripes).alias("stripe")
    ).agg(F.collect_list(F.struct("column", *value_columns)).alias("entries"))
    links = (
        assigned.selectExpr(tile_expr, "link AS link", "stripe")
        .distinct()
        .join(stripes, ["link", "stripe"])
        .selectExpr(
            "tile",
            "link",
            *(f"entries.{name} AS right_{name}" for name in ("column", *value_columns)),
        )
    )

    row_type = dict(left.dtypes)["row"]
    column_type = dict(right.dtypes)["column"]
    schema = (
        f"row {row_type}, rank int, column {column_type}, sparse double, dense double"
    )
    tiles = rows.unionByName(links, allowMissingColumns=True).repartitionById(
        n_blocks * n_stripes, "tile"
    )
    cells = tiles.mapInArrow(
        partial(_multiply_tile, value_columns, k, skip_links), schema
    )
    if n_stripes > 1:
        return _merge_partial_cells(cells, k)
    if not load.n_hot:
        return _sum_sparse_and_dense(cells)
    cells = materialize(cells)
    return _sum_sparse_and_dense(cells.where("rank IS NOT NULL")).unionByName(
        _merge_partial_cells(cells.where("rank IS NULL"), k)
    )


def assign_balanced_blocks(left: DataFrame, load: KeyLoad, n_blocks: int) -> DataFrame:
    """Assign blocks like ``load.place``, but distribute heavy rows and row splits by cumulative load.

    A block exceeds its target load by at most about one such row or split.
    """
    assigned = load.place(left, "link", n_blocks)
    split_keys = ["row", "piece"]
    split_loads = assigned.groupBy(*split_keys).agg(F.sum("width").alias("load"))
    max_heavy_splits = n_blocks * _LIGHT_ROWS_PER_BLOCK
    heavy_splits = materialize(
        split_loads.where(F.col("load") > load.total / max_heavy_splits)
    )
    target_load = (heavy_splits.agg(F.sum("load")).first()[0] or 0) // n_blocks + 1
    block_overrides = with_exclusive_prefix_sum(
        heavy_splits, split_keys, "load", "before"
    ).selectExpr(*split_keys, f"int(before div {target_load}) AS turn")
    assigned = bounded_join(
        assigned, block_overrides, max_heavy_splits, split_keys, "left"
    )
    return assigned.withColumn("block", F.coalesce("turn", "block")).drop("turn")


def _sum_sparse_and_dense(cells: DataFrame) -> DataFrame:
    return cells.selectExpr("row", "rank", "column", "sparse + dense AS value")


def _merge_partial_cells(cells: DataFrame, k: int) -> DataFrame:
    sums = (
        cells.groupBy("row", "column")
        .agg(F.expr("sum(sparse) + max(dense) AS value"))
        .where("NOT isnan(value)")
    )
    return top_n_per_group(
        sums, k, ["row"], [score_sort_key("value").desc(), "column"]
    ).select("row", "rank", "column", "value")


def _multiply_tile(
    carried: list[str], k: int, skip_links: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run ``_compute_tile_cells`` on one partition, whose row and link entries may arrive in any order."""
    first_batch = next(filter(len, batches), None)
    row_batches = []
    list_columns = ["column", *carried]
    if first_batch is None:
        return

    def iter_link_batches() -> Iterator[pa.RecordBatch]:
        for batch in chain([first_batch], batches):
            row_batches.append(
                batch.select(["row", "link", *carried, "whole"]).filter(
                    batch["whole"].is_valid()
                )
            )
            for chunk in (
                batch.slice(start, _CHUNK_LINKS)
                for start in range(0, len(batch), _CHUNK_LINKS)
            ):
                lists = {name: chunk[f"right_{name}"] for name in list_columns}
                yield pa.record_batch({"link": chunk["link"], **lists}).filter(
                    chunk["whole"].is_null()
                )

    def add_exclusions(links: pa.Table) -> list[pa.RecordBatch]:
        return _with_vetoes(
            links, pc.unique(pa.Table.from_batches(row_batches)["link"])
        ).to_batches()

    column_ids, links = _packed(
        add_exclusions(pa.Table.from_batches(iter_link_batches()))
        if skip_links
        else iter_link_batches()
    )
    for cells in _compute_tile_cells(pa.Table.from_batches(row_batches), links, k):
        yield cells.set_column(
            cells.schema.get_field_index("column"),
            "column",
            column_ids.take(cells["column"]),
        )


def _packed(links: Iterable[pa.RecordBatch]) -> tuple[pa.Array, pa.Table]:
    """Return the sorted distinct column ids, null last, and the links with columns encoded as int32 indices into them.

    Each batch is dictionary-encoded first, which avoids holding all raw ids or building one large hash table.
    """
    index_buffer = bytearray()
    value_buffer = bytearray()
    sizes = []
    dictionaries = []
    passthrough_batches = []
    for batch in links:
        encoded = pc.list_flatten(batch["column"]).dictionary_encode()
        index_buffer += np.asarray(encoded.indices.fill_null(-1)).data
        value_buffer += (
            flatten_lists(batch["value"]).astype(np.float64, copy=False).data
        )
        sizes.append(list_sizes(batch["value"]))
        dictionaries.append(np.array(encoded.dictionary))
        passthrough_batches.append(batch.drop_columns(["column", "value"]))

    ids = sorted_distinct(np.concatenate(dictionaries))
    columns = np.frombuffer(index_buffer, np.int32)
    for batch_indices, dictionary in zip(
        np.split(columns, np.cumsum([batch_sizes.sum() for batch_sizes in sizes])),
        dictionaries,
    ):
        batch_indices[:] = np.append(np.searchsorted(ids, dictionary), len(ids))[
            batch_indices
        ]
    packed = pa.Table.from_batches(passthrough_batches)
    for name, entries in (("column", columns), ("value", np.frombuffer(value_buffer))):
        packed = packed.append_column(name, to_lists(entries, np.concatenate(sizes)))
    id_type = encoded.dictionary.type
    return pa.concat_arrays([pa.array(ids, id_type), pa.nulls(1, id_type)]), packed


def _with_vetoes(links: pa.Table, ids: pa.Array) -> pa.Table:
    """Add a NaN entry at ``(link=id, column=id)`` for each id, which excludes every cell that it contributes to."""

    def append_sentinels(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, lists = list_sizes(batch["value"]), {}
        order = np.insert(
            np.arange(sizes.sum()),
            np.cumsum(sizes),
            sizes.sum() + np.arange(len(sizes)),
        )
        for name, sentinels in (
            ("column", batch["link"]),
            ("value", pa.array(np.full(len(sizes), np.nan))),
        ):
            entries = pc.list_flatten(batch[name])
            lists[name] = to_lists(
                pa.concat_arrays([entries, sentinels.cast(entries.type)]).take(order),
                sizes + 1,
            )
        return pa.record_batch({"link": batch["link"], **lists})

    missing_links = pa.table(
        {
            "link": ids.filter(pc.invert(pc.is_in(ids, links["link"]))).cast(
                links["link"].type
            )
        }
    )
    links = pa.concat_tables(
        [links.select(["link", "column", "value"]), missing_links],
        promote_options="default",
    )
    return pa.Table.from_batches(
        [append_sentinels(batch) for batch in links.to_batches(_CHUNK_LINKS)]
    )


def _compute_tile_cells(
    rows: pa.Table, links: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ranked top ``k`` cells of the tile's unsplit rows, and all cells, unranked, of its split hot rows.

    Columns are zero-based indices in both ``links`` and the output.
    """
    columns = flatten_lists(links["column"])
    right_values = flatten_lists(links["value"])
    n_columns = int(columns.max(initial=-1)) + 1
    widths = list_sizes(links["value"])
    offsets = start_offsets(widths)
    right_dense = None
    if "dense" in links.column_names and len(columns):
        entry_by_column = np.empty(n_columns, np.int32)
        entry_by_column[columns] = np.arange(len(columns), dtype=np.int32)
        right_dense = to_matrix(pc.list_flatten(links["dense"]).take(entry_by_column))

    def compute_products(
        chunk: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the chunk entry index, column index and value of each product."""
        link_idx = np.asarray(chunk["place"])
        left_idx = np.repeat(np.arange(len(link_idx)), widths[link_idx])
        right_idx = concat_ranges(offsets[link_idx], widths[link_idx])
        return (
            left_idx,
            columns[right_idx],
            np.asarray(chunk["value"])[left_idx] * right_values[right_idx],
        )

    def sum_products(
        chunk: pa.RecordBatch, row_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return, for each cell, the index of one chunk entry in its row, its column index and its sum.

        An oversized row is accumulated a few links at a time.
        """
        sizes = widths[np.asarray(chunk["place"])]
        if row_idx[-1] or sizes.sum() <= _CHUNK_PRODUCTS:
            left_idx, column_idx, products = compute_products(chunk)
            sums, product_idx = _sum_by_cell(
                row_idx[left_idx] * n_columns + column_idx, products
            )
            return left_idx[product_idx], column_idx[product_idx], sums
        sums = np.zeros(n_columns)
        has_product = np.zeros(n_columns, bool)
        split_points = (
            np.flatnonzero(np.diff(start_offsets(sizes) // _CHUNK_PRODUCTS)) + 1
        )
        for start, end in pairwise([0, *split_points.tolist(), len(sizes)]):
            _, column_idx, products = compute_products(chunk[start:end])
            np.add.at(sums, column_idx, products)
            has_product[column_idx] = True
        column_idx = np.flatnonzero(has_product)
        return np.zeros_like(column_idx), column_idx, sums[column_idx]

    rows = rows.filter(pc.is_in(rows["link"], links["link"]))
    rows = rows.append_column(
        "place", pa.array(lookup_indices(rows["link"], links["link"]))
    ).combine_chunks()
    for chunk, row_idx in _iter_row_chunks(rows, widths[np.asarray(rows["place"])]):
        left_idx, column_idx, sums = sum_products(chunk, row_idx)
        dense = np.zeros(len(sums))
        if right_dense is not None:
            left_dense, step = to_matrix(chunk["dense"]), max(
                1, _CHUNK_PRODUCTS // right_dense.shape[1]
            )
            for cell_slice in (
                slice(start, start + step) for start in range(0, len(sums), step)
            ):
                dense[cell_slice] = rowwise_dot(
                    left_dense[left_idx[cell_slice]],
                    right_dense[column_idx[cell_slice]],
                )
        selected = slice(None)
        ranks = pa.nulls(len(sums), pa.int32())
        if chunk["whole"][0].as_py():
            selected, ranks = _top_k_per_row(row_idx[left_idx], sums + dense, k)
        coordinates = chunk["row"].take(left_idx[selected]), column_idx[selected]
        yield pa.record_batch(
            {
                "row": coordinates[0],
                "rank": ranks,
                "column": coordinates[1],
                "sparse": sums[selected],
                "dense": dense[selected],
            }
        )


def _iter_row_chunks(
    rows: pa.Table, product_counts: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield the entries of a few rows at a time, with zero-based row indices within each chunk.

    Each chunk has a bounded number of products. Its rows have similar cost and are either all unsplit or all split.
    """
    if not rows.num_rows:
        return
    _, row_idx = factorize_ids(rows["row"])
    row_costs = np.bincount(row_idx, weights=product_counts)
    buckets = 2 * np.log2(row_costs).astype(np.int64) + (
        np.bincount(row_idx, weights=np.asarray(rows["whole"])) > 0
    )
    row_order = np.argsort(buckets, kind="stable")
    is_boundary = (np.diff(buckets[row_order]) > 0) | (
        np.diff(np.cumsum(row_costs[row_order]) // _CHUNK_PRODUCTS) > 0
    )
    row_positions = np.argsort(row_order)[row_idx]
    (batch,) = rows.to_batches()
    for entry_idx in np.split(
        np.argsort(row_positions),
        np.cumsum(np.bincount(row_positions))[:-1][is_boundary],
    ):
        yield batch.take(entry_idx), row_positions[entry_idx] - row_positions[
            entry_idx[0]
        ]


def _sum_by_cell(
    cells: np.ndarray, products: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each distinct cell in ascending order, the sum of its products and the index of one of them."""
    # Sorting keys with their index packed into the low bits is several times faster than argsort.
    index_bits = len(cells).bit_length()
    keys = np.sort(cells << index_bits | np.arange(len(cells)))
    order = keys & (2**index_bits - 1)
    group_starts = np.flatnonzero(np.diff(keys >> index_bits, prepend=-1))
    return np.add.reduceat(products[order], group_starts), order[group_starts]


def _top_k_per_row(
    rows: np.ndarray, values: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of each row's ``k`` highest non-NaN values. ``rows`` must be sorted ascending."""
    sizes = np.bincount(rows)
    padded = np.full((len(sizes), sizes.max()), -np.inf)
    padded[np.arange(sizes.max()) < sizes[:, None]] = np.where(
        np.isnan(values), -np.inf, values
    )
    top_rows, positions = top_k_indices(padded, k)
    return start_offsets(sizes)[top_rows] + positions, rank_within_groups(top_rows)
