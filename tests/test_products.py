"""Tests for per-task memory usage in sparse matrix multiplication."""

import subprocess
import sys
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from clickweave.functions.arrays import to_lists
from clickweave.operators import products
from clickweave.operators.skew import KeyLoad


def test_summing_long_row_uses_less_memory_than_links_table():
    rng = np.random.default_rng(0)
    n_links = 20_000
    width = 100
    columns = (
        (rng.integers(5_000, size=(n_links, 1)) + np.arange(width)) % 5_000
    ).ravel()
    left = rng.random(n_links)
    right = rng.random(len(columns))
    sizes = np.full(n_links, width)
    rows = pa.table(
        {
            "row": [7] * n_links,
            "link": np.arange(n_links),
            "value": left,
            "whole": [True] * n_links,
        }
    )
    links = pa.table(
        {
            "link": np.arange(n_links),
            "column": to_lists(columns, sizes),
            "value": to_lists(right, sizes),
        }
    )
    tracemalloc.start()
    try:
        (cells,) = products._compute_tile_cells(rows, links, 5)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    sums = np.bincount(columns, np.repeat(left, width) * right)
    assert cells["column"].to_pylist() == np.argsort(-sums)[:5].tolist()
    assert cells["sparse"].to_pylist() == pytest.approx(-np.sort(-sums)[:5])
    assert peak_bytes < links.nbytes / 2


def test_heavy_rows_are_balanced_across_blocks(spark):
    left = spark.range(4_000).selectExpr("id % 80 AS row", "id AS link", "10 AS width")
    assignments = products.assign_balanced_blocks(
        left, KeyLoad.measure(left, "row", 500, cost="width"), 40
    )
    loads = dict(assignments.groupBy("block").sum("width").collect())
    assert (
        sum(loads.values()) == 40_000
        and max(loads.values()) <= 1_500
        and set(loads) <= set(range(40))
    )
    assert assignments.select("row", "block").distinct().count() == 80


def test_adding_exclusions_keeps_peak_memory_near_links_table_size():
    # Run in a subprocess because Arrow only reports process-wide peak memory.
    script = """
import numpy as np, pyarrow as pa
from clickweave.functions.arrays import to_lists
from clickweave.operators.products import _with_vetoes
sizes, entries = np.full(50_000, 40), np.arange(2_000_000)
links = pa.table({"link": entries[:50_000], "column": to_lists(entries, sizes), "value": to_lists(entries / 2, sizes)})
assert len(_with_vetoes(links, pa.array(entries[:50_010]))) == 50_010
print(pa.default_memory_pool().max_memory() / links.nbytes)
"""
    assert (
        float(
            subprocess.check_output(
                [sys.executable, "-c", script], cwd=Path(__file__).parents[1]
            )
        )
        < 1.3
    )


def test_multiplying_tile_keeps_peak_memory_near_links_table_size():
    script = """
import tracemalloc, numpy as np, pyarrow as pa
from clickweave.functions.arrays import to_lists
from clickweave.operators.products import _multiply_tile

def batches():
    for links in np.arange(60_000).reshape(30, -1):
        columns, sizes = ((links[:, None] + np.arange(100)) % 5_000).ravel(), np.full(len(links), 100)
        left = {"row": links % 50, "link": links, "value": np.ones(len(links)), "whole": links >= 0}
        right = {"right_column": to_lists(-columns << 33, sizes), "right_value": to_lists(columns / 2, sizes)}
        both = pa.concat_tables([pa.table(left), pa.table({"link": links, **right})], promote_options="default")
        yield from both.combine_chunks().to_batches()

next(batches())
tracemalloc.start()
cells = pa.Table.from_batches(_multiply_tile(["value"], 1, False, batches())).sort_by("row").to_pydict()
assert cells["row"] == list(range(50))
assert set(cells["column"]) == {-4_999 << 33} and set(cells["sparse"]) == {24 * 4_999 / 2}
print((tracemalloc.get_traced_memory()[1] + pa.default_memory_pool().max_memory()) / (16 * 6_000_000))
"""
    assert (
        float(
            subprocess.check_output(
                [sys.executable, "-c", script], cwd=Path(__file__).parents[1]
            )
        )
        < 1.2
    )
