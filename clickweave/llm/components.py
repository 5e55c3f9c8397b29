"""Connected components over a distributed edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.operators.skew import lookup_join
from clickweave.sources.scratch import store

LINKS_SCHEMA = "node long, parent long"

_LINKS_PER_BATCH = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each node in ``edges``, where ``root`` is the smallest id in its component.

    ``edges`` has the columns ``node`` and ``parent``, with ``parent`` holding the smaller id. Uses star
    contraction (Kiveris et al., 2014), alternating two steps. The first groups edges by their larger endpoint
    and contracts each task-local component into a star. The second repoints each edge to its parent's smallest
    parent. This avoids skew, since a root's children never have to be collected in one task.
    """
    while True:
        adjacency = edges.groupBy("node").agg(F.collect_set("parent").alias("parents"))
        stars = store(
            adjacency.selectExpr("node", "explode(parents) AS parent").mapInArrow(
                _contract_links, LINKS_SCHEMA
            )
        )
        grandparents = stars.groupBy(F.col("node").alias("parent")).agg(
            F.min("parent").alias("grandparent")
        )
        with_grandparents = lookup_join(stars, grandparents, "parent", "left")
        edges = with_grandparents.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )
        if _has_converged(stars):
            roots = stars.selectExpr("parent AS node", "parent").distinct()
            return stars.unionByName(roots).withColumnRenamed("parent", "root")


def build_star_links(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Contract edges into stars, linking each non-root node directly to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    parents = merge_trees(
        np.arange(len(nodes)), endpoints[: len(left)], endpoints[len(left) :]
    )
    children = np.flatnonzero(parents != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes[children], "parent": nodes[parents[children]]}
    )


def merge_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add ``left``-``right`` edges to the union-find ``roots`` and return the smallest index in each element's set."""
    while True:
        left, right = roots[left], roots[right]
        roots_differ = left != right
        if not roots_differ.any():
            return roots
        left = left[roots_differ]
        right = right[roots_differ]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= _LINKS_PER_BATCH:
            yield build_star_links(*map(np.asarray, pa.concat_batches(pending).columns))
            pending = []
    if pending:
        yield build_star_links(*map(np.asarray, pa.concat_batches(pending).columns))


def _has_converged(stars: DataFrame) -> bool:
    """Check whether every node is either a root or a leaf with exactly one parent."""
    endpoints = stars.selectExpr(
        "inline(array(named_struct('id', node, 'up', 1), named_struct('id', parent, 'up', 0)))"
    )
    degrees = endpoints.groupBy("id").agg(
        F.sum("up").alias("n_parents"), F.count("*").alias("n_links")
    )
    return degrees.where("n_parents > 0 AND n_links > 1").count() == 0
