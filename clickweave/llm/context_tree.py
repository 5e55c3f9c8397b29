"""Language-model scoring with context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is encoded as eight binary decisions. Each decision, identified by the preceding bits of its byte, has a
tree whose nodes are the contexts of 0 to ``depth`` preceding bytes. A node stores the counts of zeros and ones seen
after that context in training, and their Krichevsky-Trofimov probability ``Pe``. Its weighted probability is
``Pw = (Pe + the product of its children's Pw) / 2``, or ``Pe`` at a leaf. A node predicts a bit by mixing its own
estimate, with weight ``Pe / (2 Pw)``, with its child's prediction.

With the counts fixed, the probability of a byte depends only on the n-gram formed by that byte and its context, so
the corpus is reduced to distinct n-grams. N-grams that share their three nearest context bytes form subtrees, which
tasks weight independently. Spark aggregates the level above them, and only the top two levels (at most 257 x 255
nodes) are collected to the driver. Parent nodes are then joined back to each subtree to compute its code lengths.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.arrays import concat_ranges
from clickweave.llm.batches import concat_text_bytes, rebatch_by_key
from clickweave.llm.counting import (
    MAX_BROADCAST_FEATURES,
    FeatureExtractor,
    count_features,
    sum_feature_values,
)
from clickweave.llm.documents import document_key
from clickweave.sources.scratch import store

DEPTH = 4

# This byte never occurs in UTF-8. It pads the context at the start of a text and is encoded once as the end marker.
_BOUNDARY = b"\xff"

_SUBTREE_DEPTH = 3

# Each node has its bit counts and ``below``, the sum of ``log Pw`` over its children.
_SUM_COLUMNS = ("zeros", "ones", "below")
_NODES_SCHEMA = "node long, zeros double, ones double, below double"


def context_tree_scores(
    docs: DataFrame,
    training: Column,
    depth: int = DEPTH,
    max_broadcast: int = MAX_BROADCAST_FEATURES,
) -> DataFrame:
    """Return ``(key, doc_id, n_bytes, log10_probability, bits_per_byte)`` for every row.

    The model is trained on every byte of the rows where ``training`` is true. It encodes the UTF-8 bytes of the
    full text, with A-Z lowercased, followed by an end marker that is included in ``n_bytes``. Null or empty text
    consists of the end marker only. Duplicate rows are all counted, null ids are preserved and other columns are
    ignored. With no training rows, each byte costs 8 bits. Empty input returns an empty result.

    Training rows are scored with counts that include their own. ``depth`` must be 2 to 4 bytes, which limits each
    subtree to 65,536 n-grams regardless of corpus size.
    """
    if not 2 <= depth <= 4:
        raise ValueError("depth must be 2, 3 or 4")
    extractor = FeatureExtractor("long", partial(_extract_ngrams, depth=depth))
    code_lengths = store(
        _compute_code_lengths(store(count_features(docs, extractor, training)), depth)
    )
    sums = sum_feature_values(
        docs.select(document_key().alias("key"), "doc_id", "text"),
        extractor,
        code_lengths,
        max_broadcast,
    )
    return sums.select(
        "key",
        "doc_id",
        F.col("n_features").alias("n_bytes"),
        (F.col("bits") * -math.log10(2)).alias("log10_probability"),
        (F.col("bits") / F.col("n_features")).alias("bits_per_byte"),
    )


def _extract_ngrams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Pack each byte and its context into one integer, with later bytes in more significant positions."""
    data, offsets = concat_text_bytes(pc.ascii_lower(texts), _BOUNDARY * depth)
    padded = np.pad(data, (depth, 8), constant_values=_BOUNDARY[0])
    ngrams = np.ndarray(len(data), "<i8", padded, strides=1) & (256 ** (depth + 1) - 1)
    padding_indices = concat_ranges(
        offsets[1:] - depth + 1, np.full(len(texts), depth - 1)
    )
    return pa.array(np.delete(ngrams, padding_indices)), offsets - (
        depth - 1
    ) * np.arange(len(offsets))


def _compute_code_lengths(counts: DataFrame, depth: int) -> DataFrame:
    """Return ``(feature, n, bits)``, where ``bits`` is the code length of each n-gram's last byte."""
    split_level = min(depth, _SUBTREE_DEPTH)
    ngrams = counts.withColumn(
        "subtree", F.shiftright("feature", 8 * (depth - split_level)) % 256**split_level
    )

    def partition_by_subtree(df: DataFrame) -> DataFrame:
        return df.repartition("subtree").sortWithinPartitions("subtree", "feature")

    def compute_subtree_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "subtree"):
            for bit_index in range(8):
                (roots, *sums), _ = _weigh_subtrees(
                    table, bit_index, depth, split_level
                )
                yield pa.record_batch(
                    [roots % 256**split_level, roots >> 8, *sums],
                    ["subtree", "node", *_SUM_COLUMNS],
                )

    def compute_parent_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for nodes, zeros, ones, child_log_pw in (
            map(np.asarray, batch.columns) for batch in batches
        ):
            yield pa.record_batch(
                [nodes >> 8, zeros, ones, _weigh_nodes(zeros, ones, child_log_pw)[0]],
                ["node", *_SUM_COLUMNS],
            )

    subtree_stats = store(
        partition_by_subtree(ngrams).mapInArrow(
            compute_subtree_weights, f"subtree long, {_NODES_SCHEMA}"
        )
    )
    parents = store(_sum_by_node(subtree_stats))
    grandparents = (
        _sum_by_node(parents.mapInArrow(compute_parent_weights, _NODES_SCHEMA))
        .toArrow()
        .sort_by("node")
    )
    upper_levels = counts.sparkSession.sparkContext.broadcast(
        _weigh_upper_levels(split_level - 2, *map(np.asarray, grandparents.columns))
    )

    def score_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "subtree"):
            ngram_rows, parent_rows = (
                table.filter(table[name].is_valid()) for name in ("feature", "node")
            )
            *parent, child_log_pw = map(
                np.asarray,
                parent_rows.select(["node", *_SUM_COLUMNS]).sort_by("node").columns,
            )
            levels = {
                split_level - 1: (*parent, _weigh_nodes(*parent[1:], child_log_pw)[1])
            } | upper_levels.value
            code_lengths = np.zeros(len(ngram_rows))
            for bit_index in range(8):
                leaves, bits = _get_leaves_and_bits(
                    np.asarray(ngram_rows["feature"]), bit_index, depth
                )
                _, bit_probs = _weigh_subtrees(
                    ngram_rows, bit_index, depth, split_level
                )
                for level, (nodes, zeros, ones, mix_weights) in levels.items():
                    indices = np.searchsorted(nodes, leaves >> 8 * (depth - level))
                    bit_probs += mix_weights[indices] * (
                        _kt_estimate(zeros[indices], ones[indices], bits) - bit_probs
                    )
                code_lengths -= np.log2(bit_probs)
            yield from ngram_rows.select(["feature", "n"]).append_column(
                "bits", pa.array(code_lengths)
            ).to_batches()

    with_parents = ngrams.unionByName(
        subtree_stats.select("subtree", "node").join(parents, "node"),
        allowMissingColumns=True,
    )
    return partition_by_subtree(with_parents).mapInArrow(
        score_ngrams, "feature long, n long, bits double"
    )


def _sum_by_node(children: DataFrame) -> DataFrame:
    return children.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )


def _get_leaves_and_bits(
    ngrams: np.ndarray, bit_index: int, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's leaf id and bit value for one of the eight binary decisions.

    A node id packs a leading 1, the preceding bits of the byte, and the context. Its parent's id drops the lowest byte.
    """
    byte, context = np.divmod(ngrams, 256**depth)
    return ((256 + byte) >> (8 - bit_index)) * 256**depth + context, (
        byte >> (7 - bit_index)
    ) & 1


def _weigh_subtrees(
    table: pa.Table, bit_index: int, depth: int, split_level: int
) -> tuple[tuple, np.ndarray]:
    """Return the nodes at ``split_level`` with their bit counts and ``log Pw``, and the probability of each n-gram's bit."""
    nodes, bits = _get_leaves_and_bits(np.asarray(table["feature"]), bit_index, depth)
    training_counts = np.asarray(table["n_training"])
    zeros, ones, indices = (
        training_counts * (1 - bits),
        training_counts * bits,
        np.arange(len(table)),
    )
    log_pw, bit_probs = np.zeros(len(table)), 0.0
    for level in range(depth, split_level - 1, -1):
        nodes, parents = np.unique(
            nodes if level == depth else nodes >> 8, return_inverse=True
        )
        zeros, ones, child_log_pw = (
            np.bincount(parents, column) for column in (zeros, ones, log_pw)
        )
        if level == depth:
            log_pw, mix_weights = _log_kt_estimate(zeros, ones), np.ones(len(nodes))
        else:
            log_pw, mix_weights = _weigh_nodes(zeros, ones, child_log_pw)
        indices = parents[indices]
        bit_probs += mix_weights[indices] * (
            _kt_estimate(zeros[indices], ones[indices], bits) - bit_probs
        )
    return (nodes, zeros, ones, log_pw), bit_probs


def _weigh_upper_levels(
    start_level: int, nodes: np.ndarray, *sums: np.ndarray
) -> dict[int, tuple]:
    """Return the nodes, bit counts and mixture weights for each level from ``start_level`` up to the roots."""
    levels = {}
    for level in range(start_level, -1, -1):
        log_pw, mix_weights = _weigh_nodes(*sums)
        levels[level] = nodes, *sums[:2], mix_weights
        nodes, parents = np.unique(nodes >> 8, return_inverse=True)
        sums = [np.bincount(parents, column) for column in (*sums[:2], log_pw)]
    return levels


def _weigh_nodes(
    zeros: np.ndarray, ones: np.ndarray, child_log_pw: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each internal node's ``log Pw`` and the weight of its own estimate, given its children's summed ``log Pw``."""
    log_pe = _log_kt_estimate(zeros, ones)
    return np.logaddexp(log_pe, child_log_pw) - math.log(2), np.exp(
        -np.logaddexp(0, child_log_pw - log_pe)
    )


def _kt_estimate(zeros: np.ndarray, ones: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov probability of the next bit."""
    return (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)


def _log_kt_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return ``log Pe``, the log of the product of ``_kt_estimate`` over a sequence with these counts."""
    gamma_args, inverse = np.unique(
        np.concatenate([zeros + 0.5, ones + 0.5, zeros + ones + 1]), return_inverse=True
    )
    terms = np.fromiter(map(math.lgamma, gamma_args), np.float64, len(gamma_args))[
        inverse
    ].reshape(3, len(zeros))
    return terms[0] + terms[1] - terms[2] - math.log(math.pi)
