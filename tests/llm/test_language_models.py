import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickweave.llm.context_tree import context_tree_scores
from clickweave.llm.unigram import unigram_scores
from tests.llm.corpus import (
    make_documents,
    lower,
    make_edge_case_rows,
    make_text,
    split,
    sorted_tuples,
)

ROWS = [
    *((n, make_text(30, n).title()) for n in range(12)),
    (20, make_text(30, 20, "de")),
    *make_edge_case_rows(3_000),
]
HELD_OUT = {10, 11, 20, 908}


def is_training():
    return ~F.col("doc_id").isin(HELD_OUT).eqNullSafe(True)


def iter_bit_contexts(text: str | None, depth: int):
    """Yield (bit prefix within the byte, preceding bytes in reverse order, bit) for each bit of the text."""
    data = b"\xff" * depth + lower(text).encode() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:n], data[pos - depth : pos][::-1], int(bits[n])) for n in range(8)
        )


def reference_context_tree(training_texts: list[str | None], depth: int):
    """Return a function that computes a text's log10 probability from the context tree weighting definition.

    Each bit's probability is the ratio of the root's weighted probability (Pw) with and without that bit added.
    """
    counts = defaultdict(lambda: [0, 0])
    log_estimates = defaultdict(float)
    children = defaultdict(set)

    def log_kt_probability(node, bit) -> float:
        return math.log((counts[node][bit] + 0.5) / (sum(counts[node]) + 1))

    for prefix, context, bit in (
        bit_context
        for text in training_texts
        for bit_context in iter_bit_contexts(text, depth)
    ):
        for level in range(depth + 1):
            node = prefix, context[:level]
            log_estimates[node] += log_kt_probability(node, bit)
            counts[node][bit] += 1
            children[node].add(context[: level + 1])

    @cache
    def log_weighted(prefix, context, observation=None) -> float:
        node = prefix, context
        log_estimate = log_estimates[node] + (
            log_kt_probability(node, observation[1]) if observation else 0
        )
        if len(context) == depth:
            return log_estimate
        on_path = {observation[0][: len(context) + 1]} if observation else set()
        log_children = sum(
            log_weighted(prefix, c, observation if c in on_path else None)
            for c in children[node] | on_path
        )
        return np.logaddexp(log_estimate, log_children) - math.log(2)

    def score(text) -> float:
        log_probs = (
            log_weighted(p, b"", (c, bit)) - log_weighted(p, b"", None)
            for p, c, bit in iter_bit_contexts(text, depth)
        )
        return sum(log_probs) / math.log(10)

    return score


@pytest.mark.parametrize("depth, max_broadcast", [(2, 100_000), (4, 300)])
def test_context_tree_scores_match_reference(spark, depth, max_broadcast):
    score = reference_context_tree(
        [text for doc_id, text in ROWS if doc_id not in HELD_OUT], depth
    )
    expected = sorted_tuples(
        (doc_id, len((text or "").encode()) + 1, score(text)) for doc_id, text in ROWS
    )
    rows = context_tree_scores(
        make_documents(spark, ROWS), is_training(), depth, max_broadcast
    ).collect()
    actual = sorted_tuples(
        (row.doc_id, row.n_bytes, row.log10_probability) for row in rows
    )
    assert actual == [(*row[:2], pytest.approx(row[2], rel=1e-8)) for row in expected]
    bits_per_byte = {row.doc_id: row.bits_per_byte for row in rows}
    assert bits_per_byte[10] < 2.5 and bits_per_byte[20] > 2 * bits_per_byte[10]


def test_untrained_context_tree_scores_eight_bits_per_byte(spark):
    rows = context_tree_scores(make_documents(spark, ROWS[:2]), F.lit(False)).collect()
    assert [row.bits_per_byte for row in rows] == pytest.approx([8, 8])


@pytest.mark.parametrize("max_broadcast", [0, 150])
def test_unigram_scores_are_exact_regardless_of_broadcast_limit(spark, max_broadcast):
    rows = [*ROWS, (30, "long" * 100), (10, "long" * 100)]
    tokens = [(doc_id, [*split(lower(text)), None]) for doc_id, text in rows]
    counts = Counter(
        token
        for doc_id, sequence in tokens
        if doc_id not in HELD_OUT
        for token in sequence
    )
    total = counts.total() + len(counts) + 1

    def score_sequence(sequence: list) -> tuple:
        score = sum(math.log10((counts[token] + 1) / total) for token in sequence)
        return (
            len(sequence),
            sum(token in counts for token in sequence),
            counts.total(),
            score,
        )

    expected = sorted_tuples(
        (doc_id, *score_sequence(sequence)) for doc_id, sequence in tokens
    )
    actual = (
        unigram_scores(make_documents(spark, rows), is_training(), max_broadcast)
        .drop("key")
        .collect()
    )
    assert sorted_tuples(actual) == [
        (*row[:4], pytest.approx(row[4])) for row in expected
    ]
