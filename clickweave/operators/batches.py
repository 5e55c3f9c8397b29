"""Mini-batch assignment and negative sampling for training examples."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.columns import PAIR_COLUMNS, seeded_hash
from clickweave.operators.embeddings import Embeddings
from clickweave.operators.lists import LIST_SIZE
from clickweave.operators.popularity import popular_nodes
from clickweave.operators.retrieval import recommend_with_padding

BATCH_SIZE = 1_024
IN_BATCH_NEGATIVES = 10
NEGATIVE_WEIGHT = 0.1


def with_batch(
    examples: DataFrame, batch_size: int = BATCH_SIZE, seed: int = 0
) -> DataFrame:
    """Randomly assign distinct pairs to ``ceil(n / batch_size)`` batches, numbered from 0.

    Assignment is hash-based to avoid a sort, so batch sizes vary by about ``sqrt(batch_size)``.
    """
    return examples.withColumn(
        "batch", _batch_number(examples, batch_size, seed, F.lit(0))
    )


def training_batches(
    examples: DataFrame, epochs: int, batch_size: int = BATCH_SIZE, seed: int = 0
) -> DataFrame:
    """Assign batches as in ``with_batch``, independently for each ``epoch`` (0-based)."""
    batch = _batch_number(examples, batch_size, seed, F.col("epoch"))
    epoch_numbers = F.lit(list(range(epochs))).cast("array<int>")
    return examples.select(F.explode(epoch_numbers).alias("epoch"), "*").withColumn(
        "batch", batch
    )


def in_batch_negatives(
    batched_examples: DataFrame, k: int = IN_BATCH_NEGATIVES, seed: int = 0
) -> DataFrame:
    """Sample ``min(k, B // 2)`` negative nodes per example from the other rows in its batch of size B.

    ``offsets`` are sampled once per batch. For each row, offset j refers to the j-th row excluding itself, so
    a sampled node may be a false negative that the user has seen.
    """
    member = F.struct(
        seeded_hash(seed, "position", *PAIR_COLUMNS).alias("order"), *PAIR_COLUMNS
    )
    batches = batched_examples.groupBy("batch").agg(
        F.sort_array(F.collect_list(member)).alias("members")
    )
    batch_size = F.size("members")
    shuffled_offsets = F.sort_array(
        F.transform(
            F.sequence(F.lit(0), F.greatest(batch_size - 2, F.lit(0))),
            lambda j: F.struct(
                seeded_hash(seed, "offset", "batch", j).alias("order"),
                j.alias("offset"),
            ),
        )
    )
    offsets = F.sort_array(
        F.slice(
            shuffled_offsets["offset"],
            1,
            F.least(F.lit(k), (batch_size / 2).cast("int")),
        )
    )

    def build_example(row: Column, position: Column) -> Column:
        negatives = F.transform(
            "offsets",
            lambda j: F.col("members")[j + (j >= position).cast("int")]["node"],
        )
        return F.struct(
            *(row[key].alias(key) for key in PAIR_COLUMNS),
            position.alias("position"),
            negatives.alias("negatives"),
        )

    examples = batches.withColumn("offsets", offsets).select(
        "batch", "offsets", F.inline(F.transform("members", build_example))
    )
    return examples.select(*PAIR_COLUMNS, "batch", "position", "offsets", "negatives")


def hard_negatives(
    pairs: DataFrame, embeddings: Embeddings, n: int = LIST_SIZE
) -> DataFrame:
    """Mine ``n`` high-scoring unseen nodes as hard negatives for each user in ``pairs``.

    ``pairs`` has one row per seen pair, with ``n_events``. Short lists are backfilled with popular unseen nodes.
    """
    pool = popular_nodes(pairs, count="n_events")
    return recommend_with_padding(
        embeddings.for_users(pairs), embeddings.nodes, pairs, pool, n
    ).select(*PAIR_COLUMNS)


def labelled_union(
    positives: DataFrame,
    negatives: DataFrame,
    negative_weight: float = NEGATIVE_WEIGHT,
    count_column: str | None = None,
) -> DataFrame:
    """Union positives (``target`` 1) with down-weighted negatives (``target`` 0).

    Positives have weight 1, or the value of ``count_column`` when rows aggregate multiple events.
    """
    weight = F.col(count_column).cast("double") if count_column else F.lit(1.0)
    return positives.select(
        *PAIR_COLUMNS, F.lit(1).alias("target"), weight.alias("weight")
    ).unionByName(
        negatives.select(
            *PAIR_COLUMNS,
            F.lit(0).alias("target"),
            F.lit(float(negative_weight)).alias("weight"),
        )
    )


def batch_number(n_batches: int, seed: int, epoch: Column, *key_columns: str) -> Column:
    """Return an example's batch number for an epoch by hashing the ``key_columns`` that uniquely identify it."""
    return F.pmod(seeded_hash(seed, "batch", epoch, *key_columns), F.lit(n_batches))


def _batch_number(
    examples: DataFrame, batch_size: int, seed: int, epoch: Column
) -> Column:
    return batch_number(
        max(1, math.ceil(examples.count() / batch_size)), seed, epoch, *PAIR_COLUMNS
    )
