"""Seeded sampling of users, events and negatives, deterministic regardless of partitioning."""

import json
import math
import random
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.columns import PAIR_COLUMNS, seeded_hash
from clickweave.operators.indexing import IdIndex
from clickweave.operators.ordering import with_row_number, with_exclusive_prefix_sum
from clickweave.operators.skew import bounded_join, expand_range, lookup_join
from clickweave.session import run_concurrently
from clickweave.sources.scratch import materialize

RANKER_SAMPLE_EVENTS = 10_000
VALIDATION_USERS = 100


def sample_users(
    rows: DataFrame, n: int = VALIDATION_USERS, seed: int = 0
) -> DataFrame:
    """Sample ``n`` distinct users uniformly, or return all users if there are fewer."""
    return (
        rows.select("cookie")
        .distinct()
        .orderBy(seeded_hash(seed, "user", "cookie"), "cookie")
        .limit(n)
    )


def sample_active_users(
    events: DataFrame, n: int = RANKER_SAMPLE_EVENTS, seed: int = 0
) -> DataFrame:
    """Sample ``n`` events without replacement and return their users, which favours active users.

    Only per-user counts are shuffled: each user is assigned a contiguous range of event indices, sized by
    their event count, and the sampled indices are joined to those ranges.
    """
    event_counts = events.groupBy("cookie").agg(F.count("*").alias("n_events"))
    user_ranges = with_exclusive_prefix_sum(
        event_counts, ["cookie"], "n_events", "first"
    )
    total_events = user_ranges.agg(F.sum("n_events")).first()[0] or 0
    indices_json = json.dumps(
        random.Random(seed).sample(range(total_events), min(n, total_events))
    )
    sampled_indices = events.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.from_json(F.lit(indices_json), "array<bigint>")).alias("ticket")
    )
    # Use bins of about one sampled index each to turn the range join into an equi-join.
    bin_size = max(1, total_events // max(n, 1))
    bin_ids = F.expr(
        f"sequence(first div {bin_size}, (first + n_events - 1) div {bin_size})"
    )
    return (
        user_ranges.withColumn("page", F.explode(bin_ids))
        .join(
            sampled_indices.withColumn("page", F.expr(f"ticket div {bin_size}")), "page"
        )
        .where("ticket >= first AND ticket < first + n_events")
        .groupBy("cookie", "n_events")
        .agg(F.count("*").alias("n_drawn"))
    )


def validation_pairs(
    events: DataFrame, n_users: int = VALIDATION_USERS, seed: int = 0
) -> DataFrame:
    """Return each sampled user's seen nodes (``label`` 1) and as many random unseen nodes (``label`` 0)."""
    user_events = bounded_join(
        events, sample_users(events, n_users, seed), n_users, "cookie", "left_semi"
    )
    positives, node_index = run_concurrently(
        events.sparkSession,
        lambda: materialize(user_events.select(*PAIR_COLUMNS).distinct()),
        lambda: IdIndex.build(events, "node", seeded_hash(seed, "node order", "node")),
    )
    negatives = unseen_sample(positives, node_index, seed)
    return positives.withColumn("label", F.lit(1)).unionByName(
        negatives.withColumn("label", F.lit(0))
    )


def unseen_sample(seen: DataFrame, node_index: IdIndex, seed: int = 0) -> DataFrame:
    """Sample as many distinct unseen nodes as each user has seen, or all unseen nodes if there are fewer.

    ``node_index`` must be in random order. Indices are generated from a per-user start and stride, modulo
    a prime, so no node repeats for a user. About twice the user's history length is enough steps, which
    keeps the cost proportional to the sample size rather than the catalogue size.
    """
    n_nodes = node_index.size()
    prime = _next_prime(n_nodes)
    sample_sizes = seen.groupBy("cookie").agg(F.count("*").alias("wanted"))
    steps = expand_range(
        sample_sizes,
        F.lit(1),
        F.least(2 * F.col("wanted") + (prime - n_nodes), F.lit(prime)),
        "step",
    )
    start = F.pmod(seeded_hash(seed, "start", "cookie"), F.lit(prime))
    stride = F.pmod(seeded_hash(seed, "stride", "cookie"), F.lit(prime - 1)) + 1
    position = ((stride.cast("decimal(18)") * F.col("step") + start) % prime).cast(
        "long"
    )
    unseen = node_index.decode(steps.withColumn(node_index.column, position)).join(
        seen, PAIR_COLUMNS, "left_anti"
    )
    numbered = with_row_number(unseen, ["cookie", "step"], "row")
    user_offsets = numbered.groupBy("cookie").agg(F.min("row").alias("first"))
    return (
        lookup_join(numbered, user_offsets, "cookie")
        .where("row - first < wanted")
        .select(*PAIR_COLUMNS)
    )


def _next_prime(minimum: int) -> int:
    return next(
        n
        for n in count(max(minimum, 2))
        if all(n % factor for factor in range(2, math.isqrt(n) + 1))
    )
