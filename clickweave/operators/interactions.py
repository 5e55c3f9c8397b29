"""The user-node interaction matrix, stored as a DataFrame with one row per pair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.columns import PAIR_COLUMNS
from clickweave.operators.events import dedupe_pairs, drop_null_ids, is_contact
from clickweave.operators.popularity import keep_top_nodes
from clickweave.operators.skew import expand_range
from clickweave.sources.scratch import materialize

CONTACT_WEIGHT = 10.0
NEIGHBOUR_CONTACT_WEIGHT = 2.0


def event_weight(contact_weight: float = CONTACT_WEIGHT) -> Column:
    """Return a weight column: ``contact_weight`` for contacts and 1 for all other events."""
    return F.when(is_contact(), float(contact_weight)).otherwise(1.0)


def recency_boost(weight: Column, from_week: int = 4, factor: float = 2.0) -> Column:
    """Multiply ``weight`` by ``factor`` for events in or after ``from_week``."""
    return weight * F.when(F.col("week") >= from_week, factor).otherwise(1.0)


def interaction_sum(events: DataFrame, weight: Column) -> DataFrame:
    """Sum the event weights per user-node pair."""
    return (
        drop_null_ids(events).groupBy(*PAIR_COLUMNS).agg(F.sum(weight).alias("weight"))
    )


def interaction_max(events: DataFrame, weight: Column) -> DataFrame:
    """Return the maximum event weight per user-node pair."""
    return (
        drop_null_ids(events).groupBy(*PAIR_COLUMNS).agg(F.max(weight).alias("weight"))
    )


def interaction_weights(events: DataFrame) -> DataFrame:
    """Compute the summed, recency-boosted and maximum weights per pair in a single shuffle."""
    return (
        drop_null_ids(events)
        .groupBy(*PAIR_COLUMNS)
        .agg(
            F.sum(event_weight()).alias("weight_sum"),
            F.sum(recency_boost(event_weight())).alias("weight_boosted"),
            F.max(event_weight(NEIGHBOUR_CONTACT_WEIGHT)).alias("weight_max"),
        )
    )


def event_counts(events: DataFrame, *keys: str) -> DataFrame:
    """Compute ``n_events`` and ``n_contacts`` grouped by ``keys``. Supports streaming ``events``."""
    n_contacts = F.sum(is_contact().cast("long"))
    return events.groupBy(*keys).agg(
        F.count("*").alias("n_events"), n_contacts.alias("n_contacts")
    )


def pair_counts(events: DataFrame) -> DataFrame:
    """Compute ``n_events`` and ``n_contacts`` per user-node pair."""
    return event_counts(drop_null_ids(events), *PAIR_COLUMNS)


def seen_pairs(events: DataFrame) -> DataFrame:
    """Return the distinct user-node pairs with an event of any type."""
    return drop_null_ids(events).select(*PAIR_COLUMNS).distinct()


def seen_items(events: DataFrame) -> DataFrame:
    """Collect each user's distinct nodes into an ascending array, for export to a serving store.

    This project's jobs join against ``seen_pairs`` instead, to avoid holding a user's full history in one row.
    """
    nodes = F.sort_array(F.collect_list("node")).alias("nodes")
    return seen_pairs(events).groupBy("cookie").agg(nodes, F.count("*").alias("n_seen"))


def training_matrix(
    events: DataFrame,
    *,
    contact_weight: float = CONTACT_WEIGHT,
    min_pair_events: int = 1,
    dedupe: bool = False,
    top_nodes: int | None = None,
    boost_recent: bool = False,
) -> DataFrame:
    """Build weighted user-node pairs for matrix factorisation.

    The optional cleaning steps apply in this order: drop pairs below ``min_pair_events``, deduplicate
    to one event per pair, keep the top nodes by remaining event count. ``boost_recent`` is a no-op
    without a ``week`` column.
    """
    events = drop_null_ids(events)
    weight = event_weight(contact_weight)
    if boost_recent and "week" in events.columns:
        weight = recency_boost(weight)
    if dedupe:
        pairs = dedupe_pairs(events, count_as="n_events").withColumn("weight", weight)
    else:
        pairs = events.groupBy(*PAIR_COLUMNS).agg(
            F.count("*").alias("n_events"), F.sum(weight).alias("weight")
        )
    pairs = pairs.where(F.col("n_events") >= min_pair_events)
    if top_nodes and (dedupe or min_pair_events > 1):
        pairs = materialize(pairs.select(*PAIR_COLUMNS, "weight", "n_events"))
        pairs = keep_top_nodes(pairs, top_nodes, count=None if dedupe else "n_events")
    elif top_nodes:
        pairs = keep_top_nodes(pairs, top_nodes, ranked_by=events)
    return pairs.select(*PAIR_COLUMNS, "weight")


def training_examples(
    events: DataFrame,
    *,
    contact_weight: float = CONTACT_WEIGHT,
    dedupe: bool = True,
    top_nodes: int | None = None,
) -> DataFrame:
    """Build weighted examples for gradient-based training. Top nodes are ranked before deduplication.

    With ``dedupe``, each pair is one example, weighted as a contact only if all its events are contacts.
    Otherwise each event is one example, and duplicates are numbered in a ``copy`` column.
    """
    events = drop_null_ids(events)
    if dedupe:
        examples = pair_counts(events).selectExpr(
            *PAIR_COLUMNS, "int(n_contacts = n_events) AS is_contact"
        )
    else:
        examples = expand_range(
            events.groupBy(*PAIR_COLUMNS, "is_contact").count(),
            F.lit(1),
            F.col("count"),
            "copy",
        )
    if top_nodes:
        examples = keep_top_nodes(examples, top_nodes, ranked_by=events)
    return examples.select(
        *PAIR_COLUMNS,
        event_weight(contact_weight).alias("weight"),
        *([] if dedupe else ["copy"]),
    )
