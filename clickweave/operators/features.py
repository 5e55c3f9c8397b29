"""Conversion features and graded relevance labels for reranking.

``events`` must have an ``is_contact`` column. Rows with a null id still count in aggregates that do not need that id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.columns import PAIR_COLUMNS, nan_to_null
from clickweave.operators.events import drop_null_ids, is_contact
from clickweave.operators.interactions import event_counts
from clickweave.operators.skew import lookup_join

CONTEXT_FEATURES = (
    "category",
    "node_view_contact_rate",
    "category_contact_share",
    "user_category_contact_share",
)

# Relevance labels for pairs with a contact and pairs with only non-contact events.
CONTACT_TARGET = 10
VIEW_TARGET = 1


def node_category(catalogue: DataFrame) -> DataFrame:
    """Map each catalogue node to the category of its smallest item id, even if that category is null."""
    valid_items = catalogue.where(F.isnotnull("node"))
    return valid_items.groupBy("node").agg(
        F.min_by("category", "item").alias("category")
    )


def node_counts(events: DataFrame) -> DataFrame:
    """Count contacts and views (non-contact events) per node. Supports streaming ``events``."""
    counts = event_counts(events.where(F.isnotnull("node")), "node")
    return counts.select(
        "node", "n_contacts", (F.col("n_events") - F.col("n_contacts")).alias("n_views")
    )


def node_contact_rate(events: DataFrame) -> DataFrame:
    """Compute each node's contact-to-view ratio. It can exceed 1 and is null if the node has no views."""
    return _with_contact_rate(node_counts(events))


def category_contact_share(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute each category's share of all contacts on catalogue nodes."""
    return _category_shares(node_counts(events), node_category(catalogue))


def node_features(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the category, contact rate and category share per catalogue node. Undefined ratios are null."""
    return node_features_from_counts(node_counts(events), node_category(catalogue))


def node_features_from_counts(counts: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute ``node_features`` from the outputs of ``node_counts`` and ``node_category``."""
    nodes = categories.join(_with_contact_rate(counts), "node", "left")
    features = lookup_join(
        nodes, _category_shares(counts, categories), "category", "left"
    )
    return features.select(
        "node", "category", "node_view_contact_rate", "category_contact_share"
    )


def user_category_share(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute the share of events that are contacts per user and category, joining on item rather than node."""
    return with_user_share(user_category_counts(events, catalogue))


def user_category_counts(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count events and contacts per user and item category.

    Events are pre-aggregated by user and item, so the join can split a hot item's users across tasks.
    """
    counts = event_counts(
        events.where("cookie IS NOT NULL AND item IS NOT NULL"), "cookie", "item"
    )
    items = catalogue.where(F.isnotnull("category")).select("item", "category")
    totals = (F.sum(name).alias(name) for name in ("n_events", "n_contacts"))
    return lookup_join(counts, items, "item").groupBy("cookie", "category").agg(*totals)


def with_user_share(counts: DataFrame) -> DataFrame:
    """Add the contact share to the output of ``user_category_counts``."""
    return counts.withColumn(
        "user_category_contact_share", F.col("n_contacts") / F.col("n_events")
    )


def enrich_candidates(
    candidates: DataFrame, events: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Add the context features to every candidate row, filling missing values with 0."""
    return attach_features(
        candidates,
        node_features(events, catalogue),
        user_category_share(events, catalogue),
    )


def attach_features(
    candidates: DataFrame, nodes: DataFrame, users: DataFrame
) -> DataFrame:
    """Enrich candidates with the precomputed outputs of ``node_features`` and ``user_category_share``.

    Nulls are filled with 0 after the joins, so a node without a category never matches category 0.
    """
    nodes = nodes.where(F.isnotnull("category"))
    users = users.drop("n_events", "n_contacts")
    enriched = lookup_join(
        lookup_join(candidates, nodes, "node", "left"),
        users,
        ["cookie", "category"],
        "left",
    )
    return (
        enriched.withColumn("score", nan_to_null("score"))
        .fillna(0, ["score", *CONTEXT_FEATURES])
        .select(*candidates.columns, *CONTEXT_FEATURES)
    )


def pair_targets(events: DataFrame) -> DataFrame:
    """Compute the relevance label of each observed user-node pair. Supports streaming ``events``."""
    relevance = F.when(is_contact(), CONTACT_TARGET).otherwise(VIEW_TARGET)
    return (
        drop_null_ids(events)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.max(relevance).alias("target"))
    )


def add_target(candidates: DataFrame, events: DataFrame) -> DataFrame:
    """Add the relevance label ``target`` to each candidate, using 0 for pairs with no interaction."""
    labelled = lookup_join(candidates, pair_targets(events), PAIR_COLUMNS, "left")
    return labelled.fillna(0, ["target"]).select(*candidates.columns, "target")


def _with_contact_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "node_view_contact_rate", F.try_divide("n_contacts", "n_views")
    )


def _category_shares(counts: DataFrame, categories: DataFrame) -> DataFrame:
    # Referencing both count columns lets Spark reuse the event log scan from the contact rates.
    active_nodes = counts.where(F.col("n_contacts") + F.col("n_views") > 0)
    contacts = (
        categories.join(active_nodes, "node")
        .groupBy("category")
        .agg(F.sum("n_contacts").alias("n_contacts"))
    )
    total = contacts.agg(F.sum("n_contacts")).scalar()
    return contacts.withColumn(
        "category_contact_share", F.try_divide("n_contacts", total)
    )
