"""Feature and label queries for the reranker."""

from pyspark.sql import DataFrame, SparkSession

from clickweave.operators import features
from clickweave.queries import common_sql as sql
from clickweave.sources.inputs import Inputs

_WITH_FEATURES = f"WITH {sql.EVENTS}, {sql.node_features_cte('flagged')}"


def node_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one category for each node in the catalogue."""
    return features.node_category(Inputs(spark, data_dir).catalogue)


NODE_CATEGORY_SQL = f"{_WITH_FEATURES} SELECT * FROM categories"


def node_contact_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the contact-to-view ratio for every node in the event log."""
    return features.node_contact_rate(Inputs(spark, data_dir).flagged)


NODE_CONTACT_RATE_SQL = f"{_WITH_FEATURES} SELECT * FROM node_counts"


def category_contact_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of all contacts."""
    inputs = Inputs(spark, data_dir)
    return features.category_contact_share(inputs.flagged, inputs.catalogue)


CATEGORY_CONTACT_SHARE_SQL = f"{_WITH_FEATURES} SELECT * FROM shares"


def node_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category, contact odds and category share of every node in the catalogue."""
    inputs = Inputs(spark, data_dir)
    return features.node_features(inputs.flagged, inputs.catalogue)


NODE_FEATURES_SQL = f"{_WITH_FEATURES} SELECT * FROM node_table"


def user_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of events that are contacts, per user and category."""
    inputs = Inputs(spark, data_dir)
    return features.user_category_share(inputs.flagged, inputs.catalogue)


USER_CATEGORY_SHARE_SQL = f"{_WITH_FEATURES} SELECT * FROM user_shares"


def enrich_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join node, category and user-category features onto every input candidate row."""
    inputs = Inputs(spark, data_dir)
    candidates = inputs.candidates.select("run_name", "cookie", "node", "slot", "score")
    return features.enrich_candidates(candidates, inputs.flagged, inputs.catalogue)


ENRICHED_CANDIDATES_SQL = f"""WITH {sql.EVENTS},
{sql.enriched_candidates_cte("(SELECT run_name, cookie, node, slot, score FROM candidate_lists)", "flagged")}
SELECT * FROM enriched"""


def add_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every input candidate row: 10 for a contact, 1 for a view, otherwise 0."""
    inputs = Inputs(spark, data_dir)
    return features.add_target(
        inputs.candidates.select("run_name", "cookie", "node", "slot"), inputs.flagged
    )


LABELLED_CANDIDATES_SQL = f"""WITH {sql.EVENTS}
{sql.labelled_candidates_query("(SELECT run_name, cookie, node, slot FROM candidate_lists)", "log")}"""
