"""Streaming queries. Each runs until the full event log is processed and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from clickweave.queries import common_sql as sql
from clickweave.sources.scratch import new_scratch_path
from clickweave.sources.tables import read_table
from clickweave.streaming import jobs
from clickweave.streaming.source import read_event_stream


def stream_flagged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming events with a known event code and append them to a table."""
    return jobs.append_events(
        read_event_stream(spark, data_dir), new_scratch_path(spark)
    ).result()


def stream_interaction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert event counts and weights into the user-node interaction matrix."""
    return jobs.maintain_interactions(
        read_event_stream(spark, data_dir), new_scratch_path(spark)
    ).result()


INTERACTION_TOTALS_SQL = f"""WITH {sql.EVENTS}
SELECT cookie, node, count(*) AS n_events, sum(1 + 9 * is_contact)::DOUBLE AS weight FROM log GROUP BY ALL"""


def stream_popular_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the top 1,000 nodes by event count."""
    return jobs.maintain_popular_nodes(
        read_event_stream(spark, data_dir), new_scratch_path(spark)
    ).result()


def stream_seen_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each user-node pair once, when it first arrives."""
    return jobs.append_new_pairs(
        read_event_stream(spark, data_dir), new_scratch_path(spark)
    ).result()


SEEN_PAIRS_SQL = f"WITH {sql.EVENTS} SELECT DISTINCT cookie, node FROM log"


def stream_dedupe_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events by user-node pair. The result does not depend on arrival order."""
    return jobs.maintain_deduped_pairs(
        read_event_stream(spark, data_dir), new_scratch_path(spark)
    ).result()


def stream_node_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the reranker's node features."""
    events = read_event_stream(spark, data_dir)
    catalogue = read_table(spark, data_dir, "cat_features")
    return jobs.maintain_node_features(
        events, catalogue, new_scratch_path(spark)
    ).result()


def stream_user_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each user's contact share per category."""
    events = read_event_stream(spark, data_dir)
    catalogue = read_table(spark, data_dir, "cat_features")
    return jobs.maintain_user_category_share(
        events, catalogue, new_scratch_path(spark)
    ).result()


def stream_candidate_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the input candidates' labels as views and contacts arrive, keeping the highest label per pair."""
    events = read_event_stream(spark, data_dir)
    candidates = read_table(spark, data_dir, "candidate_lists")
    return jobs.maintain_candidate_targets(
        events, candidates, new_scratch_path(spark)
    ).result()


CANDIDATE_TARGETS_SQL = f"""WITH {sql.EVENTS}
{sql.labelled_candidates_query("(SELECT DISTINCT cookie, node FROM candidate_lists)", "log")}"""
