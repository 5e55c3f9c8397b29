"""Queries that validate, split and clean the event log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.columns import PAIR_COLUMNS
from clickweave.operators import events, interactions, popularity, split
from clickweave.operators.indexing import IdIndex
from clickweave.plans.preparation import prepare_split, profile_inputs
from clickweave.queries import common_sql as sql
from clickweave.session import run_concurrently
from clickweave.sources.inputs import Inputs
from clickweave.sources.scratch import materialize, new_scratch_path
from clickweave.sources.tables import CORE_TABLES, SCHEMAS


def load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the schemas of the five core tables and return row and null counts per column."""
    return profile_inputs(spark, data_dir)


TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows, "
    f"count(*) - count({column}) AS n_null FROM {table}"
    for table in CORE_TABLES
    for column in SCHEMAS[table].names
)


def prepare_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train, holdout and ground-truth tables, and summarise them by week."""
    return prepare_split(spark, data_dir, new_scratch_path(spark))


SPLIT_SUMMARY_SQL = f"""WITH {sql.SPLIT}
SELECT split, {sql.WEEK} AS week, count(*) AS n_rows, sum(is_contact)::BIGINT AS n_contacts,
       count(DISTINCT cookie) AS n_cookies, count(DISTINCT node) AS n_nodes
FROM (SELECT *, 'train' AS split FROM train UNION ALL SELECT *, 'holdout' FROM holdout) GROUP BY 1, 2
UNION ALL
SELECT 'truth', 0, count(*), count(*), count(DISTINCT cookie), count(DISTINCT node) FROM truth"""


def week_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a week index to every row of the raw event log."""
    return events.with_week(Inputs(spark, data_dir).table("clickstream"))


WEEK_INDEX_SQL = f"SELECT *, {sql.WEEK} AS week FROM clickstream"


def attach_event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that have a known event code, with an ``is_contact`` flag."""
    return Inputs(spark, data_dir).flagged


FLAGGED_EVENTS_SQL = f"WITH {sql.EVENTS} SELECT * FROM flagged"


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag events with a known event code and label each as train or holdout (the last 14 days)."""
    return split.with_split(Inputs(spark, data_dir).flagged)


TIME_SPLIT_SQL = f"""WITH {sql.SPLIT}
SELECT *, CASE WHEN event_date <= (SELECT instant FROM cutoff) THEN 'train' ELSE 'holdout' END AS split FROM flagged"""


def novel_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-node pairs that first occur in the holdout (the last 14 days)."""
    splits = Inputs(spark, data_dir).split()
    return split.novel_pairs(splits.holdout, splits.train)


NOVEL_PAIRS_SQL = f"WITH {sql.SPLIT} SELECT cookie, node FROM holdout EXCEPT SELECT cookie, node FROM train"


def contact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion events, in which a user contacted a seller."""
    return split.contact_events(Inputs(spark, data_dir).flagged)


CONTACT_EVENTS_SQL = f"{FLAGGED_EVENTS_SQL} WHERE is_contact = 1"


def warm_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout events (the last 14 days) whose user and node both appear in the training split."""
    splits = Inputs(spark, data_dir).split()
    return split.filter_warm_rows(splits.holdout, splits.train)


WARM_EVENTS_SQL = f"""WITH {sql.SPLIT}
SELECT * FROM holdout WHERE cookie IN (SELECT cookie FROM train) AND node IN (SELECT node FROM train)"""


def eval_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ground truth: new contacts between known users and known nodes in the last 14 days."""
    return Inputs(spark, data_dir).split().truth()


EVAL_TRUTH_SQL = f"WITH {sql.SPLIT} SELECT * FROM truth"


def truth_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the holdout rows, users and nodes remaining after each ground-truth filter."""
    splits = Inputs(spark, data_dir).split()
    return split.truth_funnel(splits.holdout, splits.train)


TRUTH_FUNNEL_SQL = f"""WITH {sql.SPLIT},
step1 AS (SELECT * FROM holdout),
step2 AS (SELECT * FROM step1 ANTI JOIN train USING (cookie, node)),
step3 AS (SELECT * FROM step2 WHERE is_contact = 1),
step4 AS (SELECT * FROM step3 SEMI JOIN train USING (cookie)),
step5 AS (SELECT * FROM step4 SEMI JOIN train USING (node)),
step6 AS (SELECT DISTINCT cookie, node FROM step5)
""" + "\nUNION ALL\n".join(
    f"SELECT {step} AS step, '{stage}' AS stage, count(*) AS n_rows, count(DISTINCT cookie) AS n_cookies, "
    f"count(DISTINCT node) AS n_nodes FROM step{step}"
    for step, stage in enumerate(split.FUNNEL_STAGES, 1)
)


def frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the event log to user-node pairs with at least three events."""
    return events.frequent_pairs(Inputs(spark, data_dir).events)


FREQUENT_PAIRS_SQL = f"WITH {sql.EVENTS} SELECT * FROM log QUALIFY count(*) OVER (PARTITION BY cookie, node) >= 3"


def dedupe_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events by user-node pair, keeping the latest view, or the latest contact if there is no view."""
    return events.dedupe_pairs(Inputs(spark, data_dir).events)


_QUALIFY_FIRST_PER_PAIR = """
QUALIFY row_number() OVER (PARTITION BY cookie, node ORDER BY is_contact, event_date DESC, item NULLS LAST, event) = 1
"""

DEDUPE_PAIRS_SQL = f"WITH {sql.EVENTS} SELECT * FROM log {_QUALIFY_FIRST_PER_PAIR}"


def top_item_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the event log to the top 40,000 nodes by event count and add each node's rank."""
    return popularity.keep_top_nodes(Inputs(spark, data_dir).events)


TOP_NODE_EVENTS_SQL = f"""WITH {sql.EVENTS}, {sql.pool("log", 40000)}
SELECT log.*, rank AS node_rank FROM log JOIN pool USING (node)"""


def event_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each event's weight (10 for a contact, otherwise 1) and a boosted weight, doubled from week 4 onward."""
    inputs = Inputs(spark, data_dir)
    weight = interactions.event_weight()
    weight_columns = {
        "weight": weight,
        "weight_boosted": interactions.recency_boost(weight),
    }
    return inputs.with_week(inputs.flagged).withColumns(weight_columns)


EVENT_WEIGHTS_SQL = f"""WITH {sql.EVENTS}
SELECT *, (1 + 9 * is_contact)::DOUBLE AS weight, weight * if(week >= 4, 2, 1) AS weight_boosted
FROM (SELECT *, {sql.WEEK} AS week FROM flagged)"""


def interaction_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summed, recency-boosted and maximum event weight of each user-node pair."""
    inputs = Inputs(spark, data_dir)
    return interactions.interaction_weights(inputs.with_week(inputs.events))


INTERACTION_WEIGHTS_SQL = f"""WITH {sql.EVENTS}
SELECT cookie, node, sum(1 + 9 * is_contact)::DOUBLE AS weight_sum,
       sum((1 + 9 * is_contact) * if({sql.WEEK} >= 4, 2, 1))::DOUBLE AS weight_boosted,
       max(1 + is_contact)::DOUBLE AS weight_max
FROM log GROUP BY cookie, node"""


def als_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ALS training matrix with all preprocessing options enabled."""
    inputs = Inputs(spark, data_dir)
    return interactions.training_matrix(
        inputs.with_week(inputs.events),
        min_pair_events=3,
        dedupe=True,
        top_nodes=popularity.TOP_NODES,
        boost_recent=True,
    )


CLEANED_MATRIX_SQL = f"""WITH {sql.EVENTS},
kept AS (SELECT * FROM log {_QUALIFY_FIRST_PER_PAIR} AND count(*) OVER (PARTITION BY cookie, node) >= 3),
{sql.pool("kept", 40000)}
SELECT cookie, node, ((1 + 9 * is_contact) * if({sql.WEEK} >= 4, 2, 1))::DOUBLE AS weight
FROM kept SEMI JOIN pool USING (node)"""


def id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dense user and node indices after an encode/decode round trip over all pairs."""
    pairs = materialize(interactions.seen_pairs(Inputs(spark, data_dir).events))
    user_index, node_index = run_concurrently(
        spark, *(partial(IdIndex.build, pairs, key) for key in PAIR_COLUMNS)
    )
    encoded = node_index.encode(user_index.encode(pairs)).select(
        user_index.column, node_index.column
    )

    def decode_ids(index: IdIndex) -> DataFrame:
        return index.decode(encoded.select(index.column).distinct()).select(
            F.lit(index.key).alias("side"),
            F.col(index.key).alias("id"),
            F.col(index.column).alias("idx"),
            F.lit(index.size()).cast("long").alias("n_ids"),
        )

    return decode_ids(user_index).unionByName(decode_ids(node_index))


ID_INDEX_SQL = f"""WITH {sql.EVENTS}
SELECT side, id, row_number() OVER (PARTITION BY side ORDER BY id) - 1 AS idx,
       count(*) OVER (PARTITION BY side) AS n_ids
FROM (SELECT 'cookie' AS side, cookie AS id FROM log UNION SELECT 'node', node FROM log)"""


def seen_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's seen nodes into an array sorted in ascending order."""
    return interactions.seen_items(Inputs(spark, data_dir).events)


SEEN_ITEMS_SQL = f"""WITH {sql.EVENTS}
SELECT cookie, list_sort(list(DISTINCT node)) AS nodes, count(DISTINCT node) AS n_seen FROM log GROUP BY cookie"""
