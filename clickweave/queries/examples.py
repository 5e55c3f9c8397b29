"""Queries that build samples, batches and negatives for model training and validation."""

from pyspark.sql import DataFrame, SparkSession

from clickweave.operators import batches, sampling
from clickweave.operators.interactions import pair_counts, seen_pairs, training_examples
from clickweave.queries import common_sql as sql
from clickweave.sources.inputs import Inputs
from clickweave.sources.scratch import materialize


def sample_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10,000 training events and return their users."""
    return sampling.sample_active_users(Inputs(spark, data_dir).split().train)


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 100 users uniformly from the log, regardless of activity."""
    return sampling.sample_users(Inputs(spark, data_dir).events)


def validation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seen nodes of 100 sampled users and an equal number of random unseen nodes per user."""
    return sampling.validation_pairs(Inputs(spark, data_dir).events)


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle weighted examples into batches of about 1,024 for each of five epochs."""
    return batches.training_batches(
        materialize(training_examples(Inputs(spark, data_dir).events)), epochs=5
    )


def in_batch_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each example with ten negatives from other rows in its batch."""
    return batches.in_batch_negatives(
        batches.with_batch(materialize(seen_pairs(Inputs(spark, data_dir).events)))
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine 40 hard negatives per user: unseen nodes that the saved embeddings score highly."""
    return _mine_hard_negatives(Inputs(spark, data_dir))


_WITH_HARD_NEGATIVES = f"""WITH {sql.EVENTS}, {sql.VECTORS}, {sql.pool("log")},
{sql.overfetch_lists_cte("mined", "log", "log")}"""

HARD_NEGATIVES_SQL = f"{_WITH_HARD_NEGATIVES} SELECT cookie, node FROM mined"


def labelled_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fine-tuning set from all events as positives (weight 1) and the hard negatives (weight 0.1)."""
    inputs = Inputs(spark, data_dir)
    return batches.labelled_union(inputs.events, _mine_hard_negatives(inputs))


FINE_TUNING_SET_SQL = f"""{_WITH_HARD_NEGATIVES}
SELECT cookie, node, 1 AS target, 1::DOUBLE AS weight FROM log UNION ALL SELECT cookie, node, 0, 0.1 FROM mined"""


def _mine_hard_negatives(inputs: Inputs) -> DataFrame:
    return batches.hard_negatives(
        materialize(pair_counts(inputs.events)), inputs.embeddings
    )
