"""Time-based train/holdout splits and the ground truth for evaluating recommendations."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.columns import PAIR_COLUMNS
from clickweave.operators.events import (
    event_time,
    drop_null_ids,
    is_contact,
    max_event_time,
)
from clickweave.operators.interactions import pair_counts, seen_pairs
from clickweave.operators.skew import lookup_join

HOLDOUT_DAYS = 14

FUNNEL_STAGES = ("holdout", "novel", "contact", "warm_cookie", "warm_node", "distinct")


@dataclass(frozen=True)
class Split:
    """Events with non-null ids and their train/holdout cutoff, which is ``None`` for an empty log."""

    events: DataFrame
    cutoff: datetime | None

    @property
    def train(self) -> DataFrame:
        return self.events.where(_is_at_or_before(self.cutoff))

    @property
    def holdout(self) -> DataFrame:
        return self.events.where(~_is_at_or_before(self.cutoff))

    def truth(self) -> DataFrame:
        return eval_truth(self.events, _is_at_or_before(self.cutoff))

    def earlier(self, days: int = HOLDOUT_DAYS) -> "Split":
        """Split the training period again, holding out its last ``days`` days."""
        return split_at(self.train, self.cutoff and self.cutoff - timedelta(days=days))


def holdout_cutoff(
    events: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> datetime | None:
    """Return the inclusive training cutoff: the latest event time minus ``holdout_days``."""
    max_time = max_event_time(events)
    return max_time and max_time - timedelta(days=holdout_days)


def time_split(events: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> Split:
    """Hold out the last ``holdout_days`` days of the log. Events with null ids still count toward the cutoff."""
    return split_at(events, holdout_cutoff(events, holdout_days))


def split_at(events: DataFrame, cutoff: datetime | None) -> Split:
    """Split events at ``cutoff``. Events exactly at the cutoff belong to the training set."""
    return Split(drop_null_ids(events), cutoff)


def with_split(events: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Add a ``split`` column of 'train' or 'holdout' without dropping any rows."""
    in_train = _is_at_or_before(holdout_cutoff(events, holdout_days))
    return events.withColumn("split", F.when(in_train, "train").otherwise("holdout"))


def contact_events(events: DataFrame) -> DataFrame:
    """Return the events flagged as contacts."""
    return events.where(is_contact())


def novel_pairs(df: DataFrame, train: DataFrame) -> DataFrame:
    """Return the distinct user-node pairs in ``df`` that have no training event of any kind."""
    return seen_pairs(df).join(seen_pairs(train), PAIR_COLUMNS, "left_anti")


def filter_warm_rows(df: DataFrame, train: DataFrame) -> DataFrame:
    """Keep rows whose user and node each appear in the training set."""
    columns = df.columns
    for key in ("node", "cookie"):
        df = lookup_join(df, train.select(key).distinct(), key, "left_semi")
    return df.select(*columns)


def eval_truth(events: DataFrame, in_train: Column) -> DataFrame:
    """Build the ground truth: holdout contact pairs unseen in training, excluding cold-start users and nodes.

    The novel pairs, warm users and warm nodes are all derived from a single scan and shuffle.
    """
    pairs = (
        drop_null_ids(events)
        .where(in_train | is_contact())
        .groupBy(*PAIR_COLUMNS)
        .agg(F.bool_or(in_train).alias("is_old"))
    )
    truth = pairs.where("NOT is_old")
    for key in ("node", "cookie"):
        truth = lookup_join(truth, pairs.where("is_old").select(key).distinct(), key)
    return truth.select(*PAIR_COLUMNS)


def truth_funnel(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Count the rows, users and nodes remaining after each filter from holdout to ground truth."""
    pairs = pair_counts(holdout).join(
        seen_pairs(train).withColumn("old_pair", F.lit(True)), PAIR_COLUMNS, "left"
    )
    for key in PAIR_COLUMNS:
        train_ids = train.select(key).distinct().withColumn(f"old_{key}", F.lit(True))
        pairs = lookup_join(pairs, train_ids, key, "left")
    last_step = (
        F.when(F.col("old_pair"), 1)
        .when(F.col("n_contacts") == 0, 2)
        .when(F.isnull("old_cookie"), 3)
        .when(F.isnull("old_node"), 4)
        .otherwise(6)
    )
    step = F.col("step")
    row_count = (
        F.when(step <= 2, F.col("n_events"))
        .when(step <= 5, F.col("n_contacts"))
        .otherwise(1)
    )
    pairs_by_step = pairs.withColumn("step", F.explode(F.sequence(F.lit(1), last_step)))
    counts = pairs_by_step.groupBy("step").agg(
        F.sum(row_count).alias("n_rows"),
        F.count_distinct("cookie").alias("n_cookies"),
        F.count_distinct("node").alias("n_nodes"),
    )
    stages = holdout.sparkSession.range(
        1, len(FUNNEL_STAGES) + 1, numPartitions=1
    ).select(
        F.col("id").cast("int").alias("step"),
        F.element_at(F.lit(list(FUNNEL_STAGES)), F.col("id").cast("int")).alias(
            "stage"
        ),
    )
    return stages.join(counts, "step", "left").fillna(0)


def _is_at_or_before(cutoff: datetime | None) -> Column:
    # A literal bound allows predicate pushdown, so the Parquet scan can skip whole row groups.
    return event_time() <= F.lit(cutoff and cutoff.isoformat()).cast("timestamp_ntz")
