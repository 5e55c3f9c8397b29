"""Jobs that validate the inputs and build training tables from the raw event log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators.events import event_time_bounds, with_week
from clickweave.operators.split import HOLDOUT_DAYS, split_at
from clickweave.sources.files import join_path
from clickweave.sources.inputs import Inputs
from clickweave.sources.outputs import read_output, write_outputs
from clickweave.sources.tables import CORE_TABLES, profile_tables

SPLIT_TABLES = ("train", "holdout", "truth")


def profile_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the five core tables and report row and null counts for each column."""
    return profile_tables(
        dict(zip(CORE_TABLES, Inputs(spark, data_dir).read(*CORE_TABLES)))
    )


def prepare_split(
    spark: SparkSession,
    data_dir: str,
    output_path: str,
    holdout_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Publish the train, holdout and truth tables, and return a summary by split and week.

    A previous run's tables are replaced only after all three are written. The log is scanned once for its time
    bounds and once per table.
    """
    inputs = Inputs(spark, data_dir)
    start, end = event_time_bounds(*inputs.read("clickstream", "event_codes"))
    split = split_at(
        with_week(inputs.flagged, start), end and end - timedelta(days=holdout_days)
    )
    paths = (join_path(output_path, name) for name in SPLIT_TABLES)
    train, holdout, truth = write_outputs(
        dict(zip(paths, (split.train, split.holdout, split.truth())))
    )

    agg_exprs = [
        F.count("*").alias("n_rows"),
        F.count_if(F.col("is_contact") == 1).alias("n_contacts"),
        F.count_distinct("cookie").alias("n_cookies"),
        F.count_distinct("node").alias("n_nodes"),
    ]
    events = train.withColumn("split", F.lit("train")).unionByName(
        holdout.withColumn("split", F.lit("holdout"))
    )
    truth_pairs = truth.withColumn("is_contact", F.lit(1))
    truth_summary = truth_pairs.agg(
        F.lit("truth").alias("split"), F.lit(0).alias("week"), *agg_exprs
    )
    return events.groupBy("split", "week").agg(*agg_exprs).unionByName(truth_summary)


def read_split(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read the latest tables published by ``prepare_split`` at ``path``, keyed by table name."""
    return {name: read_output(spark, join_path(path, name)) for name in SPLIT_TABLES}
