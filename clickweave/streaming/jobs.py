"""Streaming counterparts of the batch operators.

Each job takes a stream of flagged events and an output path. The path also holds the checkpoint, so restarting
a job on the same path resumes it. There are no watermarks: late events are never dropped, and the table always
matches a batch run over all data read so far. By default a job stops after processing the available data; with a
trigger ``interval`` such as '1 minute' it keeps running.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickweave.functions.columns import PAIR_COLUMNS
from clickweave.operators import features
from clickweave.operators.events import drop_null_ids
from clickweave.operators.interactions import CONTACT_WEIGHT, event_weight
from clickweave.operators.popularity import POOL_SIZE, popular_nodes
from clickweave.sources import versions
from clickweave.sources.files import join_path
from clickweave.sources.keyed_files import KeyedFiles
from clickweave.sources.scratch import materialize
from clickweave.streaming import tables


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the output table."""
        self.query.awaitTermination()
        return self.read()


def append_events(
    events: DataFrame, path: str, interval: str | None = None
) -> RunningJob:
    """Append the events to the Parquet table at ``path`` with exactly-once semantics."""
    query = _start_query(
        events.writeStream.format("parquet").option("path", path), path, interval
    )
    return RunningJob(
        query, lambda: events.sparkSession.read.schema(events.schema).parquet(path)
    )


def append_new_pairs(
    events: DataFrame, path: str, interval: str | None = None
) -> RunningJob:
    """Append each distinct user-node pair with the id of the batch in which it first appears.

    Seen pairs are tracked in Spark's checkpointed state store, so a replayed batch yields the same new pairs.
    """
    spark = events.sparkSession
    table = tables.seen_pair_table(spark, path)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch must be recomputed even if it was already written, or the state store would miss it.
        table.upsert(
            materialize(batch_df).withColumn("batch", F.lit(batch_id).cast("long")),
            batch_id,
        )

    new_pairs = _deduplicate_within_batches(
        drop_null_ids(events).select(*PAIR_COLUMNS)
    ).dropDuplicates()
    query = _start_query(
        new_pairs.writeStream.foreachBatch(append_batch), path, interval
    )
    return RunningJob(query, partial(read_new_pairs, spark, path))


def read_new_pairs(spark: SparkSession, path: str, after_batch: int = -1) -> DataFrame:
    """Read the pairs written by ``append_new_pairs``, optionally only those first seen after ``after_batch``."""
    return (
        tables.seen_pair_table(spark, path)
        .read()
        .where(F.col("batch") > after_batch)
        .drop("batch")
    )


def maintain_interactions(
    events: DataFrame,
    path: str,
    interval: str | None = None,
    contact_weight: float = CONTACT_WEIGHT,
) -> RunningJob:
    """Upsert each pair's ``n_events`` and summed ``weight``."""
    table = tables.interaction_table(events.sparkSession, path)
    weighted_df = drop_null_ids(events).select(
        *PAIR_COLUMNS,
        F.expr("1L AS n_events"),
        event_weight(contact_weight).alias("weight")
    )
    return _start_upsert_job(weighted_df, table.merge, table, interval)


def maintain_deduped_pairs(
    events: DataFrame, path: str, interval: str | None = None
) -> RunningJob:
    """Upsert each pair's top-ranked event. A late event replaces the stored one only if it ranks higher."""
    table = tables.deduped_pair_table(events.sparkSession, path)
    return _start_upsert_job(drop_null_ids(events), table.merge, table, interval)


def maintain_user_category_share(
    events: DataFrame, catalogue: DataFrame, path: str, interval: str | None = None
) -> RunningJob:
    """Upsert each user's counts and contact share per category, using a catalogue snapshot taken at job start."""
    item_categories = KeyedFiles.write(catalogue.select("item", "category"), "item")

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return features.user_category_share(
            batch_df, item_categories.matching(batch_df)
        )

    return _start_upsert_job(
        events,
        aggregate_batch,
        tables.user_category_table(events.sparkSession, path),
        interval,
    )


def maintain_candidate_targets(
    events: DataFrame, candidates: DataFrame, path: str, interval: str | None = None
) -> RunningJob:
    """Initialize ``target`` to 0 for every distinct candidate and increase it as views and contacts arrive."""
    table = tables.target_table(events.sparkSession, path)
    candidate_pairs = KeyedFiles.write(
        candidates.select(*PAIR_COLUMNS).distinct(), "cookie"
    )
    table.seed(candidate_pairs.read().withColumn("target", F.lit(0)))

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return features.pair_targets(batch_df).join(
            candidate_pairs.matching(batch_df), PAIR_COLUMNS
        )

    return _start_upsert_job(events, aggregate_batch, table, interval)


def maintain_node_features(
    events: DataFrame, catalogue: DataFrame, path: str, interval: str | None = None
) -> RunningJob:
    """Upsert per-node counts and republish the full feature table after each batch, since all shares change."""
    count_table = tables.node_count_table(
        events.sparkSession, join_path(path, "counts")
    )
    categories = materialize(features.node_category(catalogue))
    publisher = versions.VersionPublisher(events.sparkSession, path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        count_table.upsert(features.node_counts(batch_df), batch_id)
        publisher.publish_once(
            features.node_features_from_counts(count_table.read(), categories), batch_id
        )
        publisher.retire(lambda version: version + tables.GRACE_BATCHES < batch_id)

    query = _start_query(events.writeStream.foreachBatch(process_batch), path, interval)
    return RunningJob(
        query, partial(versions.read_published, events.sparkSession, path)
    )


def maintain_popular_nodes(
    events: DataFrame, path: str, interval: str | None = None, n: int = POOL_SIZE
) -> RunningJob:
    """Publish the top ``n`` nodes by event count after each batch.

    Spark's state store holds every node's count. Counts only increase, so the new top ``n`` can be computed
    from the previous top ``n`` and the nodes updated in this batch.
    """
    spark = events.sparkSession
    publisher = versions.VersionPublisher(spark, path)

    def process_batch(counts_df: DataFrame, batch_id: int) -> None:
        if batch_id:
            previous_top_n = spark.read.parquet(
                versions.find_version_by_number(spark, path, batch_id - 1)
            ).drop("rank")
            counts_df = (
                counts_df.unionByName(previous_top_n)
                .groupBy("node")
                .agg(F.max("n_events").alias("n_events"))
            )
        # Republish a replayed batch so that it is recomputed, or the state store would miss it.
        publisher.publish(popular_nodes(counts_df, n, count="n_events"), batch_id)
        publisher.retire(lambda version: version + tables.GRACE_BATCHES < batch_id)

    event_counts = (
        drop_null_ids(events).groupBy("node").agg(F.count("*").alias("n_events"))
    )
    query = _start_query(
        event_counts.writeStream.outputMode("update").foreachBatch(process_batch),
        path,
        interval,
    )
    return RunningJob(query, partial(versions.read_published, spark, path))


def _deduplicate_within_batches(frame: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch to reduce skew.

    Streaming ``dropDuplicates`` alone would shuffle every row of a hot key to a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return frame.mapInArrow(deduplicate, frame.schema)


def _start_upsert_job(
    events: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    table: tables.KeyedTable,
    interval: str | None,
) -> RunningJob:
    writer = events.writeStream.foreachBatch(
        lambda batch_df, batch_id: table.upsert(aggregate_batch(batch_df), batch_id)
    )
    return RunningJob(_start_query(writer, table.path, interval), table.read)


def _start_query(
    writer: DataStreamWriter, path: str, interval: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", join_path(path, "_checkpoint")).start()
