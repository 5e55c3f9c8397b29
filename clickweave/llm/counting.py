"""Count corpus features, such as words or byte n-grams, and look up their values for each text."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickweave.functions.arrays import to_lists
from clickweave.llm.batches import Words, slice_texts
from clickweave.llm.documents import text_or_empty
from clickweave.sources.scratch import store

# The most frequent features are broadcast, subject to these limits on feature count and bytes per feature.
MAX_BROADCAST_FEATURES = 250_000
_MAX_FEATURE_BYTES = 64

# A task merges its buffered partial counts above this many rows, and flushes them if merging frees too little space.
_COUNTS_PER_BATCH = 400_000


@dataclass(frozen=True)
class FeatureExtractor:
    """A feature type and its extractor. ``extract`` returns a flat, ordered feature array and per-text offsets into it."""

    data_type: str
    extract: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


def _extract_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    return words.values().cast(pa.binary()), words.bounds


WORD_FEATURES = FeatureExtractor("binary", _extract_lowercase_words)


def count_features(
    docs: DataFrame, extractor: FeatureExtractor, training: Column
) -> DataFrame:
    """Return ``(feature, n, n_training)``: occurrence counts in all texts and in those where ``training`` is true.

    Counts are pre-aggregated map-side, so a frequent feature shuffles one row per task.
    """

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by("feature", use_threads=False)
        totals = grouped.aggregate([("n", "sum"), ("n_training", "sum")])
        return totals.rename_columns({"n_sum": "n", "n_training_sum": "n_training"})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for is_training in (True, False):
                texts = batch["text"].filter(pc.equal(batch["training"], is_training))
                for text_slice in slice_texts(texts):
                    features, counts = pc.value_counts(
                        extractor.extract(texts[text_slice])[0]
                    ).flatten()
                    buffer.append(
                        pa.table(
                            {
                                "feature": features,
                                "n": counts,
                                "n_training": np.asarray(counts) * is_training,
                            }
                        )
                    )
                    if sum(map(len, buffer)) > _COUNTS_PER_BATCH:
                        buffer = [merge_counts(buffer)]
                        if len(buffer[0]) > 0.6 * _COUNTS_PER_BATCH:
                            yield from buffer.pop().to_batches()
        if buffer:
            yield from merge_counts(buffer).to_batches()

    texts = docs.select(
        text_or_empty().alias("text"), training.eqNullSafe(True).alias("training")
    )
    partial_counts = texts.mapInArrow(
        count_partition, f"feature {extractor.data_type}, n long, n_training long"
    )
    return partial_counts.groupBy("feature").agg(
        F.sum("n").alias("n"), F.sum("n_training").alias("n_training")
    )


def commonest(counts: DataFrame, limit: int) -> Column:
    """Return a predicate selecting at most ``limit`` short features with the highest ``n``.

    The threshold comes from a histogram of at most a few hundred buckets, which avoids a global sort.
    """
    is_short = F.octet_length(F.col("feature").cast("string")) <= _MAX_FEATURE_BYTES
    bucket = F.floor(4 * F.log2("n"))
    histogram = sorted(
        counts.where(is_short).groupBy(bucket).count().collect(), reverse=True
    )
    top_buckets = [
        row[0]
        for row, total in zip(histogram, accumulate(row[1] for row in histogram))
        if total <= limit
    ]
    return is_short & (bucket >= top_buckets[-1]) if top_buckets else F.lit(False)


def sum_feature_values(
    docs: DataFrame,
    extractor: FeatureExtractor,
    lookup_df: DataFrame,
    max_broadcast: int = MAX_BROADCAST_FEATURES,
) -> DataFrame:
    """Replace ``text`` with ``n_features`` and the sum of each value column of ``lookup_df`` over its features.

    ``lookup_df`` must cover every feature in the texts, with columns ``feature``, its frequency ``n`` and any number
    of double value columns. The most frequent features, which would be hot join keys, are looked up in a size-limited
    broadcast. The rest are joined, so the lookup table can be any size and the sums are exact.
    """
    value_cols = [name for name in lookup_df.columns if name not in ("feature", "n")]
    is_common = commonest(lookup_df, max_broadcast)
    common_broadcast = docs.sparkSession.sparkContext.broadcast(
        lookup_df.where(is_common).drop("n").toArrow().combine_chunks()
    )

    def sum_common_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = {
            name: np.append(np.asarray(common_broadcast.value[name]), 0.0)
            for name in value_cols
        }
        for batch in (
            full_batch[text_slice]
            for full_batch in batches
            for text_slice in slice_texts(full_batch["text"])
        ):
            features, offsets = extractor.extract(batch["text"])
            lookup_indices = np.asarray(
                pc.index_in(
                    features, value_set=common_broadcast.value["feature"]
                ).fill_null(-1)
            )
            rare_indices = np.flatnonzero(lookup_indices < 0)
            sizes = np.diff(offsets)
            result = batch.drop_columns("text").append_column(
                "n_features", pa.array(sizes)
            )
            for name in value_cols:
                sums = np.zeros(len(batch))
                sums[sizes > 0] = np.add.reduceat(
                    values[name][lookup_indices], offsets[:-1][sizes > 0]
                )
                result = result.append_column(name, pa.array(sums))
            yield result.append_column(
                "rare",
                to_lists(
                    features.take(rare_indices),
                    np.diff(np.searchsorted(rare_indices, offsets)),
                ),
            )

    added_fields = [
        "n_features long",
        *(f"{name} double" for name in value_cols),
        f"rare array<{extractor.data_type}>",
    ]
    passthrough_schema = docs.drop("text").schema
    schema = StructType(
        [*passthrough_schema, *StructType.fromDDL(", ".join(added_fields))]
    )
    partial_sums = docs.withColumn("text", text_or_empty()).mapInArrow(
        sum_common_features, schema
    )
    indexed_df = store(
        partial_sums.withColumn("row_number", F.monotonically_increasing_id())
    )

    rare_values = indexed_df.select(
        "row_number", F.explode("rare").alias("feature")
    ).join(lookup_df.where(~is_common), "feature")
    rare_sums = rare_values.groupBy("row_number").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in value_cols)
    )
    totals = [
        (F.col(name) + F.coalesce(f"rare_{name}", F.lit(0.0))).alias(name)
        for name in value_cols
    ]
    return indexed_df.join(rare_sums, "row_number", "left").select(
        *passthrough_schema.names, "n_features", *totals
    )
