"""Mix sources to target weights by Poisson resampling, using built-in Spark functions.

Each document's number of copies is Poisson distributed, with a mean equal to the sampling rate that brings its source
to the target share. Draws are derived from a document hash, so the mix is deterministic across reruns and task retries.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.columns import seeded_uniform
from clickweave.llm.documents import (
    typed_literal,
    document_key,
    restore_input_columns,
    prefix_input_columns,
    text_or_empty,
)
from clickweave.operators.skew import bounded_join, repartition_across_cores
from clickweave.session import get_compute_parallelism
from clickweave.sources.scratch import store

_PARTITION_BYTES = 128 << 20

# Approximate limit on the copies of a document that one task generates.
_COPIES_PER_CHUNK = 64

# Above this mean, P(X = 0) risks underflowing a double.
_LARGE_MEAN = 500


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Return ``(source, n_bytes, target_share, rate)``, where ``rate`` is the expected number of copies per document.

    Target shares are measured in bytes and proportional to ``weights``; unlisted sources get 0. By default, a
    source's weight is its size raised to ``exponent``, which flattens the distribution, and null is treated as its own
    source. The mix is ``epochs`` times the input size. A text's size is its UTF-8 byte length plus one separator.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("epochs and weights must be finite and not negative")
    weight = F.pow("n_bytes", exponent)
    if weights is not None:
        weight = F.coalesce(
            typed_literal(dict(weights), "map<string, double>")[F.col("source")],
            F.lit(0.0),
        )
    source_sizes = docs.groupBy("source").agg(
        F.sum(F.octet_length(text_or_empty()) + 1).alias("n_bytes")
    )
    source_sizes = store(source_sizes.withColumn("weight", weight))
    total_bytes, total_weight = source_sizes.agg(
        F.sum("n_bytes"), F.sum("weight")
    ).first()
    target_share = F.col("weight") / (total_weight or 1)
    rate = target_share * float(epochs * (total_bytes or 0)) / F.col("n_bytes")
    return source_sizes.select(
        "source", "n_bytes", target_share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample rows at the rates from ``compute_source_rates`` and order them randomly across and within partitions.

    Adds ``copy`` (0-based), ``n_copies``, ``rate`` and ``position`` (the sort key, in [0, 1)). Rows that draw 0 copies
    are dropped. Null, empty and long texts and null ids get no special handling. Rows with the same id and text get
    the same draw and positions. Other columns pass through unless an added column has the same name. The result is
    empty if the input is empty or no source has a weight.
    """
    rates = compute_source_rates(docs, weights, exponent, epochs)
    n_sources, max_rate, expected_bytes = rates.selectExpr(
        "count(*)", "max(rate)", "sum(rate * n_bytes)"
    ).first()
    source_key = F.struct(F.md5("source").alias("digest")).alias("source_key")
    rows = docs.select(
        *prefix_input_columns(docs), document_key().alias("key"), source_key
    )
    rows = bounded_join(rows, rates.select(source_key, "rate"), n_sources, "source_key")
    rows = rows.withColumn("draw", seeded_uniform(seed, "copies", "key"))
    # Exploding a single-element array stops Spark from recomputing the expression for the filter below.
    rows = rows.withColumn(
        "n_copies", F.explode(F.array(poisson_quantile(F.col("rate"), F.col("draw"))))
    )

    chunk_start = F.expr(f"explode(sequence(0L, n_copies - 1, {_COPIES_PER_CHUNK}))")
    chunks = rows.where("n_copies > 0").withColumn("first", chunk_start)
    if (max_rate or 0) > _COPIES_PER_CHUNK:
        chunks = repartition_across_cores(chunks, "key", "first")
    copy_index = F.expr(
        f"explode(sequence(first, least(first + {_COPIES_PER_CHUNK}, n_copies) - 1))"
    )
    copies = chunks.withColumn("copy", copy_index).withColumn(
        "position", seeded_uniform(seed, "order", "key", "copy")
    )
    copies = restore_input_columns(copies, "copy", "n_copies", "rate", "position")

    # Positions are uniform, so equal-width ranges give balanced partitions without the sampling pass of a global sort.
    n_partitions = max(
        get_compute_parallelism(docs.sparkSession),
        math.ceil((expected_bytes or 0) / _PARTITION_BYTES),
    )
    partitioned = copies.repartitionById(
        n_partitions, (F.col("position") * n_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("position")


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    The PMF is summed by recurrence over all counts whose probability is non-negligible at double precision. For a
    large mean, the sum starts about nine standard deviations below it, with the first term from Stirling's series.
    """
    margin = 9 * F.sqrt(mean) + 16
    min_count = F.when(mean > _LARGE_MEAN, F.floor(mean - margin)).otherwise(0)
    log_factorial = (
        min_count * (F.log(min_count) - 1)
        + F.log(2 * math.pi * min_count) / 2
        + 1 / (12 * min_count)
    )
    initial_pmf = F.exp(
        F.when(min_count > 0, min_count * F.log(mean) - log_factorial).otherwise(0)
        - mean
    )

    def build_state(pmf: Column, cdf: Column, quantile: Column) -> Column:
        return F.struct(
            pmf.alias("mass"), cdf.alias("total"), quantile.alias("quantile")
        )

    def update_state(acc: Column, count: Column) -> Column:
        cdf = acc.total + acc.mass
        return build_state(
            acc.mass * mean / (count + 1),
            cdf,
            acc.quantile + (cdf <= probability).cast("long"),
        )

    counts = F.sequence(min_count, F.ceil(mean + margin))
    return F.aggregate(
        counts, build_state(initial_pmf, F.lit(0.0), min_count), update_state
    ).quantile
