"""Audit filter interactions: the rows each filter removes in every ordering and in isolation, and its cost.

The corpus is scanned once and aggregated to document counts per failure bitmask within each group (``part``). Each
group therefore has at most ``2 ** filters`` rows, regardless of its size. These counts form a decision diagram, which
enumerates all filter orderings by swapping adjacent levels.
"""

from collections import Counter
from collections.abc import Mapping
from functools import reduce
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from clickweave.llm.decision_diagram import DecisionDiagram
from clickweave.llm.documents import bind, split_words, text_or_empty
from clickweave.operators.skew import lookup_join
from clickweave.sources.scratch import store

# Eight filters have 40,320 orderings, which produce 322,560 rows per group.
MAX_FILTERS = 8

TEXT_FILTERS = ("too_short", "repetitive", "shouting", "symbols", "copy")

_STEPS_SCHEMA = (
    "part string, filter_order array<string>, step int, filter string, "
    "kept long, removed long, redundant long, unique_fails long, shapley long"
)


def audit_filters(
    df: DataFrame,
    failures: Mapping[str, Column],
    part: str | Column,
    tracked: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` of the named ``failures`` conditions, and one-based ``step``.

    ``filter`` is the filter applied at that step. Within the group, ``kept`` counts the rows remaining after the step
    and ``removed`` the rows it drops. ``redundant`` counts rows that fail the filter but were already removed, and
    ``unique_fails`` rows that fail only this filter. ``shapley`` is the filter's removals summed over all orderings;
    divide it by the number of orderings to get the Shapley value. For each ``tracked`` condition, ``<name>_lost``
    counts the removed rows that satisfy it.

    Null conditions are treated as false and a null ``part`` as the empty string. Duplicate rows are all counted, and
    other columns are ignored. Groups with no failures still get all their output rows; empty input returns no rows.
    """
    filter_names, tracked = list(failures), tracked or {}
    if not 1 <= len(filter_names) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters")
    schema = StructType(
        [
            *StructType.fromDDL(_STEPS_SCHEMA),
            *(StructField(f"{name}_lost", LongType()) for name in tracked),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def audit_group(masks: pa.Table) -> pa.Table:
        weights = dict(
            zip(masks["mask"].to_pylist(), map(tuple, masks["weight"].to_pylist()))
        )
        steps = [
            (masks["part"][0].as_py(), *step)
            for step in _compute_step_stats(
                DecisionDiagram(weights, len(filter_names)), filter_names
            )
        ]
        return pa.table(list(zip(*steps)), schema=arrow_schema)

    failure_mask = reduce(
        add,
        (
            F.when(failed, 2**bit).otherwise(0)
            for bit, failed in enumerate(failures.values())
        ),
    )
    group_keys = F.coalesce(F.coalesce(part).cast("string"), F.lit("")).alias(
        "part"
    ), failure_mask.alias("mask")
    mask_counts = df.groupBy(*group_keys).agg(
        F.array(F.count("*"), *map(F.count_if, tracked.values())).alias("weight")
    )
    return mask_counts.groupBy("part").applyInArrow(audit_group, schema)


def find_cheapest_orders(steps: DataFrame, costs: Mapping[str, int]) -> DataFrame:
    """Return ``(part, filter_order, cost, worst_cost)`` for each group's cheapest ordering in ``audit_filters`` output.

    ``costs`` are integer per-row costs, such as microseconds. A filter incurs its cost for every row that reaches it,
    and a filter missing from ``costs`` raises an error. Every ordering is costed from the actual counts, which accounts
    for correlated filters. Ties are broken lexicographically by filter name. An empty audit returns an empty result.
    """
    cost_map = F.create_map(
        *(F.lit(entry) for pair in costs.items() for entry in pair)
    ).cast("map<string, long>")
    missing_cost_error = F.raise_error(
        F.concat(F.lit("no cost is given for the filter "), "filter")
    )
    step_cost = (F.col("kept") + F.col("removed")) * F.coalesce(
        cost_map[F.col("filter")], missing_cost_error
    )
    order_costs = steps.groupBy("part", "filter_order").agg(
        F.sum(step_cost).alias("cost")
    )
    cost_range = order_costs.groupBy("part").agg(
        F.expr("min(struct(cost, filter_order)) AS best"), F.expr("max(cost) AS worst")
    )
    return cost_range.selectExpr(
        "part", "best.filter_order", "best.cost", "worst AS worst_cost"
    )


def evaluate_text_filters(docs: DataFrame, part: str | Column) -> DataFrame:
    """Return each row's ``doc_id``, ``part`` and a failure flag for each of ``TEXT_FILTERS``, evaluated on the full text.

    ``too_short`` flags texts under 100 words, ``repetitive`` those with under 80% distinct words, and ``shouting``
    those with over 10% A-Z characters. Texts exactly at a threshold pass. ``symbols`` flags texts containing any of
    ``#$%&*|``. ``copy`` flags exact duplicates, by SHA-256 of the text, of a row with a smaller id in any group.

    Words are split on ASCII whitespace and are case-sensitive. Null text is treated as empty. Rows that share an id are
    not duplicates of each other, and null ids are excluded from the id comparison. Other columns are ignored, and empty
    input returns an empty result.
    """
    text = text_or_empty()

    def evaluate_word_filters(words: Column) -> Column:
        is_repetitive = 100 * F.size(F.array_distinct(words)).cast(
            "long"
        ) < 80 * F.size(words).cast("long")
        return F.array(
            F.struct(
                (F.size(words) < 100).alias("too_short"),
                is_repetitive.alias("repetitive"),
            )
        )

    has_excess_uppercase = 10 * F.regexp_count(text, F.lit("[A-Z]")).cast(
        "long"
    ) > F.length(text)
    char_flags = has_excess_uppercase.alias("shouting"), text.rlike("[#$%&*|]").alias(
        "symbols"
    )
    key_cols = (
        "doc_id",
        F.coalesce(part).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    flagged_df = store(
        docs.select(
            *key_cols,
            F.inline(bind(split_words(text), evaluate_word_filters)),
            *char_flags,
        )
    )
    # Including the id in the join key spreads duplicates of one text across partitions, which avoids skew.
    originals = flagged_df.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.lit(True).alias("is_original")
    )
    joined_df = lookup_join(flagged_df, originals, ["digest", "doc_id"], "left")
    is_duplicate = F.isnotnull("doc_id") & F.isnull("is_original")
    return joined_df.withColumn("copy", is_duplicate).select(
        "doc_id", "part", *TEXT_FILTERS
    )


def with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``good`` and ``toxic``: whether any label for the ``doc_id`` has quality = 1 or toxic = 1. Null if unlabelled."""
    label_flags = labels.groupBy("doc_id").agg(
        F.expr("any(quality = 1) AS good"), F.expr("any(toxic = 1) AS toxic")
    )
    return lookup_join(df.drop("good", "toxic"), label_flags, "doc_id", "left")


def _compute_step_stats(
    diagram: DecisionDiagram, filter_names: list[str]
) -> list[tuple]:
    """Compute per-step stats. A filter's removals give its total failures when it runs first, and unique ones when last."""
    paths = dict(diagram.every_order())
    total_fails = {}
    unique_fails = {}
    shapley = Counter()
    for order, path in paths.items():
        removed = {
            filter_id: failed_weight[0]
            for filter_id, (_, failed_weight) in zip(order, path)
        }
        total_fails[order[0]], unique_fails[order[-1]] = (
            removed[order[0]],
            removed[order[-1]],
        )
        shapley.update(removed)
    steps = []
    for order, path in paths.items():
        for step, (filter_id, ((kept, *_), (removed, *tracked_removed))) in enumerate(
            zip(order, path), 1
        ):
            counts = (
                kept,
                removed,
                total_fails[filter_id] - removed,
                unique_fails[filter_id],
                shapley[filter_id],
                *tracked_removed,
            )
            steps.append(
                (
                    [filter_names[i] for i in order],
                    step,
                    filter_names[filter_id],
                    *counts,
                )
            )
    return steps
