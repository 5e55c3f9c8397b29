"""Tests for query plan properties that only matter on large or skewed data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickweave.operators import features, skew
from clickweave.operators.events import frequent_pairs, place_counts
from clickweave.operators.lists import replicate_per_run, top_n_per_user
from clickweave.operators.ordering import with_row_number, with_exclusive_prefix_sum
from clickweave.operators.reduction import tree_sum
from clickweave.sources.inputs import Inputs
from tests.support import final_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark, configure):
    """Return events where a third of the rows share the same keys, with AQE size thresholds lowered to 1 KB."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    key_exprs = [
        f"if(id % 3 = 0, 0, id % {n}) AS {name}"
        for name, n in (("cookie", 700), ("node", 500), ("item", 1_000))
    ]
    return spark.range(30_000, numPartitions=8).selectExpr(
        *key_exprs, "int(id % 5 = 0) AS is_contact", "sin(id) AS score"
    )


@pytest.mark.parametrize(
    "operator", [frequent_pairs, lambda df: features.add_target(df, df)]
)
def test_join_to_aggregate_splits_skewed_pair(skewed, operator):
    assert "skew=true" in final_plan(operator(skewed))


def test_feature_joins_split_skewed_node_and_user(spark, skewed):
    catalogue = spark.range(1_000).selectExpr(
        "id AS item", "id % 500 AS node", "id % 7 AS category"
    )
    plan = final_plan(features.enrich_candidates(skewed, skewed, catalogue))
    skew_joins = [line for line in plan.splitlines() if "skew=true" in line]
    assert any("[node#" in line for line in skew_joins) and any(
        "[cookie#" in line for line in skew_joins
    )


@pytest.mark.parametrize("operator", [features.user_category_share, place_counts])
def test_catalogue_join_splits_skewed_item_with_many_users(spark, skewed, operator):
    events = skewed.withColumn("cookie", F.xxhash64("score"))
    catalogue = spark.range(1_000).selectExpr(
        "id AS item", "id % 9 AS location", "id % 7 AS category"
    )
    plan = final_plan(operator(events, catalogue))
    assert any("skew=true" in line and "[item#" in line for line in plan.splitlines())


def test_null_item_events_are_preserved_without_skew(spark, skewed):
    events = skewed.selectExpr(
        "xxhash64(score) AS cookie", "node", "nullif(item, 0) AS item"
    )
    counts = place_counts(
        events,
        spark.range(1_000).selectExpr("id AS item", "id AS location", "id AS category"),
    )
    assert (
        "skew=true" not in final_plan(counts)
        and counts.agg(F.sum("n_events")).first()[0] == 30_000
    )


def test_ground_truth_scans_clickstream_once(spark, market):
    assert final_plan(Inputs(spark, market.path).split().truth()).count("FileScan") == 1


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 40, Partial" in final_plan(top_n_per_user(skewed))


def test_replicates_rows_for_any_number_of_runs(spark):
    df = spark.range(3)
    runs = spark.range(20).selectExpr("'run ' || id % 5 AS run_name")
    expected = [(f"run {run}", row_id) for run in range(5) for row_id in range(3)]
    assert (
        collect_sorted_rows(replicate_per_run(df, runs))
        == collect_sorted_rows(replicate_per_run(df, runs, max_inline=2))
        == expected
    )


def test_hot_key_is_distributed_across_blocks(spark):
    pairs = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id % 2000) AS cookie", "id AS node"
    )
    load = skew.KeyLoad.measure(pairs, "cookie", 500)
    block_sizes = [
        size
        for _, size in load.place(pairs, "node", 16).groupBy("block").count().collect()
    ]
    assert (load.total, load.n_hot, sum(block_sizes)) == (30_000, 1, 30_000)
    assert max(block_sizes) < 1.3 * 30_000 / 16


def test_bounded_join_broadcasts_only_within_row_limit(skewed):
    counts = skewed.groupBy("node").count()
    broadcast_df, shuffled_df = (
        skew.bounded_join(skewed, counts, bound, "node")
        for bound in (500, skew.MAX_BROADCAST_ROWS + 1)
    )
    assert "BroadcastHashJoin" in final_plan(
        broadcast_df
    ) and "Broadcast" not in final_plan(shuffled_df)
    assert broadcast_df.exceptAll(shuffled_df).isEmpty()


def test_split_and_event_code_filters_are_pushed_down(spark, market, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = final_plan(Inputs(spark, market.path).split().train.groupBy("node").count())
    assert (
        "LessThanOrEqual(event_date" in plan
        and "In(event" in plan
        and "item:bigint" not in plan
    )


def test_row_numbers_and_prefix_sums_span_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(1_000).repartition(5)
    assert collect_sorted_rows(
        with_row_number(df, [F.desc("id")], "place", start=1)
    ) == [(n, 1_000 - n) for n in range(1_000)]
    assert collect_sorted_rows(
        with_exclusive_prefix_sum(df, ["id"], "id", "before")
    ) == [(n, n * (n - 1) // 2) for n in range(1_000)]


def test_large_range_is_fully_expanded(spark):
    expanded = skew.expand_range(
        spark.range(2), F.lit(5), F.col("id") * 250_000, "step"
    )
    assert tuple(
        expanded.selectExpr("min(step)", "max(step)", "count(DISTINCT step)").first()
    ) == (5, 250_000, 249_996)


def test_tree_sum_adds_partial_aggregates(spark):
    df = spark.range(1_000, numPartitions=7)
    total = tree_sum(
        df, lambda batch: np.bincount(np.asarray(batch["id"]) % 2), (2,), fan_in=2
    )
    assert total.tolist() == [500, 500]


def test_tree_sum_merges_large_partial_aggregates_before_collecting(spark, monkeypatch):
    df = spark.range(1_000, numPartitions=7)
    collected = []
    size = 300_000
    original_to_arrow = type(df).toArrow

    def spy_to_arrow(self):
        collected.append(original_to_arrow(self))
        return collected[-1]

    monkeypatch.setattr(type(df), "toArrow", spy_to_arrow)
    total = tree_sum(
        df,
        lambda batch: np.bincount(np.asarray(batch["id"]) % 2, minlength=size),
        (size,),
    )
    assert total[:2].tolist() == [500, 500] and not total[2:].any()
    assert sum(table.nbytes for table in collected) < 1.1 * total.nbytes
