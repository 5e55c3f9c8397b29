import shutil
from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from clickweave.queries import features, popularity, preparation, streams
from clickweave.sources.keyed_files import KeyedFiles
from clickweave.sources.tables import read_table
from clickweave.streaming import jobs, tables
from clickweave.streaming.source import read_event_stream
from tests.marketplace import VIEW, write_rows
from tests.support import assert_same_rows, final_plan, collect_sorted_rows

JOBS = [
    (jobs.append_events, [], preparation.FLAGGED_EVENTS_SQL),
    (jobs.append_new_pairs, [], streams.SEEN_PAIRS_SQL),
    (jobs.maintain_interactions, [], streams.INTERACTION_TOTALS_SQL),
    (jobs.maintain_deduped_pairs, [], preparation.DEDUPE_PAIRS_SQL),
    (jobs.maintain_popular_nodes, [], popularity.POPULAR_NODES_SQL),
    (jobs.maintain_node_features, ["cat_features"], features.NODE_FEATURES_SQL),
    (
        jobs.maintain_user_category_share,
        ["cat_features"],
        features.USER_CATEGORY_SHARE_SQL,
    ),
    (
        jobs.maintain_candidate_targets,
        ["candidate_lists"],
        streams.CANDIDATE_TARGETS_SQL,
    ),
]


@pytest.fixture
def inbox(market, tmp_path):
    """The empty clickstream folder of a data folder."""
    folder = tmp_path / "data" / "clickstream"
    folder.mkdir(parents=True)
    shutil.copy(f"{market.path}/event_codes.parquet", folder.parent)
    return folder


def make_view_events(*pairs: tuple[int, int]) -> list[tuple]:
    return [(user, node, node, VIEW, datetime(2024, 1, 1)) for user, node in pairs]


@pytest.mark.parametrize(
    "job, static, statement", JOBS, ids=[job.__name__ for job, _, _ in JOBS]
)
def test_a_restart_that_replays_a_batch_equals_one_pass(
    spark, market, inbox, tmp_path, job, static, statement
):
    clicks = pq.read_table(f"{market.path}/clickstream.parquet")
    path = tmp_path / "table"

    def catch_up():
        events = read_event_stream(spark, inbox.parent, max_files_per_batch=1)
        return job(
            events,
            *(read_table(spark, market.path, name) for name in static),
            str(path),
        ).result()

    pq.write_table(clicks[:4_000], inbox / "first.parquet")
    pq.write_table(clicks[4_000:9_000], inbox / "second.parquet")
    catch_up()
    # Without its commit, the second batch looks as if the job had died just after writing it.
    for commit in (path / "_checkpoint" / "commits").glob("*1*"):
        commit.unlink()
    pq.write_table(clicks[9_000:], inbox / "third.parquet")
    assert_same_rows(catch_up().toArrow(), market.table(statement))


def test_a_node_enters_the_pool_with_all_its_earlier_events(spark, inbox, tmp_path):
    job = jobs.maintain_popular_nodes(
        read_event_stream(spark, inbox.parent), str(tmp_path / "pool"), "0 seconds", n=1
    )
    pools = []
    for number, nodes in enumerate([[1, 1, 1, 2, 2], [3], [2, 2]]):
        write_rows(
            tmp_path / "arriving",
            "clickstream",
            make_view_events(*((7, node) for node in nodes)),
        )
        (tmp_path / "arriving").rename(inbox / f"{number}.parquet")
        job.query.processAllAvailable()
        pools += collect_sorted_rows(job.read())
    job.query.stop()
    assert pools == [(1, 1, 3), (1, 1, 3), (1, 2, 4)]


def test_a_reader_can_follow_the_new_pairs(spark, inbox, tmp_path):
    path = str(tmp_path / "pairs")
    for number, pairs in enumerate([[(1, 1), (1, 1)], [(1, 1), (1, 2)]]):
        write_rows(inbox / f"{number}.parquet", "clickstream", make_view_events(*pairs))
        jobs.append_new_pairs(read_event_stream(spark, inbox.parent), path).result()
    since = [
        collect_sorted_rows(jobs.read_new_pairs(spark, path, after_batch))
        for after_batch in (-1, 0, 1)
    ]
    assert since == [[(1, 1), (1, 2)], [(1, 2)], []]


def test_the_events_of_a_hot_pair_are_combined_before_they_reach_its_state(
    spark, inbox, tmp_path
):
    write_rows(
        inbox / "hot.parquet",
        "clickstream",
        make_view_events(*[(1, 1)] * 30_000, (1, 2)),
    )
    job = jobs.append_new_pairs(
        read_event_stream(spark, inbox.parent), str(tmp_path / "pairs")
    )
    assert collect_sorted_rows(job.result()) == [(1, 1), (1, 2)]
    assert (
        job.query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_a_small_batch_reads_only_its_parts_of_a_static_table(spark):
    items = KeyedFiles.write(
        spark.range(2_000).selectExpr("id AS item", "id % 7 AS category"),
        "item",
        part_rows=100,
    )
    batch = spark.createDataFrame([(5,), (5,), (1_234,)], "item int")
    assert items.read().count() == 2_000 and 100 < items.parts_for(batch).count() < 300
    assert collect_sorted_rows(items.matching(batch)) == [(5, 5), (1_234, 2)]
    assert "PartitionFilters: [_part" in final_plan(items.matching(batch))


def test_compaction_keeps_the_totals_and_bounds_the_parts_to_read(spark, tmp_path):
    table = tables.KeyedTable(
        spark, str(tmp_path), tables.node_count_table(spark, tmp_path).merge, fan_in=2
    )
    table.seed(spark.sql("SELECT 0L AS node, 100L AS n_views"))
    for batch_id in [0, 1, 1, 2, 3, 3, 4]:
        table.upsert(
            spark.sql(f"SELECT {batch_id % 2}L AS node, 1L AS n_views"), batch_id
        )
    assert collect_sorted_rows(table.read()) == [(0, 103), (1, 2)]
    assert len({name.rpartition("/")[0] for name in table.read().inputFiles()}) == 3


def test_a_long_run_keeps_few_folders_and_never_removes_those_of_an_earlier_run(
    spark, tmp_path
):
    def run(batch_ids: range) -> tables.KeyedTable:
        table = replace(tables.seen_pair_table(spark, str(tmp_path)), fan_in=3, grace=1)
        for batch_id in batch_ids:
            table.upsert(
                spark.sql(
                    f"SELECT 1L AS cookie, {batch_id}L AS node, {batch_id}L AS batch"
                ),
                batch_id,
            )
        return table

    run(range(2))
    earlier = set(tmp_path.iterdir())
    assert collect_sorted_rows(run(range(2, 30)).read()) == [
        (1, batch_id, batch_id) for batch_id in range(30)
    ]
    assert (
        earlier < set(tmp_path.iterdir())
        and len(list(tmp_path.iterdir())) == len(earlier) + 4
    )
