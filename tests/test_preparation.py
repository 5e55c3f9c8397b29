from datetime import timedelta

import pytest

from clickweave.operators import events, interactions, split
from clickweave.operators.indexing import IdIndex
from clickweave.operators.popularity import keep_top_nodes, popularity_buckets
from clickweave.plans.preparation import prepare_split, read_split
from clickweave.queries import popularity, preparation
from clickweave.sources.inputs import Inputs
from tests.marketplace import START
from tests.support import assert_same_rows, make_events, collect_sorted_rows


def test_joined_event_code_lookup_matches_inline_lookup(spark, market):
    tables = Inputs(spark, market.path).read("clickstream", "event_codes")
    assert collect_sorted_rows(
        events.flag_contacts(*tables, max_inline=2)
    ) == collect_sorted_rows(events.flag_contacts(*tables))


@pytest.mark.parametrize(
    "first_day, weeks", [(0, [1, 1, 2]), (-0.5, [1, 2, 2])], ids=["noon", "midnight"]
)
def test_partial_first_day_extends_first_week(spark, first_day, weeks):
    log = make_events(spark, (1, 1, 0, first_day), (1, 2, 0, 7), (1, 3, 0, 8))
    assert [
        week for _, week in collect_sorted_rows(events.with_week(log), "node", "week")
    ] == weeks


def test_session_time_zone_does_not_affect_weeks_or_cutoff(spark, market, configure):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    summary = preparation.prepare_split_job(spark, market.path)
    assert_same_rows(summary.toArrow(), market.table(preparation.SPLIT_SUMMARY_SQL))


def test_ground_truth_contains_only_new_contacts_between_known_users_and_nodes(spark):
    train = [(1, 10, 0, 0), (2, 20, 0, 6), (2, 30, 0, 0)]
    holdout = [
        (1, 10, 1, 20),
        (1, 20, 1, 20),
        (1, 20, 1, 19),
        (1, 30, 0, 20),
        (3, 10, 1, 20),
        (1, 40, 1, 20),
    ]
    periods = split.time_split(make_events(spark, *train, *holdout))
    assert periods.cutoff == START + timedelta(days=6)
    assert collect_sorted_rows(periods.truth()) == [(1, 20)]


@pytest.mark.parametrize("prefer_contact, kept", [(False, (0, 2)), (True, (1, 3))])
def test_deduplication_keeps_latest_event_of_preferred_type(
    spark, prefer_contact, kept
):
    log = make_events(spark, (1, 1, 0, 1), (1, 1, 0, 2), (1, 1, 1, 3), (1, 1, 1, 0))
    (event,) = events.dedupe_pairs(log, prefer_contact).collect()
    assert (event.is_contact, (event.event_date - START).days) == kept


def test_keep_top_nodes_breaks_ties_by_id(spark):
    log = make_events(spark, (1, 30, 0, 0), (1, 30, 0, 0), (2, 20, 0, 0), (3, 10, 0, 0))
    assert collect_sorted_rows(
        keep_top_nodes(log, 2), "cookie", "node", "node_rank"
    ) == [(1, 30, 1), (1, 30, 1), (3, 10, 2)]


def test_matrix_and_examples_prune_and_deduplicate_in_opposite_orders(spark):
    log = make_events(spark, *[(1, 10, 0, 0)] * 3, (1, 20, 1, 0), (2, 20, 0, 0))
    assert collect_sorted_rows(
        interactions.training_matrix(log, dedupe=True, top_nodes=1)
    ) == [(1, 20, 10), (2, 20, 1)]
    assert collect_sorted_rows(interactions.training_examples(log, top_nodes=1)) == [
        (1, 10, 1)
    ]
    with_duplicates = interactions.training_examples(log, dedupe=False, top_nodes=1)
    assert collect_sorted_rows(with_duplicates) == [
        (1, 10, 1, occurrence) for occurrence in (1, 2, 3)
    ]


def test_recency_boost_starts_in_week_four_and_requires_week_column(spark):
    log = make_events(spark, (1, 1, 0, 0), (1, 2, 1, 21), (1, 3, 1, 22))
    boosted = interactions.training_matrix(events.with_week(log), boost_recent=True)
    assert collect_sorted_rows(boosted, "weight") == [(1,), (10,), (20,)]
    assert collect_sorted_rows(
        interactions.training_matrix(log, boost_recent=True), "weight"
    ) == [(1,), (10,), (10,)]


def test_id_index_round_trips_string_ids(spark):
    df = spark.createDataFrame(
        [("b", 1), ("a", 2), ("b", 3), (None, 4)], "cookie string, node long"
    )
    index = IdIndex.build(df, "cookie")
    assert collect_sorted_rows(index.table) == [("a", 0), ("b", 1)]
    assert collect_sorted_rows(
        index.decode(index.encode(df).drop("cookie")), "cookie", "node"
    ) == [("a", 2), ("b", 1), ("b", 3)]


def test_rerun_overwrites_split_tables(spark, market, tmp_path):
    prepare_split(spark, market.path, tmp_path, holdout_days=7)
    prepare_split(spark, market.path, tmp_path)
    tables = read_split(spark, tmp_path)
    assert {"week", "is_contact"} <= set(tables["train"].columns)
    for name, table in tables.items():
        assert [(table.count(),)] == market.rows(f"SELECT count(*) FROM {name}")


def test_equally_popular_nodes_are_all_in_high_bucket(spark):
    log = make_events(spark, *[(1, node, 0, 0) for node in range(20)])
    assert {row.bucket for row in popularity_buckets(log).collect()} == {"high"}


@pytest.mark.parametrize("n_nodes", [1, 9, 10, 30, 70, 90])
def test_bucket_thresholds_match_exact_quantiles(spark, n_nodes):
    log = spark.range(1, n_nodes + 1).selectExpr(
        "id AS node", "explode(sequence(1, id)) AS cookie"
    )
    row = popularity_buckets(log).first()
    assert (row.high_from, row.medium_from) == (
        n_nodes - n_nodes // 10,
        n_nodes - 3 * n_nodes // 10,
    )


def test_approximate_buckets_are_close_to_exact(spark, market):
    reach = dict(
        market.rows("SELECT node, count(DISTINCT cookie) FROM log GROUP BY node")
    )
    rows = popularity.approx_popularity_buckets(spark, market.path).collect()
    assert sorted(row.node for row in rows) == sorted(reach)
    for row in rows:
        assert row.freq == pytest.approx(reach[row.node], rel=0.05)
        assert (
            row.bucket
            == ["low", "medium", "high"][
                (row.freq >= row.medium_from) + (row.freq >= row.high_from)
            ]
        )
    sorted_freqs = sorted((row.freq for row in rows), reverse=True)
    for threshold, index in (
        (rows[0].high_from, len(rows) // 10),
        (rows[0].medium_from, 3 * len(rows) // 10),
    ):
        assert threshold in sorted_freqs[index - 1 : index + 2]
