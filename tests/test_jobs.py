import json
import shutil

import pyarrow.parquet as pq
import pytest

from clickweave.cli import main
from clickweave.plans.candidates import train_candidates
from clickweave.plans.runs import Run
from clickweave.queries import ranking
from clickweave.queries import common_sql as sql
from clickweave.sources import versions
from clickweave.sources.vectors import import_embeddings
from tests.marketplace import CALL, END, VIEW
from tests.support import (
    assert_same_rows,
    top_n_nodes,
    ranked_lists,
    collect_sorted_rows,
    vectors_of,
)


def expected_unseen_recommendations(
    market, users, n: int, seen_in: str = "train"
) -> dict[int, list[int]]:
    seen = market.seen(seen_in)
    recommendations = {
        user: top_n_nodes(market.users[user], market.nodes, n, seen[user])
        for user in market.users.keys() & users
    }
    return {user: nodes for user, nodes in recommendations.items() if nodes}


def test_neighbours_beat_popularity_on_the_sample_tables(spark, sample, tmp_path):
    assert (
        train_candidates(spark, "tfidf", sample.path, "sample", tmp_path).recall
        > 2 * sample.popular_recall()
    )


def test_run_saves_record_and_embeddings_that_warm_start_does_not_modify(
    spark, market, tmp_path
):
    result = train_candidates(
        spark,
        "als",
        market.path,
        "first",
        tmp_path,
        settings={"width": 8, "iterations": 2},
    )
    record = Run(spark, "first", tmp_path).stored_record()
    assert (
        record["recall"],
        record["settings"]["width"],
        len(record["history"]["loss"]),
    ) == (result.recall, 8, 2)
    assert record["model_path"] == f"{tmp_path}/models/als-first"

    path = record["embeddings_path"]
    settings = {"width": 8, "epochs": 1, "learning_rate": 0.01}
    warm_started = train_candidates(
        spark,
        "two-tower-bce",
        market.path,
        "next",
        tmp_path,
        settings=settings,
        start_from=path,
    )
    assert warm_started.recall > 2 * market.popular_recall()

    exported = import_embeddings(spark, path, 8)
    seen = market.seen("train")
    users = vectors_of(exported.users)
    nodes = vectors_of(exported.nodes)
    for user, recommended in ranked_lists(result.recommendations.collect()).items():
        assert recommended == top_n_nodes(users[user], nodes, 40, seen[user])


@pytest.mark.parametrize("name", ["two-tower-bce", "hard-negatives"])
def test_warm_start_rejects_width_mismatch_before_writing_output(
    spark, market, tmp_path, name
):
    with pytest.raises(ValueError, match="64 wide, but 32"):
        train_candidates(
            spark,
            name,
            market.path,
            "run",
            tmp_path,
            settings={"width": 32},
            start_from=market.path,
        )
    assert not list(tmp_path.iterdir())


def test_only_gradient_models_support_warm_start(spark, market):
    with pytest.raises(ValueError, match="cannot continue"):
        train_candidates(spark, "popular", market.path, "run", start_from=market.path)


def test_ranking_dataset_matches_sql_for_sampled_users(spark, market):
    dataset = ranking.ranking_dataset_job(spark, market.path).toArrow()
    sampled_users = sorted(set(dataset["cookie"].to_pylist()))
    assert len(sampled_users) > 250
    expected = market.table(
        f"""WITH {sql.SPLIT}, {sql.VECTORS}, drawn AS (SELECT unnest({sampled_users}) AS cookie),
        {sql.nearest_nodes_cte("best", "drawn", 40, unseen_in="train")},
        {sql.enriched_candidates_cte("(SELECT cookie, node, score FROM best)", "flagged")} {sql.labelled_candidates_query("enriched", "log")}"""
    )
    assert_same_rows(dataset, expected)


@pytest.mark.parametrize("job", [ranking.two_stage_job, ranking.two_stage_leak_free])
def test_reranking_selects_from_candidates_and_improves_recall(spark, market, job):
    rows = job(spark, market.path).collect()
    reranked = ranked_lists(rows)
    candidates = expected_unseen_recommendations(
        market, market.seen("truth").keys(), 120
    )
    assert reranked.keys() == candidates.keys()
    assert all(
        len(set(nodes) & set(candidates[user])) == 40
        for user, nodes in reranked.items()
    )
    baseline_recall = market.recall(
        {user: nodes[:40] for user, nodes in candidates.items()}
    )
    assert baseline_recall < rows[0].recall == pytest.approx(market.recall(reranked))


def test_leak_free_dataset_is_unaffected_by_holdout_changes(spark, market, tmp_path):
    edited_dir = shutil.copytree(market.path, tmp_path / "edited")
    all_contacts = f"if(event_date > '{END}'::TIMESTAMP - INTERVAL 14 DAY AND event = {VIEW}, {CALL}, event) AS event"
    pq.write_table(
        market.table(f"SELECT * REPLACE ({all_contacts}) FROM clickstream"),
        edited_dir / "clickstream.parquet",
    )
    dataset = ranking.ranking_dataset_leak_free(spark, edited_dir)
    assert_same_rows(dataset.toArrow(), market.table(ranking.LEAK_FREE_DATASET_SQL))


def test_cli_runs_jobs_end_to_end(spark, market, tmp_path, capsys):
    def run(job: str, options: str) -> str:
        main([job, "--data-dir", market.path, *options.split()], spark)
        return capsys.readouterr().out

    candidate_options = f"--preset als --set width=8 --set iterations=2 --run-name a --output {tmp_path}"
    candidate_run = json.loads(run("train-candidates", candidate_options))
    model_options = f"--model-path {candidate_run['model_path']} --model-type als"
    run(
        "build-ranking-dataset",
        f"{model_options} --leak-free --sample-events 0 --output {tmp_path}/dataset",
    )
    ranking_options = f"--leak-free --dataset {tmp_path}/dataset --set trees=10 --run-name b --output {tmp_path}"
    ranker_run = json.loads(run("train-ranker", f"{model_options} {ranking_options}"))
    assert (
        ranker_run["recall"]
        > ranker_run["recall_before_reranking"]
        == pytest.approx(candidate_run["recall"])
    )
    assert not (tmp_path / "dataset" / "_replaced").exists()

    run(
        "recommend",
        f"{model_options} --ranker {ranker_run['model_path']} --list-size 5 --output {tmp_path}/lists",
    )
    assert (
        max(
            map(
                len,
                ranked_lists(
                    spark.read.parquet(f"{tmp_path}/lists").collect()
                ).values(),
            )
        )
        == 5
    )
    run("stream", f"--table popular-nodes --output {tmp_path}/pool")
    pool = collect_sorted_rows(versions.read_published(spark, tmp_path / "pool"))
    assert [node for _, node, _ in pool] == market.commonest("log", 1_000)
    assert "clean_params" in run("profile", "")
    assert "warm_cookie" in run(
        "analyse", f"--query preparation.truth_funnel --output {tmp_path}/funnel"
    )
