"""Candidate generation jobs: train and evaluate a model, fit one for serving, and compare models."""

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clickweave.functions.columns import VECTOR_WIDTH
from clickweave.models.base import Estimator, Recommender
from clickweave.models.factors import Als, GradientEstimator, VectorModel
from clickweave.models.popular import PopularBySegment
from clickweave.models.presets import preset
from clickweave.operators.embeddings import Embeddings
from clickweave.operators.events import place_counts
from clickweave.operators.interactions import seen_pairs
from clickweave.operators.lists import LIST_SIZE, union_with_source
from clickweave.operators.metrics import bucket_recall, recall_at_k
from clickweave.operators.popularity import popular_nodes, popularity_buckets
from clickweave.operators.retrieval import METRICS
from clickweave.operators.split import HOLDOUT_DAYS
from clickweave.plans.runs import Evaluation, Run, measure_recall
from clickweave.session import run_concurrently
from clickweave.sources.inputs import Inputs
from clickweave.sources.outputs import write_output
from clickweave.sources.scratch import materialize, materialize_all
from clickweave.sources.vectors import export_embeddings, import_embeddings


def train_candidates(
    spark: SparkSession,
    preset_name: str,
    data_dir: str,
    run_name: str,
    output_dir: str | None = None,
    *,
    settings: Mapping[str, Any] | None = None,
    start_from: str | None = None,
    resumable: bool = False,
    n: int = LIST_SIZE,
    holdout_days: int = HOLDOUT_DAYS,
) -> Evaluation:
    """Split the log, fit and save a preset model, and measure its recall on the holdout set.

    ``settings`` overrides the preset's defaults. ``start_from`` is the path to a previous run's exported
    embeddings, used read-only for a warm start. With ``resumable``, a gradient model checkpoints every epoch, and
    repeating the call resumes an interrupted run.
    """
    estimator = preset(preset_name, **(settings or {}))
    run = Run(spark, run_name, output_dir)
    inputs = Inputs(spark, data_dir)
    with run.stage("load"):
        warm_start = _load_initial_embeddings(spark, estimator, start_from)
        split = inputs.split(holdout_days)
    model, truth = run_concurrently(
        spark,
        lambda: fit_and_save(
            run,
            estimator,
            training_events(inputs, estimator, split.train),
            warm_start,
            resumable,
        ),
        lambda: materialize(split.truth()),
    )
    with run.stage("evaluate"):
        recommendations = write_output(
            model.recommend(truth, n), run.path("recommendations")
        )
        recall = measure_recall(truth, recommendations, n)
    record = run.finish(
        start_from=start_from and str(start_from),
        holdout_days=holdout_days,
        k=n,
        recall=recall,
    )
    return Evaluation(recommendations, recall, record)


def fit_on_whole_log(
    spark: SparkSession,
    estimator: Estimator,
    data_dir: str,
    run_name: str,
    output_dir: str | None = None,
    *,
    start_from: str | None = None,
    resumable: bool = False,
) -> tuple[Recommender, dict[str, Any]]:
    """Fit and save a model for serving, with no holdout. Return the model and the run record."""
    run = Run(spark, run_name, output_dir)
    inputs = Inputs(spark, data_dir)
    warm_start = _load_initial_embeddings(spark, estimator, start_from)
    model = fit_and_save(
        run,
        estimator,
        training_events(inputs, estimator, inputs.events),
        warm_start,
        resumable,
    )
    return model, run.finish(start_from=start_from and str(start_from))


def fit_and_save(
    run: Run,
    estimator: Estimator,
    events: DataFrame,
    warm_start: Embeddings | None = None,
    resumable: bool = False,
) -> Recommender:
    """Fit a model and save it with ``save_model``."""
    with run.stage("fit"):
        if isinstance(estimator, GradientEstimator):
            model = estimator.fit(
                events, warm_start, run.path("snapshots") if resumable else None
            )
        elif resumable:
            raise ValueError(
                f"a {estimator.model_type!r} model has no epochs to resume"
            )
        else:
            model = estimator.fit(events)
    return save_model(run, model)


def save_model(run: Run, model: Recommender) -> Recommender:
    """Save a model and any embeddings under the run name, and update the run record."""
    path = run.model_path(model.model_type)
    with run.stage("save"):
        write_tasks = [partial(model.save, path)]
        if isinstance(model, VectorModel):
            run.record["embeddings_path"] = run.path("embeddings")
            write_tasks.append(
                partial(
                    export_embeddings,
                    model.embeddings,
                    run.path("embeddings"),
                    model.width,
                )
            )
        saved_model = run_concurrently(run.spark, *write_tasks)[0]
    run.record.update(
        model_type=model.model_type,
        model_path=path,
        settings=model.settings,
        history=model.history,
    )
    return saved_model


def training_events(
    inputs: Inputs, estimator: Estimator, events: DataFrame
) -> DataFrame:
    """Convert ``events`` to the training input that the estimator expects."""
    if isinstance(estimator, PopularBySegment):
        return place_counts(events, inputs.catalogue)
    if isinstance(estimator, Als) and estimator.boost_recent:
        return inputs.with_week(events)
    return events


def compare_models(
    spark: SparkSession,
    data_dir: str,
    estimators: Mapping[str, Estimator],
    n: int = LIST_SIZE,
    holdout_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Fit the models concurrently on the same split and report their recall over shared popularity buckets."""
    inputs = Inputs(spark, data_dir)
    split = inputs.split(holdout_days)
    truth, buckets = materialize_all(split.truth(), popularity_buckets(split.train))

    def evaluate(estimator: Estimator) -> DataFrame:
        model = estimator.fit(training_events(inputs, estimator, split.train))
        return materialize(bucket_recall(truth, model.recommend(truth, n), buckets))

    reports = run_concurrently(
        spark, *(partial(evaluate, estimator) for estimator in estimators.values())
    )
    return union_with_source("model", dict(zip(estimators, reports)))


def evaluate_vectors(
    spark: SparkSession,
    vectors_path: str,
    data_dir: str,
    embedding_dim: int = VECTOR_WIDTH,
    n: int = LIST_SIZE,
    holdout_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Measure the recall of saved embeddings on the current split for each similarity metric, without retraining."""
    embeddings = import_embeddings(spark, vectors_path, embedding_dim)
    split = Inputs(spark, data_dir).split(holdout_days)
    truth, train_pairs, pool = materialize_all(
        split.truth(), seen_pairs(split.train), popular_nodes(split.train)
    )

    def evaluate(metric: str) -> DataFrame:
        model = VectorModel.of(
            embeddings, width=embedding_dim, seen=train_pairs, pool=pool, metric=metric
        )
        return materialize(recall_at_k(truth, model.recommend(truth, n), [n]).drop("k"))

    reports = run_concurrently(
        spark, *(partial(evaluate, metric) for metric in METRICS)
    )
    return union_with_source("metric", dict(zip(METRICS, reports)))


def _load_initial_embeddings(
    spark: SparkSession, estimator: Estimator, path: str | None
) -> Embeddings | None:
    if path is None:
        return None
    if not isinstance(estimator, GradientEstimator):
        raise ValueError(
            f"a {estimator.model_type!r} model cannot continue from saved vectors"
        )
    return import_embeddings(spark, path, estimator.width)
