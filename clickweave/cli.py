"""Command-line interface for running jobs with ``python -m clickweave`` or ``spark-submit``."""

import argparse
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clickweave.functions.columns import VECTOR_WIDTH
from clickweave.models.factors import VECTORS
from clickweave.models.presets import PRESETS, preset
from clickweave.operators.lists import LIST_SIZE
from clickweave.operators.sampling import RANKER_SAMPLE_EVENTS
from clickweave.operators.split import HOLDOUT_DAYS
from clickweave.plans import candidates, preparation, ranking, serving, tuning, updates
from clickweave.plans.runs import Run
from clickweave.session import build_session
from clickweave.sources.outputs import write_output
from clickweave.sources.tables import read_table
from clickweave.streaming import jobs
from clickweave.streaming.source import read_event_stream
from clickweave.training.boosting import Boosting

# Maps each table to its streaming job and the static tables passed after the event stream.
_STREAMS = {
    "events": (jobs.append_events, ()),
    "seen-pairs": (jobs.append_new_pairs, ()),
    "interactions": (jobs.maintain_interactions, ()),
    "deduped-pairs": (jobs.maintain_deduped_pairs, ()),
    "popular-nodes": (jobs.maintain_popular_nodes, ()),
    "node-features": (jobs.maintain_node_features, ("cat_features",)),
    "user-category-share": (jobs.maintain_user_category_share, ("cat_features",)),
    "candidate-targets": (jobs.maintain_candidate_targets, ("candidate_lists",)),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job specified in ``argv``, creating a Spark session if none is given."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("clickweave").setLevel(logging.INFO)
    args.run(spark or build_session(), args)


def _profile_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the input tables and show their row and null counts."""
    preparation.profile_inputs(spark, args.data_dir).show(100, truncate=False)


def _prepare_split(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the train, holdout and ground-truth tables."""
    summary = preparation.prepare_split(
        spark, args.data_dir, args.output, args.holdout_days
    )
    summary.orderBy("week", "split").show(1_000)


def _train_candidates(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit and save a first-stage model, and measure its recall."""
    result = candidates.train_candidates(
        spark,
        args.preset,
        args.data_dir,
        args.run_name,
        args.output,
        settings=dict(args.set),
        start_from=args.start_from,
        resumable=args.resumable,
        n=args.list_size,
        holdout_days=args.holdout_days,
    )
    print(json.dumps(result.record, indent=2))


def _fit_serving_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit and save a first-stage model on the full event log, for serving."""
    estimator = preset(args.preset, **dict(args.set))
    _, record = candidates.fit_on_whole_log(
        spark,
        estimator,
        *_get_run_location(args),
        start_from=args.start_from,
        resumable=args.resumable,
    )
    print(json.dumps(record, indent=2))


def _tune_hyperparameters(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a grid search over a preset's hyperparameters and save the model with the highest recall."""
    estimator = preset(args.preset, **dict(args.set))
    trials = tuning.grid(**dict(args.vary))
    result = tuning.tune(
        spark,
        estimator,
        trials,
        *_get_run_location(args),
        n=args.list_size,
        holdout_days=args.holdout_days,
    )
    print(json.dumps(result.record, indent=2))


def _fold_in_users(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute vectors and recommendations for users missing from the exported vectors."""
    _run_update_job(updates.serve_new_users, spark, args, n=args.list_size)


def _train_softmax_epoch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train exported vectors for one more epoch with in-batch softmax loss."""
    _run_update_job(updates.advance_one_epoch, spark, args, **dict(args.set))


def _train_resumably(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train exported vectors with logistic loss. Rerun to resume after the last completed epoch."""
    _run_update_job(updates.train_resumably, spark, args, **dict(args.set))


def _run_update_job(
    job: Callable[..., Any],
    spark: SparkSession,
    args: argparse.Namespace,
    **settings: Any,
) -> None:
    job(
        spark,
        args.vectors,
        *_get_run_location(args),
        width=args.vector_width,
        **settings,
    )
    print(json.dumps(Run(spark, args.run_name, args.output).stored_record(), indent=2))


def _get_run_location(args: argparse.Namespace) -> tuple[str, str, str]:
    return args.data_dir, args.run_name, args.output


def _compare_models(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the recall of several presets by popularity bucket."""
    estimators = {name: preset(name) for name in args.presets}
    candidates.compare_models(
        spark, args.data_dir, estimators, args.list_size, args.holdout_days
    ).show(100)


def _build_ranking_dataset(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a saved model's candidates with features and labels."""
    ranking.build_ranking_dataset(
        spark,
        args.data_dir,
        args.model_path,
        args.model_type,
        args.output,
        _build_ranking_setup(args),
    )


def _train_ranker(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit and save a ranker, and measure recall before and after reranking."""
    result = ranking.train_ranker(
        spark,
        args.data_dir,
        args.model_path,
        args.model_type,
        args.run_name,
        args.output,
        dataset_path=args.dataset,
        setup=_build_ranking_setup(args),
        boosting=Boosting(**dict(args.set)),
    )
    print(json.dumps(result.record, indent=2))


def _recommend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write recommendations for the requested users from a saved model and an optional ranker."""
    serving.serve_requested_users(
        spark,
        args.data_dir,
        args.model_path,
        args.model_type,
        args.output,
        ranker_path=args.ranker,
        n=args.list_size,
        vector_width=args.vector_width,
        search_recall=args.search_recall,
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table up to date as clickstream files arrive."""
    start_job, static_tables = _STREAMS[args.table]
    sources = [
        read_event_stream(spark, args.data_dir),
        *(read_table(spark, args.data_dir, name) for name in static_tables),
    ]
    start_job(*sources, args.output, args.interval).query.awaitTermination()


def _run_analysis(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the result of a built-in analysis and show its first rows."""
    write_output(args.query(spark, args.data_dir), args.output).show()


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """Resolve ``MODULE.FUNCTION`` to a function in ``clickweave.queries``."""
    try:
        return pkgutil.resolve_name(f"clickweave.queries.{name}")
    except (AttributeError, ValueError):
        raise argparse.ArgumentTypeError(
            f"there is no analysis called {name!r}"
        ) from None


def _build_ranking_setup(args: argparse.Namespace) -> ranking.RankingSetup:
    return ranking.RankingSetup(
        leak_free=args.leak_free,
        sample_events=args.sample_events or None,
        n=args.list_size,
        holdout_days=args.holdout_days,
        vector_width=args.vector_width,
    )


def _parse_setting(text: str) -> tuple[str, Any]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _parse_setting_choices(text: str) -> tuple[str, list[Any]]:
    """Parse ``NAME=VALUE,VALUE,...``, decoding each value with ``_parse_setting``."""
    name = _parse_setting(text)[0]
    return name, [
        _parse_setting(f"{name}={value}")[1]
        for value in text.partition("=")[2].split(",")
    ]


_OPTIONS = {
    "data-dir": {"required": True, "help": "folder with the input tables"},
    "output": {"required": True, "help": "where the job stores its results"},
    "run-name": {
        "required": True,
        "help": "name under which the run's outputs are stored",
    },
    "preset": {"required": True, "choices": list(PRESETS)},
    "presets": {
        "nargs": "+",
        "choices": list(PRESETS),
        "default": ["als", "tfidf", "bpr"],
    },
    "set": {
        "action": "append",
        "type": _parse_setting,
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "override a setting",
    },
    "start-from": {"help": "exported vectors of an earlier run to continue from"},
    "resumable": {
        "action": "store_true",
        "help": "save every epoch, and go on after the last one that is saved",
    },
    "vary": {
        "action": "append",
        "type": _parse_setting_choices,
        "required": True,
        "metavar": "NAME=A,B",
        "help": "values to try",
    },
    "vectors": {"required": True, "help": "exported vectors of an earlier run"},
    "model-path": {"required": True, "help": "the saved first stage"},
    "model-type": {"required": True, "choices": [*PRESETS, VECTORS]},
    "vector-width": {
        "type": int,
        "default": VECTOR_WIDTH,
        "help": "width of exported vectors",
    },
    "dataset": {"help": "ranking dataset to reuse, or to create if it does not exist"},
    "ranker": {"help": "a saved ranker"},
    "leak-free": {
        "action": "store_true",
        "help": "keep the holdout out of features and labels",
    },
    "sample-events": {
        "type": int,
        "default": RANKER_SAMPLE_EVENTS,
        "help": "events drawn to pick users; 0 takes all",
    },
    "holdout-days": {"type": int, "default": HOLDOUT_DAYS},
    "list-size": {"type": int, "default": LIST_SIZE},
    "search-recall": {
        "type": float,
        "default": 1.0,
        "help": "below 1, search vectors approximately",
    },
    "query": {
        "required": True,
        "type": _resolve_query,
        "help": "such as preparation.truth_funnel",
    },
    "table": {"required": True, "choices": list(_STREAMS)},
    "interval": {"help": "keep running with this trigger interval, such as '1 minute'"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clickweave", description="Two-stage recommendation from clickstreams."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, argparse.Namespace], None],
        *options: str,
    ) -> None:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option in ("data-dir", *options):
            command.add_argument(f"--{option}", **_OPTIONS[option])

    fit_options = ("preset", "run-name", "output", "set", "start-from", "resumable")
    update_options = ("vectors", "vector-width", "run-name", "output")
    eval_options = ("holdout-days", "list-size")
    first_stage_options = ("model-path", "model-type", "vector-width")
    ranker_data_options = (
        *first_stage_options,
        "leak-free",
        "sample-events",
        *eval_options,
    )
    add_command("profile", _profile_tables)
    add_command("prepare-split", _prepare_split, "output", "holdout-days")
    add_command("train-candidates", _train_candidates, *fit_options, *eval_options)
    add_command("fit", _fit_serving_model, *fit_options)
    add_command(
        "tune",
        _tune_hyperparameters,
        "preset",
        "run-name",
        "output",
        "set",
        "vary",
        *eval_options,
    )
    add_command("fold-in", _fold_in_users, *update_options, "list-size")
    add_command("advance", _train_softmax_epoch, *update_options, "set")
    add_command("train-resumably", _train_resumably, *update_options, "set")
    add_command("compare-models", _compare_models, "presets", *eval_options)
    add_command(
        "build-ranking-dataset", _build_ranking_dataset, "output", *ranker_data_options
    )
    add_command(
        "train-ranker",
        _train_ranker,
        "run-name",
        "output",
        "dataset",
        "set",
        *ranker_data_options,
    )
    add_command(
        "recommend",
        _recommend,
        "output",
        "ranker",
        "list-size",
        "search-recall",
        *first_stage_options,
    )
    add_command("stream", _run_stream, "table", "output", "interval")
    add_command("analyse", _run_analysis, "query", "output")
    return parser
