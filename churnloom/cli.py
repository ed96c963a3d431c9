"""Command-line interface with one subcommand per scheduled job."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from churnloom.config import (
    DEFAULT_SEED,
    OPERATING_THRESHOLD,
    TRAINING_YEARS,
    ObservationWindow,
)
from churnloom.encoding.spec import MEMBER_SPEC, FeatureSpec
from churnloom.features import audits, enrolment
from churnloom.features.cohort import select_cohort
from churnloom.models.learners import DEFAULT_MODEL_TYPE, LEARNERS
from churnloom.models.search import MAX_SETTINGS, REFIT_METRICS
from churnloom.operators.sampling import FOLDS, TEST_SHARE
from churnloom.plans import incremental
from churnloom.plans.backtest import backtest
from churnloom.plans.feature_store import FeatureStore
from churnloom.plans.holdout import report_holdout
from churnloom.plans.review import review_runs
from churnloom.plans.scoring import score_cohort
from churnloom.plans.selection import select_model
from churnloom.plans.training import TrainingPlan, prepare_training_set, train
from churnloom.session import build_session
from churnloom.sources.folders import Folder
from churnloom.sources.keyed_files import write_tables
from churnloom.sources.normalized import (
    normalized_from_catalog,
    normalized_from_parquet,
)
from churnloom.sources.run_store import Run, RunStore
from churnloom.sources.scratch import stage_as_table
from churnloom.sources.warehouse import Warehouse
from churnloom.streaming.arrivals import FILES_PER_BATCH, LandingZone
from churnloom.streaming.live_tables import LIVE_TABLES
from churnloom.streaming.scoring import start_scoring_stream
from churnloom.streaming.sinks import AppendSink

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser

_MAX_DISPLAY_ROWS = 1000


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, reusing the active Spark session if there is one."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("churnloom").setLevel(logging.INFO)
    arguments.job(
        SparkSession.getActiveSession() or build_session(arguments.master), arguments
    )


def _run_audit(spark: SparkSession, arguments: Arguments) -> None:
    """Report the records that a feature build would drop or duplicate."""
    warehouse = _load_warehouse(spark, arguments)
    cohort_df = stage_as_table(
        select_cohort(warehouse, [ObservationWindow(*arguments.window)])
    )
    reports = {
        "broken_links": audits.broken_links(warehouse),
        "multiplied_members": audits.multiplied_members(warehouse, cohort_df),
        "cohort_funnel": enrolment.build_cohort_funnel(warehouse),
        "monthly_churn": enrolment.monthly_churn(warehouse),
    }
    write_tables(reports, Folder(spark, arguments.output))


def _features(spark: SparkSession, arguments: Arguments) -> None:
    """Build and save the feature table for one or more yearly windows."""
    store = FeatureStore(
        _load_warehouse(spark, arguments), Folder(spark, arguments.output)
    )
    windows = ObservationWindow(*arguments.window).yearly(arguments.years)
    features_df = (
        store.backfill(windows) if arguments.only_missing else store.rebuild(windows)
    )
    features_df.groupBy("window_stop").count().orderBy("window_stop").show(len(windows))


def _export_training_set(spark: SparkSession, arguments: Arguments) -> None:
    """Export the train and test sets as CSV without training a model."""
    folder = Folder(spark, arguments.output)
    prepare_training_set(
        _get_feature_source(spark, arguments),
        folder,
        _build_training_plan(spark, arguments),
    )


def _train(spark: SparkSession, arguments: Arguments) -> None:
    """Train, evaluate and save a model, and print its ID."""
    run = train(
        _get_feature_source(spark, arguments),
        _store(spark, arguments),
        _build_training_plan(spark, arguments),
    )
    print(run.model_id)


def _run_model_selection(spark: SparkSession, arguments: Arguments) -> None:
    """Compare model types on the archived features, save the best, and print its type and ID."""
    if unexpected_types := arguments.grids.keys() - set(arguments.model_types):
        raise SystemExit(
            f"There are grids for types that are not compared: {', '.join(sorted(unexpected_types))}"
        )
    grids = {
        model_type: arguments.grids.get(model_type, {})
        for model_type in arguments.model_types
    }
    features_df = _load_warehouse(spark, arguments).table("stored_features")
    selection = select_model(
        features_df,
        _store(spark, arguments),
        grids,
        _build_search_plan(spark, arguments),
    )
    print(selection.model_type, selection.model_id)


def _run_scoring(spark: SparkSession, arguments: Arguments) -> None:
    """Score a cohort with a saved model and print the run ID."""
    store = _store(spark, arguments)
    window = ObservationWindow(*arguments.window)
    model_key = (arguments.model_type, _resolve_model_id(store, arguments))
    result = score_cohort(
        _get_feature_source(spark, arguments),
        store,
        *model_key,
        window,
        arguments.run_date,
    )
    print(result.run.run_id)


def _evaluate_holdout(spark: SparkSession, arguments: Arguments) -> None:
    """Evaluate saved scoring runs against their labels. An omitted ID acts as a wildcard."""
    store = _store(spark, arguments)
    run_filter = _build_run(arguments)
    report_df = report_holdout(
        store, run_filter, arguments.threshold, arguments.skip_unfinished
    )
    report_df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _review_runs(spark: SparkSession, arguments: Arguments) -> None:
    """Reconcile the labels and scores of saved runs, and evaluate each at its model's threshold."""
    report_df = review_runs(
        _store(spark, arguments), _build_run(arguments), arguments.skip_unfinished
    )
    report_df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _run_backtest(spark: SparkSession, arguments: Arguments) -> None:
    """Train a model, then score and evaluate a later window. Rerunning resumes the backtest."""
    backtest(
        _get_feature_source(spark, arguments),
        Folder(spark, arguments.output),
        _build_training_plan(spark, arguments),
        ObservationWindow(*arguments.later_window),
        arguments.run_date,
    ).show(truncate=False)


def _update_claim_totals(spark: SparkSession, arguments: Arguments) -> None:
    """Add new claim loads to the stored monthly totals."""
    incremental.update_claim_totals(
        _load_warehouse(spark, arguments), Folder(spark, arguments.output)
    )


def _merge_training_rows(spark: SparkSession, arguments: Arguments) -> None:
    """Upsert new windows of archived features into the training table."""
    features_df = _load_warehouse(spark, arguments).table("stored_features")
    incremental.upsert_training_rows(features_df, Folder(spark, arguments.output))


def _run_stream(spark: SparkSession, arguments: Arguments) -> None:
    """Run a streaming query that updates a table as new files arrive."""
    landing_zone = LandingZone(arguments.arrivals, arguments.files_per_batch)
    warehouse = _load_warehouse(spark, arguments)
    folder = Folder(spark, arguments.output)
    LIVE_TABLES[arguments.table].start(
        warehouse, landing_zone, folder, arguments.every
    ).awaitTermination()


def _stream_scores(spark: SparkSession, arguments: Arguments) -> None:
    """Score a stream of feature files with a saved model."""
    store = _store(spark, arguments)
    model_key = (arguments.model_type, _resolve_model_id(store, arguments))
    threshold = (
        store.threshold_of(*model_key)
        if arguments.threshold is None
        else arguments.threshold
    )
    if threshold is None:
        raise SystemExit(f"Model {model_key[1]} has no threshold of its own")
    start_scoring_stream(
        LandingZone(arguments.arrivals, arguments.files_per_batch).stream(
            spark, "stored_features"
        ),
        store.model_files(*model_key),
        AppendSink(Folder(spark, arguments.output)),
        threshold,
        arguments.every,
    ).awaitTermination()


def _load_warehouse(spark: SparkSession, arguments: Arguments) -> Warehouse:
    if arguments.namespace:
        from_catalog = (
            normalized_from_catalog if arguments.normalized else Warehouse.from_catalog
        )
        return from_catalog(spark, arguments.namespace)
    from_parquet = (
        normalized_from_parquet if arguments.normalized else Warehouse.from_parquet
    )
    return from_parquet(spark, arguments.warehouse)


def _get_feature_source(
    spark: SparkSession, arguments: Arguments
) -> Warehouse | FeatureStore:
    warehouse = _load_warehouse(spark, arguments)
    return (
        FeatureStore(warehouse, Folder(spark, arguments.features))
        if arguments.features
        else warehouse
    )


def _store(spark: SparkSession, arguments: Arguments) -> RunStore:
    return RunStore(Folder(spark, arguments.models))


def _resolve_model_id(store: RunStore, arguments: Arguments) -> str:
    model_id = arguments.model_id or store.newest_model(arguments.model_type)
    if model_id is None:
        raise SystemExit(
            f"No {arguments.model_type} model is stored in {store.root.path}"
        )
    return model_id


def _build_run(arguments: Arguments) -> Run:
    return Run(
        arguments.model_type, arguments.model_id, arguments.run_date, arguments.run_id
    )


def _build_training_plan(spark: SparkSession, arguments: Arguments) -> TrainingPlan:
    return replace(
        _build_search_plan(spark, arguments),
        model_type=arguments.model_type,
        first_window=ObservationWindow(*arguments.window),
        years=arguments.years,
        grid=arguments.grid,
    )


def _build_search_plan(spark: SparkSession, arguments: Arguments) -> TrainingPlan:
    return TrainingPlan(
        seed=arguments.seed,
        spec=(
            FeatureSpec.load(Folder(spark, arguments.spec))
            if arguments.spec
            else MEMBER_SPEC
        ),
        max_settings=arguments.max_settings,
        test_share=arguments.test_share,
        folds=arguments.folds,
        refit_metric=arguments.refit_metric,
    )


def _build_parser() -> Parser:
    parser = Parser(prog="churnloom", description="Member-retention jobs on Spark.")
    parser.add_argument(
        "--master", help="a Spark master URL; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable[..., None], *option_groups: Callable[[Parser], None]
    ) -> Parser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command(
        "audit", _run_audit, _add_warehouse_args, _add_window_arg, _add_output_arg
    )

    features_parser = add_command(
        "features", _features, _add_warehouse_args, _add_window_arg, _add_output_arg
    )
    features_parser.add_argument("--years", type=int, default=1)
    features_parser.add_argument(
        "--only-missing", action="store_true", help="keep the stored windows"
    )

    add_command(
        "training-set",
        _export_training_set,
        _add_warehouse_args,
        _add_window_arg,
        _add_feature_store_arg,
        _add_output_arg,
        _add_training_args,
    )
    add_command(
        "train",
        _train,
        _add_warehouse_args,
        _add_window_arg,
        _add_feature_store_arg,
        _add_models_arg,
        _add_training_args,
    )

    select_parser = add_command(
        "select",
        _run_model_selection,
        _add_warehouse_args,
        _add_models_arg,
        _add_search_args,
    )
    select_parser.add_argument(
        "--model-types", nargs="+", choices=LEARNERS, default=list(LEARNERS)
    )
    select_parser.add_argument(
        "--grids",
        type=json.loads,
        default={},
        help="JSON with a grid per type, or null for its whole grid; by default only its usual setting",
    )

    score_parser = add_command(
        "score",
        _run_scoring,
        _add_warehouse_args,
        _add_window_arg,
        _add_feature_store_arg,
        _add_models_arg,
        _add_stored_model_args,
    )
    score_parser.add_argument(
        "--run-date", type=date.fromisoformat, default=date.today()
    )

    add_command(
        "holdout", _evaluate_holdout, _add_models_arg, _add_run_args, _add_threshold_arg
    )
    add_command("review", _review_runs, _add_models_arg, _add_run_args)

    backtest_parser = add_command(
        "backtest",
        _run_backtest,
        _add_warehouse_args,
        _add_window_arg,
        _add_feature_store_arg,
        _add_output_arg,
        _add_training_args,
    )
    _add_window_arg(backtest_parser, "--later-window")
    backtest_parser.add_argument("--run-date", type=date.fromisoformat, required=True)

    add_command(
        "claim-totals", _update_claim_totals, _add_warehouse_args, _add_output_arg
    )
    add_command(
        "training-rows", _merge_training_rows, _add_warehouse_args, _add_output_arg
    )
    add_command(
        "stream", _run_stream, _add_warehouse_args, _add_streaming_args, _add_output_arg
    ).add_argument("table", choices=LIVE_TABLES)
    add_command(
        "stream-scores",
        _stream_scores,
        _add_models_arg,
        _add_stored_model_args,
        _add_streaming_args,
        _add_output_arg,
        _add_threshold_arg,
    )
    return parser


def _add_warehouse_args(parser: Parser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--warehouse", help="the folder that holds the tables as Parquet"
    )
    source_group.add_argument(
        "--namespace", help="the catalog namespace that holds the tables"
    )
    parser.add_argument(
        "--normalized",
        action="store_true",
        help="lookups and bridges are separate tables",
    )


def _add_window_arg(parser: Parser, option: str = "--window") -> None:
    parser.add_argument(
        option,
        required=True,
        nargs=2,
        type=date.fromisoformat,
        metavar=("START", "STOP"),
    )


def _add_output_arg(parser: Parser) -> None:
    parser.add_argument("--output", required=True, help="the folder to write to")


def _add_feature_store_arg(parser: Parser) -> None:
    parser.add_argument(
        "--features", help="a stored feature table to reuse and fill in"
    )


def _add_models_arg(parser: Parser) -> None:
    parser.add_argument(
        "--models", required=True, help="the root folder of models and their runs"
    )


def _add_stored_model_args(parser: Parser) -> None:
    parser.add_argument("--model-type", choices=LEARNERS, default=DEFAULT_MODEL_TYPE)
    parser.add_argument("--model-id", help="by default the newest of its type")


def _add_training_args(parser: Parser) -> None:
    parser.add_argument("--model-type", choices=LEARNERS, default=DEFAULT_MODEL_TYPE)
    parser.add_argument("--years", type=int, default=TRAINING_YEARS)
    parser.add_argument(
        "--grid",
        type=json.loads,
        help='such as {"max_depth": [2, 3]}, in place of the usual one',
    )
    _add_search_args(parser)


def _add_search_args(parser: Parser) -> None:
    parser.add_argument("--test-share", type=float, default=TEST_SHARE)
    parser.add_argument("--folds", type=int, default=FOLDS)
    parser.add_argument(
        "--refit-metric", choices=REFIT_METRICS, default=REFIT_METRICS[0]
    )
    parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    parser.add_argument("--max-settings", type=int, default=MAX_SETTINGS)
    parser.add_argument(
        "--spec", help="a feature spec as a CSV file with the columns name and type"
    )


def _add_run_args(parser: Parser) -> None:
    parser.add_argument("--model-type", choices=LEARNERS)
    parser.add_argument("--model-id")
    parser.add_argument("--run-date", type=date.fromisoformat)
    parser.add_argument("--run-id")
    parser.add_argument(
        "--skip-unfinished",
        action="store_true",
        help="by default such a run is refused",
    )


def _add_threshold_arg(parser: Parser) -> None:
    def threshold(value: str) -> float | None:
        return None if value == "model" else float(value)

    help_text = "a score, or 'model' for the one stored with the model"
    parser.add_argument(
        "--threshold", type=threshold, default=OPERATING_THRESHOLD, help=help_text
    )


def _add_streaming_args(parser: Parser) -> None:
    parser.add_argument(
        "--arrivals", required=True, help="the folder in which new files land"
    )
    parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    parser.add_argument(
        "--every", help="such as '5 minutes'; by default stop once caught up"
    )
