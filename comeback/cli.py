"""Run any job from the command line: ``python -m comeback JOB --input DIR --output DIR``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from comeback.modeling.boosting import DEFAULT_BOOSTING, BoostingSettings
from comeback.modeling.selection import DEFAULT_THRESHOLDS, SelectionMode, Thresholds
from comeback.modeling.splits import FOLDS
from comeback.modeling.tuning import DEFAULT_STAGES, load_settings
from comeback.plans import (
    activity,
    cross_log,
    end_to_end,
    estimates,
    evaluation,
    experiments,
    grid_search,
    habits,
    incremental,
    ingestion,
    inspection,
    matrices,
    selection,
    serving,
    signups,
    snapshots,
    stored_families,
    training,
)
from comeback.sources.tables import FILE_FORMATS, file_writer
from comeback.streaming import backfills
from comeback.timeline import Timeline

Job = Callable[..., DataFrame]

JOB_MODULES = (
    end_to_end,
    ingestion,
    snapshots,
    signups,
    habits,
    activity,
    cross_log,
    matrices,
    stored_families,
    estimates,
    incremental,
    selection,
    training,
    serving,
    experiments,
    grid_search,
    inspection,
    evaluation,
    backfills,
)


def find_jobs() -> dict[str, Job]:
    """Find the public functions that take ``(spark, data_dir, ...)`` and return a DataFrame."""

    def is_job(function: Job) -> bool:
        signature = inspect.signature(function, eval_str=True)
        leading_params = list(signature.parameters)[:2]
        return (
            leading_params == ["spark", "data_dir"]
            and signature.return_annotation is DataFrame
        )

    return {
        name: function
        for module in JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and is_job(function)
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="comeback", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in find_jobs().items():
        doc = inspect.getdoc(job).replace("``", "").replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _add_arguments(subparser, job)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, then save its result or print the first rows."""
    builders: dict[str, Callable[[], Any]] = {
        "timeline": lambda: Timeline(tuple(args.end_days), args.label_days),
        "thresholds": lambda: _build_thresholds(args),
        "settings": lambda: _build_boosting_settings(spark, args),
        "options": lambda: _build_training_options(spark, args),
        "stages": lambda: args.stages or DEFAULT_STAGES,
    }
    job_kwargs = {
        name: builders[name]() if name in builders else getattr(args, name)
        for name in inspect.signature(args.job).parameters
        if name in builders or name in args
    }
    result_df = args.job(spark, **job_kwargs)
    if args.save:
        file_writer(result_df, args.save_format).save(args.save)
    else:
        result_df.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("comeback").setLevel(logging.INFO)
    run(
        SparkSession.builder.appName(f"comeback {args.job.__name__}").getOrCreate(),
        args,
    )


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    add = parser.add_argument
    add("--input", dest="data_dir", required=True, help="folder of the input tables")
    if "output_dir" in parameters:
        add(
            "--output",
            dest="output_dir",
            required=True,
            help="folder to write to and resume from",
        )
    add(
        "--save",
        metavar="DIR",
        help="new folder for the returned rows, instead of printing them",
    )
    add("--save-format", choices=FILE_FORMATS, default="parquet")
    if "timeline" in parameters:
        timeline = parameters["timeline"].default
        add(
            "--end-days",
            type=int,
            nargs="+",
            default=timeline.end_days,
            help="where snapshots end",
        )
        add(
            "--label-days",
            type=int,
            default=timeline.label_days,
            help="length of the label window",
        )
    if "thresholds" in parameters or "options" in parameters:
        add("--min-importance", type=int, default=DEFAULT_THRESHOLDS.min_importance)
        add("--min-correlation", type=float, default=DEFAULT_THRESHOLDS.min_correlation)
        add("--max-p-value", type=float, default=DEFAULT_THRESHOLDS.max_p_value)
    if "settings" in parameters or "options" in parameters:
        add(
            "--settings-from",
            metavar="DIR",
            help="start from the winner of a stored search",
        )
        add("--max-rounds", type=int, help="most trees per model")
        add(
            "--max-bins",
            type=int,
            help="most ranges that a feature's values are cut into",
        )
        add(
            "--learning-rate",
            type=float,
            help="share of its Newton step that a tree takes",
        )
        add("--row-fraction", type=float, help="chance that a bag holds a row")
        add(
            "--bagging-freq",
            type=int,
            help="rounds per bag of rows; 0: every tree sees all",
        )
        add(
            "--patience",
            type=int,
            help="stop after this many trees without a better AUC",
        )
    if "stages" in parameters or "options" in parameters:
        example = json.dumps(DEFAULT_STAGES[1:3])
        add(
            "--stages",
            type=json.loads,
            help=f"the search's candidates by stage, as in {example}",
        )
    if "grid" in parameters:
        grid = parameters["grid"].default
        add(
            "--grid", type=json.loads, default=grid, help=f"default: {json.dumps(grid)}"
        )
    if "learning_rates" in parameters:
        add(
            "--learning-rates",
            type=float,
            nargs="+",
            default=parameters["learning_rates"].default,
        )
    if "options" in parameters:
        modes = [mode.name.lower() for mode in SelectionMode]
        add(
            "--selection",
            choices=modes,
            default="all",
            help="how to choose the features",
        )
        add("--tune", action="store_true", help="search for better settings first")
        add("--folds", type=int, default=FOLDS)
        add(
            "--split-by-user",
            action="store_true",
            help="keep each user's rows in one set",
        )
        add("--save-models", action="store_true")
    if "run_dir" in parameters:
        add(
            "--run",
            dest="run_dir",
            required=True,
            help="output folder of a run that saved models",
        )
    if "days" in parameters:
        add(
            "--days",
            type=int,
            nargs="+",
            default=parameters["days"].default,
            help="days to score",
        )
    if "state_partitions" in parameters:
        add(
            "--state-partitions",
            type=int,
            help="partitions of the state, fixed at the first run",
        )
    if "buckets" in parameters:
        add(
            "--buckets",
            type=int,
            help="files per stored family; another number rebuilds them all",
        )
    if "file_format" in parameters:
        add("--file-format", choices=FILE_FORMATS, default="parquet")
    if "catalog_dir" in parameters:
        add(
            "--catalog",
            dest="catalog_dir",
            help="folder of the feature catalog, if not the input",
        )
    for name, parameter in parameters.items():
        flag = "--" + name.replace("_", "-")
        default = parameter.default
        if default is False:
            add(flag, action="store_true")
        elif isinstance(default, (int, date)):
            parse = date.fromisoformat if isinstance(default, date) else int
            add(flag, type=parse, default=default, help=f"default: {default}")


def _build_thresholds(args: argparse.Namespace) -> Thresholds:
    return Thresholds(args.min_importance, args.min_correlation, args.max_p_value)


def _build_boosting_settings(
    spark: SparkSession, args: argparse.Namespace
) -> BoostingSettings:
    settings_param = inspect.signature(args.job).parameters.get("settings")
    base = settings_param.default if settings_param else DEFAULT_BOOSTING
    if args.settings_from:
        base = load_settings(spark, args.settings_from)
    names = (
        "max_rounds",
        "max_bins",
        "patience",
        "learning_rate",
        "row_fraction",
        "bagging_freq",
    )
    overrides = {name: getattr(args, name) for name in names}
    return replace(
        base, **{name: value for name, value in overrides.items() if value is not None}
    )


def _build_training_options(
    spark: SparkSession, args: argparse.Namespace
) -> training.TrainingOptions:
    return training.TrainingOptions(
        selection_mode=SelectionMode[args.selection.upper()],
        thresholds=_build_thresholds(args),
        boosting=_build_boosting_settings(spark, args),
        tuning_stages=args.stages or (DEFAULT_STAGES if args.tune else ()),
        folds=args.folds,
        split_by_user=args.split_by_user,
        save_models=args.save_models,
    )
