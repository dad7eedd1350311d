"""The command line: ``python -m hazardloom <command>``, on its own or under ``spark-submit``."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence
from dataclasses import replace
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from hazardloom import __version__
from hazardloom.errors import HazardloomError
from hazardloom.jobs.enhance import enhance_export
from hazardloom.jobs.genome_wide import run_genome_wide_study
from hazardloom.jobs.own_tables import train_from_files
from hazardloom.jobs.prepare import SplitSettings, prepare_split_tables
from hazardloom.jobs.reports import (
    MODEL_NAMES,
    write_model_summary,
    write_study_report,
    write_survival_report,
)
from hazardloom.jobs.settings import StudySettings
from hazardloom.jobs.stages import STAGE_NAMES, run_stages
from hazardloom.jobs.training import run_study, train_from_split_tables
from hazardloom.models.cox_search import SearchSettings
from hazardloom.models.neural import NetworkGrid
from hazardloom.operators.kaplan_meier import summarize_curves
from hazardloom.operators.screening import FeatureRule
from hazardloom.plans.scratch import create_small_table
from hazardloom.session import get_session

_MAX_DISPLAY_ROWS = 30
_MAX_DISPLAY_COLUMNS = 6
_STRING_SETTINGS = (
    "clinical_separator",
    "patient_column",
    "time_column",
    "status_column",
    "stratify",
    "gene_column",
    "comment",
)


def _get_study_arguments(
    options: argparse.Namespace,
) -> tuple[str, str, str, SplitSettings]:
    settings = SplitSettings(
        test_size=options.test_size,
        max_features=options.max_features or None,
        seed=options.seed,
        primary_tumor_only=not options.all_sample_types,
        keep_columns=options.keep_columns,
        **{name: getattr(options, name) or None for name in _STRING_SETTINGS},
    )
    output = options.output or f"output/{PurePosixPath(options.clinical).parent.name}"
    return options.clinical, options.expression, output, settings


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a whole study: split tables, three risk models and their summary."""
    summary = run_study(spark, *_get_study_arguments(options))
    return summary.select(
        "model",
        "selected_penalizer",
        "selected_features",
        "train_c_index",
        "test_c_index",
    )


def _prepare(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store the merged, train and test tables of a study."""
    return (
        prepare_split_tables(spark, *_get_study_arguments(options))
        .merged.frame.groupBy("subset")
        .count()
    )


def _build_search_settings(options: argparse.Namespace) -> SearchSettings | NetworkGrid:
    grids = {
        name: getattr(options, name)
        for name in ("penalizers", "fine_penalizers")
        if getattr(options, name)
    }
    if grids and options.model == "deep":
        raise ValueError(
            "A network has no penalizers; give its grid in a settings file."
        )
    return replace(
        getattr(StudySettings(()), options.model), one_se=not options.no_one_se, **grids
    )


def _train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Tune and fit one model on stored split tables."""
    return train_from_split_tables(
        spark, options.output, _build_search_settings(options)
    ).tables["summary"]


def _fit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Tune and fit one model on your own train and test CSV files."""
    paths = options.train, options.test, options.output
    return train_from_files(
        spark, *paths, _build_search_settings(options), sort_by=options.sort_by
    ).tables["summary"]


def _wide(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Split, fit and score one table with a row per sample and any number of gene columns."""
    chosen = {
        name: getattr(options, name)
        for name in ("penalizer", "l1_ratio", "test_size", "seed", "key", "exclude")
    }
    rule = FeatureRule(max_features=options.max_features or None)
    study = run_genome_wide_study(
        spark, options.table, options.output, rule=rule, **chosen
    )
    if study.reason:
        raise HazardloomError(study.reason)
    return study.trained.tables["summary"]


def _summary(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Stack the summaries of the trained models."""
    return write_model_summary(spark, options.output)


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compare the trained models by their scored test tables."""
    return write_study_report(spark, options.output, options.model, options.top_n)


def _stages(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Bring the studies of a settings file up to date, skipping finished stages."""
    runs = run_stages(spark, options.settings, options.stage)
    return create_small_table(
        spark, runs, "dataset string, stage string, reused boolean"
    )


def _curves(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write Kaplan-Meier curves for any table, with a log-rank test if they are drawn by group or score."""
    columns = {
        name: getattr(options, name)
        for name in ("duration", "event", "score", "group", "separator")
    }
    report = write_survival_report(
        spark, options.table, options.output, arms=tuple(options.arms), **columns
    )
    return report.tests or summarize_curves(report.curves)


def _enhance(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge coded clinical covariates onto a survival export."""
    return enhance_export(
        spark, options.clinical, options.survival, options.output
    ).missing_rates


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hazardloom", description="Survival analysis on Apache Spark."
    )
    parser.add_argument("--version", action="version", version=__version__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action, *paths: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        for path in paths:
            added.add_argument(f"--{path}", required=True, metavar="PATH")
        return added

    defaults = SplitSettings()
    for study in (
        command(_run, "clinical", "expression"),
        command(_prepare, "clinical", "expression"),
    ):
        study.add_argument(
            "--output",
            metavar="PATH",
            help="default: output/<folder of the clinical file>",
        )
        study.add_argument("--test-size", type=float, default=defaults.test_size)
        study.add_argument(
            "--max-features",
            type=int,
            default=defaults.max_features,
            help="0 keeps everything",
        )
        study.add_argument("--seed", type=int, default=defaults.seed)
        for name in _STRING_SETTINGS:
            study.add_argument(
                f"--{name.replace('_', '-')}", default=getattr(defaults, name)
            )
        study.add_argument(
            "--keep-columns",
            action="store_true",
            help="let further columns compete with the genes",
        )
        study.add_argument(
            "--all-sample-types",
            action="store_true",
            help="admit more than primary tumours",
        )

    wide = command(_wide, "table", "output")
    wide.add_argument("--penalizer", type=float, default=3.0)
    wide.add_argument("--l1-ratio", type=float, default=0.0, help="1 gives a LASSO fit")
    wide.add_argument("--test-size", type=float, default=defaults.test_size)
    wide.add_argument(
        "--max-features",
        type=int,
        default=defaults.max_features,
        help="0 fits on all usable genes",
    )
    wide.add_argument("--seed", type=int, default=defaults.seed)
    wide.add_argument("--key", metavar="COLUMN", help="identifies a sample")
    wide.add_argument(
        "--exclude",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="numbers that are no genes",
    )

    fit = command(_fit, "train", "test", "output")
    fit.add_argument(
        "--sort-by", default="p_value", metavar="COLUMN", help="orders the top effects"
    )
    for search in (command(_train, "output"), fit):
        search.add_argument("model", choices=MODEL_NAMES)
        search.add_argument(
            "--penalizers", type=float, nargs="+", help="the coarse grid"
        )
        search.add_argument(
            "--fine-penalizers",
            type=float,
            nargs="+",
            help="instead of steps around the best",
        )
        search.add_argument(
            "--no-one-se",
            action="store_true",
            help="choose the best mean, not the simplest near it",
        )
    command(_summary, "output")
    report = command(_report, "output")
    report.add_argument("--model", choices=MODEL_NAMES)
    report.add_argument("--top-n", type=int, default=12)
    command(_stages, "settings").add_argument("--stage", choices=STAGE_NAMES)
    curves = command(_curves, "table", "output")
    curves.add_argument("--duration", default="duration", metavar="COLUMN")
    curves.add_argument("--event", default="event", metavar="COLUMN")
    curves.add_argument("--score", metavar="COLUMN")
    curves.add_argument("--group", metavar="COLUMN")
    curves.add_argument("--separator")
    curves.add_argument(
        "--arms", nargs=2, default=["low", "high"], help="the two groups to test"
    )
    command(_enhance, "clinical", "survival", "output")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    try:
        result = options.action(get_session(), options)
    except (HazardloomError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    result.show(
        _MAX_DISPLAY_ROWS,
        truncate=False,
        vertical=len(result.columns) > _MAX_DISPLAY_COLUMNS,
    )
    return 0
