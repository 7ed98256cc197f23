"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tepalkit.errors import InputError
from tepalkit.models import GAUSSIAN_BAYES, LEARNERS, Learner
from tepalkit.operators.field_data import READING_IDS
from tepalkit.operators.metrics import METRICS
from tepalkit.operators.splitting import BY_ID, SPLIT_RULES, Split
from tepalkit.plans.current_predictions import upsert_job
from tepalkit.plans.deployment import retraining_job, scoring_job, training_job
from tepalkit.plans.feedback import feedback_job
from tepalkit.plans.ingest import load_job
from tepalkit.plans.preparation import (
    INPUT_FORMATS,
    TuningConfig,
    SourceConfig,
    preparation_job,
    validation_job,
)
from tepalkit.plans.registry import registration_job
from tepalkit.plans.saved_results import (
    ensemble_job,
    export_job,
    publish_job,
    report_job,
)
from tepalkit.plans.sensitivity import SWEPT_PARAMS, sensitivity_job
from tepalkit.plans.step_search import logistic_search_job
from tepalkit.plans.training import comparison_job, cross_validation_job, tuned_job
from tepalkit.plans.upload_training import upload_training_job
from tepalkit.queries import get_query_catalogue
from tepalkit.streaming.ingest import ingest_uploads
from tepalkit.streaming.late_labels import track_confusion
from tepalkit.streaming.learning import update_bayes
from tepalkit.streaming.monitoring import check_daily_ranges, track_run_metrics
from tepalkit.streaming.runner import TriggerConfig
from tepalkit.streaming.scoring import score_readings
from tepalkit.task import FLOWERS, Task
from tepalkit.tuning.step_search import (
    DEFAULT_L1_STEPS,
    DEFAULT_SOLVER,
    MAX_L1_STEPS,
    TRIAL_SETTINGS,
)

ALL_LEARNERS = {**LEARNERS, GAUSSIAN_BAYES.name: GAUSSIAN_BAYES}
SHOWN_ROWS = 50


def run_query(
    spark: SparkSession, name: str, tables_path: str, save_to: str | None = None
) -> DataFrame:
    """Run a built-in query on a directory of tables."""
    result_df = get_query_catalogue()[name](spark, tables_path)
    if save_to is None:
        return result_df
    result_df.write.parquet(save_to)
    return spark.read.parquet(save_to)


@dataclass(frozen=True)
class JobCommand:
    """CLI subcommand for a job. ``*_path`` parameters are positional; the rest are defined in ``ARGUMENTS``."""

    job: Callable
    shows_result: bool = True


COMMANDS = {
    "load-csv": JobCommand(load_job),
    "validate": JobCommand(validation_job),
    "prepare": JobCommand(preparation_job),
    "tune": JobCommand(tuned_job, shows_result=False),
    "cross-validate": JobCommand(cross_validation_job),
    "step-search": JobCommand(logistic_search_job),
    "tune-uploads": JobCommand(upload_training_job),
    "sensitivity": JobCommand(sensitivity_job),
    "compare": JobCommand(comparison_job),
    "train": JobCommand(training_job, shows_result=False),
    "score": JobCommand(scoring_job),
    "retrain": JobCommand(retraining_job),
    "feedback": JobCommand(feedback_job),
    "upsert": JobCommand(upsert_job),
    "register": JobCommand(registration_job),
    "report": JobCommand(report_job),
    "ensemble": JobCommand(ensemble_job),
    "publish-results": JobCommand(publish_job),
    "export-results": JobCommand(export_job),
    "stream-csv": JobCommand(ingest_uploads),
    "stream-score": JobCommand(score_readings),
    "stream-metrics": JobCommand(track_run_metrics),
    "stream-bayes": JobCommand(update_bayes),
    "stream-ranges": JobCommand(check_daily_ranges),
    "stream-confusion": JobCommand(track_confusion),
    "query": JobCommand(run_query),
}


def _parse_learner(name: str) -> Learner:
    if name not in ALL_LEARNERS:
        raise ArgumentTypeError(f"choose from {', '.join(ALL_LEARNERS)}")
    return ALL_LEARNERS[name]


def _parse_column_names(text: str) -> tuple[str, ...]:
    return tuple(text.split(","))


_COLUMN_OPTIONS = {
    "--features": {
        "type": _parse_column_names,
        "default": FLOWERS.features,
        "help": "comma-separated numeric columns",
    },
    "--target": {"default": FLOWERS.target, "help": "the class column"},
}
_SOURCE_OPTIONS = {
    **_COLUMN_OPTIONS,
    "--key": {
        "default": FLOWERS.key,
        "help": "the id column, by default %(default)s; '' if there is none",
    },
    "--key-type": {"default": "bigint", "help": "the SQL type of the id column in CSV"},
    "--format": {
        "choices": INPUT_FORMATS,
        "default": "csv",
        "help": "csv-inferred infers the column types",
    },
    "--multi-line": {
        "action": "store_true",
        "help": "let quoted CSV values span lines; a file is then one task",
    },
}

# Maps each job parameter to its CLI arguments.
ARGUMENTS = {
    "learner": {"learner": {"type": _parse_learner, "help": ", ".join(ALL_LEARNERS)}},
    "name": {
        "name": {
            "choices": list(get_query_catalogue()),
            "metavar": "name",
            "help": "one of: %(choices)s",
        }
    },
    "task": _COLUMN_OPTIONS,
    "source": _SOURCE_OPTIONS,
    "setup": {
        **_SOURCE_OPTIONS,
        "--split": {
            "choices": SPLIT_RULES,
            "help": "by default id, or random without an id column",
        },
        "--train-tenths": {
            "type": int,
            "default": BY_ID.train_tenths,
            "help": "tenths of the rows to train on",
        },
        "--folds": {"type": int, "default": BY_ID.folds},
        "--seed": {
            "type": int,
            "default": BY_ID.seed,
            "help": "of the random split and the split by content",
        },
        "--scale-on-train": {
            "action": "store_true",
            "help": "keep TEST rows out of the scaling statistics",
        },
    },
    "pace": {
        "--interval": {
            "help": "keep watching, e.g. '1 minute'; by default stop when caught up"
        },
        "--files-per-batch": {"type": int},
    },
    "learners": {
        "--learners": {
            "type": _parse_learner,
            "nargs": "+",
            "default": list(LEARNERS.values()),
        }
    },
    "grid": {
        "--grid": {
            "type": json.loads,
            "help": "candidates as JSON, e.g. '{\"max_depth\": [3, 6]}'",
        }
    },
    "settings": {
        "--settings": {
            "type": json.loads,
            "help": "as JSON, e.g. '{\"reg_param\": 0.01}'",
        }
    },
    "varied": {
        "--varied": {
            "type": json.loads,
            "default": SWEPT_PARAMS,
            "help": "a grid per learner, as JSON",
        }
    },
    "metric": {"--metric": {"choices": METRICS, "default": "f1"}},
    "l1_steps": {
        "--l1-steps": {
            "type": int,
            "default": DEFAULT_L1_STEPS,
            "help": f"limit of phase 2, at most {MAX_L1_STEPS}",
        }
    },
    "solver": {
        "--solver": {
            "choices": list(TRIAL_SETTINGS),
            "default": DEFAULT_SOLVER,
            "help": "l-bfgs fits trials afresh",
        }
    },
    "study_id": {
        "--study-id": {
            "type": int,
            "default": 1,
            "help": "groups the runs that are compared",
        }
    },
    "smoothing": {"--smoothing": {"type": float, "default": 1.0}},
    "keep_unscorable": {
        "--keep-unscorable": {
            "action": "store_true",
            "help": "keep incomplete rows, with nulls",
        }
    },
    "ids": {
        "--ids": {
            "type": _parse_column_names,
            "default": READING_IDS,
            "help": "comma-separated columns that identify a row",
        }
    },
    "save_to": {
        "--save-to": {"help": "a new folder to write the result to, as Parquet"}
    },
}


def _build_source(options: Namespace) -> SourceConfig:
    task = Task(options.features, options.target, options.key or None)
    return SourceConfig(task, options.format, options.key_type, options.multi_line)


def _build_setup(options: Namespace) -> TuningConfig:
    rule = options.split or ("id" if options.key else "random")
    split = Split(rule, options.train_tenths, options.folds, options.seed)
    return TuningConfig(
        **vars(_build_source(options)),
        split=split,
        scale_on_train=options.scale_on_train,
    )


# Builders for job parameters that combine multiple CLI options.
_ARGUMENT_BUILDERS = {
    "task": lambda options: Task(options.features, options.target),
    "source": _build_source,
    "setup": _build_setup,
    "pace": lambda options: TriggerConfig(options.interval, options.files_per_batch),
}


def _get_cli_parameters(job: Callable) -> list[str]:
    return [
        name
        for name in inspect.signature(job).parameters
        if name in ARGUMENTS or name.endswith("_path")
    ]


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tepalkit", description="Supervised classification of tables on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command.job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _get_cli_parameters(command.job):
            for argument, kwargs in ARGUMENTS.get(parameter, {parameter: {}}).items():
                subparser.add_argument(argument, **kwargs)
    return parser


def _run(options: Namespace) -> None:
    command = COMMANDS[options.command]
    job_kwargs = {
        name: (
            _ARGUMENT_BUILDERS[name](options)
            if name in _ARGUMENT_BUILDERS
            else getattr(options, name)
        )
        for name in _get_cli_parameters(command.job)
    }
    spark = SparkSession.builder.appName(f"tepalkit {options.command}").getOrCreate()
    result = command.job(spark, **job_kwargs)
    if command.shows_result:
        result.show(SHOWN_ROWS)


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tepalkit").setLevel(logging.INFO)
    try:
        _run(parser.parse_args(argv))
    except InputError as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")
