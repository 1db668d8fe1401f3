"""The command line: import data, train, predict, submit, or run any single job."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from functools import partial
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from lentigo.plans import (
    blending,
    categories,
    cleaning,
    epochs,
    evaluation,
    features,
    first_stage,
    images,
    ingest,
    own_tables,
    registry,
    sampling,
    scoring,
    second_stage,
    training,
)
from lentigo.schema import N_EPOCHS, N_FOLDS, N_SETS, PATTERNS, SEED, SPLIT_SEEDS
from lentigo.session import build_session
from lentigo.sources.outputs import OutputFolder
from lentigo.sources.tables import DATASETS
from lentigo.streaming import intake, live_scoring, medians, monitoring

JobRegistry = dict[str, Callable[..., DataFrame]]

_DATA_MODULES = (
    ingest,
    cleaning,
    categories,
    features,
    sampling,
    images,
    epochs,
    blending,
    evaluation,
    registry,
)
_STREAM_MODULES = (intake, medians, monitoring, live_scoring)
_JOB_MODULES = (
    *_DATA_MODULES,
    own_tables,
    first_stage,
    second_stage,
    training,
    scoring,
    *_STREAM_MODULES,
)


def find_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> JobRegistry:
    """Return the public functions whose only required parameters are ``spark`` and ``data_dir``, keyed by name."""

    def is_job(name: str, func: Callable) -> bool:
        required = [
            p.name
            for p in inspect.signature(func).parameters.values()
            if p.default is p.empty
        ]
        return not name.startswith("_") and required == ["spark", "data_dir"]

    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and is_job(name, member)
    }


def run_job(
    jobs: JobRegistry,
    spark: SparkSession,
    job: str,
    data_dir: str,
    output_dir: str | None,
    options: dict,
) -> None:
    """Run a job and write its output to ``result`` under ``output_dir``, or show it if no directory is given."""
    job_fn = jobs[job]
    if "output_dir" in inspect.signature(job_fn).parameters:
        options = options | {"output_dir": output_dir}
    result_df = job_fn(spark, data_dir, **options)
    if output_dir:
        OutputFolder(spark, output_dir).write("result", result_df)
    else:
        result_df.show()


def create_base_parser(program: str, description: str) -> argparse.ArgumentParser:
    """Create a parser for ``execute`` with the options common to all commands."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    return parser


def add_run_options(parser: argparse.ArgumentParser, jobs: JobRegistry) -> None:
    """Add the action and arguments needed to run any one of ``jobs``."""
    parser.set_defaults(action=partial(run_job, jobs))
    parser.add_argument("job", choices=jobs, metavar="job", help="one of: %(choices)s")
    parser.add_argument("--data-dir", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output-dir",
        help="where the job's outputs and result go; without it the result is shown",
    )
    parser.add_argument(
        "--options",
        type=json.loads,
        default={},
        help='keyword arguments as JSON: {"seed": 7}',
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand's options are passed to its ``action`` as keyword arguments."""
    parser = create_base_parser(__package__, __doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable, summary: str, needs_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the lesion tables"
        )
        if needs_output:
            subparser.add_argument(
                "--output-dir",
                required=True,
                help="folder for models, scores and reports",
            )
        return subparser

    import_cmd = add_command(
        "import",
        ingest.import_dataset,
        "make tables from metadata CSV and image files",
        False,
    )
    import_cmd.add_argument("--dataset", choices=DATASETS, required=True)
    import_cmd.add_argument("--metadata-csv", required=True)
    import_cmd.add_argument("--image-folder", required=True)
    import_cmd.add_argument(
        "--id-column",
        default="image_id",
        help="the CSV column that names each lesion's image",
    )
    import_cmd.add_argument(
        "--extension",
        default="png",
        help="of the image files; others than png are transcoded",
    )

    train_cmd = add_command(
        "train", training.two_stage_train, "train both stages for one pattern and split"
    )
    train_cmd.add_argument("--pattern", type=int, choices=PATTERNS, default=1)
    train_cmd.add_argument(
        "--seed", type=int, default=SEED, help="of the split and the samples"
    )

    predict_cmd = add_command(
        "predict",
        scoring.two_stage_predict,
        "score the test lesions and write the submission",
    )
    predict_cmd.add_argument(
        "--model-dir",
        required=True,
        help="a deployed model store or a training output folder",
    )

    submit_cmd = add_command(
        "submit",
        training.train_and_submit,
        "train both patterns on several splits, then predict",
    )
    submit_cmd.add_argument("--n-splits", type=int, default=len(SPLIT_SEEDS))
    submit_cmd.add_argument(
        "--no-train",
        dest="train",
        action="store_false",
        help="use the finished runs as they are",
    )

    for cmd in (train_cmd, submit_cmd):
        cmd.add_argument(
            "--rounds",
            type=int,
            help="boosting rounds; by default each family's own 350 or 400",
        )
        cmd.add_argument("--n-epochs", type=int, default=N_EPOCHS)
        cmd.add_argument("--n-folds", type=int, default=N_FOLDS)
        cmd.add_argument(
            "--n-sets",
            type=int,
            default=N_SETS,
            help="under-sampled training sets per fold",
        )
        cmd.add_argument(
            "--model-seeds",
            type=int,
            nargs="+",
            default=[SEED],
            help="one bag of trees for each",
        )
        cmd.add_argument(
            "--tuned-dir",
            help="output folder of a tree_settings_search, whose choice is used",
        )
        cmd.add_argument(
            "--debug", action="store_true", help="train on the first 10,000 lesions"
        )
    for cmd in (predict_cmd, submit_cmd):
        cmd.add_argument(
            "--single-file",
            action="store_true",
            help="write one CSV file in order of id",
        )
        cmd.add_argument(
            "--id-column", default="image_id", help="the header of the submission's ids"
        )

    add_run_options(
        subparsers.add_parser("run", help="run any single job"), find_jobs()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command."""
    execute(build_parser(), argv)


def execute(parser: argparse.ArgumentParser, argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and call the selected ``action``, logging its output paths and reports."""
    kwargs = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    action = kwargs.pop("action")
    master = kwargs.pop("master")
    action(build_session(master), **kwargs)
