"""Tests for the command-line interface."""

import inspect

import pytest

from lentigo import cli
from lentigo.plans.sampling import stratified_group_folds
from tests.support import assert_same_rows


def test_run_applies_options_and_writes_outputs_and_result(spark, tiny_dir, tmp_path):
    dir_args = [f"--data-dir={tiny_dir}", f"--output-dir={tmp_path}"]
    cli.main(["run", "stratified_group_folds", *dir_args, '--options={"seed": 7}'])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        stratified_group_folds(spark, tiny_dir, seed=7),
    )
    assert (tmp_path / "fold_sizes" / "_SUCCESS").exists()


@pytest.mark.parametrize(
    "line",
    [
        "import --data-dir d --dataset test --metadata-csv m --image-folder i",
        "train --data-dir d --output-dir o --pattern 2 --model-seeds 1 2",
        "predict --data-dir d --output-dir o --model-dir m --single-file",
        "submit --data-dir d --output-dir o --no-train --debug",
    ],
)
def test_parsed_options_match_handler_signature(line):
    arguments = vars(cli.build_parser().parse_args(line.split()))
    inspect.signature(arguments.pop("action")).bind(
        arguments.pop("master"), **arguments
    )


def test_training_commands_default_to_all_boosting_rounds():
    assert (
        cli.build_parser()
        .parse_args(["submit", "--data-dir=d", "--output-dir=o"])
        .rounds
        is None
    )
