"""Test the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

from swipewatch import cli
from swipewatch.jobs import find_jobs
from tests.support import assert_matches_sql


def test_option_types_match_job_parameter_types():
    parser = cli.build_parser()
    dir_options = ["--data-dir", "in", "--output-dir", "out"]
    cycle_args = parser.parse_args(
        ["weekly_cycle", *dir_options, "--until", "2025-01-05", "--radius", "2.5"]
    )
    assert (cycle_args.until, cycle_args.radius) == (date(2025, 1, 5), 2.5)
    tuning_args = parser.parse_args(["tune_forest", *dir_options, "--depths", "3", "4"])
    assert (tuning_args.depths, tuning_args.bins) == ([3, 4], (32, 256))


def test_job_that_writes_output_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        cli.main(["build_features", "--data-dir", "in"])
    assert "--output-dir" in capsys.readouterr().err


def test_save_as_writes_result_to_parquet(spark, tiny_dir, output_dir):
    cli.main(["batch_span", "--data-dir", tiny_dir, "--save-as", output_dir])
    assert_matches_sql(spark.read.parquet(output_dir), tiny_dir, "batch_span")


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in find_jobs() if f"`{name}`" not in readme] == []
