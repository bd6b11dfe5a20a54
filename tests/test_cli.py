"""Tests for the command-line interface."""

from datetime import date

import pytest

from playatlas import cli
from playatlas.jobs import all_jobs
from playatlas.sources.tables import Table
from tests.support import collect_sorted_tuples, write_tables


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_words = capsys.readouterr().out.split()
    assert all(name in help_words for name in all_jobs())


def test_options_are_parsed_as_job_parameter_types():
    command = "release_calendar data --as-of 2021-05-06 --years 2019 2020 --no-normalize-years --out-dir out"
    args = cli.build_parser().parse_args(command.split())
    assert (args.as_of, args.years) == (date(2021, 5, 6), [2019, 2020])
    assert (args.normalize_years, args.out_dir) == (False, "out")


def test_runs_job_with_options_and_saves_result(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path, apps=[{"appid": 1, "reviews": {"total_reviews": 25}}]
    )
    argv = [
        "review_histogram",
        data_dir,
        "--bin-width",
        "10",
        "--out-dir",
        data_dir,
        "--save-to",
        f"{data_dir}/saved",
    ]
    cli.run(spark, cli.build_parser().parse_args(argv))
    for table_path in ("saved", "charts/review_histogram"):
        assert collect_sorted_tuples(Table(spark, data_dir, table_path).read()) == [
            (2, 20, 30, 1)
        ]
    assert "n_apps" in capsys.readouterr().out


def test_job_that_writes_tables_requires_out_dir(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["stream_daily_votes", "data"])
    assert "--out-dir" in capsys.readouterr().err
