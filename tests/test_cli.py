"""Tests for the command-line interface."""

from datetime import date

import pytest

from almoner import Warehouse
from almoner.cli import build_parser, main
from almoner.jobs import all_jobs
from tests.comparison import assert_rows_equal


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_job_parameters_are_exposed_as_cli_options():
    options = build_parser().parse_args(
        ["account_file_import", "data", "--accounts", "A", "B", "--load-id", "x"]
    )
    assert (options.accounts, options.load_id, options.warehouse) == (
        ["A", "B"],
        "x",
        None,
    )
    assert build_parser().parse_args(
        ["golden_json_upsert", "data", "--since", "2020-02-03"]
    ).since == date(2020, 2, 3)


def test_job_populates_warehouse_and_writes_output(spark, tiny_dir, tmp_path):
    warehouse_dir = str(tmp_path / "kept")
    output_dir = str(tmp_path / "output")
    assert (
        main(
            [
                "donor_mart",
                tiny_dir,
                "--warehouse",
                warehouse_dir,
                "--as-of",
                "2030-01-01",
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    result_df = spark.read.parquet(output_dir)
    assert_rows_equal(result_df, Warehouse(spark, warehouse_dir).read("contact"))
    as_of_df = (
        result_df.selectExpr("date_add(last_gift_date, days_since_last_gift)")
        .dropna()
        .distinct()
    )
    assert_rows_equal(as_of_df, [(date(2030, 1, 1),)])


def test_unpublished_rebuild_exits_with_error(spark, empty_dir, capsys):
    assert main(["golden_json_rebuild", empty_dir]) == 1
    assert "The previous documents were kept." in capsys.readouterr().err
