"""Tests for the command-line interface."""

import datetime as dt

import pytest

from loanloom.cli import EXIT_BLOCKED, build_parser, main


def test_option_types_match_job_parameters():
    def parse(command: str):
        return build_parser().parse_args(command.split())

    daily_args = parse(
        "daily_warehouse_run data --run-date 2025-02-03 --layer views --blocking"
    )
    assert (daily_args.run_date, daily_args.layer, daily_args.blocking) == (
        dt.date(2025, 2, 3),
        "views",
        True,
    )
    gated_args = parse("daily_run_gated data --run-dates 2025-01-01 2025-01-02")
    assert gated_args.run_dates == [dt.date(2025, 1, 1), dt.date(2025, 1, 2)]
    with pytest.raises(SystemExit):
        parse("build_loan_table data --basis drawn")


def test_writes_result_to_output_path(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "top_borrowers_by_industry",
                small_dir,
                "--count",
                "1",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert {row.borrower_rank for row in spark.read.parquet(output_path).collect()} == {
        1
    }


def test_failed_quality_gate_returns_blocked_exit_code(spark, small_dir):
    assert main(["dq_curated_tables", small_dir, "--blocking"]) == EXIT_BLOCKED
