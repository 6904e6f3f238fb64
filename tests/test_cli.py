"""Tests for the command-line interface."""

import pytest

from gablemart.catalog import JOBS
from gablemart.cli import main


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_saves_result(spark, sample_dir, out_dir):
    assert (
        main(["top_appreciating_zips", sample_dir, "--count", "2", "--save", out_dir])
        == 0
    )
    assert spark.read.parquet(out_dir).selectExpr("max(rank_no)").first()[0] == 2
    assert main(["check", out_dir]) == 0


def test_parses_iso_timestamps(spark, awkward_dir, out_dir, capsys):
    options = ["--out-dir", out_dir, "--run-times", "2023-05-01T06:30"]
    assert main(["write_snapshot_history", awkward_dir, *options]) == 0
    assert "2023-05-01_06-30-00" in capsys.readouterr().out


def test_failed_checks_return_nonzero_exit_code(spark, awkward_dir, out_dir, capsys):
    assert main(["check", out_dir]) == 1
    assert "cannot be read" in capsys.readouterr().err
    assert main(["sales_zip_year", awkward_dir, "--out-dir", out_dir, "--strict"]) == 1
    assert "sale_periods line" in capsys.readouterr().err


@pytest.mark.parametrize(
    "job", ["build_warehouse", "raw_file_audit", "stream_feed_monitor"]
)
def test_error_reports_missing_data_directory(spark, tmp_path, capsys, job):
    assert main([job, str(tmp_path / "nowhere")]) == 1
    assert "nowhere" in capsys.readouterr().err
