"""The command-line runner runs a job over a folder and saves its result."""

import os

import pytest

from coachlens.__main__ import available_jobs, main
from tests.conftest import data_root


def test_cli_saves_job_output(spark, scratch_dir):
    folder = os.path.join(data_root(), "sf0.001")
    out = os.path.join(scratch_dir, "saved")
    main(["coach_scorecard", folder, "--as-of", "2019-06-21", "--save", out, "--out", scratch_dir])
    files = spark.read.option("header", True).csv(os.path.join(scratch_dir, "coach_scorecard"))
    coaches = [r.coach for r in files.collect()]
    assert coaches and coaches == sorted(coaches)
    assert spark.read.parquet(out).count() > 0


def test_cli_passes_run_parameters(spark, scratch_dir):
    folder = os.path.join(data_root(), "sf0.001")
    out = os.path.join(scratch_dir, "pacing")
    main(["target_pacing", folder, "--as-of", "2019-01-01", "--year-start", "2019-01-01", "--save", out])
    rows = spark.read.parquet(out).collect()
    assert rows and all(r.meetings_progress is None for r in rows)
    assert "service_delivery_report" in available_jobs()


def test_cli_needs_a_run_date():
    with pytest.raises(SystemExit):
        main(["credit_pull_recency", "/nowhere"])
