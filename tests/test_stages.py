"""Tests for pipeline stages, pipeline restarts and the CLI."""

from dataclasses import replace
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    column,
    month,
)
from troycast import cli
from troycast.jobs import all_jobs
from troycast.plans import training
from troycast.plans.forecasts import forecast_from_raw_feeds


def test_every_job_is_documented():
    text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [line[4:] for line in text.splitlines() if line.startswith("### ")] == list(
        all_jobs()
    )


def test_cli_lists_jobs_and_writes_output(spark, tiny_dir, out_dir, capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )
    assert (
        cli.main(["run", "overfit_gap", "--input", tiny_dir, "--output", out_dir]) == 0
    )
    assert_matches_sql(
        spark.read.parquet(f"{out_dir}/overfit_gap"), "overfit_gap", tiny_dir
    )
