"""The command-line entry point."""

from __future__ import annotations

import tempfile

from stratum.__main__ import main


def test_lists_jobs(capsys):
    assert main(["jobs"]) == 0
    out = capsys.readouterr().out
    assert "run_full_load" in out and "stream_daily_revenue" in out


def test_runs_a_job_to_parquet(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-") + "/run_log"
    assert main(["job", "run_log", "--source", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_runs_the_load(spark, sf0001, capsys):
    wh = tempfile.mkdtemp(prefix="cli-wh-")
    assert main(["load", "--source", sf0001, "--warehouse", wh, "--as-of", "2024-03-05T14:07:09"]) == 0
    assert "staging_transactions" in capsys.readouterr().out
