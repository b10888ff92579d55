"""The command-line runner lists every job and writes a job's result."""

from __future__ import annotations

from table_checks import data_dir

from calllists import __main__ as cli


def test_every_job_is_listed():
    names = cli.job_names()
    assert {"campaign_mailing", "negotiator_mailing", "debtor_positions", "stream_outcome_ingest"} <= set(names)
    assert not [n for n in names if n.startswith("_")]


def test_runs_a_job_into_parquet(spark, tmp_path):
    out = str(tmp_path / "aging")
    cli.main(["aging_summary", data_dir("sf0.001"), "--as-of", "2025-01-31T12:00:00", "--output", out])
    assert spark.read.parquet(out).count() > 0
