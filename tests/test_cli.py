"""The command line runs jobs by name."""

from __future__ import annotations

from leadflow.cli import jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    for name in ("gold_marketing_performance", "medallion_full_refresh", "deal_change_stream", "channel_roi"):
        assert name in out
    assert len(jobs()) >= 75


def test_runs_a_job_and_writes_it(spark, sf_small, tmp_path):
    out = str(tmp_path / "stages")
    assert main(["sales_stage_summary", sf_small, "--out", out], spark=spark) == 0
    assert spark.read.parquet(out).count() > 0


def test_unknown_job_and_missing_folder_are_usage_errors(capsys):
    import pytest

    with pytest.raises(SystemExit):
        main(["no_such_job", "/data/raw"])
    with pytest.raises(SystemExit):
        main(["sales_stage_summary"])
    assert "unknown job" in capsys.readouterr().err
