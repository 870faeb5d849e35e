"""The command line runs a named job and publishes its result as a new version."""

from __future__ import annotations

from series_lens import jobs
from series_lens.__main__ import job_names, main
from series_lens.sources.versions import published_versions, resolve


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in job_names())
    assert "compare_report_batch" in job_names()


def test_run_writes_a_version(spark, root, scratch):
    target = f"{scratch}/report"
    for _ in range(2):
        assert main(["run", "compare_report", f"{root}/sf0.001", target]) == 0
    assert len(published_versions(spark, target)) == 2
    assert spark.read.parquet(resolve(spark, target)).count() > 0


def test_every_job_says_what_it_does():
    missing = [name for name in job_names() if not (getattr(jobs, name).__doc__ or "").strip()]
    assert missing == []
