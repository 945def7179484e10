"""The command-line runner writes a job's result and refuses an existing output folder."""

from __future__ import annotations

import os

import pytest

from pkgledger.__main__ import job_names, main


def test_runner_writes_result(spark, data_root, scratch):
    assert "status_report" in job_names() and "follow_changes" in job_names()
    d = os.path.join(data_root, "sf0.001")
    assert main(["status_report", d, f"{scratch}/out"]) == 0
    written = spark.read.parquet(f"{scratch}/out")
    assert written.columns == ["host_id", "catalog_id", "name", "origin", "built_version", "installed_version"]
    assert written.count() > 0
    with pytest.raises(Exception):
        main(["status_report", d, f"{scratch}/out"])


def test_runner_rejects_unknown_job(data_root):
    with pytest.raises(SystemExit):
        main(["no_such_job", data_root, "/nonexistent-output"])
