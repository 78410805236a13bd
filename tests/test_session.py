"""Shared work space: runs get fresh folders under the folder spark.checkpoint.dir names."""

from __future__ import annotations

from scrubjay.session import run_dir, shared_dir


def test_run_folders_are_fresh_and_shared(spark):
    base = shared_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert base == configured.rstrip("/")
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second
    assert first.startswith(f"{base}/scrubjay-runs/job-") and second.startswith(f"{base}/scrubjay-runs/job-")
