"""Jobs place their intermediate tables under the session's shared checkpoint folder."""

from __future__ import annotations

from rillet.scratch import checkpoint_root, new_run_folder


def test_checkpoint_root_is_the_sessions_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()


def test_run_folders_are_new_each_time(spark):
    a, b = new_run_folder(spark, "report"), new_run_folder(spark, "report")
    root = checkpoint_root(spark)
    assert a != b and a.startswith(root) and b.startswith(root)
    assert "/rillet-runs/report-" in a
