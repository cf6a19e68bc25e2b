"""The shared working folder comes from the session's checkpoint setting."""

from __future__ import annotations

from marketbars.session import scratch_path, shared_root


def test_scratch_folders_are_new_and_under_the_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b and a.startswith(root.rstrip("/") + "/job-") and b.startswith(root.rstrip("/") + "/job-")
