"""Shared-folder helpers read the session's setting and hand out fresh folders."""

from pairloom.workspace import run_dir, shared_dir


def test_shared_dir_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == configured.rstrip("/")


def test_run_dirs_are_fresh_and_under_the_shared_folder(spark):
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark)) and b.startswith(shared_dir(spark))
