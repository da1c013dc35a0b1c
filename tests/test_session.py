"""Working folders come from the session's checkpoint folder."""

from __future__ import annotations

from wafscope.session import RECOMMENDED_CONF, checkpoint_root, fresh_work_path, work_path


def test_work_paths_below_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == named.rstrip("/")
    assert work_path(spark, "a", "b") == f"{root}/a/b"
    first, second = fresh_work_path(spark, "job"), fresh_work_path(spark, "job")
    assert first != second and first.startswith(f"{root}/job-")


def test_recommended_settings_are_spark_settings():
    assert all(key.startswith("spark.") for key in RECOMMENDED_CONF)
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
