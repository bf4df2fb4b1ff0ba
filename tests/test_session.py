"""Session settings and shared-storage helpers."""

import pytest

from streamlens.session import conf_override, ensure_utc, new_workspace, shared_root


def test_shared_root_comes_from_the_session(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert shared_root(spark) == root.rstrip("/")
    first, second = new_workspace(spark, "job"), new_workspace(spark, "job")
    assert first != second and first.startswith(shared_root(spark) + "/streamlens/job-")


def test_conf_override_restores_settings(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with conf_override(spark, {"spark.sql.shuffle.partitions": "3", "streamlens.test.flag": "x"}):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        assert spark.conf.get("streamlens.test.flag") == "x"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert spark.conf.get("streamlens.test.flag", None) is None


def test_missing_shared_root_is_an_error():
    class NoRoot:
        conf = type("C", (), {"get": staticmethod(lambda key, default=None: None)})()
        sparkContext = type("S", (), {"getCheckpointDir": staticmethod(lambda: None)})()

    with pytest.raises(RuntimeError):
        shared_root(NoRoot())


def test_jobs_read_times_in_utc(spark):
    with conf_override(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        ensure_utc(spark)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
