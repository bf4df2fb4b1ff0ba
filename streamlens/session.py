"""Session settings and shared-storage locations.

Every job in this package assumes UTC for zoneless times and for hour and
day buckets; `build_session` sets that, together with adaptive execution and
a RocksDB state store so that streaming state can grow past executor heap.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(
    master: str | None = None,
    app_name: str = "streamlens",
    shuffle_partitions: int | None = None,
    rocksdb_state: bool = True,
    extra: dict[str, str] | None = None,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """Return a session configured the way the jobs expect.

    On a cluster pass no master and let the launcher decide; shuffle
    partitions are left to the cluster default unless given. ``checkpoint_dir``
    is the shared folder for state and written results; give it where the
    cluster has not set ``spark.checkpoint.dir``, which a running session
    cannot change.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if rocksdb_state:
        conf["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_PROVIDER
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, sink folders and lineage cuts live under it, so
    that every executor and a restarted driver see the same files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, object store or a shared mount) before running stream jobs"
        )
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/streamlens/{name}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def conf_override(spark: SparkSession, settings: dict[str, str | None]) -> Iterator[None]:
    """Temporarily change session settings, restoring the old values after."""
    saved: dict[str, str | None] = {}
    for key, value in settings.items():
        saved[key] = spark.conf.get(key, None)
        if value is not None:
            spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def ensure_utc(spark: SparkSession) -> None:
    """Jobs read zoneless text as UTC and bucket by UTC hours and days."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
