"""Spark session helpers and the shared working folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Session settings every job in this package relies on: UTC session time,
#: adaptive execution with skew-join handling, and ANSI (strict) arithmetic.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # state that a stream's operators keep lives in RocksDB on local disk and
    # in checkpoints, not on the JVM heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def create_session(master: str | None = None, app_name: str = "martlet",
                   shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the package defaults.

    What is not passed here comes from the cluster or ``spark-submit``; the
    package defaults only fill settings that nobody made (the web page of the
    session is off unless ``extra`` turns it on). On a cluster, size the
    shuffle partition count for the data (roughly input bytes / 128 MB);
    adaptive execution coalesces small partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    conf = {"spark.ui.enabled": "false", **(extra or {})}
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    submitted = spark.sparkContext.getConf()
    for key, value in DEFAULT_CONF.items():
        if key not in conf and not submitted.contains(key):
            spark.conf.set(key, value)
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Every written table and checkpoint of this package lives below it, so that
    executors on any machine see the same files. When the setting is absent and
    Spark runs in local mode (tests, a laptop), a fresh folder is created and
    recorded in the session; on a cluster an absent setting is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            # make DataFrame.checkpoint() write to the same shared folder
            sc.setCheckpointDir(root)
        return root
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="martlet-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the shared root for one run."""
    root = shared_root(spark)
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")
