"""Session helpers: a configured local session for the command line and the
shared folder used for snapshots, checkpoints and report output."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "coachlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution and skew-join splitting switched on.

    On a cluster, pass nothing and let spark-submit supply the master; the
    shuffle partition count should then be sized so that one partition of
    the meeting table fits comfortably in executor memory (about 128 MB of
    shuffle data per partition), which AQE then coalesces at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    The setting is read from the session.  Only a local-mode session without
    the setting gets a private temporary folder; a cluster session without
    it is an error, because a machine-local folder is not visible to other
    executors.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not path:
        existing = sc.getCheckpointDir()
        if existing:
            return existing
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="coachlens-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "coachlens", *parts) if "://" not in base else \
        "/".join([base.rstrip("/"), "coachlens", *parts])
