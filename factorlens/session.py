"""Spark session settings the jobs rely on.

``get_session`` is for local runs and tests; on a cluster the jobs use
whatever session the caller built and read shared settings (such as
``spark.checkpoint.dir``) from it.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: UTC so dates never shift, adaptive execution for
# run-time re-planning (partition coalescing, skew-join splitting, switching a
# join to broadcast once the measured size is small enough).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def get_session(master: str = "local[8]", shuffle_partitions: int = 8, app: str = "factorlens") -> SparkSession:
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for tables the jobs write, under the shared checkpoint folder.

    On a cluster this is ``spark.checkpoint.dir``, which the cluster names and
    every executor can reach. Only a local session without the setting gets
    its own folder, made once per session. Outputs are kept apart per run:
    the ``factorlens.run`` setting names the run (set it to resume a load or a
    stream in a later session), else the Spark application id does.
    """
    root = checkpoint_dir(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for the tables the jobs write")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="factorlens-"))
        root = spark.sparkContext.getCheckpointDir()
    run = spark.conf.get("factorlens.run", None) or spark.sparkContext.applicationId
    return os.path.join(root, "factorlens", run, *parts)


def folder_key(folder: str) -> str:
    """A short stable name for an input folder, to keep its outputs apart."""
    return hashlib.sha1((folder if ":/" in folder else os.path.abspath(folder)).encode()).hexdigest()[:12]
