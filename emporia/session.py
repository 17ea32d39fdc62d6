"""Session settings and the shared work folder.

All jobs compute dates in UTC, so they pin the session time zone. Tables that a
job writes go under the folder the cluster names in ``spark.checkpoint.dir``; that
folder is shared by all executors and survives the loss of any of them.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app: str = "emporia", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs rely on."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = dict(SESSION_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Pins UTC for date arithmetic; jobs call this before planning."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    When none is configured and Spark runs in local mode, a fresh private folder
    is created and set; on a cluster an unset folder is an error, since a folder
    local to the driver is not visible to executors.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    conf = sc.getConf().get("spark.checkpoint.dir")
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="emporia-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one job run under the checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def at_once(*steps: Callable) -> list:
    """The results of independent steps, run side by side so that their jobs share the cluster instead of queueing."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [one.result() for one in [pool.submit(inheritable_thread_target(SparkSession.active())(step)) for step in steps]]
