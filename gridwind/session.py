"""Spark session settings and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job here relies on. Timestamps are zone-less, so the session
# zone only matters for functions such as year() and month(); pin it to UTC.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # One Arrow row can be a whole frame; keep Python batches bounded.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "gridwind",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_session_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:
            pass


_LOCAL_WORK: dict[int, str] = {}

# Version of the job output layout. Outputs and streaming checkpoints of an
# older layout are left alone instead of being resumed by code that writes
# another one.
OUTPUT_LAYOUT = "v6"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, state and job outputs.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    one gets a temporary folder of its own (one per Spark context); a cluster
    session must name one.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        key = id(sc._jsc)
        base = _LOCAL_WORK.get(key)
        if base is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir must name a shared folder on a cluster")
            base = tempfile.mkdtemp(prefix="gridwind-work-")
            _LOCAL_WORK[key] = base
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base.rstrip("/") + "/checkpoints")
    return base.rstrip("/")


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """A stable output folder for one job over one data folder.

    Reruns over the same data reuse the folder (so restarts resume and
    outputs are replaced); other data folders and other output layouts get
    their own.
    """
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/gridwind/{OUTPUT_LAYOUT}/{job}-{tag}"
