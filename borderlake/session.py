"""Session settings and the shared work folder.

``build_session`` gives a session tuned for the lake jobs (adaptive execution,
skew-join splitting, UTC).  ``work_dir`` names folders for tables a job writes;
they live under the folder the cluster names in ``spark.checkpoint.dir`` so that
every executor can read them and lost executors never lose them.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for lake jobs: adaptive re-planning, skew splitting, UTC time zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.filterPushdown": "true",
    # Stream state (seen records, running counts) lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "borderlake", **conf: str) -> SparkSession:
    """Create or get a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, or None when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    current = spark.sparkContext.getCheckpointDir()
    return current or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only in local mode.

    On a cluster the folder must come from ``spark.checkpoint.dir``; a folder on
    one machine would be invisible to executors.
    """
    root = checkpoint_root(spark)
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="borderlake-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


# Version of the layout of job output folders; a change of output format bumps it so that
# streams never resume from checkpoints written by an incompatible earlier layout.
LAYOUT_VERSION = 1


def stream_dir(spark: SparkSession, job: str, *scope: str) -> str:
    """A stable folder for the output and checkpoint of one stream over one input.

    Every application that runs the stream again finds the same folder, and so
    resumes where the last one ended.
    """
    root = ensure_checkpoint_dir(spark).rstrip("/")
    tag = hashlib.sha1("\x1f".join(scope).encode()).hexdigest()[:12] if scope else "default"
    return f"{root}/borderlake/v{LAYOUT_VERSION}/{job}/{tag}"


def work_dir(spark: SparkSession, job: str, *scope: str) -> str:
    """A new folder for the tables that one run of a job writes.

    Runs never write to each other's tables, so what an earlier one returned stays readable.
    """
    return f"{stream_dir(spark, job, *scope)}/{spark.sparkContext.applicationId}-{uuid.uuid4().hex[:12]}"
