"""Session helpers: building a session for command-line runs, and the shared folders
that jobs write to.

Jobs never change settings of a session they are given. Where a job needs a reliable
folder (checkpoints, staged tables, merge targets) it asks the session for the shared
checkpoint directory, which a cluster names with ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings for sessions built by ``build_session``; a cluster's own defaults win
# when a session already exists.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Checkpointed data (ranged rows, component labels) is removed by Spark once the
    # job no longer refers to it, instead of piling up in the shared folder.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Settings for a large cluster: adaptive execution coalesces shuffle partitions to about
# 256 MB each and splits those of hot keys; input splits are 256 MB. Streams are not planned
# adaptively: their state has ``spark.sql.shuffle.partitions`` parts in every batch.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "1000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

ZONES_CONF = "spark.orderloom.zones"


def cluster_conf(input_terabytes: float) -> dict[str, str]:
    """``CLUSTER_CONF`` with the shuffle partitions that batch jobs start from: one for each
    500 MB of input, and no more than a shuffle can keep track of (about 1 GB each at 100 TB)."""
    partitions = min(100_000, max(1_000, round(2_000 * input_terabytes)))
    return {**CLUSTER_CONF, "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions)}


def build_session(app_name: str = "orderloom", master: str | None = None, conf: dict | None = None,
                  input_terabytes: float | None = None) -> SparkSession:
    """Create (or return) a session with the recommended settings; with ``input_terabytes``,
    those for a large cluster and inputs of about that size (``cluster_conf``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    large = {} if input_terabytes is None else cluster_conf(input_terabytes)
    for key, value in {**RECOMMENDED_CONF, **large, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder; an error when none is set.

    A cluster names a shared folder in ``spark.checkpoint.dir``; jobs that cut lineage
    or keep state must not fall back to a machine-local folder.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir to a shared folder "
            "(or call sparkContext.setCheckpointDir) before running this job"
        )
    return found.rstrip("/")


def zones_root(spark: SparkSession) -> str:
    """Root folder of the raw, staging, analytics and warehouse zones.

    Taken from ``spark.orderloom.zones`` when set, else a ``zones`` folder in the folder
    that the session's checkpoints go to. That folder outlives the application, so the
    next run finds the tables of this one; Spark's own checkpoints lie beside them, in a
    folder named anew for each application.
    """
    root = spark.conf.get(ZONES_CONF, None)
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/") + "/zones"
    return checkpoint_dir(spark).rpartition("/")[0] + "/zones"


def zone_path(spark: SparkSession, zone: str, name: str, source: str | None = None) -> str:
    """Folder of table ``name`` in ``zone``; ``source`` keeps runs over different
    input folders apart."""
    path = f"{zones_root(spark)}/{zone}/{name}"
    if source:
        tag = os.path.basename(source.rstrip("/")) or "root"
        digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:8]
        path = f"{path}/{tag}-{digest}"
    return path
