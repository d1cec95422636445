"""Session helpers: building a session and finding the shared work folder.

Long jobs cut lineage with reliable checkpoints and publish outputs as written tables. Both
live under the folder the cluster names in ``spark.checkpoint.dir``; a job never picks a
machine-local folder on a cluster. Only a local-mode session without that setting gets a
fresh temporary folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


# Target bytes per shuffle partition and per file split.
PARTITION_BYTES = 128 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = PARTITION_BYTES) -> int:
    """Initial shuffle partitions for an input of ``input_bytes``.

    AQE can only coalesce partitions, never split them, so the initial number must be large
    enough for the biggest shuffle: one partition per ``partition_bytes`` of input, at least
    200.
    """
    return max(200, -(-input_bytes // partition_bytes))


def build_session(master: str | None = None, app: str = "ledgerflow", input_bytes: int | None = None,
                  **conf: str) -> SparkSession:
    """A session with the settings these jobs are designed for (AQE, UTC, no UI).

    ``input_bytes`` (the size of the largest table read) sizes the initial shuffle partitions;
    AQE then coalesces small ones and splits skewed joins. Keyword settings override all.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
    }
    if input_bytes:
        defaults["spark.sql.shuffle.partitions"] = str(shuffle_partitions_for(input_bytes))
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, read from the session.

    A local session without the setting gets a new temporary folder; a cluster session
    without it is an error, since executors cannot share a machine-local path.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="ledgerflow-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for a job's written tables."""
    root = checkpoint_root(spark).rstrip("/")
    if root.startswith("file:"):
        root = root[len("file:") :]
    return os.path.join(root, "ledgerflow", f"{name}-{uuid.uuid4().hex[:12]}")
