"""Where jobs keep what they write.

Jobs that need scratch or state space (staging of a merge, stream
checkpoints, saved models) put it under the shared folder that the cluster
names in ``spark.checkpoint.dir``, never under a machine-local temporary
folder. Each run takes a fresh sub-folder, so reruns never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Raises when the session has none: the caller must configure
    ``spark.checkpoint.dir`` (a folder every executor can reach).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "reachable by every executor"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/airlake/{label}-{uuid.uuid4().hex[:12]}"


def recommended_conf(executors: int, cores_per_executor: int) -> dict[str, str]:
    """Settings for running the jobs on a cluster, to pass to the session
    builder (they are not applied by the library).

    Adaptive execution re-plans at run time: it coalesces small shuffle
    partitions, splits skewed join partitions and turns a join into a
    broadcast only when the measured side is under the threshold. Shuffle
    partitions start at a few per core and are coalesced down to about
    128 MB each; input splits are 256 MB.
    """
    cores = executors * cores_per_executor
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(max(200, cores * 3)),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.sources.partitionOverwriteMode": "static",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
