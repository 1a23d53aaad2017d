"""Session settings and lineage cuts.

Jobs read the checkpoint folder from the session (``spark.checkpoint.dir`` or the
context's checkpoint directory). That folder must be shared by the cluster, so a
lost executor never takes materialised state with it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "plinth", extra: dict | None = None) -> SparkSession:
    """A session tuned for these jobs: AQE with skew handling, UTC, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; fails if none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        # One machine runs every task, so a fresh local folder is shared by all.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="plinth-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "No checkpoint folder: set spark.checkpoint.dir to a folder shared by the cluster"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and cut its lineage.

    Used for fitted state and prepared feature tables that several later jobs
    read; recomputing them after an executor loss would repeat whole pipelines.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder's path under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def spread(df: DataFrame) -> DataFrame:
    """Give ``df`` at least one partition per core before CPU-heavy per-row work.

    Large inputs already have many partitions and pass unchanged; small ones
    (a single file, or a stage that adaptive execution coalesced) are spread
    round-robin so attribution uses the whole cluster.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= want else df.repartition(want)
