"""Session settings and the shared work folder for written intermediate tables.

Jobs that persist an intermediate table (the feature table, a fitted model,
streaming progress) write it below the folder that the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage on a cluster.
Only a local-mode session without the setting uses a folder below the warehouse.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# One id per Python process, so that every run writes into folders of its own.
_RUN_ID = uuid.uuid4().hex[:12]


def recommended_conf(cores: int = 8) -> dict[str, str]:
    """Settings that suit the jobs of this library on a local session."""
    return {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a folder set with ``setCheckpointDir``).
    When neither is set and the session runs in local mode, a folder below the
    warehouse is registered; a cluster session without the setting is an error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "written intermediate tables survive the loss of an executor"
        )
    sc.setCheckpointDir(os.path.join(_warehouse(spark), "paneljet-checkpoints"))
    return sc.getCheckpointDir()


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def state_dir(spark: SparkSession, name: str) -> str:
    """Where state called ``name`` outlives the process: stream progress, kept tables, fitted models.

    The folder is named by ``spark.paneljet.state.dir``; by default it lies below
    ``spark.checkpoint.dir`` or, in local mode without that, below the warehouse folder.
    """
    base = spark.conf.get("spark.paneljet.state.dir", None)
    if not base:
        shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if not shared and not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.paneljet.state.dir or spark.checkpoint.dir to shared storage, where kept state can live")
        base = os.path.join(shared or _warehouse(spark), "paneljet-state")
    return os.path.join(base, name)


def run_dir(spark: SparkSession, name: str) -> str:
    """A folder path for ``name`` that belongs to this process only.

    The path lies below the checkpoint folder and is new for every process,
    so writing with ``mode("overwrite")`` never touches another run's output.
    """
    base = checkpoint_dir(spark)
    return os.path.join(base.rstrip("/"), f"paneljet-{_RUN_ID}", name)
