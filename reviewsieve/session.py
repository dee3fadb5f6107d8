"""Local SparkSession setup. On a cluster, pass in the existing session; no job requires special configuration."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

_FAIR_SCHEDULER_CONF = {"spark.scheduler.mode": "FAIR"}


def local_session(
    cores: int | None = None, memory: str = "4g", **extra_conf: str
) -> SparkSession:
    """Get or create a session tuned for a single machine. ``extra_conf`` sets additional Spark properties."""
    cores = cores or os.cpu_count() or 1
    default_conf = {
        "spark.driver.memory": memory,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        **_FAIR_SCHEDULER_CONF,
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(cores),
        # Local files are cheap to open and list, so split small files too and skip the parallel listing job.
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("reviewsieve")
    return builder.config(map={**default_conf, **extra_conf}).getOrCreate()


def command_line_session() -> SparkSession:
    """Return the session configured by ``spark-submit``, falling back to the active session or a new local one."""
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        return (
            SparkSession.builder.appName("reviewsieve")
            .config(map=_FAIR_SCHEDULER_CONF)
            .getOrCreate()
        )
    return SparkSession.getActiveSession() or local_session()
