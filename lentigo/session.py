"""Spark session setup, partition sizing and concurrent execution of independent actions."""

import math
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative training reuses more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Each application runs a single job, so its sessions do not need isolated class loaders.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Unix domain sockets reduce Python task startup latency, which adds up in iterative training. Socket paths
# must be short, and container directories on a cluster are often too long, so only local sessions use them.
_LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.unix.domain.socket.dir": "/tmp",
}

_JOB_DEFAULTS = {
    # The JVM does not JIT-compile methods over 8,000 bytes, and whole-stage codegen for a hundred features
    # exceeds that. With this limit Spark splits such a stage into small methods, which run three times as fast.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state grows with the number of keys, so keep it on disk and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A task that groups this many narrow rows uses a few hundred MB of memory.
ROWS_PER_TASK = 500_000


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    local_settings = (
        _LOCAL_SETTINGS
        if os.name == "posix" and (master or "").startswith("local")
        else {}
    )
    builder = SparkSession.builder.appName("lentigo").config(
        map=SETTINGS | local_settings | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_job_defaults(spark: SparkSession) -> None:
    """Apply performance defaults without overriding existing session settings. They do not affect results."""
    for name, value in _JOB_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def partitions_for(spark: SparkSession, n_rows: int) -> int | None:
    """Return a shuffle partition count for ``n_rows`` in full task waves, or None if one task per core is enough."""
    n_cores = spark.sparkContext.defaultParallelism
    n_waves = math.ceil(n_rows / ROWS_PER_TASK / n_cores)
    return n_waves * n_cores if n_waves > 1 else None


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
