"""Helpers for creating a Spark session and running independent jobs concurrently."""

import atexit
import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from pathlib import Path
from tempfile import TemporaryDirectory
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only; these settings do not affect job results.
SPARK_TUNING_CONFIG = {
    # Recording the Python call site of every Column triples the time to build wide projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM does not JIT-compile larger methods, so such stages are faster without whole-stage
    # codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A run generates several hundred classes, many of them shared by training and scoring.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Above this many groups, tasks that build sketches fall back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def create_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a tuned session. The master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName("creditcue")
    return builder.config(
        map={**SPARK_TUNING_CONFIG, **(overrides or {})}
    ).getOrCreate()


def local_session(cores: int, memory: str = "8g") -> SparkSession:
    """Create a local-mode session with partitions sized to use all ``cores`` on small files."""
    return create_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.files.openCostInBytes": str(256 * 1024),
            # Share one class loader between planning and tasks so generated code compiles once.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )


def set_local_checkpoint_dir(spark: SparkSession) -> str:
    """Set and return a temporary checkpoint directory that is deleted at exit.

    Raises ``RuntimeError`` outside local mode, where executors could not access the directory.
    """
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = TemporaryDirectory(prefix="creditcue-", ignore_cleanup_errors=True)
    atexit.register(temp_dir.cleanup)
    spark.sparkContext.setCheckpointDir(Path(temp_dir.name).as_uri())
    return spark.sparkContext.getCheckpointDir()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Apply ``func`` to each item concurrently, so that their Spark jobs share the cluster.

    The jobs inherit the caller's job group and tags, and are therefore cancelled along with it.
    ``max_workers`` limits how many items are processed at a time.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
