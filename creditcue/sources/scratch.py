"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

What is written there outlives the loss of any executor, unlike cached blocks and shuffle files.
"""

import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from creditcue.session import set_local_checkpoint_dir
from creditcue.sources.folders import Location

logger = logging.getLogger(__name__)

_scope: ContextVar[list[Location] | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, configuring it for ``checkpoint()`` if needed."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
        or set_local_checkpoint_dir(spark)
    )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """Return ``out_dir`` if set, otherwise a unique path for the job in the shared directory."""
    resolved_dir = out_dir or f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex}"
    logger.info("%s writes to %s", job, resolved_dir)
    return resolved_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory that is deleted when its :func:`scratch_scope` or the application ends."""
    scratch_dir = f"{shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    location = Location(spark, scratch_dir)
    location.create_temporary_folder()
    if (scoped_locations := _scope.get()) is not None:
        scoped_locations.append(location)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block on exit. Write out any results first."""
    scoped_locations: list[Location] = []
    token = _scope.set(scoped_locations)
    try:
        yield
    finally:
        _scope.reset(token)
        for location in scoped_locations:
            location.remove_claimed()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a directory from :func:`create_scratch_dir` and read it back.

    This truncates the lineage like ``checkpoint()``. It also enables downstream column pruning and
    lets Spark plan joins using the table's actual size.
    """
    return materialize_stage(df.sparkSession, lambda: df)


def materialize_stage(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate scratch tables."""
    table_path = f"{create_scratch_dir(spark)}/rows"
    with scratch_scope():
        df = build()
        df.write.parquet(table_path)
    return spark.read.schema(df.schema).parquet(table_path)
