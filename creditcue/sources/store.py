"""Versioned storage with atomic writes that are safe to rerun or interrupt.

Each write goes to a new version directory and commits by adding an empty ``_COMPLETE`` marker.
Readers use the latest committed version. As a result, reruns replace output atomically, partial
writes are never visible, and a job can read a table while writing its next version. No rename is
required, so this also works on object stores. Output from earlier runs is never deleted: use
storage lifecycle policies to expire old versions.
"""

import hashlib
import json
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditcue.sources.folders import Location
from creditcue.sources.scratch import scratch_scope

MANIFEST_FILE = "_manifest.json"
_COMPLETION_MARKER = "_COMPLETE"
_VERSION_NAME_PATTERN = re.compile(r"v([0-9]{8})-[0-9a-f]{8}")
_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# A task that writes to more partitions than this falls back to sorting its remaining rows.
_MAX_CONCURRENT_WRITERS = 64
# Reference count per session: concurrent writes share the setting, and the last one unsets it.
_unsorted_writes: Counter[SparkSession] = Counter()
_WRITER_CONFIG_LOCK = Lock()


@dataclass(frozen=True)
class Version:
    """The directory path and manifest of a committed version."""

    path: str
    manifest: dict[str, Any]


class VersionedFolder:
    """A versioned artifact of any format. Readers see the latest committed version."""

    def __init__(
        self, spark: SparkSession, root: str, parameters: dict[str, Any] | None = None
    ) -> None:
        self.spark = spark
        self.root = root
        self._parameters = parameters or {}
        self._made: list[Location] = []

    def current(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        for name in reversed(self._version_names()):
            path = f"{self.root}/{name}"
            if Location(self.spark, f"{path}/{_COMPLETION_MARKER}").exists():
                manifest_json = Location(
                    self.spark, f"{path}/{MANIFEST_FILE}"
                ).read_text()
                return Version(path, json.loads(manifest_json))
        return None

    def require(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(
                f"nothing has been completely written to {self.root}"
            )
        return version

    def publish(self, write_fn: Callable[[str], dict[str, Any]]) -> Version:
        """Commit a new version. ``write_fn`` writes its files and returns manifest metadata."""
        version_names = self._version_names()
        next_version = (
            int(_VERSION_NAME_PATTERN.fullmatch(version_names[-1])[1]) + 1
            if version_names
            else 1
        )
        path = f"{self.root}/v{next_version:08d}-{uuid.uuid4().hex[:8]}"
        self._made.append(Location(self.spark, path).claim())
        manifest = {"parameters": self._parameters, **write_fn(path)}
        Location(self.spark, f"{path}/{MANIFEST_FILE}").create_text(
            json.dumps(manifest, indent=1)
        )
        Location(self.spark, f"{path}/{_COMPLETION_MARKER}").create_text("")
        return Version(path, manifest)

    def record(self, **metadata: Any) -> Version:
        """Commit a new version that contains only a manifest."""
        return self.publish(lambda path: metadata)

    def withdraw(self) -> None:
        """Delete only the versions written by this instance."""
        while self._made:
            self._made.pop().remove_claimed()

    def _version_names(self) -> list[str]:
        return list(
            filter(
                _VERSION_NAME_PATTERN.fullmatch,
                Location(self.spark, self.root).children(),
            )
        )


class StoredTable(VersionedFolder):
    """A versioned Parquet table that is atomically replaced on each write."""

    def write(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Write ``df`` as a new version and read it back.

        ``check`` validates the written rows before the commit. If it raises, they are never visible
        to readers.
        """

        def write_files(path: str) -> dict[str, Any]:
            with open_file_per_folder(self.spark):
                df.write.partitionBy(*partition_by).parquet(path)
            if check:
                check(self._scan(path, df.schema))
            return {"schema": df.schema.jsonValue()}

        return self._scan(self.publish(write_files).path, df.schema)

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        version = self.require()
        return self._scan(version.path, StructType.fromJson(version.manifest["schema"]))

    def read_or_write(
        self, build: Callable[[], DataFrame], **write_options: Any
    ) -> DataFrame:
        """Read the table, calling ``build`` to create it only if no committed version exists."""
        return self.read() if self.current() else self.build(build, **write_options)

    def build(self, build: Callable[[], DataFrame], **write_options: Any) -> DataFrame:
        """Write the result of ``build``, then delete its intermediate scratch tables."""
        with scratch_scope():
            return self.write(build(), **write_options)

    def _scan(self, path: str, schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(path)
        # Restore the column order, since Spark moves partition columns to the end.
        return df if df.columns == schema.names else df.select(schema.names)


@dataclass(frozen=True)
class SnapshotStore:
    """A store that keys results by every parameter affecting them, to prevent stale reuse."""

    spark: SparkSession
    root: str

    def table(self, name: str, **parameters: Any) -> StoredTable:
        """Return the table ``name`` for the given parameters, which must be JSON-serializable."""
        return StoredTable(self.spark, self._path(name, parameters), parameters)

    def folder(self, name: str, **parameters: Any) -> VersionedFolder:
        """Return the versioned folder for a non-tabular artifact, such as a model."""
        return VersionedFolder(self.spark, self._path(name, parameters), parameters)

    def _path(self, name: str, parameters: dict[str, Any]) -> str:
        return f"{self.root}/{name}/{digest(parameters)}"


def repartition_for_write(df: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance ``df`` by the output partition columns to avoid writing small files.

    After a shuffle on other columns, every task would write a small file to every partition. With
    this hint, adaptive query execution (AQE) scales the task count to each partition's size. The
    hint is a no-op when AQE is disabled.
    """
    return df.hint("rebalance", *partition_by)


@contextmanager
def open_file_per_folder(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers in the block, unless the session already sets a limit.

    Each task can then keep one file open per output partition. Otherwise it sorts its entire split
    by partition, uncompressed, before writing any rows.
    """
    with _WRITER_CONFIG_LOCK:
        owns_config = (
            spark in _unsorted_writes
            or spark.conf.get(_CONCURRENT_WRITERS_KEY, None) is None
        )
        if owns_config:
            spark.conf.set(_CONCURRENT_WRITERS_KEY, _MAX_CONCURRENT_WRITERS)
            _unsorted_writes[spark] += 1
    try:
        yield
    finally:
        with _WRITER_CONFIG_LOCK:
            if owns_config:
                _unsorted_writes[spark] -= 1
                if not _unsorted_writes[spark]:
                    del _unsorted_writes[spark]
                    spark.conf.unset(_CONCURRENT_WRITERS_KEY)


def digest(value: Any) -> str:
    """Return a short, deterministic hash of a JSON-serializable value."""
    return hashlib.sha256(json.dumps(value, sort_keys=True).encode()).hexdigest()[:20]
