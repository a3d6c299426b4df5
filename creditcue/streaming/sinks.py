"""Exactly-once table sinks for streaming queries.

Each sink processes all available files, stops, and returns the output table. The table and the
stream's checkpoint share one folder, so a later call with the same folder resumes where the
previous run finished or failed.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from creditcue.operators.panel import get_latest_rows
from creditcue.sources.folders import Location
from creditcue.sources.store import StoredTable, open_file_per_folder

BATCH_COLUMN = "_batch"

# Late rows must not be dropped, so state is never evicted and has to be kept off-heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Prevent queries that start concurrently from unsetting each other's session config.
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class ChangeTable:
    """A merge-on-read table stored as one delta per micro-batch.

    Each batch writes only the keys it changed. Every ``compact_every``-th batch writes a compacted
    snapshot instead, which bounds the number of deltas merged on read. A replayed batch overwrites
    its previous output. ``merge`` receives the union of the changes, with their sequence number in
    ``BATCH_COLUMN``.

    Batches written by this instance are deleted once two later snapshots include them, which
    retains everything a reader or a replay may still need.
    """

    spark: SparkSession
    root: str
    schema: StructType | str
    merge: Callable[[DataFrame], DataFrame]
    compact_every: int = 16
    _written: dict[int, StoredTable] = field(
        default_factory=dict, init=False, repr=False
    )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Write the changes from one micro-batch."""
        if batch_id and batch_id % self.compact_every == 0:
            changes = self._merged([*self._parts(through=batch_id - 1), changes])
        self._written.setdefault(batch_id, self._batch(batch_id)).write(changes)
        previous_snapshot_id = (
            batch_id - batch_id % self.compact_every - self.compact_every
        )
        for expired_id in [
            written_id
            for written_id in self._written
            if written_id < previous_snapshot_id
        ]:
            self._written.pop(expired_id).withdraw()

    def read(self) -> DataFrame:
        """Read the table as of the latest committed batch."""
        batch_ids = map(int, reversed(Location(self.spark, self.root).children()))
        latest_id = next(
            (batch_id for batch_id in batch_ids if self._batch(batch_id).current()),
            None,
        )
        if latest_id is None:
            return self.spark.createDataFrame([], self.schema)
        return self._merged(self._parts(through=latest_id))

    def _batch(self, batch_id: int) -> StoredTable:
        return get_batch_table(self.spark, self.root, batch_id)

    def _parts(self, through: int) -> list[DataFrame]:
        snapshot_id = through - through % self.compact_every
        return [
            self._batch(batch_id).read() for batch_id in range(snapshot_id, through + 1)
        ]

    def _merged(self, dfs: list[DataFrame]) -> DataFrame:
        if len(dfs) == 1:
            return dfs[0]
        sequenced_dfs = [
            df.withColumn(BATCH_COLUMN, lit(index)) for index, df in enumerate(dfs)
        ]
        return self.merge(reduce(DataFrame.unionByName, sequenced_dfs)).select(
            dfs[0].columns
        )


def get_totals_table(
    spark: SparkSession, root: str, schema: StructType | str, keys: Sequence[str]
) -> ChangeTable:
    """Return a change table that sums its deltas by ``keys``."""

    def sum_by_key(deltas: DataFrame) -> DataFrame:
        count_columns = deltas.drop(*keys, BATCH_COLUMN).columns
        return deltas.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in count_columns]
        )

    return ChangeTable(spark, root, schema, sum_by_key)


def get_batch_table(spark: SparkSession, root: str, batch_id: int) -> StoredTable:
    """Return the table for one micro-batch under ``root``."""
    return StoredTable(spark, f"{root}/{batch_id:012d}")


def run_available(spark: SparkSession, writer: DataStreamWriter, folder: str) -> None:
    """Process all data available since the checkpoint in ``folder``, then stop."""
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(
        availableNow=True
    )
    with _QUERY_START_LOCK, _apply_default_config(spark, _STATE_STORE_DEFAULTS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(
    stream_df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append every row of a stream to a Parquet table."""
    spark = stream_df.sparkSession
    path = f"{folder}/table"
    writer = stream_df.writeStream.format("parquet").option("path", path)
    with open_file_per_folder(spark):
        run_available(spark, writer.partitionBy(*partition_by), folder)
    return spark.read.schema(stream_df.schema).parquet(path).select(stream_df.columns)


def append_batches(
    stream_df: DataFrame, transform: Callable[[DataFrame], DataFrame], folder: str
) -> DataFrame:
    """Apply ``transform`` to each micro-batch and append the result to a table.

    Unlike a streaming plan, ``transform`` can inspect the batch first to detect hot keys.
    """
    spark = stream_df.sparkSession
    root = f"{folder}/table"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        get_batch_table(spark, root, batch_id).read_or_write(
            lambda: transform(batch_df)
        )

    run_available(spark, stream_df.writeStream.foreachBatch(write_batch), folder)
    batch_tables = [
        get_batch_table(spark, root, int(name))
        for name in Location(spark, root).children()
    ]
    paths = [version.path for table in batch_tables if (version := table.current())]
    if not paths:
        return transform(spark.createDataFrame([], stream_df.schema))
    return spark.read.parquet(*paths)


def upsert_stream(
    aggregated_df: DataFrame, keys: Sequence[str], folder: str
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregation into a table, matching on ``keys``."""
    spark = aggregated_df.sparkSession
    table = ChangeTable(
        spark,
        f"{folder}/table",
        aggregated_df.schema,
        lambda changes: get_latest_rows(changes, keys, [BATCH_COLUMN]),
    )
    run_available(
        spark,
        aggregated_df.writeStream.outputMode("update").foreachBatch(table.apply),
        folder,
    )
    return table.read()


@contextmanager
def _apply_default_config(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
