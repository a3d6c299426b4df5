"""A table range-partitioned on an integer key, with partition pruning for range reads."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import StructType

from creditcue.sources.store import Version, VersionedFolder


class RangePartitionedTable(VersionedFolder):
    """A table sorted by key, with a directory and min/max key statistics per shuffle partition."""

    def write(self, df: DataFrame, key: str) -> Version:
        """Write ``df`` range-partitioned by ``key``, dropping rows with a null key."""

        def write_files(path: str) -> dict[str, Any]:
            repartitioned_df = df.dropna(subset=key).repartitionByRange(key)
            output_df = repartitioned_df.withColumn("range", spark_partition_id())
            output_df.sortWithinPartitions("range", key).write.partitionBy(
                "range"
            ).parquet(path)
            stored_df = self.spark.read.schema(output_df.schema).parquet(path)
            ranges = stored_df.groupBy("range").agg(F.min(key), F.max(key)).collect()
            return {
                "schema": df.schema.jsonValue(),
                "key": key,
                "ranges": sorted(ranges),
            }

        return self.publish(write_files)

    def read_between(self, lower_bound: int, upper_bound: int) -> DataFrame:
        """Read rows with a key within the inclusive bounds. Parquet skips out-of-range pages."""
        version = self.require()
        partition_paths = [
            f"{version.path}/range={partition_id}"
            for partition_id, min_key, max_key in version.manifest["ranges"]
            if min_key <= upper_bound and max_key >= lower_bound
        ]
        reader = self.spark.read.schema(StructType.fromJson(version.manifest["schema"]))
        key = col(version.manifest["key"])
        return reader.parquet(*partition_paths).where(
            key.between(lower_bound, upper_bound)
        )
