"""Read the bank's Parquet tables, each a file or directory at ``<data_dir>/<name>.parquet``."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditcue.schema import TABLE_SCHEMAS, get_flag_columns, build_log_schema


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, so no files are opened for schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a product log, merging file schemas to include every flag column, declared or not."""
    path = f"{data_dir}/{name}.parquet"
    flags = get_flag_columns(spark.read.parquet(path, mergeSchema=True).columns)
    return spark.read.schema(build_log_schema(flags)).parquet(path)


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that ingests each new file exactly once."""
    # By default, Spark skips files more than a week older than the latest file it has seen.
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain streaming source path must be a directory, but a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def create_report_df(
    spark: SparkSession, records: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame of fitted model statistics with the given DDL schema.

    Converting through Arrow keeps the data in the JVM and avoids starting a Python worker.
    """
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.table(dict(zip(schema.names, zip(*records)))), schema
    )
