"""The five raw inputs of a propensity run, as CSV files with headers or as Parquet tables."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, from_csv, xxhash64

from creditcue.operators.grouping import ROWS_PER_TASK, estimate_task_count
from creditcue.schema import (
    EXTRACT_TABLES,
    LOG_TABLES,
    PROFILE_TABLES,
    TABLE_SCHEMAS,
    get_flag_columns,
    build_log_schema,
)
from creditcue.session import map_concurrently
from creditcue.sources.large_files import read_csv_records
from creditcue.sources.scratch import materialize_stage
from creditcue.sources.store import SnapshotStore, digest
from creditcue.sources.tables import read_log, read_table

# RFC 4180 with a header, and no trimming: padding is part of the raw values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped from quoted text.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class ParquetExtracts:
    """Reader for a directory that stores each extract as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the file or directory path of an extract."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read an extract with its declared schema. Logs may have additional flag columns."""
        return (read_log if name in LOG_TABLES else read_table)(
            self.spark, self.folder, name
        )

    def read_columnar(self, name: str) -> DataFrame:
        """Read an extract in a columnar format that is cheap to scan repeatedly."""
        return self.read(name)

    def version(self, names: Sequence[str] = EXTRACT_TABLES) -> str:
        """Fingerprint the extracts by file path, size and modification time. Reads no content."""
        file_hash = xxhash64("path", "length", "modificationTime")
        paths = [self.path(name) for name in names]
        files = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return digest(files.agg(count("*"), bit_xor(file_hash)).first())


@dataclass(frozen=True)
class CsvExtracts(ParquetExtracts):
    """Reader for a directory that stores each extract as a ``<name>.csv`` file or directory."""

    def path(self, name: str) -> str:
        """Return the file or directory path of an extract."""
        return f"{self.folder}/{name}.csv"

    def read(self, name: str) -> DataFrame:
        """Read an extract in input splits, using the same parsing rules regardless of size.

        Every file must start with a header, matched case-insensitively. Missing or repeated
        headers, wrong field counts and values that violate the schema are errors. Only profiles
        contain free text, so only they support multiline fields.
        """
        schema = TABLE_SCHEMAS[name]
        path = self.path(name)
        # An unquoted empty field is always null. Use a null marker that appears in no file so that
        # a quoted empty field remains an empty string.
        options = {**_CSV_OPTIONS, "mode": "FAILFAST", "nullValue": uuid.uuid4().hex}
        if name in PROFILE_TABLES:
            fields = from_csv("record", schema.toDDL(), options).alias("fields")
            records = read_csv_records(self.spark, path, schema.names)
            return records.select(fields).select("fields.*")
        if name in LOG_TABLES:
            header = self.spark.read.csv(path, header=True).columns
            schema = build_log_schema(
                get_flag_columns([column.lower() for column in header])
            )
        reader = self.spark.read.option("columnPruning", False)
        return reader.csv(path, schema, enforceSchema=False, **options)

    def read_columnar(self, name: str) -> DataFrame:
        """Parse an extract once and materialize it as Parquet in scratch space."""
        return materialize_stage(self.spark, lambda: self.read(name))


def export_as_csv(source: ParquetExtracts, store: SnapshotStore) -> CsvExtracts:
    """Export the five extracts losslessly to CSV, reusing an existing export of the same inputs.

    Large extracts are written as multiple gzip files, each of which is read by a single task.
    """
    spark = source.spark

    def write_extract(name: str, target: CsvExtracts) -> None:
        df = source.read(name)
        compression = "none" if estimate_task_count(df) == 1 else "gzip"
        writer = df.write.option("maxRecordsPerFile", ROWS_PER_TASK)
        writer.csv(target.path(name), compression=compression, **_CSV_OPTIONS)

    def write_all_extracts(path: str) -> dict:
        target = CsvExtracts(spark, path)
        map_concurrently(
            spark, lambda name: write_extract(name, target), EXTRACT_TABLES
        )
        return {"tables": EXTRACT_TABLES}

    folder = store.folder("extracts", inputs=source.version())
    return CsvExtracts(
        spark, (folder.current() or folder.publish(write_all_extracts)).path
    )
