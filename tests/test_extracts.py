"""Tests that CSV extracts round-trip exactly and keyless extracts get positional row IDs."""

import csv
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from creditcue.errors import DataError
from creditcue.schema import EXTRACT_TABLES, TABLE_SCHEMAS
from creditcue.sources.extracts import CsvExtracts, ParquetExtracts, export_as_csv
from creditcue.sources.keyless import FILE_NAMES, HEADER_TO_COLUMN, KeylessExtracts
from creditcue.sources.store import SnapshotStore
from tests.made_up_bank import write_tables
from tests.support import assert_same_rows, run_sql, settings


def write_keyless(directory: Path, table_name: str, rows: list[dict]) -> None:
    """Export rows with Chinese headers, in reverse column order, and integers as decimals."""
    dtypes = {
        field.name: field.dataType.simpleString() for field in TABLE_SCHEMAS[table_name]
    }
    columns = {
        header: column
        for header, column in reversed(HEADER_TO_COLUMN.items())
        if column in dtypes
    }

    def format_value(row, column):
        if row[column] is None:
            return "NA"
        return float(row[column]) if dtypes[column] == "int" else row[column]

    with open(
        directory / FILE_NAMES[table_name], "w", newline="", encoding="utf-8"
    ) as file:
        writer = csv.writer(file)
        writer.writerow(columns)
        writer.writerows(
            [format_value(row, column) for column in columns.values()] for row in rows
        )


@pytest.fixture(params=["128m", "600"], ids=["one split", "many splits"])
def any_split_size(spark, request):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield


def read_profile_lines(spark, directory, lines):
    """Write ``lines`` plus valid filler rows to a CSV and read back the sorted non-filler remarks."""
    filler = [profile_line("filler")] * 60
    (directory / "train_profile.csv").write_text("\n".join([*lines, *filler]))
    rows = CsvExtracts(spark, str(directory)).read("train_profile").collect()
    return sorted(row.remark for row in rows if row.remark != "filler")


def profile_line(remark):
    return "1" + "," * (len(TABLE_SCHEMAS["train_profile"]) - 1) + remark


HEADER = ",".join(TABLE_SCHEMAS["train_profile"].names)


def test_csv_round_trip_preserves_schema_and_values(spark, odd_dir, tmp_path):
    parquet_source = ParquetExtracts(spark, odd_dir)
    csv_source = export_as_csv(parquet_source, SnapshotStore(spark, str(tmp_path)))
    for name in EXTRACT_TABLES:
        assert csv_source.read(name).schema == TABLE_SCHEMAS[name]
        assert_same_rows(csv_source.read(name), parquet_source.read(name))


def test_csv_round_trip_preserves_special_characters(spark, tmp_path, any_split_size):
    texts = [
        "".join(chars)
        for size in range(4)
        for chars in product('",\n\r\0\\ #a', repeat=size)
    ]
    rows = [
        {"row_id": n, "remark": text} for n, text in enumerate([None, "null", *texts])
    ]
    parquet_source = ParquetExtracts(
        spark, write_tables(tmp_path / "data", {"train_profile": rows})
    )
    csv_source = export_as_csv(parquet_source, SnapshotStore(spark, str(tmp_path)))
    assert_same_rows(csv_source.read("train_profile").select("row_id", "remark"), rows)


def test_large_multiline_csv_is_read_in_multiple_partitions(spark, tmp_path):
    notes = ["plain", 'two\r\n"lines"', "\n\n\n", "long\n" * 2000]
    rows = [
        {"row_id": n, "mailing_wave": notes[3 if n == 250 else n % 3]}
        for n in range(500)
    ]
    with open(
        tmp_path / "test_profile.csv", "w", newline="", encoding="utf-8-sig"
    ) as file:
        writer = csv.DictWriter(file, TABLE_SCHEMAS["test_profile"].names)
        writer.writeheader()
        writer.writerows(rows)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        df = CsvExtracts(spark, str(tmp_path)).read("test_profile")
        assert df.select(spark_partition_id()).distinct().count() > 3
        assert_same_rows(df.select("row_id", "mailing_wave"), rows)


@pytest.mark.usefixtures("any_split_size")
def test_accepts_quote_in_unquoted_field_and_uppercase_header(spark, tmp_path):
    remarks = ['5" disk', '"two\nlines"', '8" disk']
    lines = [HEADER.upper(), *map(profile_line, remarks)]
    assert read_profile_lines(spark, tmp_path, lines) == [
        '5" disk',
        '8" disk',
        "two\nlines",
    ]


# Synthetic, intentionally malformed files.
@pytest.mark.parametrize(
    ("lines", "complaint"),
    [
        ([profile_line("a"), HEADER], "does not start with the header"),
        ([HEADER, profile_line("a"), HEADER], "MALFORMED_RECORD"),
        ([HEADER, profile_line("a,b")], "MALFORMED_RECORD"),
        (
            [HEADER, profile_line('"a\nb"'), profile_line('"open')],
            "unpaired quote in line 4",
        ),
        (
            [HEADER, profile_line('"open'), profile_line('"again')],
            "unpaired quote in line 2",
        ),
    ],
    ids=[
        "no header",
        "repeated header",
        "extra field",
        "open quote",
        "two open quotes",
    ],
)
@pytest.mark.usefixtures("any_split_size")
def test_malformed_profile_raises(spark, tmp_path, lines, complaint):
    with pytest.raises(Exception, match=complaint):
        read_profile_lines(spark, tmp_path, lines)


# Synthetic, intentionally malformed files.
@pytest.mark.parametrize(
    "content",
    [
        "label,row_id\n1,0\n",
        "row_id,label\n1,yes\n",
        "1,0\n",
        "row_id,label\n1,0\nrow_id,label\n",
    ],
)
def test_schema_mismatch_raises(spark, tmp_path, content):
    (tmp_path / "train_label.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        CsvExtracts(spark, str(tmp_path)).read("train_label").collect()


def test_keyless_row_ids_are_sequential_across_file_splits(spark, sample_dir, tmp_path):
    query = (
        "SELECT * FROM train_profile LEFT JOIN train_label USING (row_id) ORDER BY age"
    )
    rows = run_sql(sample_dir, query).to_pylist()
    # The keyless export has no remark column and encodes null as an unquoted NA.
    expected = [
        {k: v for k, v in row.items() if v != "NA" and k != "remark"}
        | {"row_id": index}
        for index, row in enumerate(rows)
    ]
    for name in ("train_profile", "train_label"):
        write_keyless(tmp_path, name, rows)
        split_bytes = (tmp_path / FILE_NAMES[name]).stat().st_size // 7
        with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
            df = KeylessExtracts(spark, str(tmp_path)).read(name)
        assert_same_rows(
            df, [map(row.get, TABLE_SCHEMAS[name].names) for row in expected]
        )


def test_keyless_logs_require_only_core_flags(spark, odd_bank, tmp_path):
    write_keyless(tmp_path, "train_log", odd_bank["train_log"])
    source = KeylessExtracts(spark, str(tmp_path))
    expected = [row | {"has_legacy_plan": None} for row in odd_bank["train_log"]]
    assert_same_rows(source.read("train_log"), expected)

    (tmp_path / FILE_NAMES["test_log"]).write_text("customer_id,period,has_tax\n")
    with pytest.raises(DataError, match="has_payroll"):
        source.read("test_log")


def test_keyless_label_row_count_mismatch_raises(spark, tmp_path):
    write_keyless(
        tmp_path, "train_profile", [dict.fromkeys(HEADER_TO_COLUMN.values())] * 3
    )
    write_keyless(tmp_path, "train_label", [{"label": 1}] * 2)
    with pytest.raises(DataError, match="2 labels cannot be matched to 3"):
        KeylessExtracts(spark, str(tmp_path)).read("train_label")


# Synthetic, intentionally malformed lines.
@pytest.mark.parametrize("name", ["train_log", "test_profile"])
@pytest.mark.parametrize("n_fields", [3, 30])
def test_keyless_line_with_wrong_field_count_raises(spark, tmp_path, name, n_fields):
    write_keyless(tmp_path, name, [dict.fromkeys(HEADER_TO_COLUMN.values())])
    with open(tmp_path / FILE_NAMES[name], "a") as file:
        file.write(",".join(["1"] * n_fields))
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        KeylessExtracts(spark, str(tmp_path)).read(name).select("customer_id").collect()
