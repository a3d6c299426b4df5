"""Parse CSV files delivered by branches, stored as one row per line.

Input rows have ``line_id``, ``delivery_id``, ``file_kind`` and ``line_text``. File sizes can be
heavily skewed, so no step shuffles a whole file into one partition: lines are parsed in place, and
only the headers are redistributed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    get,
    left,
    length,
    lit,
    min_by,
    nullif,
    regexp_replace,
    when,
)

from creditcue.functions.csv_fields import (
    split_fields,
    parse_date,
    parse_id,
    parse_period,
)
from creditcue.operators.joins import fits_broadcast, join_lookup
from creditcue.operators.ordering import number_rows
from creditcue.schema import PRODUCT_FLAGS, SNAPSHOT_COLUMNS
from creditcue.sources.scratch import materialize
from creditcue.sources.store import StoredTable

_LINE_COLUMNS = ("line_id", "delivery_id", "line_text")


def parse_profile_lines(lines: DataFrame) -> DataFrame:
    """Parse the data lines of profile files into a ``status`` and the 23 snapshot fields.

    The status is ``bad_shape`` for malformed quoting or a wrong field count, ``bad_key`` for an
    invalid customer ID, period or opening date, and ``ok`` otherwise. Only the keys are cast; other
    fields remain raw strings, or null if empty. All parsed fields are null for invalid lines.
    """
    profile_lines = _filter_non_empty_lines(lines, "profile")
    headers = profile_lines.groupBy("delivery_id").agg(
        F.min("line_id").alias("header_id")
    )
    split_df = _split_data_lines(profile_lines, headers)

    raw_fields = {
        name: nullif(get("fields", index), lit(""))
        for index, name in enumerate(SNAPSHOT_COLUMNS)
    }
    parsed_keys = {
        "customer_id": parse_id(raw_fields["customer_id"]),
        "open_date": parse_date(raw_fields["open_date"]),
        "period": parse_period(raw_fields["period"]),
    }
    is_valid = (
        col("customer_id").isNotNull()
        & col("period").isNotNull()
        & (col("open_date").isNotNull() | raw_fields["open_date"].isNull())
    )
    parsed_df = split_df.withColumns(raw_fields | parsed_keys)
    return _with_validation_status(
        parsed_df, SNAPSHOT_COLUMNS, lit(len(SNAPSHOT_COLUMNS)), is_valid, "bad_key"
    )


def parse_log_lines(
    lines: DataFrame, flags: Sequence[str] = PRODUCT_FLAGS
) -> DataFrame:
    """Parse the data lines of log files into a ``status`` and fields resolved by header name.

    The status is ``bad_shape`` for malformed quoting or a field count that differs from the
    header's, ``bad_value`` for an invalid customer ID, period or flag, and ``ok`` otherwise. Empty
    flags become 0, and columns missing from the file are null. Columns other than the keys and
    ``flags`` are ignored. All parsed fields are null for invalid lines.
    """
    log_lines = _filter_non_empty_lines(lines, "log")
    columns = ("customer_id", "period", *flags)
    header = regexp_replace(min_by("text", "line_id"), r"\A\x{FEFF}", "")
    headers = (
        log_lines.groupBy("delivery_id")
        .agg(F.min("line_id").alias("header_id"), split_fields(header).alias("names"))
        .withColumn("width", array_size("names"))
        # A missing column gets index -1, for which ``get`` returns null.
        .withColumns(
            {
                f"{name}_place": array_position("names", name).cast("int") - 1
                for name in columns
            }
        )
        .drop("names")
    )
    split_df = _split_data_lines(log_lines, headers)

    raw_fields = {name: get("fields", col(f"{name}_place")) for name in columns}
    parsed_fields = {
        "customer_id": parse_id(raw_fields["customer_id"]),
        "period": parse_period(raw_fields["period"]),
        **{flag: (raw_fields[flag] == "1").cast("int") for flag in flags},
    }
    is_valid = col("customer_id").isNotNull() & (
        col("period").isNotNull() | (coalesce(raw_fields["period"], lit("")) == "")
    )
    for flag in flags:
        is_valid &= coalesce(raw_fields[flag], lit("")).isin("", "0", "1")
    return _with_validation_status(
        split_df.withColumns(parsed_fields),
        columns,
        col("width"),
        is_valid,
        "bad_value",
    )


def store_parsed_lines(
    parsed_df: DataFrame,
    table: StoredTable,
    valid_status: str = "ok",
    partition_by: Sequence[str] = (),
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Write good rows to ``outcome=accepted``, and bad lines with text to ``outcome=quarantined``.

    Each of the two folders is a Parquet table of its own. One pass writes both, and they appear
    together, after any ``check``. Returns all lines as stored, without their text.
    """
    is_valid = col("status") == valid_status
    outcome = when(is_valid, "accepted").otherwise("quarantined")
    output_df = parsed_df.withColumns(
        {"line_text": when(~is_valid, col("line_text")), "outcome": outcome}
    )
    return table.write(output_df, ["outcome", *partition_by], check).drop(
        "outcome", "line_text"
    )


def count_data_lines(lines: DataFrame, file_kind: str) -> int:
    """Count the non-empty lines in files of the given kind, excluding headers."""
    data_line_count = count("*") - count_distinct("delivery_id")
    return _filter_non_empty_lines(lines, file_kind).agg(data_line_count).first()[0]


def label_profile_lines(lines: DataFrame) -> DataFrame:
    """Run ``parse_profile_lines``, join each line's ``label`` and replace ``ok`` with ``loaded``.

    Valid lines are marked ``misaligned`` instead if the delivery's files have different line
    counts. An invalid line still consumes its label, so subsequent labels do not shift.
    """
    pairs = pair_labels(lines).select(
        col("profile_line_id").alias("line_id"), "label", "aligned"
    )
    status = when(col("status") != "ok", col("status")).when(col("aligned"), "loaded")
    labelled_df = parse_profile_lines(lines).join(pairs, "line_id")
    return labelled_df.withColumn("status", status.otherwise("misaligned"))


def pair_labels(lines: DataFrame) -> DataFrame:
    """Pair the data lines of each delivery's label and profile files by position.

    ``aligned`` is false for the entire delivery if the two files have different line counts, since
    none of its pairs can then be trusted.
    """
    is_label = col("file_kind") == "label"
    label = when(col("text") == "0", 0).when(col("text") == "1", 1)
    non_empty_lines = _filter_non_empty_lines(lines, "profile", "label").select(
        "delivery_id", "line_id", is_label.alias("is_label"), label.alias("label")
    )
    numbered_df = number_rows(
        non_empty_lines, ["line_id"], within=["delivery_id", "is_label"]
    )

    def get_profile_value(column: str) -> Column:
        return F.max(when(~col("is_label"), col(column)))

    def get_label_value(column: str) -> Column:
        return F.max(when(col("is_label"), col(column)))

    return (
        numbered_df.where(col("position") > 1)
        .groupBy("delivery_id", (col("position") - 1).alias("row_no"))
        .agg(
            get_profile_value("line_id").alias("profile_line_id"),
            get_label_value("line_id").alias("label_line_id"),
            get_label_value("label").alias("label"),
            get_profile_value("group_size")
            .eqNullSafe(get_label_value("group_size"))
            .alias("aligned"),
        )
    )


def _filter_non_empty_lines(lines: DataFrame, *file_kinds: str) -> DataFrame:
    """Keep non-empty lines of ``file_kinds``, adding ``text`` without the trailing CR."""
    raw_text = col("line_text")
    text = when(
        raw_text.endswith("\r"), left(raw_text, length(raw_text) - 1)
    ).otherwise(raw_text)
    predicate = col("file_kind").isin(*file_kinds) & ~raw_text.isin("", "\r")
    return lines.where(predicate).withColumn("text", text)


def _split_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join each file's header metadata, drop header lines and split the rest into ``fields``."""
    headers = materialize(headers)
    joined_df = join_lookup(
        lines,
        headers,
        ["delivery_id"],
        spread_by=["line_id"],
        broadcast=fits_broadcast(headers),
    )
    data_lines = joined_df.where(col("line_id") > col("header_id"))
    return data_lines.withColumn("fields", split_fields(col("text")))


def _with_validation_status(
    parsed_df: DataFrame,
    columns: tuple[str, ...],
    field_count: Column,
    is_valid: Column,
    invalid_status: str,
) -> DataFrame:
    """Add a validation ``status`` to each line and set ``columns`` to null on invalid lines."""
    status = (
        when(~coalesce(array_size("fields") == field_count, lit(False)), "bad_shape")
        .when(is_valid, "ok")
        .otherwise(invalid_status)
    )
    is_ok = col("status") == "ok"
    return parsed_df.select(
        *_LINE_COLUMNS, status.alias("status"), *columns
    ).withColumns({name: when(is_ok, col(name)) for name in columns})
