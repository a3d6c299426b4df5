"""Jobs that clean the raw tables and impute missing values."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from creditcue.functions.text import recode, strip_space, to_number
from creditcue.jobs.inputs import read_profiles
from creditcue.operators.checksums import RowCheck
from creditcue.operators.counting import count_categories, count_codes
from creditcue.operators.imputation import (
    column_modes,
    count_nulls,
    fill_constants,
    fill_means,
    fit_group_modes,
    numeric_columns,
)
from creditcue.operators.panel import strip_columns
from creditcue.plans import cleaning
from creditcue.schema import AGE_COLUMNS, CODE_COLUMNS, CUSTOMER_KEY, LOG_TABLES
from creditcue.sources.scratch import resolve_output_dir, scratch_scope
from creditcue.sources.store import StoredTable
from creditcue.sources.tables import read_log, read_table


def clean_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    bin_counts: Mapping[str, int] = cleaning.BIN_COUNTS,
) -> DataFrame:
    """Clean train and test snapshots together: strip whitespace, bin ages and impute nulls.

    The raw data is scanned three times. The result is committed only after verifying that each
    split's rows were preserved.
    """
    raw = read_profiles(spark, data_dir)
    table = StoredTable(
        spark, f"{resolve_output_dir(spark, out_dir, 'clean_profiles')}/profiles"
    )
    check = RowCheck("profiles", raw, ["split", "row_id"])
    with scratch_scope():
        cleaned = cleaning.ProfileCleaner.fit(raw, bin_counts).clean(check.reading())
        return table.write(check.writing(cleaned), check=check.verify)


def clean_product_logs(
    spark: SparkSession, data_dir: str, *, undated_month: str = cleaning.UNDATED_MONTH
) -> DataFrame:
    """Clean both product logs: align schemas, zero-fill flags and assign a month to test rows."""
    train, test = (read_log(spark, data_dir, name) for name in LOG_TABLES)
    return cleaning.clean_logs(train, test, undated_month)


def normalise_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw profile code with its normalised value and row count."""
    column = col("column_name")
    normalised = cleaning.normalise_category()
    clean_value = when(
        column == "staff_flag", recode(normalised, cleaning.STAFF_SYNONYMS)
    ).otherwise(normalised)
    return count_categories(read_profiles(spark, data_dir), CODE_COLUMNS).select(
        column,
        col("category").alias("raw_value"),
        clean_value.alias("clean_value"),
        "n_rows",
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in five profile columns with each column's mode."""
    code_columns = ["gender", "segment", "join_channel", "area_name"]
    columns = [*code_columns, "customer_level"]
    profile = read_table(spark, data_dir, "train_profile").select("row_id", *columns)
    modes = column_modes(count_codes(profile, columns), numeric_columns(profile))
    with_fill_counts = profile.withColumn("n_filled", count_nulls(list(modes)))
    return fill_constants(strip_columns(with_fill_counts, code_columns), modes)


def impute_customer_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls with the customer's mode across snapshots, falling back to the column mode.

    ``n_from_customer`` and ``n_from_column`` count the values imputed by each method per row.
    """
    columns = ["gender", "relation_type", "segment", "join_channel", "area_name"]
    raw = read_table(spark, data_dir, "train_profile").select(
        "row_id", "customer_id", *columns
    )
    profile = strip_columns(raw.withColumn("n_gaps", count_nulls(columns)), columns)
    modes = fit_group_modes(raw, CUSTOMER_KEY, columns, tidy=strip_space("category"))
    with_fill_counts = modes.fill_from_groups(profile).withColumns(
        {
            "n_from_customer": col("n_gaps") - count_nulls(columns),
            "n_from_column": count_nulls(list(modes.by_column)),
        }
    )
    return fill_constants(with_fill_counts, modes.by_column).drop("n_gaps")


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both age columns as numbers and impute missing values with the column mean."""
    ages = read_table(spark, data_dir, "train_profile").select(
        "row_id", *[to_number(name).alias(name) for name in AGE_COLUMNS]
    )
    with_missing_flags = ages.withColumns(
        {f"{name}_missing": col(name).isNull() for name in AGE_COLUMNS}
    )
    return fill_means(with_missing_flags, AGE_COLUMNS)
