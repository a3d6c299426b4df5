"""Data quality reports on the extracts, for review before training or scoring."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    try_divide,
    when,
)

from creditcue.functions.outcomes import has_binary_label, is_purchase
from creditcue.functions.text import strip_space
from creditcue.jobs.inputs import read_profiles
from creditcue.operators.counting import (
    CATEGORY_KEYS,
    count_categories,
    count_codes,
    sum_rows_where,
)
from creditcue.operators.imputation import describe_groups, fill_constants
from creditcue.operators.panel import union_splits, strip_columns
from creditcue.operators.sketches import frequent_values, split_bundle_key
from creditcue.plans.cleaning import normalise_category
from creditcue.schema import ACCOUNT_KEY, AGE_COLUMNS, CODE_COLUMNS, CUSTOMER_KEY
from creditcue.sources.tables import read_table
from creditcue.timeline import RunMonths

# 2**13 HyperLogLog buckets: a standard error of 1.2% in about 8 KB per group.
_SKETCH_BITS = 13


def label_alignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class balance and the number of rows without a valid label for each month.

    Labels that have no profile row are reported under a null period.
    """
    profile = read_table(spark, data_dir, "train_profile")
    labels = read_table(spark, data_dir, "train_label").withColumn("matched", lit(True))
    n_positive = count_if(is_purchase())
    n_valid = count_if(has_binary_label())
    return (
        profile.join(labels, "row_id", "full")
        .groupBy("period")
        .agg(
            count("*").alias("n_rows"),
            n_positive.alias("n_positive"),
            (n_valid - n_positive).alias("n_negative"),
            (count("matched") - n_valid).alias("n_unknown"),
            (count("*") - count("matched")).alias("n_unmatched"),
            try_divide(n_positive, n_valid).alias("positive_share"),
        )
    )


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer-mode imputation counts, conflicting values and ties for each code column."""
    profiles = read_profiles(spark, data_dir)
    customer_stats = describe_groups(
        profiles, CUSTOMER_KEY, CODE_COLUMNS, tidy=normalise_category()
    )
    n_from_customer = F.sum(when(col("n_values") > 0, col("n_gaps")).otherwise(0))
    return customer_stats.groupBy("column_name").agg(
        F.sum("n_present").alias("n_present"),
        n_from_customer.alias("n_from_customer"),
        (F.sum("n_gaps") - n_from_customer).alias("n_from_column"),
        count_if(col("n_values") > 1).alias("n_mixed_customers"),
        count_if("tied").alias("n_tied_customers"),
    )


def profile_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, whitespace, empty, "NA" and distinct values by split, month and text column."""
    profiles = read_profiles(spark, data_dir)
    group_keys = ["split", "period"]
    value_counts = count_categories(
        profiles, AGE_COLUMNS + CODE_COLUMNS, group_keys, nulls=True
    )
    raw, stripped = col("category"), col("bare")
    return (
        value_counts.withColumn("bare", strip_space(raw))
        .groupBy(*group_keys, "column_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            sum_rows_where(raw.isNull()).alias("n_null"),
            sum_rows_where(raw != stripped).alias("n_spaced"),
            sum_rows_where(stripped == "").alias("n_empty"),
            sum_rows_where(stripped == "NA").alias("n_na"),
            count_distinct(stripped).alias("n_distinct"),
        )
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each code's train and test frequency and mark it "unseen", "gone" or "shared"."""
    splits = ("train", "test")
    split_filters = {f"{split}_rows": col("split") == split for split in splits}
    counts = count_codes(
        read_profiles(spark, data_dir), CODE_COLUMNS, where=split_filters, nulls=True
    )

    def compute_share(split: str) -> Column:
        n_rows = (
            read_table(spark, data_dir, f"{split}_profile").select(count("*")).scalar()
        )
        return try_divide(f"{split}_rows", n_rows).alias(f"{split}_share")

    status = (
        when(col("train_rows") == 0, "unseen")
        .when(col("test_rows") == 0, "gone")
        .otherwise("shared")
    )
    return counts.select(
        *CATEGORY_KEYS,
        *split_filters,
        *map(compute_share, splits),
        status.alias("status"),
    )


def feature_coverage(
    spark: SparkSession, data_dir: str, *, months: RunMonths = RunMonths()
) -> DataFrame:
    """Count the months of history available for each test account's features.

    A cold-start account's customer has neither snapshots nor log rows, so most features will be 0.
    """
    horizon = months.training_horizon
    history_df = read_table(spark, data_dir, "train_profile").where(
        horizon.through_cutoff()
    )
    logs = union_splits(
        read_table(spark, data_dir, "train_log").where(horizon.before_cutoff()),
        fill_constants(
            read_table(spark, data_dir, "test_log"), {"period": months.last_logged}
        ),
    )
    is_test = col("split") == "test"
    accounts = (
        union_splits(history_df, read_table(spark, data_dir, "test_profile"))
        .groupBy(*ACCOUNT_KEY)
        .agg(
            count_if(is_test).alias("n_test_rows"),
            count_distinct(when(~is_test, col("period"))).alias("account_months"),
        )
        .where(col("n_test_rows") > 0)
    )
    # These joins do not need salting: a customer has at most one account per opening date.
    for name, df in {"customer_months": history_df, "log_months": logs}.items():
        month_counts = df.groupBy("customer_id").agg(
            count_distinct("period").alias(name)
        )
        accounts = fill_constants(
            accounts.join(month_counts, "customer_id", "left"), {name: 0}
        )
    return accounts.withColumn(
        "is_cold", col("customer_months") + col("log_months") == 0
    )


def approx_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customers per join channel, for each month and for period ``all``.

    HyperLogLog sketches are built in one pass, then merged across months for the overall count.
    """
    profile = read_table(spark, data_dir, "train_profile")
    sketches = profile.groupBy("period", "join_channel", split_bundle_key()).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("customer_id", _SKETCH_BITS).alias("ids"),
    )
    return (
        strip_columns(sketches, ["join_channel"])
        .withColumn("period", explode(array("period", lit("all"))))
        .groupBy("period", "join_channel")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("n_customers"),
        )
    )


def approx_frequent_values(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find the customers, channels, areas and regions that appear in at least ``share`` of snapshots.

    These heavy hitters are the candidate modes. A customer ID among them is probably a placeholder.
    """
    code_columns = ["join_channel", "area_name", "customer_region"]
    profile = strip_columns(read_table(spark, data_dir, "train_profile"), code_columns)
    return frequent_values(profile, ["customer_id", *code_columns], share)
