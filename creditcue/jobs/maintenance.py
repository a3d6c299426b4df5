"""Maintenance jobs that deduplicate, sort and upsert stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last, col, count, spark_partition_id

from creditcue.functions.months import period_start_date, months_since, date_to_period
from creditcue.functions.text import recode
from creditcue.jobs.inputs import read_profiles
from creditcue.operators.grouping import Grouping
from creditcue.operators.imputation import fill_constants
from creditcue.operators.ordering import running_totals
from creditcue.operators.panel import get_latest_rows, get_latest_snapshots, upsert
from creditcue.operators.recency import last_held
from creditcue.schema import (
    ACCOUNT_KEY,
    ACCOUNT_MONTH_KEY,
    CORE_PRODUCT_FLAGS,
    LOG_TABLES,
)
from creditcue.session import run_concurrently
from creditcue.sources.scratch import resolve_output_dir
from creditcue.sources.store import StoredTable
from creditcue.sources.tables import read_table
from creditcue.timeline import RunMonths


def upsert_latest_accounts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert the new month's extract into the stored table of each account's latest snapshot.

    The table is initialised from the training extract if it does not exist in ``out_dir``. A
    late-arriving snapshot never overwrites one from a later month, so the upsert is safe to rerun.
    """
    profiles = read_profiles(spark, data_dir)

    def get_latest_accounts(split: str) -> DataFrame:
        snapshots = profiles.where(col("split") == split)
        return get_latest_snapshots(snapshots, ACCOUNT_KEY, ["period", "row_id"])

    output_dir = resolve_output_dir(spark, out_dir, "upsert_latest_accounts")
    table = StoredTable(spark, f"{output_dir}/accounts")
    stored_df = table.read_or_write(lambda: get_latest_accounts("train")).drop(
        "outcome"
    )
    merged_df = table.write(
        upsert(
            stored_df, get_latest_accounts("test"), ACCOUNT_KEY, "period", on_tie=True
        )
    )
    return merged_df.select(
        *ACCOUNT_KEY,
        "split",
        "row_id",
        "period",
        "segment",
        "area_name",
        "activity_index",
        "outcome",
    )


def merge_monthly_holdings(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    months: RunMonths = RunMonths(),
) -> DataFrame:
    """Incrementally update the stored last-held months from the new month's log.

    The history is read only if the table does not exist in ``out_dir``. Late-arriving rows never
    overwrite a later month, so the merge is safe to rerun.
    """
    train_log, test_log = (read_table(spark, data_dir, name) for name in LOG_TABLES)
    history_df = train_log.where(months.training_horizon.before_cutoff())
    new_log = fill_constants(test_log, {"period": months.last_logged})

    output_dir = resolve_output_dir(spark, out_dir, "merge_monthly_holdings")
    table = StoredTable(spark, f"{output_dir}/holdings")
    stored_df = table.read_or_write(lambda: _get_latest_holdings(history_df)).drop(
        "outcome"
    )
    merge_keys = ["customer_id", "product"]
    merged_df = table.write(
        upsert(
            stored_df,
            _get_latest_holdings(new_log),
            merge_keys,
            "last_period",
            on_tie=False,
        )
    )
    return merged_df.select(
        *merge_keys,
        "last_period",
        months_since(period_start_date(col("last_period")), months.scoring).alias(
            "months_since"
        ),
        recode(col("outcome"), {"updated": "advanced"}).alias("outcome"),
    )


def dedupe_snapshots(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate and store the panel, keeping the last delivered version of each account-month."""
    profile = read_table(spark, data_dir, "train_profile")
    n_versions = count("*").alias("n_versions")
    deduplicated_df = Grouping.of(profile, ACCOUNT_MONTH_KEY).aggregate(
        profile,
        lambda df: get_latest_rows(df, ACCOUNT_MONTH_KEY, ["row_id"], n_versions),
    )
    table = StoredTable(
        spark, f"{resolve_output_dir(spark, out_dir, 'dedupe_snapshots')}/snapshots"
    )
    return table.write(deduplicated_df).select(
        *ACCOUNT_MONTH_KEY,
        "row_id",
        "relation_type",
        "segment",
        "activity_index",
        "n_versions",
    )


def store_sorted_log(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Store the product log sorted by customer and month, and return each group's start position."""
    log = read_table(spark, data_dir, "train_log")
    sort_keys = [asc("customer_id"), asc_nulls_last("period")]
    table = StoredTable(
        spark, f"{resolve_output_dir(spark, out_dir, 'store_sorted_log')}/sorted_log"
    )
    row_counts = log.groupBy("customer_id", "period").agg(count("*").alias("n_rows"))
    _, index_df = run_concurrently(
        spark,
        # Break ties by input partition ID to spread a skewed customer-month across many tasks.
        lambda: table.write(log.orderBy(*sort_keys, spark_partition_id())),
        lambda: running_totals(row_counts, sort_keys, {"last_position": col("n_rows")}),
    )
    first_position = col("last_position") - col("n_rows") + 1
    return index_df.select(*row_counts.columns, first_position.alias("first_position"))


def _get_latest_holdings(log: DataFrame) -> DataFrame:
    """Return one row per customer and product ever held in ``log``, with its ``last_period``."""
    holdings = last_held(log, CORE_PRODUCT_FLAGS).unpivot(
        "customer_id", list(CORE_PRODUCT_FLAGS), "product", "month"
    )
    return holdings.dropna(subset="month").select(
        "customer_id", "product", date_to_period(col("month")).alias("last_period")
    )
