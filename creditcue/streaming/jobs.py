"""Jobs that read the bank's tables as file streams.

Each call processes all available files and returns the table it maintains. Subsequent calls with
the same ``out_dir`` process only new files and recover from failures without losing or duplicating
rows. Late data is never dropped, and results do not depend on arrival order.
``files_per_batch`` limits the size of a micro-batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from creditcue.functions.months import date_to_period
from creditcue.functions.outcomes import (
    count_matches_per_row,
    has_binary_label,
    has_valid_score,
    log_loss,
    divide_or_zero,
)
from creditcue.functions.text import strip_space
from creditcue.operators.boosting import QUICK, Boosting
from creditcue.operators.counting import click_counts, with_click_rates
from creditcue.operators.grouping import Grouping
from creditcue.operators.imputation import GroupModes, fit_group_modes
from creditcue.operators.panel import get_latest_rows, strip_columns
from creditcue.operators.recency import last_held
from creditcue.plans.cleaning import UNDATED_MONTH, clean_logs
from creditcue.plans.run import PropensityRun
from creditcue.schema import (
    ACCOUNT_KEY,
    CORE_PRODUCT_FLAGS,
    CORE_PRODUCTS,
    CUSTOMER_KEY,
    PRODUCT_FLAGS,
    LOG_TABLES,
    flag_of,
)
from creditcue.sources.extracts import ParquetExtracts
from creditcue.sources.scratch import resolve_output_dir
from creditcue.sources.store import VersionedFolder
from creditcue.sources.tables import read_table, read_table_stream
from creditcue.streaming.deduplication import count_distinct_rows
from creditcue.streaming.matching import count_labelled_rows
from creditcue.streaming.rates import count_purchases
from creditcue.streaming.scoring import prepare_scorer
from creditcue.streaming.sinks import append_batches, append_stream, upsert_stream
from creditcue.timeline import RunMonths


def stream_log_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    undated_month: str = UNDATED_MONTH,
) -> DataFrame:
    """Clean incoming rows from both product logs and append them to a table partitioned by month.

    Returns a summary of that table per split and month.
    """
    train, test = (
        read_table_stream(spark, data_dir, name, files_per_batch) for name in LOG_TABLES
    )
    stream_dir = _resolve_stream_dir(spark, out_dir, "stream_log_ingest")
    logs_df = append_stream(
        clean_logs(train, test, undated_month), stream_dir, partition_by=["period"]
    )
    keys = ["split", "period", "customer_id"]
    flag_counts = {
        "n_held": count_matches_per_row(PRODUCT_FLAGS, 1),
        "n_not_held": count_matches_per_row(PRODUCT_FLAGS, 0),
    }
    sum_exprs = [F.sum(name).alias(name) for name in flag_counts]
    customer_totals = Grouping.of(logs_df, keys).aggregate(
        logs_df.withColumns(flag_counts),
        lambda df: df.groupBy(keys).agg(count("*").alias("n_rows"), *sum_exprs),
    )
    return customer_totals.groupBy("split", "period").agg(
        F.sum("n_rows").alias("n_rows"),
        count("customer_id").alias("n_customers"),
        *sum_exprs,
    )


def stream_impute_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Impute missing values in incoming test snapshots with historical customer and column modes.

    The modes are fitted and saved on the first call, so imputation is consistent across restarts.
    Hot customer keys are detected separately for each micro-batch.
    """
    categorical_columns = ["gender", "segment", "join_channel", "area_name"]
    stream_dir = _resolve_stream_dir(spark, out_dir, "stream_impute_profiles")
    modes_folder = VersionedFolder(spark, f"{stream_dir}/modes")
    if not modes_folder.current():
        history = read_table(spark, data_dir, "train_profile")
        trimmed_category = strip_space("category")
        fit_group_modes(
            history,
            CUSTOMER_KEY,
            categorical_columns,
            tidy=trimmed_category,
            for_new_rows=True,
        ).save(modes_folder)
    snapshots = read_table_stream(spark, data_dir, "test_profile", files_per_batch)
    trimmed_df = strip_columns(
        snapshots.select("row_id", "customer_id", *categorical_columns),
        categorical_columns,
    )
    return append_batches(trimmed_df, GroupModes.load(modes_folder).fill, stream_dir)


def stream_latest_accounts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest snapshot per account, handling late, duplicate and restated snapshots."""
    snapshots = read_table_stream(
        spark, data_dir, "train_profile", files_per_batch
    ).select(
        *ACCOUNT_KEY, "row_id", "period", "relation_type", "segment", "activity_index"
    )
    latest_df = get_latest_rows(
        snapshots, ACCOUNT_KEY, ["period", "row_id"], count("*").alias("n_rows")
    )
    return upsert_stream(
        latest_df,
        ACCOUNT_KEY,
        _resolve_stream_dir(spark, out_dir, "stream_latest_accounts"),
    )


def stream_customer_features(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each customer's purchase rate from separate snapshot and label streams."""
    totals = count_labelled_rows(
        read_table_stream(spark, data_dir, "train_profile", files_per_batch),
        read_table_stream(spark, data_dir, "train_label", files_per_batch),
        _resolve_stream_dir(spark, out_dir, "stream_customer_features"),
    )
    return totals.select(
        "customer_id",
        date_to_period(col("first_month")).alias("first_period"),
        "n_rows",
        "labelled_rows",
        "purchases",
        divide_or_zero("purchases", "labelled_rows").alias("purchase_rate"),
    )


def stream_product_recency(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track the last month in which each customer held each core product."""
    log_df = read_table_stream(spark, data_dir, "train_log", files_per_batch).dropna(
        subset="period"
    )
    recency_df = last_held(log_df, CORE_PRODUCT_FLAGS).select(
        "customer_id",
        date_to_period(col("last_seen")).alias("last_period"),
        *[
            date_to_period(col(flag_of(product))).alias(f"{product}_last_held")
            for product in CORE_PRODUCTS
        ],
    )
    stream_dir = _resolve_stream_dir(spark, out_dir, "stream_product_recency")
    return upsert_stream(recency_df, CUSTOMER_KEY, stream_dir)


def stream_target_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain channel and area purchase rates from streaming snapshots and stored labels."""
    snapshots = read_table_stream(spark, data_dir, "train_profile", files_per_batch)
    stream_dir = _resolve_stream_dir(spark, out_dir, "stream_target_rates")
    counts = count_purchases(snapshots, ParquetExtracts(spark, data_dir), stream_dir)
    return counts.withColumn("rate", col("purchases") / col("n_rows"))


def stream_daily_click_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the daily click rate per placement, deduplicating redelivered impressions."""
    keys = ["shown_on", "placement"]
    impressions = (
        read_table_stream(spark, data_dir, "offer_impressions", files_per_batch)
        .withColumn("shown_on", col("shown_at").cast("date"))
        .select("impression_id", *keys, "click")
        .dropna()
    )
    stream_dir = _resolve_stream_dir(spark, out_dir, "stream_daily_click_rates")
    counts = count_distinct_rows(
        impressions, keys, lambda df: click_counts(df, keys), stream_dir
    )
    return with_click_rates(counts).select(*keys, "clicks", "no_clicks", "click_rate")


def stream_score_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track monthly scorecard metrics: valid row count, mean score, purchase rate and log loss."""
    is_valid = has_valid_score() & has_binary_label()
    monthly_metrics = (
        read_table_stream(spark, data_dir, "campaign_scores", files_per_batch)
        .groupBy("period")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_valid).alias("n_used"),
            avg(when(is_valid, col("score"))).alias("mean_score"),
            avg(when(is_valid, col("label"))).alias("purchase_rate"),
            avg(when(is_valid, log_loss())).alias("log_loss"),
        )
    )
    return upsert_stream(
        monthly_metrics,
        ["period"],
        _resolve_stream_dir(spark, out_dir, "stream_score_monitor"),
    )


def stream_score_accounts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    months: RunMonths = RunMonths(),
    boosting: Boosting = QUICK,
) -> DataFrame:
    """Score incoming test snapshots using stored features and the five fold models.

    Features and models are prepared on the first call, so scores are consistent across restarts.
    """
    stream_dir = _resolve_stream_dir(spark, out_dir, "stream_score_accounts")
    run = PropensityRun(
        ParquetExtracts(spark, data_dir),
        f"{stream_dir}/stages",
        months,
        boosting=boosting,
    )
    scorer = prepare_scorer(run, VersionedFolder(spark, f"{stream_dir}/scorer"))
    snapshots = read_table_stream(spark, data_dir, "test_profile", files_per_batch)
    return append_batches(
        snapshots.select("row_id", *ACCOUNT_KEY), scorer.score, stream_dir
    )


def _resolve_stream_dir(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """Return a per-job directory so streams with the same ``out_dir`` never share a checkpoint."""
    return f"{resolve_output_dir(spark, out_dir, job)}/{job}"
