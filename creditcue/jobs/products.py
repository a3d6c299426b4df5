"""Customer holdings and recency features from the product log."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, zeroifnull

from creditcue.functions.months import (
    calendar_months_between,
    period_start_date,
    months_since,
    date_to_period,
    recency_bucket,
    shift_period,
)
from creditcue.operators.encoding import min_max_scale
from creditcue.operators.joins import join_lookup
from creditcue.operators.recency import last_held, last_held_by_cutoff
from creditcue.plans.features import build_product_features, build_product_indicators
from creditcue.schema import (
    CORE_PRODUCT_FLAGS,
    CORE_PRODUCTS,
    PRODUCT_FLAGS,
    PRODUCTS,
    flag_of,
)
from creditcue.sources.extracts import ParquetExtracts
from creditcue.sources.scratch import materialize, resolve_output_dir
from creditcue.sources.store import SnapshotStore, StoredTable, repartition_for_write
from creditcue.sources.tables import read_log, read_table
from creditcue.timeline import FeatureWindow


def product_features(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    horizon: FeatureWindow = FeatureWindow(),
    products: Sequence[str] = CORE_PRODUCTS,
) -> DataFrame:
    """Return whether each customer held each product before the cutoff, and its recency bucket.

    The result is cached by split, window and input version, as is its one-hot encoded form,
    ``product_indicators``, which has one 0/1 column per bucket.
    """
    log = read_log(spark, data_dir, "train_log").where(horizon.before_cutoff())
    store = SnapshotStore(spark, resolve_output_dir(spark, out_dir, "product_features"))
    input_version = ParquetExtracts(spark, data_dir).version(["train_log"])
    parameters = {
        "split": "train",
        "inputs": input_version,
        "products": list(products),
        **asdict(horizon),
    }
    features_df = store.table("product_features", **parameters).read_or_write(
        lambda: build_product_features(log, horizon.cutoff, products)
    )
    store.table("product_indicators", **parameters).read_or_write(
        lambda: features_df.select("customer_id", *build_product_indicators(products))
    )
    return features_df


def recency_months(
    spark: SparkSession, data_dir: str, *, horizon: FeatureWindow = FeatureWindow()
) -> DataFrame:
    """Return the number of full 30-day intervals since each customer last held each product.

    For a product that was never held, recency is measured from the start of the horizon.
    """
    log = read_table(spark, data_dir, "train_log").where(horizon.before_cutoff())
    start_date = period_start_date(lit(horizon.start))
    recency_columns = {
        f"{product}_months_since": months_since(
            coalesce(flag_of(product), start_date), horizon.cutoff, slack_days=0
        )
        for product in PRODUCTS
    }
    return (
        last_held(log, PRODUCT_FLAGS)
        .withColumns(recency_columns)
        .select("customer_id", *recency_columns)
    )


def scaled_recency(
    spark: SparkSession, data_dir: str, *, horizon: FeatureWindow = FeatureWindow()
) -> DataFrame:
    """Min-max scale each core product's months since last held (0 if never) across customers."""
    log = read_table(spark, data_dir, "train_log").where(horizon.before_cutoff())
    recency_columns = {
        f"{product}_scaled": zeroifnull(
            months_since(col(flag_of(product)), horizon.cutoff)
        )
        for product in CORE_PRODUCTS
    }
    recency_df = (
        last_held(log, CORE_PRODUCT_FLAGS)
        .withColumns(recency_columns)
        .select("customer_id", *recency_columns)
    )
    return min_max_scale(materialize(recency_df), list(recency_columns))


def product_recency_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    horizon: FeatureWindow = FeatureWindow(),
) -> DataFrame:
    """Backfill recency buckets for every monthly cutoff into a table partitioned by cutoff."""
    log = read_table(spark, data_dir, "train_log").where(horizon.before_cutoff())
    cutoff = col("cutoff")
    recency_df = last_held_by_cutoff(log, CORE_PRODUCT_FLAGS, horizon.cutoff).select(
        date_to_period(cutoff).alias("cutoff"),
        "customer_id",
        *[
            recency_bucket(calendar_months_between(col(flag), cutoff)).alias(
                f"{product}_bucket"
            )
            for product, flag in zip(CORE_PRODUCTS, CORE_PRODUCT_FLAGS)
        ],
    )
    output_dir = resolve_output_dir(spark, out_dir, "product_recency_backfill")
    table = StoredTable(spark, f"{output_dir}/product_recency_by_cutoff")
    return table.write(
        repartition_for_write(recency_df, "cutoff"), partition_by=["cutoff"]
    )


def previous_month_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each snapshot to its customer's previous-month holdings, which are null if not logged."""
    holdings = (
        read_table(spark, data_dir, "train_log")
        .dropna(subset="period")
        .groupBy("customer_id", col("period").alias("log_period"))
        .agg(
            *[
                F.max(col(flag).eqNullSafe(1).cast("int")).alias(flag)
                for flag in CORE_PRODUCT_FLAGS
            ]
        )
    )
    snapshots = read_table(spark, data_dir, "train_profile").select(
        "row_id", "customer_id", shift_period(col("period"), -1).alias("log_period")
    )
    is_logged = col(CORE_PRODUCT_FLAGS[0]).isNotNull()
    return join_lookup(snapshots, holdings, ["customer_id", "log_period"]).select(
        *snapshots.columns, is_logged.alias("logged"), *CORE_PRODUCT_FLAGS
    )
