"""Account and customer features from labelled snapshots, using only labels before the cutoff."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    row_number,
    when,
    zeroifnull,
)

from creditcue.functions.months import (
    calendar_months_between,
    period_start_date,
    date_to_period,
    recency_bucket,
)
from creditcue.functions.outcomes import is_purchase, divide_or_zero
from creditcue.jobs.inputs import read_labelled, read_profiles
from creditcue.operators.counting import CATEGORY_KEYS
from creditcue.operators.encoding import vectorise
from creditcue.operators.grouping import Grouping, repartition_by_key
from creditcue.operators.imputation import count_nulls
from creditcue.operators.panel import join_purchases, get_latest_snapshots, union_splits
from creditcue.plans.cleaning import BIN_COUNTS, ROW_KEYS, ProfileCleaner
from creditcue.plans.features import (
    Layout,
    build_account_features,
    build_account_vocabulary,
    build_customer_features,
)
from creditcue.schema import ACCOUNT_KEY, PROFILE_TABLES, RATE_COLUMNS, UNUSED_COLUMNS
from creditcue.session import run_concurrently
from creditcue.sources.extracts import ParquetExtracts
from creditcue.sources.scratch import materialize, resolve_output_dir
from creditcue.sources.store import SnapshotStore, StoredTable, repartition_for_write
from creditcue.sources.tables import read_table
from creditcue.timeline import FeatureWindow

FEATURE_REQUESTS = (
    FeatureWindow(start="2015-01"),
    FeatureWindow(start="2015-07"),
    FeatureWindow(start="2015-01"),
)


def labelled_history(
    spark: SparkSession, data_dir: str, *, horizon: FeatureWindow = FeatureWindow()
) -> DataFrame:
    """Union the window's labelled rows and the test extract into the raw panel used for scoring."""
    labelled_df = read_labelled(spark, data_dir).where(horizon.through_cutoff())
    panel = union_splits(
        labelled_df, read_table(spark, data_dir, "test_profile"), all_columns=True
    )
    return panel.select("split", *ROW_KEYS, "label", "remark", "mailing_wave")


def account_features(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    horizon: FeatureWindow = FeatureWindow(),
    bin_counts: Mapping[str, int] = BIN_COUNTS,
) -> DataFrame:
    """Return each account's latest cleaned attributes and its channel and area purchase rates.

    The result holds the category value for each one-hot group and is cached by split, window and
    input version. Its encoded form, ``account_indicators``, is cached too: a sparse vector with a
    0/1 entry for every observed value, followed by the two rates. The ``vocabulary`` table holds
    the feature names for the vector.
    """

    def build_features() -> DataFrame:
        raw_df = read_profiles(spark, data_dir).drop(*UNUSED_COLUMNS)
        history_df = raw_df.where((col("split") == "train") & horizon.through_cutoff())
        labels = read_table(spark, data_dir, "train_label")
        # Clean only the latest rows and the counts used for the rates, not the full history.
        cleaner, latest_df, counts = run_concurrently(
            spark,
            lambda: ProfileCleaner.fit(raw_df, bin_counts),
            lambda: materialize(
                get_latest_snapshots(history_df, ACCOUNT_KEY, ["period", "row_id"])
            ),
            lambda: materialize(
                _count_raw_outcomes(history_df.where(horizon.before_cutoff()), labels)
            ),
        )
        return build_account_features(
            cleaner.clean(latest_df),
            _compute_category_rates(cleaner.clean_codes(counts)),
        )

    def build_indicators() -> DataFrame:
        table = store.table("vocabulary", **parameters)
        layout = Layout.of(
            table.read_or_write(lambda: build_account_vocabulary(accounts))
        )
        encoded_df = layout.encode(accounts, ACCOUNT_KEY, "account")
        return vectorise(encoded_df, layout.names("account")).select(
            *ACCOUNT_KEY, "features"
        )

    store = SnapshotStore(spark, resolve_output_dir(spark, out_dir, "account_features"))
    input_version = ParquetExtracts(spark, data_dir).version(
        [*PROFILE_TABLES, "train_label"]
    )
    parameters = {
        "split": "train",
        "inputs": input_version,
        "bins": dict(bin_counts),
        **asdict(horizon),
    }
    accounts = store.table("account_features", **parameters).read_or_write(
        build_features
    )
    store.table("account_indicators", **parameters).read_or_write(build_indicators)
    return accounts


def customer_features(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    horizon: FeatureWindow = FeatureWindow(),
) -> DataFrame:
    """Return whether each customer is new at the cutoff and their purchase frequency before it.

    The result is cached by split, window and input version.
    """
    output_dir = resolve_output_dir(spark, out_dir, "customer_features")
    features_df = feature_snapshot_reuse(
        spark, data_dir, out_dir=output_dir, requests=[horizon]
    )
    return features_df.drop("request_no", "reused")


def feature_snapshot_reuse(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    requests: Sequence[FeatureWindow] = FEATURE_REQUESTS,
) -> DataFrame:
    """Serve requests for customer features in order, computing each window only once.

    ``reused`` indicates whether a request was served from an existing complete snapshot.
    """
    store = SnapshotStore(
        spark, resolve_output_dir(spark, out_dir, "feature_snapshot_reuse")
    )
    input_version = ParquetExtracts(spark, data_dir).version(
        ["train_profile", "train_label"]
    )
    labelled_df = read_labelled(spark, data_dir)
    results = []
    for request_no, horizon in enumerate(requests, start=1):
        table = store.table(
            "customer_features", split="train", inputs=input_version, **asdict(horizon)
        )
        reused = table.current() is not None
        if not reused:
            table.write(
                build_customer_features(
                    labelled_df.where(horizon.through_cutoff()), horizon.cutoff
                )
            )
        features_df = table.read().select(lit(request_no).alias("request_no"), "*")
        results.append(features_df.withColumn("reused", lit(reused)))
    return reduce(DataFrame.unionByName, results)


def customer_features_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    horizon: FeatureWindow = FeatureWindow(),
) -> DataFrame:
    """Backfill customer features for every monthly cutoff into a table partitioned by cutoff."""
    monthly_df = (
        read_labelled(spark, data_dir)
        .where(horizon.through_cutoff())
        .groupBy(col("period").alias("cutoff"), "customer_id")
        .agg(count("label").alias("labelled"), count_if(is_purchase()).alias("bought"))
    )
    # Each window partition has one row per month, however many accounts the customer has.
    customer_window = Window.partitionBy("customer_id").orderBy("cutoff")
    preceding_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    features_df = monthly_df.select(
        "cutoff",
        "customer_id",
        (row_number().over(customer_window) == 1).cast("int").alias("is_new"),
        zeroifnull(F.sum("labelled").over(preceding_window)).alias("labelled_rows"),
        zeroifnull(F.sum("bought").over(preceding_window)).alias("purchases"),
    ).withColumn("purchase_rate", divide_or_zero("purchases", "labelled_rows"))

    output_dir = resolve_output_dir(spark, out_dir, "customer_features_backfill")
    table = StoredTable(spark, f"{output_dir}/customer_features_by_cutoff")
    return table.write(
        repartition_for_write(features_df, "cutoff"), partition_by=["cutoff"]
    )


def account_label_history(
    spark: SparkSession, data_dir: str, *, horizon: FeatureWindow = FeatureWindow()
) -> DataFrame:
    """Return each account's number of purchase months and purchase recency before the cutoff."""
    history_df = read_table(spark, data_dir, "train_profile").where(
        horizon.through_cutoff()
    )
    labels = read_table(spark, data_dir, "train_label")
    grouping = Grouping.of(history_df, ACCOUNT_KEY)
    joined_df = join_purchases(
        *[
            repartition_by_key(df, grouping.tasks, "row_id")
            for df in (history_df, labels)
        ]
    )
    return grouping.aggregate(
        joined_df, lambda df: _aggregate_label_history(df, horizon)
    )


def _aggregate_label_history(df: DataFrame, horizon: FeatureWindow) -> DataFrame:
    monthly_df = df.groupBy(*ACCOUNT_KEY, "period").agg(F.max("label").alias("label"))
    purchase_month = when(
        horizon.before_cutoff() & is_purchase(), period_start_date(col("period"))
    )
    months_since_purchase = calendar_months_between(
        F.max(purchase_month), period_start_date(lit(horizon.cutoff))
    )
    return monthly_df.groupBy(*ACCOUNT_KEY).agg(
        count_if(horizon.before_cutoff()).alias("n_months"),
        count(purchase_month).alias("n_purchase_months"),
        date_to_period(F.max(purchase_month)).alias("last_purchase_period"),
        recency_bucket(months_since_purchase).alias("recency_bucket"),
    )


def _count_raw_outcomes(snapshots: DataFrame, labels: DataFrame) -> DataFrame:
    """Count rows and purchases by raw channel and area, and by customer where either is null."""
    imputation_key = when(count_nulls(RATE_COLUMNS) > 0, col("customer_id")).alias(
        "customer_id"
    )
    return (
        join_purchases(snapshots, labels)
        .groupBy(imputation_key, *RATE_COLUMNS)
        .agg(
            F.min("row_id").alias("row_id"),
            count("*").alias("n_rows"),
            count_if(is_purchase()).alias("purchases"),
        )
    )


def _compute_category_rates(outcome_counts: DataFrame) -> DataFrame:
    unpivoted_df = outcome_counts.unpivot(
        ["n_rows", "purchases"], list(RATE_COLUMNS), *CATEGORY_KEYS
    )
    rate = F.sum("purchases") / F.sum("n_rows")
    return unpivoted_df.dropna().groupBy(*CATEGORY_KEYS).agg(rate.alias("rate"))
