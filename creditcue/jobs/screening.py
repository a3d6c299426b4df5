"""Jobs that screen candidate features by how well they separate buyers from other customers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from creditcue.functions.months import (
    calendar_months_between,
    period_start_date,
    recency_bucket,
)
from creditcue.functions.outcomes import has_binary_label, is_purchase, odds
from creditcue.jobs.inputs import read_labelled
from creditcue.operators.counting import CATEGORY_KEYS, target_rates
from creditcue.operators.recency import last_held
from creditcue.schema import CODE_COLUMNS, CORE_PRODUCT_FLAGS, PRODUCT_FLAGS
from creditcue.sources.tables import read_table
from creditcue.timeline import FeatureWindow

_NOT_LOGGED = -1


def product_lift(
    spark: SparkSession, data_dir: str, *, horizon: FeatureWindow = FeatureWindow()
) -> DataFrame:
    """Compute each product's lift in cutoff-month purchase rate for past holders over non-holders."""

    def sum_where(column: str, condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col(column))))

    def build_product_counts(flag: str) -> Column:
        is_holder = col(flag).isNotNull()
        return struct(
            lit(flag).alias("product"),
            sum_where("n_rows", is_holder).alias("holder_rows"),
            sum_where("purchases", is_holder).alias("holder_purchases"),
            sum_where("n_rows", ~is_holder).alias("other_rows"),
            sum_where("purchases", ~is_holder).alias("other_purchases"),
        )

    lift = try_divide(
        try_divide("holder_purchases", "holder_rows"),
        try_divide("other_purchases", "other_rows"),
    )
    return (
        _cases_with_holdings(spark, data_dir, horizon, PRODUCT_FLAGS)
        .agg(array(*map(build_product_counts, PRODUCT_FLAGS)).alias("products"))
        .select(inline("products"))
        .withColumn("lift", lift)
    )


def recency_response(
    spark: SparkSession, data_dir: str, *, horizon: FeatureWindow = FeatureWindow()
) -> DataFrame:
    """Compute the cutoff month's purchase rate by product and recency bucket (-1 if never logged)."""
    months_since_held = calendar_months_between(
        col("month"), period_start_date(lit(horizon.cutoff))
    )
    bucket = when(col("last_seen").isNull(), _NOT_LOGGED).otherwise(
        recency_bucket(months_since_held)
    )
    return (
        _cases_with_holdings(spark, data_dir, horizon, CORE_PRODUCT_FLAGS)
        .unpivot(
            ["n_rows", "purchases", "last_seen"],
            list(CORE_PRODUCT_FLAGS),
            "product",
            "month",
        )
        .groupBy("product", bucket.alias("bucket"))
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("purchases").alias("purchases"))
        .withColumn("purchase_rate", col("purchases") / col("n_rows"))
    )


def code_purchase_odds(
    spark: SparkSession, data_dir: str, *, horizon: FeatureWindow = FeatureWindow()
) -> DataFrame:
    """Compute the purchase rate and odds before the cutoff for each profile code category."""
    history_df = read_labelled(spark, data_dir).where(
        horizon.before_cutoff() & has_binary_label()
    )
    non_purchases = col("n_rows") - col("purchases")
    return target_rates(history_df, CODE_COLUMNS, raw=True).select(
        *CATEGORY_KEYS,
        "purchases",
        non_purchases.alias("non_purchases"),
        col("rate").alias("purchase_rate"),
        odds("purchases", non_purchases).alias("odds"),
    )


def _cases_with_holdings(
    spark: SparkSession, data_dir: str, horizon: FeatureWindow, flags: Sequence[str]
) -> DataFrame:
    """Count each customer's cutoff-month labelled rows and purchases, and join last-held months.

    Both sides are aggregated to one row per customer first, so the join has no hot key.
    """
    outcome_counts = (
        read_labelled(spark, data_dir)
        .where(horizon.at_cutoff() & has_binary_label())
        .groupBy("customer_id")
        .agg(count("*").alias("n_rows"), count_if(is_purchase()).alias("purchases"))
    )
    log = read_table(spark, data_dir, "train_log").where(horizon.before_cutoff())
    return outcome_counts.join(last_held(log, flags), "customer_id", "left")
