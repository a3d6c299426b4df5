"""Product recency: when each customer last held each product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lead,
    lit,
    struct,
    when,
)

from creditcue.functions.months import (
    period_start_date,
    months_after,
    months_since,
    recency_bucket,
)


def last_held(
    log: DataFrame, flags: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return, per customer, the start date of the last month each flag was 1, or null if never.

    Output columns keep the flag names, and ``last_seen`` is the last month with any row. All flags
    share one aggregation, which is unaffected by row order or duplicates and supports streaming.
    """
    dated_df = log.withColumn("month", period_start_date(col("period")))
    return dated_df.groupBy("customer_id", *by).agg(
        F.max("month").alias("last_seen"),
        *[F.max(when(col(flag) == 1, col("month"))).alias(flag) for flag in flags],
    )


def holdings_by_product(log: DataFrame, flags: Sequence[str], cutoff: str) -> DataFrame:
    """Return ``n_rows`` (non-null flags), ``held`` and ``recency`` per customer and ``product``.

    The log is aggregated in wide format, so only the aggregated result needs to be unpivoted.
    """
    product_structs = [
        struct(
            lit(flag).alias("product"),
            count(flag).alias("n_rows"),
            F.max(when(col(flag) == 1, col("month"))).alias("last"),
        )
        for flag in flags
    ]
    products = array(*product_structs).cast(
        "array<struct<product: string, n_rows: bigint, last: date>>"
    )
    dated_df = log.withColumn("month", period_start_date(col("period")))
    last_held_month = col("last")
    return (
        dated_df.groupBy("customer_id")
        .agg(products.alias("products"))
        .select("customer_id", inline("products"))
        .withColumn("held", last_held_month.isNotNull().cast("int"))
        .withColumn("recency", recency_bucket(months_since(last_held_month, cutoff)))
        .drop("last")
    )


def last_held_by_cutoff(
    log: DataFrame, flags: Sequence[str], last_cutoff: str
) -> DataFrame:
    """Compute ``last_held`` at each ``cutoff`` from a customer's second month to ``last_cutoff``.

    The log is read once. The window runs over one row per customer and month, and each row is
    forward-filled up to the customer's next month, covering missing months and churned customers.
    """
    monthly_df = last_held(log.where(col("period") < last_cutoff), flags, by=["month"])
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    running_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    intervals_df = monthly_df.select(
        "customer_id",
        "month",
        coalesce(
            lead("month").over(customer_window), period_start_date(lit(last_cutoff))
        ).alias("until"),
        *[F.max(flag).over(running_window).alias(flag) for flag in flags],
    )
    cutoffs = explode(months_after(col("month"), col("until")))
    return intervals_df.select(cutoffs.alias("cutoff"), "customer_id", *flags)
