"""Bin counting jobs that encode categories by their click statistics on offer impressions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, zeroifnull

from creditcue.operators import counting
from creditcue.operators.joins import find_hot_keys, join_lookup
from creditcue.operators.sketches import CountMinSketch
from creditcue.sources.scratch import resolve_output_dir
from creditcue.sources.store import StoredTable
from creditcue.sources.tables import read_table


def click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's clicked and unclicked impressions."""
    return counting.click_counts(_read_impressions(spark, data_dir), ["customer_id"])


def click_rates(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Compute click counts, click and no-click rates, and click odds per offer.

    Writes the full result to ``offer_counts``, and only the three ratios to ``offer_ratios``.
    """
    counts = counting.click_counts(_read_impressions(spark, data_dir), ["offer_code"])
    output_dir = resolve_output_dir(spark, out_dir, "click_rates")
    rates = StoredTable(spark, f"{output_dir}/offer_counts").write(
        counting.with_click_rates(counts)
    )
    StoredTable(spark, f"{output_dir}/offer_ratios").write(
        rates.drop("clicks", "no_clicks", "total")
    )
    return rates


def click_rate_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode impressions with their offer's counts from earlier days, avoiding target leakage."""
    join_keys = ["offer_code", "day"]
    count_columns = ("clicks", "no_clicks")
    impressions = _read_impressions(spark, data_dir).withColumn(
        "day", col("shown_at").cast("date")
    )

    daily_counts = (
        impressions.dropna(subset=join_keys)
        .groupBy(join_keys)
        .agg(*counting.click_aggregates())
    )
    # Pre-aggregating to one row per day keeps popular offers from skewing the window.
    offer_window = Window.partitionBy("offer_code").orderBy("day")
    prior_days = offer_window.rowsBetween(Window.unboundedPreceding, -1)
    history = daily_counts.withColumns(
        {name: F.sum(name).over(prior_days) for name in count_columns}
    )

    distinct_impressions = impressions.select("impression_id", *join_keys).distinct()
    hot_keys = find_hot_keys(impressions, join_keys)
    return (
        join_lookup(
            distinct_impressions,
            history,
            join_keys,
            spread_by=["impression_id"],
            hot=hot_keys,
        )
        .select(
            "impression_id",
            "offer_code",
            *[zeroifnull(name).alias(name) for name in count_columns],
        )
        .withColumn(
            "click_rate", try_divide("clicks", col("clicks") + col("no_clicks"))
        )
    )


def approx_click_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    sketch: CountMinSketch = CountMinSketch(),
) -> DataFrame:
    """Estimate click counts per offer and placement from a stored, fixed-size count-min sketch."""
    keys = ["offer_code", "placement"]
    impressions = _read_impressions(spark, data_dir).dropna(subset=[*keys, "click"])
    output_dir = resolve_output_dir(spark, out_dir, "approx_click_counts")
    table = StoredTable(
        spark, f"{output_dir}/click_sketch", {"keys": keys, **vars(sketch)}
    )
    summary = table.write(
        sketch.summarise(impressions, keys, *counting.click_aggregates())
    )
    return sketch.estimate(summary, impressions.select(keys))


def _read_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offer_impressions")
