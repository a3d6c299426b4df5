"""Join snapshot and label streams whose records can arrive in any order and with any delay.

The join key ``row_id`` is unique on each side. Records are matched in keyed state, and each
micro-batch reads and updates state only for the keys it contains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, when

from creditcue.functions.months import period_start_date
from creditcue.functions.outcomes import is_purchase
from creditcue.streaming.sinks import ChangeTable, run_available

_TOTALS_SCHEMA = "customer_id long, first_month date, n_rows long, labelled_rows long, purchases long"


def count_labelled_rows(
    snapshots: DataFrame, labels: DataFrame, stream_dir: str
) -> DataFrame:
    """Maintain ``first_month``, ``n_rows``, ``labelled_rows`` and ``purchases`` per customer."""
    spark = snapshots.sparkSession
    totals = ChangeTable(
        spark, f"{stream_dir}/table", _TOTALS_SCHEMA, _aggregate_increments
    )
    combined_df = snapshots.select(
        "row_id", "customer_id", period_start_date(col("period")).alias("month")
    ).unionByName(labels, allowMissingColumns=True)
    # ``arrived`` is the micro-batch timestamp, which is preserved when a batch is replayed.
    snapshot_time = F.max(when(col("customer_id").isNotNull(), col("arrived")))
    merge_exprs = [
        F.max(name).alias(name) for name in ("customer_id", "month", "label")
    ]
    merged_df = (
        combined_df.withColumn("arrived", current_timestamp())
        .groupBy("row_id")
        .agg(*merge_exprs, (snapshot_time == F.max("arrived")).alias("snapshot_is_new"))
    )
    writer = merged_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: totals.apply(_compute_increments(batch_df), batch_id)
    )
    run_available(spark, writer, stream_dir)
    return totals.read()


def _compute_increments(batch_df: DataFrame) -> DataFrame:
    """Compute per-customer increments from new snapshots and newly matched snapshot-label pairs."""
    return (
        batch_df.where(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("month").alias("first_month"),
            count_if("snapshot_is_new").alias("n_rows"),
            count("label").alias("labelled_rows"),
            count_if(is_purchase()).alias("purchases"),
        )
    )


def _aggregate_increments(increments: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n_rows", "labelled_rows", "purchases")
    ]
    return increments.groupBy("customer_id").agg(
        F.min("first_month").alias("first_month"), *sum_exprs
    )
