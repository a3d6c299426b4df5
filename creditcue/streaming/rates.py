"""Streaming purchase counts per category, joining incoming snapshots to stored labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from creditcue.operators.counting import CATEGORY_KEYS, target_rates
from creditcue.operators.panel import join_labels
from creditcue.schema import RATE_COLUMNS
from creditcue.sources.extracts import ParquetExtracts
from creditcue.sources.ranges import RangePartitionedTable
from creditcue.streaming.sinks import run_available, get_totals_table

_COUNTS_SCHEMA = "column_name string, category string, n_rows long, purchases long"


def count_purchases(
    snapshots: DataFrame, source: ParquetExtracts, folder: str
) -> DataFrame:
    """Return running totals of ``n_rows`` and ``purchases`` per channel and per area.

    Purchases are written once per label version, range-partitioned by ``row_id``. Because
    ``row_id`` follows arrival order, each micro-batch reads only the narrow range covering its rows.
    """
    spark = snapshots.sparkSession
    purchases = RangePartitionedTable(
        spark, f"{folder}/purchases/{source.version(['train_label'])}"
    )
    if not purchases.current():
        purchases.write(source.read("train_label").where(col("label") == 1), "row_id")
    totals = get_totals_table(spark, f"{folder}/table", _COUNTS_SCHEMA, CATEGORY_KEYS)

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        row_id_range = batch_df.agg(
            zeroifnull(F.min("row_id")), zeroifnull(F.max("row_id"))
        ).first()
        labelled_df = join_labels(batch_df, purchases.read_between(*row_id_range))
        totals.apply(
            target_rates(labelled_df, RATE_COLUMNS, raw=True).drop("rate"), batch_id
        )

    writer = snapshots.select("row_id", *RATE_COLUMNS).writeStream.foreachBatch(
        update_totals
    )
    run_available(spark, writer, folder)
    return totals.read()
