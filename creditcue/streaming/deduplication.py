"""Deduplicated counts over a stream with at-least-once delivery and unbounded lateness."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from creditcue.streaming.sinks import run_available, get_totals_table


def count_distinct_rows(
    stream_df: DataFrame,
    keys: Sequence[str],
    count_fn: Callable[[DataFrame], DataFrame],
    stream_dir: str,
) -> DataFrame:
    """Deduplicate a stream and maintain running counts per ``keys`` using ``count_fn``.

    Streaming ``dropDuplicates`` shuffles all duplicates of a row to one task, whereas an
    aggregation combines them before the shuffle. A row is new if all its occurrences have the same
    micro-batch timestamp, which is preserved when a batch is replayed.
    """
    totals = get_totals_table(
        stream_df.sparkSession, f"{stream_dir}/table", count_fn(stream_df).schema, keys
    )
    deduplicated_df = (
        stream_df.withColumn("arrived", current_timestamp())
        .groupBy(stream_df.columns)
        .agg((F.min("arrived") == F.max("arrived")).alias("is_new"))
    )
    writer = deduplicated_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: totals.apply(
            count_fn(batch_df.where("is_new")), batch_id
        )
    )
    run_available(stream_df.sparkSession, writer, stream_dir)
    return totals.read()
