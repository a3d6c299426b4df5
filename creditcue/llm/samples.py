"""Deterministic, size-limited sampling of training data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, shiftrightunsigned, xxhash64

from creditcue.operators.joins import fits_broadcast, join_lookup
from creditcue.sources.scratch import materialize


def stratified_sample(
    df: DataFrame,
    label_column: str,
    columns: Sequence[str],
    max_per_class: Column | int,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``max_per_class`` distinct values of ``columns`` for each non-null label.

    Each class is first downsampled by a seeded hash to about twice the limit, which bounds the rows
    sent to one task regardless of class size. Duplicates count once towards the class size.
    """
    labelled_df = df.where(col(label_column).isNotNull()).select(label_column, *columns)
    row_hash = xxhash64(lit(seed), *columns)
    class_sizes_df = materialize(
        labelled_df.groupBy(label_column).agg(
            count_distinct(row_hash).alias("_class_size")
        )
    )
    can_broadcast = fits_broadcast(class_sizes_df)
    joined_df = join_lookup(
        labelled_df,
        class_sizes_df,
        [label_column],
        spread_by=columns,
        broadcast=can_broadcast,
    )
    sample_key = shiftrightunsigned(row_hash, 11) / 2.0**53
    downsampled_df = joined_df.where(
        sample_key * col("_class_size") < 2 * max_per_class
    ).select(label_column, *columns)
    row_number = F.row_number().over(
        Window.partitionBy(label_column).orderBy(sample_key, *columns)
    )
    ranked_df = downsampled_df.distinct().withColumn("_place", row_number)
    return ranked_df.where(col("_place") <= max_per_class).drop("_place")
