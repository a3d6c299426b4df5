"""Exact row numbers and running totals for groups of any size.

A plain window function moves an entire group, or the entire table, into a single task. These
operators split the sort order into slices of roughly equal size, run the window within each
slice, and add the group's subtotal from the preceding slices as an offset.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from creditcue.operators.joins import join_null_safe
from creditcue.session import get_shuffle_partitions
from creditcue.sources.scratch import materialize

_SLICE = "_slice"
_WHOLE_TABLE = "_whole_table"


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute running totals of ``amounts``, ordered by ``order_by`` and grouped by ``within``.

    For each name, ``<name>`` is the total up to and including the current row, and
    ``<name>_overall`` is the group total. ``order_by`` must be unique within each group.
    """
    partitioned_df = df.repartitionByRange(*within, *order_by)
    # Range boundaries are sampled, so materialize the slices to keep both reads consistent.
    sliced_df = materialize(
        partitioned_df.withColumns({_SLICE: spark_partition_id(), _WHOLE_TABLE: lit(0)})
    )
    return _running_totals_over_slices(
        sliced_df, order_by, amounts, within or [_WHOLE_TABLE]
    ).drop(_WHOLE_TABLE)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number (``position``) and ``group_size`` for each ``within`` group."""
    numbered_df = running_totals(df, order_by, {"position": lit(1)}, within)
    return numbered_df.withColumnRenamed("position_overall", "group_size")


def shuffle_within_classes(
    df: DataFrame, unique_key: Sequence[str], seed: int
) -> DataFrame:
    """Return rows with label 0 or 1, each with a random 1-based ``position`` within its class.

    Rows are ordered by a seeded hash of ``unique_key``, so the result is independent of input and
    shuffle partitioning. Hashes are uniformly distributed, so slice boundaries need no sampling.
    """
    sort_hash = shiftrightunsigned(xxhash64(lit(seed), *unique_key), 32)
    slice_id = shiftright(sort_hash * get_shuffle_partitions(df.sparkSession), 32).cast(
        "int"
    )
    sliced_df = df.where(col("label").isin(0, 1)).withColumn(_SLICE, slice_id)
    numbered_df = _running_totals_over_slices(
        sliced_df, [sort_hash, *unique_key], {"position": lit(1)}, ["label"]
    )
    return numbered_df.drop("position_overall")


def _running_totals_over_slices(
    sliced_df: DataFrame,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    within: Sequence[str],
) -> DataFrame:
    """Compute running totals across slices. Slice IDs must follow each group's sort order."""
    slice_keys = [_SLICE, *within]
    subtotals_df = sliced_df.groupBy(slice_keys).agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    group_window = Window.partitionBy(*within).orderBy(_SLICE)
    preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = subtotals_df.select(
        *slice_keys,
        count("*").over(all_slices).alias("_slices"),
        *[
            F.sum(name).over(preceding_slices).alias(f"_before_{name}")
            for name in amounts
        ],
        *[
            (F.sum(name).over(all_slices) - col(name)).alias(f"_other_{name}")
            for name in amounts
        ],
    ).where(col("_slices") > 1)

    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partitioned_df = sliced_df.repartitionById(
        get_shuffle_partitions(sliced_df.sparkSession), _SLICE
    )
    totals = {}
    for name, amount in amounts.items():
        totals[name] = F.sum(amount).over(running_window) + zeroifnull(
            f"_before_{name}"
        )
        totals[f"{name}_overall"] = F.sum(amount).over(full_window) + zeroifnull(
            f"_other_{name}"
        )
    # At most two groups per slice span other slices: the first and last of a range, or the two
    # classes. The broadcast therefore has at most two rows per shuffle partition.
    joined_df = join_null_safe(partitioned_df, broadcast(offsets_df), slice_keys)
    return joined_df.withColumns(totals).drop(
        *set(offsets_df.columns).difference(within)
    )
