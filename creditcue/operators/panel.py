"""Monthly panel operators: union extracts, join labels and select the latest rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from creditcue.functions.text import strip_space
from creditcue.operators.grouping import (
    Grouping,
    repartition_by_key,
    estimate_task_count,
)
from creditcue.sources.scratch import materialize

# Maximum number of rows in the broadcast bitmap of inactive keys; each row is a 64-bit word.
_MARK_WORDS = 2**19


def union_splits(
    train_df: DataFrame, test_df: DataFrame, *, all_columns: bool = False
) -> DataFrame:
    """Union both tables, adding a ``split`` column set to ``train`` or ``test``.

    Only shared columns are kept unless ``all_columns`` is set, in which case missing columns are
    filled with nulls.
    """
    if not all_columns:
        shared_columns = [name for name in train_df.columns if name in test_df.columns]
        train_df, test_df = train_df.select(shared_columns), test_df.select(
            shared_columns
        )
    return train_df.select(lit("train").alias("split"), "*").unionByName(
        test_df.select(lit("test").alias("split"), "*"), allowMissingColumns=True
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Filter a combined train/test table to the given split."""
    return df.where(col("split") == split)


def join_labels(profile_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Left join labels to profile rows on ``row_id``. Unmatched labels are dropped."""
    return profile_df.join(labels_df, "row_id", "left")


def join_purchases(profile_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Like ``join_labels``, but join only purchase labels and leave all other labels null.

    Intended for jobs that only count purchases. These are rare, so the join moves far fewer labels.
    """
    return join_labels(profile_df, labels_df.where(col("label") == 1))


def strip_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove all whitespace from the values in ``columns``."""
    return df.withColumns({name: strip_space(name) for name in columns})


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, plus any ``aggregates``.

    Uses an aggregation rather than a ranking window, so each task shuffles only one row per key,
    regardless of how many rows the key has.
    """
    value_columns = [name for name in df.columns if name not in keys]
    sort_struct = struct(
        *order_by, *[name for name in value_columns if name not in order_by]
    )
    latest_df = df.groupBy(*keys).agg(F.max(sort_struct).alias("_latest"), *aggregates)
    agg_columns = latest_df.columns[len(keys) + 1 :]
    return latest_df.select(*keys, "_latest.*", *agg_columns).select(
        *df.columns, *agg_columns
    )


def get_latest_snapshots(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Apply ``get_latest_rows`` to a stored panel. ``order_by`` must start with the month column.

    Earlier rows can be skipped for keys present in or after the last full month. For large panels,
    only the key columns are therefore shuffled in full, to find the keys that need their history.
    """
    grouping = Grouping.of(df, keys)
    if grouping.tasks > 1:
        df = _filter_latest_candidates(df, grouping, order_by[0])
    return grouping.aggregate(
        df, lambda part_df: get_latest_rows(part_df, keys, order_by)
    )


def upsert(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    version: str,
    *,
    on_tie: bool
) -> DataFrame:
    """Merge two tables with one row per key, never reverting a key to an older version.

    An incoming row replaces the entire existing row if its ``version`` is newer, or if it is equal
    and ``on_tie`` is set. The ``outcome`` column is ``inserted``, ``updated`` or ``kept``.
    """
    combined_df = existing_df.withColumn("_preferred", lit(not on_tie)).unionByName(
        incoming_df.withColumn("_preferred", lit(on_tie))
    )
    combined_df = repartition_by_key(
        combined_df, estimate_task_count(existing_df), *keys
    )
    merged_df = get_latest_rows(
        combined_df, keys, [version, "_preferred"], count("*").alias("_sides")
    )
    outcome = (
        when(col("_preferred") != on_tie, "kept")
        .when(col("_sides") == 1, "inserted")
        .otherwise("updated")
    )
    return merged_df.select(*existing_df.columns, outcome.alias("outcome"))


def _filter_latest_candidates(
    df: DataFrame, grouping: Grouping, month: str
) -> DataFrame:
    """Keep rows from the last full month onward, plus the history of keys with no such rows.

    These inactive keys are matched with a hash bitmap, so collisions may retain extra rows.
    """
    keys = grouping.hot.keys
    month_counts_df = (
        df.dropna(subset=month).groupBy(month).agg(count("*").alias("_size"))
    )
    is_full_month = 2 * col("_size") >= month_counts_df.select(avg("_size")).scalar()
    first_month, last_month = (
        month_counts_df.where(is_full_month).agg(F.min(month), F.max(month)).first()
    )
    if first_month == last_month:
        return df
    is_current = (col(month) >= last_month).eqNullSafe(True)
    key_status_df = grouping.aggregate(
        df.select(*keys, is_current.alias("_current")),
        lambda part_df: part_df.groupBy(*keys).agg(F.max("_current").alias("_current")),
    )
    word_index = pmod(shiftright(xxhash64(*keys), 6), _MARK_WORDS)
    key_hash = xxhash64(*keys)
    bitmask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    inactive_df = key_status_df.where(~col("_current"))
    bitmap_df = materialize(
        inactive_df.groupBy(word_index.alias("_word")).agg(
            bit_or(bitmask).alias("_marks")
        )
    )
    joined_df = df.join(broadcast(bitmap_df), word_index == col("_word"), "left")
    return joined_df.where(
        is_current | (col("_marks").bitwiseAND(bitmask) != 0)
    ).select(df.columns)
