"""Null imputation with constants, means and modes.

Modes are computed by counting values and keeping the most frequent. Spark's ``mode`` would instead
hold every distinct value of a group in a single task's memory.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    coalesce,
    col,
    concat_ws,
    create_map,
    desc,
    get,
    getbit,
    isnull,
    length,
    lit,
    posexplode,
    shiftleft,
    split,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import NumericType

from creditcue.operators.counting import CATEGORY_KEYS, count_categories, sum_rows_where
from creditcue.operators.grouping import repartition_by_key, estimate_task_count
from creditcue.operators.joins import (
    HotKeys,
    find_hot_keys,
    fits_broadcast,
    join_lookup,
)
from creditcue.session import run_concurrently
from creditcue.sources.scratch import materialize
from creditcue.sources.store import StoredTable, VersionedFolder

# A row's values are shuffled as one delimited string, which is far smaller than separate fields.
_SEPARATOR, _GAP = "\x01", "\x02"
# Additional columns share a bit, which only means that some values are counted unnecessarily.
_NULL_MASK_BITS = 63
# Spark map lookups are linear scans, so only a few short raw values are worth caching.
_SPELLINGS_PER_COLUMN = 24
_MAX_MAP_ENTRIES = 80
_MAX_RAW_VALUE_LENGTH = 100


def fill_constants(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Replace nulls in each column with its default, cast to the column's type."""
    return df.withColumns(
        {
            name: coalesce(name, lit(value).cast(df.schema[name].dataType))
            for name, value in defaults.items()
        }
    )


def fill_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to double and replace nulls with the column mean, if there is one."""
    means = df.agg(*[avg(name).alias(name) for name in columns]).first().asDict()
    cast_df = df.withColumns({name: col(name).cast("double") for name in columns})
    return fill_constants(cast_df, means)


def count_nulls(columns: Sequence[str]) -> Column:
    """Count the nulls across ``columns`` in each row."""
    return sum((col(name).isNull().cast("int") for name in columns), lit(0))


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, which sort by value rather than lexicographically."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def column_modes(counts: DataFrame, numeric: Sequence[str] = ()) -> dict[str, str]:
    """Return each column's mode as a string, given its category counts.

    Ties resolve to the smallest value. Columns with no non-null values are omitted.
    """
    mode_expr = F.min(_mode_candidate(-col("n_rows"), numeric))["category"]
    modes = counts.groupBy("column_name").agg(mode_expr).collect()
    return {column: mode for column, mode in modes if mode is not None}


@dataclass(frozen=True)
class GroupModes:
    """Imputation values for ``columns``: the group mode, falling back to the column mode.

    ``small`` indicates that ``by_group`` was measured as small enough to broadcast. If ``hot`` is
    not set, hot keys are detected in the DataFrame being imputed. ``spellings`` lists the most
    common raw values as (column, raw value, cleaned value), most frequent first.
    """

    keys: tuple[str, ...]
    columns: tuple[str, ...]
    by_group: DataFrame
    by_column: dict[str, str]
    small: bool
    hot: HotKeys | None = None
    spellings: Sequence[tuple[str, str, str]] = ()

    def tidied(self, name: str, tidy: Callable[[Column], Column]) -> Column:
        """Clean a string column, evaluating ``tidy`` only for rare values that are not cached."""
        cached_pairs = [pair for column, *pair in self.spellings if column == name][
            :_MAX_MAP_ENTRIES
        ]
        # A lambda excludes this step from whole-stage codegen, whose generated method would grow
        # too large for the JVM to compile.
        computed = transform(array(name), lambda value: tidy(value))[0]
        if not cached_pairs:
            return computed
        raw_to_clean = create_map(
            *[lit(item) for pair in cached_pairs for item in pair]
        )
        return coalesce(
            try_element_at(raw_to_clean, col(name).cast("string")), computed
        )

    def fill_from_groups(self, df: DataFrame, sources: Sequence[str] = ()) -> DataFrame:
        """Fill nulls with the group mode, where one exists. Complete rows are never shuffled.

        ``sources`` may name columns that are cheaper to check. Any row that needs imputing must
        have a null in one of them.
        """
        target_columns = [name for name in self.columns if name in df.columns]
        fill_exprs = {name: coalesce(name, f"{name}_mode") for name in target_columns}

        def impute(input_df: DataFrame) -> DataFrame:
            joined_df = join_lookup(
                input_df, self.by_group, self.keys, hot=self.hot, broadcast=self.small
            )
            return joined_df.withColumns(fill_exprs).select(df.columns)

        if self.small:
            return impute(df)
        has_null = reduce(or_, map(isnull, sources or target_columns), lit(False))
        return df.where(~has_null).unionByName(impute(df.where(has_null)))

    def fill(self, df: DataFrame, sources: Sequence[str] = ()) -> DataFrame:
        """Fill all nulls, except in columns that were entirely null during fitting."""
        defaults = {
            name: mode for name, mode in self.by_column.items() if name in df.columns
        }
        return fill_constants(self.fill_from_groups(df, sources), defaults)

    def save(self, folder: VersionedFolder) -> None:
        """Publish the modes as the folder's next version."""

        def write(path: str) -> dict[str, Any]:
            StoredTable(folder.spark, f"{path}/by_group").write(self.by_group)
            return {
                "keys": self.keys,
                "columns": self.columns,
                "by_column": self.by_column,
            }

        folder.publish(write)

    @classmethod
    def load(cls, folder: VersionedFolder) -> "GroupModes":
        """Load the latest fully written version of the modes from the folder."""
        version = folder.require()
        manifest = version.manifest
        group_modes_df = StoredTable(folder.spark, f"{version.path}/by_group").read()
        keys = tuple(manifest["keys"])
        columns = tuple(manifest["columns"])
        return cls(
            keys,
            columns,
            group_modes_df,
            manifest["by_column"],
            fits_broadcast(group_modes_df),
        )


def fit_group_modes(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    *,
    tidy: Column | None = None,
    hot: HotKeys | None = None,
    for_new_rows: bool = False,
) -> GroupModes:
    """Fit the modes of all ``columns`` with one shuffle of ``df``, which must have a ``row_id``.

    Within a group, ties resolve to the largest value. Column modes are computed after group-level
    imputation, and their ties resolve to the smallest value. Only the group modes needed to impute
    ``df`` itself are kept, unless ``for_new_rows`` is set.

    For raw input, ``tidy`` computes the cleaned value from ``column_name`` and the raw
    ``category``. It is evaluated once per group and distinct raw value instead of once per row.
    """
    numeric = numeric_columns(df)
    hot = hot or find_hot_keys(df, keys)

    def compute_fill_values(counts: DataFrame) -> DataFrame:
        # Weight each group's mode by the number of nulls it will replace.
        return counts.groupBy(*keys, "column_name").agg(
            F.max(_mode_candidate(col("n_rows"), numeric))["category"].alias(
                "category"
            ),
            sum_rows_where(col("category").isNull()).alias("n_rows"),
            lit(True).alias("is_fill"),
        )

    raw_counts_df = count_categories(df, columns)
    if for_new_rows:
        fill_values_df = compute_fill_values(_count_in_groups(df, hot, columns, tidy))
    else:
        is_hot = hot.splits() > 1
        fill_values_df = compute_fill_values(
            _count_in_groups_with_nulls(df.where(~is_hot), keys, columns, tidy)
        )
        if hot.tiers:
            # Hot keys benefit from map-side aggregation, so their values can be counted in the
            # same pass as the column-level counts.
            hot_keys = [when(is_hot, col(key)).alias(key) for key in keys]
            flagged_df = df.select(is_hot.alias("_hot"), *hot_keys, *columns)
            counts = count_categories(
                flagged_df, columns, by=["_hot", *keys], nulls=True
            )
            combined_df = materialize(
                fill_values_df.unionByName(counts, allowMissingColumns=True)
            )
            hot_fill_values_df = compute_fill_values(
                _merge_raw_value_counts(combined_df.where("_hot"), keys, tidy)
            )
            fill_values_df = (
                combined_df.where("is_fill")
                .drop("_hot")
                .unionByName(hot_fill_values_df)
            )
            raw_counts_df = combined_df.dropna(subset=["_hot", "category"])
        fill_values_df = fill_values_df.where(col("n_rows") > 0)
    observed_counts_df = _merge_raw_value_counts(
        raw_counts_df.withColumn("_raw", col("category")), ["_raw"], tidy
    )
    all_counts_df = materialize(
        fill_values_df.unionByName(observed_counts_df, allowMissingColumns=True)
    )

    mode_exprs = [
        F.max(when(col("column_name") == name, col("category")))
        .cast(df.schema[name].dataType)
        .alias(f"{name}_mode")
        for name in columns
    ]
    filled_counts_df = all_counts_df.groupBy(*CATEGORY_KEYS).agg(
        F.sum("n_rows").alias("n_rows")
    )
    non_null_modes_df = all_counts_df.where("is_fill").dropna(subset="category")
    group_modes_df = non_null_modes_df.groupBy(*keys).agg(*mode_exprs)
    modes_by_column, can_broadcast, frequent_raw_values = run_concurrently(
        df.sparkSession,
        lambda: column_modes(filled_counts_df, numeric),
        lambda: fits_broadcast(non_null_modes_df),
        lambda: _most_frequent_raw_values(
            all_counts_df, _SPELLINGS_PER_COLUMN * len(columns)
        ),
    )
    return GroupModes(
        tuple(keys),
        tuple(columns),
        group_modes_df,
        modes_by_column,
        can_broadcast,
        hot,
        frequent_raw_values,
    )


def describe_groups(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    *,
    tidy: Column | None = None,
) -> DataFrame:
    """Return diagnostics for the modes of ``fit_group_modes``, per group and ``column_name``.

    ``n_present`` and ``n_gaps`` count non-null and null rows, ``n_values`` counts distinct values,
    and ``tied`` indicates whether several values share the highest count.
    """
    counts = _count_in_groups(df, find_hot_keys(df, keys), columns, tidy)
    largest_mode = F.max(_mode_candidate(col("n_rows")))["category"]
    smallest_mode = F.min(_mode_candidate(-col("n_rows")))["category"]
    return counts.groupBy(*keys, "column_name").agg(
        sum_rows_where(col("category").isNotNull()).alias("n_present"),
        sum_rows_where(col("category").isNull()).alias("n_gaps"),
        F.count("category").alias("n_values"),
        (~largest_mode.eqNullSafe(smallest_mode)).alias("tied"),
    )


def _count_in_groups(
    df: DataFrame, hot: HotKeys, columns: Sequence[str], tidy: Column | None
) -> DataFrame:
    # Extracts arrive monthly, so a task sees each group about once and map-side aggregation does
    # not help. Repartitioning whole rows first is far cheaper than shuffling every exploded value.
    partition_keys = [*hot.keys, "part"]
    repartitioned_df = df.withColumn("part", hot.salt(["row_id"])).repartition(
        *partition_keys
    )
    raw_counts_df = count_categories(
        repartitioned_df, columns, by=partition_keys, nulls=True
    )
    return _merge_raw_value_counts(raw_counts_df, hot.keys, tidy)


def _count_in_groups_with_nulls(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], tidy: Column | None
) -> DataFrame:
    """Like ``_count_in_groups``, but for non-hot keys and only columns where the group has nulls."""
    values = [col(name).cast("string") for name in columns]
    null_bits = [
        shiftleft(col(name).isNull().cast("bigint"), index % _NULL_MASK_BITS)
        for index, name in enumerate(columns)
    ]
    concatenated = concat_ws("", *values)
    packed_values = concat_ws(
        _SEPARATOR, *[coalesce(value, lit(_GAP)) for value in values]
    )
    flagged_df = df.withColumn(
        "_odd", concatenated.contains(_SEPARATOR) | concatenated.contains(_GAP)
    )
    packed_df = flagged_df.select(
        *keys,
        reduce(lambda left, right: left.bitwiseOR(right), null_bits).alias("_gaps"),
        when(col("_odd"), array(*values)).alias("_cells"),
        when(~col("_odd"), packed_values).alias("_line"),
    )
    group_null_mask = bit_or("_gaps").over(Window.partitionBy(*keys))
    unpacked_values = posexplode(coalesce("_cells", split("_line", _SEPARATOR)))
    category = when(col("_odd") | (col("_cell") != _GAP), col("_cell"))
    raw_counts_df = (
        repartition_by_key(packed_df, estimate_task_count(df), *keys)
        .withColumns({"_gaps": group_null_mask, "_odd": col("_line").isNull()})
        .where(col("_gaps") != 0)
        .select(*keys, "_gaps", "_odd", unpacked_values.alias("_column_no", "_cell"))
        .where(getbit("_gaps", col("_column_no") % _NULL_MASK_BITS) == 1)
        .groupBy(*keys, "_column_no", category.alias("category"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn("column_name", get(lit(list(columns)), "_column_no"))
    )
    return _merge_raw_value_counts(raw_counts_df, keys, tidy)


def _merge_raw_value_counts(
    raw_counts_df: DataFrame, keys: Sequence[str], tidy: Column | None
) -> DataFrame:
    cleaned_df = (
        raw_counts_df if tidy is None else raw_counts_df.withColumn("category", tidy)
    )
    return cleaned_df.groupBy(*keys, *CATEGORY_KEYS).agg(
        F.sum("n_rows").alias("n_rows")
    )


def _most_frequent_raw_values(
    counts_df: DataFrame, count: int
) -> list[tuple[str, str, str]]:
    short_values_df = counts_df.where(length("_raw") <= _MAX_RAW_VALUE_LENGTH)
    ranked_df = short_values_df.orderBy(desc("n_rows"), "column_name", "_raw")
    return list(
        map(tuple, ranked_df.select("column_name", "_raw", "category").take(count))
    )


def _mode_candidate(rank: Column, numeric: Sequence[str] = ()) -> Column:
    """Wrap a non-null category in a struct that sorts by ``rank``, then by value."""
    numeric_value = when(
        col("column_name").isin(list(numeric)), col("category").try_cast("double")
    )
    candidate = struct(rank.alias("rank"), numeric_value.alias("size"), "category")
    return when(col("category").isNotNull(), candidate)
