"""Approximate aggregations using mergeable sketches whose size does not grow with the table."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    broadcast,
    call_function,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from creditcue.functions.outcomes import is_purchase
from creditcue.operators.metrics import judged
from creditcue.sources.scratch import materialize

_SPLITS_PER_BUNDLE = 512


def split_bundle_key() -> Column:
    """Return a grouping key shared by a bundle of several hundred input splits.

    Sketches are merged in two stages: by bundle, then by group. This preserves scan parallelism
    and avoids a single task merging a sketch from every split.
    """
    return floor(spark_partition_id() / _SPLITS_PER_BUNDLE).alias("bundle")


def approx_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_column: str,
    probabilities: Mapping[int, float],
    rank_error: float = 2.5e-4,
) -> DataFrame:
    """Estimate the ``quantile`` for each group and each ``point`` (key) in ``probabilities``.

    Each quantile is an actual value from the group, and is within ``rank_error`` with probability
    above 99%. ``n_rows`` is the exact count of non-null values.
    """
    sketch_size = min(math.ceil(4 / rank_error), 2**16 - 1)
    sketch = kll_sketch_agg_double(col(value_column).cast("double"), sketch_size).alias(
        "sketch"
    )
    ranks = lit(list(probabilities.values()))
    quantiles_df = (
        df.groupBy(*by, split_bundle_key())
        .agg(count(value_column).alias("n_rows"), sketch)
        .where(col("n_rows") > 0)
        .groupBy(*by)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            kll_merge_agg_double("sketch").alias("sketch"),
        )
        .withColumn("quantile", kll_sketch_get_quantile_double("sketch", ranks))
    )
    points = inline(arrays_zip(lit(list(probabilities)).alias("point"), "quantile"))
    return quantiles_df.select(*by, "n_rows", points).select(
        *by, "point", "n_rows", "quantile"
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return each column's frequent values (``item``) with their estimated counts (``est_rows``).

    ``min_support`` is a fraction of all rows. The estimation error is under a quarter of that
    threshold, so no item that meets it is missed and no item below half of it is returned. Nulls
    count toward the row total but are not returned as items.
    """
    # A bundle's sketch overcounts by at most 3.5 / capacity of its rows. The frequency of an item
    # outside the top k exceeds that bound by at most 1 / top_k.
    capacity = math.ceil(32 / min_support)
    top_k = math.ceil(8 / min_support)
    top_k_exprs = [
        call_function("approx_top_k", col(name), lit(top_k), lit(capacity))
        .cast("array<struct<item: string, est_rows: bigint>>")
        .alias(name)
        for name in columns
    ]
    bundles_df = materialize(
        df.groupBy(split_bundle_key()).agg(count("*").alias("n_rows"), *top_k_exprs)
    )
    n_rows = bundles_df.select(F.sum("n_rows")).scalar()
    return (
        bundles_df.unpivot([], list(columns), "column_name", "top")
        .select("column_name", inline("top"))
        .groupBy("column_name", "item")
        .agg(F.sum("est_rows").alias("est_rows"))
        .where(
            col("item").isNotNull() & (col("est_rows") >= 0.75 * min_support * n_rows)
        )
    )


def sketched_auc(
    scored_df: DataFrame, by: Sequence[str], max_error: float = 0.01
) -> DataFrame:
    """Estimate ROC AUC to within ``max_error`` in a single pass, without sorting the input.

    Each class is approximated by evenly spaced quantiles of its scores. Unlike fixed score bins,
    quantiles bound the error even when scores are tightly clustered.
    """
    n_points = math.ceil(1.5 / max_error)
    probabilities = {point: (point + 0.5) / n_points for point in range(n_points)}
    quantiles_df = approx_quantiles(
        judged(scored_df), [*by, "label"], "score", probabilities, max_error / 20
    )

    score_window = Window.partitionBy(*by).orderBy("quantile")
    negative_count = count_if(~is_purchase())
    cumulative_negatives = negative_count.over(score_window)
    tied_negatives = negative_count.over(
        score_window.rangeBetween(Window.currentRow, Window.currentRow)
    )

    def get_class_size(is_in_class: Column) -> Column:
        return F.max(when(is_in_class, col("n_rows")).otherwise(0))

    auc = avg(when(is_purchase(), col("beaten")))
    return (
        quantiles_df.withColumn(
            "beaten", (cumulative_negatives - tied_negatives / 2) / n_points
        )
        .groupBy(*by)
        .agg(
            get_class_size(is_purchase()).alias("n_positive"),
            get_class_size(~is_purchase()).alias("n_negative"),
            when(get_class_size(~is_purchase()) > 0, auc).alias("auc"),
        )
    )


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch (Cormode and Muthukrishnan, 2005) stored as a fixed-size table.

    It never underestimates. The probability of overestimating by more than ``e / width`` of the
    column total is at most ``exp(-depth)``. Sketches can be merged by summing matching cells.
    """

    depth: int = 6
    width: int = 8192

    def __post_init__(self) -> None:
        if min(self.depth, self.width) < 1 or self.depth * self.width > 2**20:
            raise ValueError("a sketch is broadcast, so it must have 1 to 2**20 cells")

    def summarise(
        self, df: DataFrame, keys: Sequence[str], *count_exprs: Column
    ) -> DataFrame:
        """Hash each key into ``depth`` cells and aggregate ``count_exprs`` per ``cell``."""
        return (
            df.withColumn("cell", self._cells(keys)).groupBy("cell").agg(*count_exprs)
        )

    def estimate(self, sketch_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Return ``est_<count>`` per distinct row of ``keys_df``, whose columns are the keys."""
        keys = keys_df.columns
        probes_df = keys_df.distinct().withColumn("cell", self._cells(keys))
        count_columns = [name for name in sketch_df.columns if name != "cell"]
        return (
            probes_df.join(broadcast(sketch_df), "cell", "left")
            .groupBy(*keys)
            .agg(
                *[
                    F.min(zeroifnull(name)).alias(f"est_{name}")
                    for name in count_columns
                ]
            )
        )

    def _cells(self, keys: Sequence[str]) -> Column:
        key_hash = xxhash64(*keys)
        cells = [
            layer * self.width + pmod(xxhash64(lit(layer), key_hash), lit(self.width))
            for layer in range(self.depth)
        ]
        return explode(array(*cells))
