"""Category and outcome counts for multiple columns in a single pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    isnan,
    lit,
    posexplode,
    when,
)

from creditcue.functions.outcomes import is_purchase, odds
from creditcue.functions.text import strip_space, to_number

CATEGORY_KEYS = ("column_name", "category")


def count_categories(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    where: Mapping[str, Column] | None = None,
    *,
    nulls: bool = False,
) -> DataFrame:
    """Return ``n_rows`` per ``by`` group, ``column_name`` and ``category`` (cast to string).

    Each entry in ``where`` adds a count of the rows that meet its condition. Null is counted as a
    category only if ``nulls`` is set.
    """
    conditional_counts = [
        count_if(condition).alias(name) for name, condition in (where or {}).items()
    ]
    # Unlike ``unpivot``, an explode lets Spark reuse the input partitioning.
    exploded_values = posexplode(array(*[col(name).cast("string") for name in columns]))
    return (
        rows.select("*", exploded_values.alias("_column_no", "_cell"))
        .where(lit(nulls) | col("_cell").isNotNull())
        .groupBy(*by, "_column_no", "_cell")
        .agg(count("*").alias("n_rows"), *conditional_counts)
        .withColumn("_column_no", get(lit(list(columns)), "_column_no"))
        .withColumnsRenamed({"_column_no": "column_name", "_cell": "category"})
    )


def count_codes(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    where: Mapping[str, Column] | None = None,
    *,
    nulls: bool = False,
) -> DataFrame:
    """Run ``count_categories`` on raw codes, merging those that differ only in whitespace.

    Raw values are counted first, so each is stripped once instead of once per row. Filtering the
    result on ``category`` defeats this, because Spark pushes the predicate down to the input rows.
    """
    raw_counts_df = count_categories(rows, columns, by, where, nulls=nulls)
    return raw_counts_df.groupBy(
        *by, "column_name", strip_space("category").alias("category")
    ).agg(*[F.sum(name).alias(name) for name in ("n_rows", *(where or {}))])


def count_numbers(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` per ``column_name`` and ``number`` parsed from padded string columns.

    Non-numeric values are ignored.
    """
    return merge_numeric_counts(count_categories(rows, columns))


def merge_numeric_counts(raw_counts_df: DataFrame) -> DataFrame:
    """Compute the result of ``count_numbers`` from the output of ``count_categories``."""
    return (
        raw_counts_df.groupBy("column_name", to_number("category").alias("number")).agg(
            sum_rows_where(to_number("category").isNotNull()).alias("n_rows")
        )
        # A filter on the number itself would be pushed down to the scan, where it would parse
        # every row instead of every distinct raw value.
        .where(col("n_rows") > 0)
    )


def sum_rows_where(condition: Column) -> Column:
    """Return an aggregate that sums ``n_rows`` over the categories meeting ``condition``."""
    return F.sum(when(condition, col("n_rows")).otherwise(0))


def target_rates(
    rows: DataFrame, columns: Sequence[str], *, raw: bool = False
) -> DataFrame:
    """Return ``n_rows``, ``purchases`` and the purchase ``rate`` per column and non-null category.

    Unlabelled rows are included in ``n_rows``, and no smoothing is applied. Set ``raw`` if the
    codes still contain whitespace.
    """
    count_fn = count_codes if raw else count_categories
    counts_df = count_fn(rows, columns, where={"purchases": is_purchase()})
    return counts_df.withColumn("rate", col("purchases") / col("n_rows"))


def click_aggregates() -> list[Column]:
    """Return the ``clicks`` and ``no_clicks`` aggregate expressions.

    A shared click of 0.5 counts towards both, and a null or NaN click towards neither.
    """
    click = col("click")
    return [
        count_if((click > 0) & ~isnan(click)).alias("clicks"),
        count_if(click < 1).alias("no_clicks"),
    ]


def click_counts(impressions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``clicks``, ``no_clicks`` and their ``total`` per key, skipping missing keys or clicks."""
    counts_df = (
        impressions_df.dropna(subset=[*keys, "click"])
        .groupBy(*keys)
        .agg(*click_aggregates())
    )
    return counts_df.withColumn("total", col("clicks") + col("no_clicks"))


def with_click_rates(counts_df: DataFrame) -> DataFrame:
    """Add ``click_rate``, ``no_click_rate`` and their ratio ``odds`` to ``click_counts`` output."""
    return counts_df.withColumns(
        {
            "click_rate": col("clicks") / col("total"),
            "no_click_rate": col("no_clicks") / col("total"),
        }
    ).withColumn("odds", odds("click_rate", "no_click_rate"))
