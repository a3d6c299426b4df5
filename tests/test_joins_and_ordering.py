"""Tests that joins and rankings are exact and keep partitions balanced under key skew."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    expr,
    row_number,
    spark_partition_id,
)

from creditcue.operators import joins
from creditcue.operators.ordering import number_rows, running_totals
from tests.support import assert_same_rows, create_df, get_physical_plan, settings

pytestmark = pytest.mark.usefixtures("large_table_plans")

N_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where a third of the rows share one key and a third have a null key."""
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END")
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        yield spark.range(N_ROWS).select(col("id").alias("row_id"), key.alias("key"))


def compute_max_partition_fraction(df, *columns):
    """Return the largest partition's row fraction. Counting ``columns`` prevents their pruning."""
    sizes_df = df.groupBy(spark_partition_id()).agg(count("*"), *map(count, columns))
    return max(row[1] for row in sizes_df.collect()) / N_ROWS


def test_only_frequent_keys_are_hot(skewed):
    hot_keys = joins.find_hot_keys(skewed, ["key"])
    salted_keys_df = skewed.where(hot_keys.splits() > 1).select("key").distinct()
    assert_same_rows(salted_keys_df, [(0,), (None,)])
    assert joins.find_hot_keys(skewed, ["row_id"]).tiers == []


def test_salted_join_is_exact_and_balanced(spark, skewed):
    values = {0: "hot", None: "null", 2: "rare", 1: "unused"}
    lookup_df = create_df(spark, "key int, value string", values.items())
    joined_df = joins.join_lookup(skewed, lookup_df, ["key"])
    assert_same_rows(
        joined_df, [(*row, values.get(row.key)) for row in skewed.collect()]
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert compute_max_partition_fraction(joined_df, "value") < 0.2


def test_lookup_is_broadcast_only_below_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    df = create_df(spark, "row_id long, code string", [(1, "a"), (2, "b"), (3, None)])
    schema = "column_name string, category string, slot int"
    for filler, expect_broadcast in (("x", True), ("x" * 1000, False)):
        entries = [("code", "a", 0), ("code", filler, 1), ("other", "b", 2)]
        joined_df = joins.join_categories(
            df, create_df(spark, schema, entries), ["code"], "slot"
        )
        assert ("Broadcast" in get_physical_plan(joined_df)) == expect_broadcast
        assert_same_rows(joined_df, [(1, "a", 0), (2, "b", None), (3, None, None)])


@pytest.mark.parametrize("n_fillers", [0, 300])
def test_multi_column_lookup_joins_only_for_large_vocabulary(
    spark, monkeypatch, n_fillers
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100_000)
    records = [(1, "a", 7, "", "a", None), (2, "A", None, "a", None, "a")]
    columns = "code string, level int, mark string, unlisted string, rare string"
    df = create_df(spark, f"row_id long, {columns}", records).repartition(2)
    entries = [("code", "a", 0), ("level", "7", 1), ("mark", "", 2), ("rare", None, 3)]
    entries += [("rare", "a", 4), *[("code", f"c{n}", 5 + n) for n in range(n_fillers)]]
    lookup_df = create_df(
        spark, "column_name string, category string, slot int", entries
    )
    joined_df = joins.join_categories(df, lookup_df, df.columns[1:], "slot")
    assert ("Join" in get_physical_plan(joined_df)) == bool(n_fillers)
    expected_indices = [(0, 1, 2, None, None), (None, None, None, None, 4)]
    assert_same_rows(
        joined_df, [(*row, *indices) for row, indices in zip(records, expected_indices)]
    )


@pytest.mark.parametrize("within", [[], ["key"]])
def test_number_rows_matches_window_function_and_is_balanced(skewed, within):
    df = skewed.withColumn("score", col("row_id") % 2)
    order_by = [desc("score"), "row_id"]
    window = Window.partitionBy(*within)
    numbered_df = number_rows(df, order_by, within)
    assert_same_rows(
        numbered_df,
        df.select(
            "*", row_number().over(window.orderBy(*order_by)), count("*").over(window)
        ),
    )
    assert compute_max_partition_fraction(numbered_df, "position") < 0.12


def test_partitioning_is_deterministic_after_shuffle_output_loss(spark, skewed):
    lookup_df = create_df(spark, "key long, value string", [(0, "hot")])
    joined_df = joins.join_lookup(
        number_rows(skewed, ["row_id"], ["key"]), lookup_df, ["key"]
    )
    with_partition_id_df = joined_df.withColumn("task", spark_partition_id())
    expected = with_partition_id_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(with_partition_id_df, expected)


def test_running_totals_of_multiple_measures(spark):
    df = create_df(
        spark, "key string, x long", [("a", 5), (None, 1), ("c", -2), ("b", 0)]
    )
    measures = {"sum": col("x"), "squares": col("x") * col("x")}
    totals_df = running_totals(df, [asc_nulls_last("key")], measures)
    assert_same_rows(
        totals_df.select("key", "sum", "sum_overall", "squares"),
        [("a", 5, 4, 25), ("b", 5, 4, 25), ("c", 3, 4, 29), (None, 4, 4, 30)],
    )
