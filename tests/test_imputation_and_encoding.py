"""Tests for imputer tie-breaking and fallbacks, and for encoder edge cases."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.ml.linalg import DenseVector, SparseVector
from pyspark.sql.functions import col

from creditcue.operators import encoding
from creditcue.operators.counting import count_categories
from creditcue.operators.imputation import column_modes, fill_means, fit_group_modes
from tests.support import assert_same_rows, create_df


def impute_by_customer(spark, dtype, values_by_customer):
    records = [
        (key, value) for key, values in values_by_customer.items() for value in values
    ]
    df = create_df(
        spark,
        f"row_id int, key int, value {dtype}",
        [(n, *record) for n, record in enumerate(records)],
    )
    imputed_df = fit_group_modes(df, ["key"], ["value"]).fill(df)
    return [row.value for row in sorted(imputed_df.collect())]


def test_column_mode_breaks_ties_by_smallest_value(spark):
    df = create_df(
        spark, "code string, level int, blank string", [("b", 10, None), ("a", 2, None)]
    )
    counts = count_categories(df, df.columns)
    assert column_modes(counts, numeric=["level"]) == {"code": "a", "level": "2"}


@pytest.mark.parametrize(
    ("kind", "small", "large"), [("string", "a", "b"), ("int", 9, 10)]
)
def test_group_mode_breaks_ties_by_largest_value(spark, kind, small, large):
    imputed = impute_by_customer(
        spark, kind, {1: [small, large, None], 2: [small], 3: [None]}
    )
    assert imputed == [small, large, large, small, small]


def test_fallback_mode_is_computed_after_group_imputation(spark):
    imputed = impute_by_customer(
        spark, "string", {1: ["z", None, None], 2: ["a", "a"], 3: [None]}
    )
    assert imputed == ["z", "z", "z", "a", "a", "z"]


def test_fill_means_leaves_all_null_column_null(spark):
    df = create_df(spark, "x int, blank int", [(1, None), (2, None), (None, None)])
    assert_same_rows(
        fill_means(df, df.columns), [(1.0, None), (2.0, None), (1.5, None)]
    )


def test_min_max_scale_maps_constant_column_to_zero(spark):
    df = create_df(spark, "x int, flat int", [(-2, 7), (0, 7), (6, 7), (None, 7)])
    scaled_df = encoding.min_max_scale(df, df.columns)
    assert_same_rows(scaled_df, [(0.0, 0.0), (0.25, 0.0), (1.0, 0.0), (None, 0.0)])


def test_indices_are_one_hot_encoded_with_null_as_all_zeros(spark):
    index_ranges = {"code": range(2), "blank": range(2, 2), "level": range(2, 5)}
    schema = "code int, blank int, level int, rate double"
    df = create_df(spark, schema, [(1, None, 2, 0.5), (None, None, 4, 0.0)])
    one_hot_cols = [
        encoding.as_one_hot(col(name), name, indices)
        for name, indices in index_ranges.items()
    ]
    vectors = encoding.vectorise(df.select(*one_hot_cols, "rate"), df.columns).collect()
    assert [list(row.features) for row in vectors] == [
        [0, 1, 1, 0, 0, 0.5],
        [0, 0, 0, 0, 1, 0],
    ]


@pytest.mark.parametrize(("width", "kind"), [(20, DenseVector), (5000, SparseVector)])
def test_scoring_vectors_are_dense_unless_vocabulary_is_large(spark, width, kind):
    index_ranges = {"code": range(2), "blank": range(2, 2), "level": range(2, width)}
    schema = "code int, blank int, level int, rate double, held int"
    df = create_df(
        spark, schema, [(1, None, 2, 0.5, 1), (None, None, width - 1, 0.0, 0)]
    )
    one_hot_cols = [
        encoding.as_one_hot(col(name), name, indices)
        for name, indices in index_ranges.items()
    ]
    input_df = df.select(*one_hot_cols, "rate", "held")
    for columns in (df.columns, list(index_ranges)):
        vectors = encoding.vectorise_for_scoring(input_df, columns).collect()
        assert {type(row.features) for row in vectors} == {kind}
        assert vectors == encoding.vectorise(input_df, columns).collect()


@pytest.mark.parametrize("rate", [None, float("nan")])
def test_scoring_rejects_null_or_nan_input(spark, rate):
    df = create_df(spark, "rate double", [(0.5,), (rate,)])
    with pytest.raises(Py4JJavaError, match="null or NaN"):
        encoding.vectorise_for_scoring(df, ["rate"]).collect()
