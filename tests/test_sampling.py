"""Tests for the sizes and randomness of negative samples and stratified folds."""

from collections import Counter
from itertools import pairwise
from statistics import fmean

import pytest
from creditcue.jobs import datasets
from tests.support import assert_same_rows, create_df, collect_as_dicts, run_sql


def create_labels_df(spark, labels):
    return create_df(spark, "row_id long, label int", enumerate(labels))


def test_negative_sample_has_exact_counts_and_uniform_draws(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    rows_by_id = {
        row["row_id"]: row
        for row in collect_as_dicts(datasets.label_snapshot(spark, data_dir))
    }
    class_counts = Counter(row["label"] for row in rows_by_id.values())
    sample = collect_as_dicts(datasets.negative_sample(spark, data_dir))
    n_draws = 6 * class_counts[1]

    assert Counter(row["label"] for row in sample) == {1: class_counts[1], 0: n_draws}
    assert all(rows_by_id[row["row_id"]].items() <= row.items() for row in sample)
    copy_counts = Counter(row["row_id"] for row in sample)
    assert {(row["row_id"], row["copy_no"]) for row in sample} == {
        (row_id, index + 1)
        for row_id, count in copy_counts.items()
        for index in range(count)
    }
    expected_distinct = class_counts[0] * (1 - (1 - 1 / class_counts[0]) ** n_draws)
    assert len(copy_counts) - class_counts[1] == pytest.approx(
        expected_distinct, abs=2 * n_draws**0.5
    )


def test_folds_are_stratified_and_shuffled(spark, sample_dir):
    rows = sorted(datasets.stratified_folds(spark, sample_dir).collect())
    labelled_rows = run_sql(
        sample_dir, "SELECT * FROM train_label WHERE label IN (0, 1)"
    ).to_pylist()
    assert_same_rows([row[:2] for row in rows], labelled_rows)
    for label in (0, 1):
        fold_sizes = Counter(row.fold for row in rows if row.label == label)
        assert (
            set(fold_sizes) == set(range(5))
            and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
        )
    adjacent_folds = pairwise(row.fold for row in rows if row.label == 0)
    assert 0.17 < fmean(a == b for a, b in adjacent_folds) < 0.23
