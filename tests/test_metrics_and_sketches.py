"""Tests for exact metrics against reference values and estimates against their error bounds."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import count, expr

from creditcue.jobs import age_bins, clicks, evaluation, validation
from creditcue.operators.sketches import CountMinSketch, frequent_values, sketched_auc
from tests import by_hand
from tests.support import assert_same_rows, create_df, collect_as_dicts, run_sql


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, sample_root, odd_dir):
    return odd_dir if request.param == "odd" else str(sample_root / "sf0.01")


def read_table_rows(data_dir, table):
    return run_sql(data_dir, f"SELECT * FROM {table}").to_pylist()


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def read_valid_scores(data_dir):
    rows = read_table_rows(data_dir, "campaign_scores")
    return [row for row in rows if row["score"] is not None and 0 <= row["score"] <= 1]


def assert_quantile(values, quantile, probability, max_rank_error):
    values = np.array(values)
    assert quantile in values
    assert (values <= quantile).sum() >= probability * len(values) - max_rank_error
    assert (values < quantile).sum() <= probability * len(values) + max_rank_error


@pytest.mark.usefixtures("large_table_plans")
@pytest.mark.parametrize("k", [0, 10, 90])
def test_top_k_breaks_ties_by_score_id(spark, odd_dir, k):
    top_k = sorted(
        read_valid_scores(odd_dir), key=lambda row: (-row["score"], row["score_id"])
    )[:k]
    ranks_by_customer = group_by_key(
        (row["customer_id"], rank) for rank, row in enumerate(top_k, start=1)
    )
    assert_same_rows(
        evaluation.top_scored_customers(spark, odd_dir, k=k),
        [
            (key, top_k[ranks[0] - 1]["score"], ranks[0], len(ranks))
            for key, ranks in ranks_by_customer.items()
        ],
    )


def test_approx_customer_counts_are_within_tolerance(spark, data_dir):
    groups = group_by_key(
        ((period, by_hand.strip(row["join_channel"])), row["customer_id"])
        for row in read_table_rows(data_dir, "train_profile")
        for period in (row["period"], "all")
    )
    estimates = validation.approx_customer_counts(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for period, channel, n_rows, n_customers in estimates:
        assert n_rows == len(groups[period, channel])
        assert n_customers == pytest.approx(
            len(set(groups[period, channel])), rel=0.05, abs=2
        )


def test_age_deciles_are_within_rank_error(spark, data_dir):
    profiles = read_table_rows(data_dir, "train_profile") + read_table_rows(
        data_dir, "test_profile"
    )
    pairs = (
        (name, by_hand.parse_number(r[name]))
        for r in profiles
        for name in ("age", "account_age")
    )
    values_by_column = group_by_key(pair for pair in pairs if pair[1] is not None)
    deciles = age_bins.approx_age_quantiles(spark, data_dir).collect()
    assert len(deciles) == 18
    for name, percentile, n_rows, quantile in deciles:
        assert n_rows == len(values_by_column[name])
        assert_quantile(
            values_by_column[name], quantile, percentile / 100, 0.005 * n_rows
        )


def test_score_cutoffs_are_within_rank_error(spark, data_dir):
    scores = group_by_key(
        (row["period"], row["score"]) for row in read_valid_scores(data_dir)
    )
    cutoffs = evaluation.approx_score_cutoffs(spark, data_dir).collect()
    assert len(cutoffs) == 4 * len(scores)
    for period, top_percent, n_rows, threshold in cutoffs:
        assert n_rows == len(scores[period])
        assert_quantile(
            scores[period], threshold, 1 - top_percent / 100, 0.001 * n_rows + 1
        )


def test_approx_frequent_values_includes_all_frequent_and_excludes_rare(
    spark, data_dir
):
    profiles = read_table_rows(data_dir, "train_profile")
    rows_by_value = group_by_key(
        ((name, by_hand.strip(str(row[name]))), row)
        for row in profiles
        for name in ("customer_id", "join_channel", "area_name", "customer_region")
        if row[name] is not None
    )
    result_rows = validation.approx_frequent_values(spark, data_dir).collect()
    estimates = {(name, item): estimate for name, item, estimate in result_rows}
    assert {
        key for key, rows in rows_by_value.items() if len(rows) >= 0.01 * len(profiles)
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert len(rows_by_value[key]) >= 0.005 * len(profiles)
        assert estimate == pytest.approx(
            len(rows_by_value[key]), abs=0.0025 * len(profiles)
        )


def test_frequent_values_finds_heavy_hitter_in_high_cardinality_column(spark):
    value = expr("CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END")
    (row,) = frequent_values(
        spark.range(200_000).select(value.alias("x")), ["x"], 0.01
    ).collect()
    assert row.item == "-1" and row.est_rows == pytest.approx(2000, abs=500)


def test_approx_click_counts_never_underestimate_and_rarely_exceed_error_bound(
    spark, data_dir
):
    impressions = group_by_key(
        ((row["offer_code"], row["placement"]), row["click"])
        for row in read_table_rows(data_dir, "offer_impressions")
        if None not in (row["offer_code"], row["placement"], row["click"])
        and not math.isnan(row["click"])
    )
    estimates = clicks.approx_click_counts(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(impressions)
    click_groups = [np.array(impressions[row[:2]]) for row in estimates]
    exact_counts = np.array(
        [[(group > 0).sum(), (group < 1).sum()] for group in click_groups]
    )
    errors = np.array([row[2:] for row in estimates]) - exact_counts
    assert errors.min() >= 0
    assert (errors <= np.ceil(0.0005 * exact_counts.sum(axis=0))).mean(
        axis=0
    ).min() >= 0.99


def test_count_min_sketch_size_does_not_grow_with_key_cardinality(spark):
    sketch_df = CountMinSketch(depth=3, width=16).summarise(
        spark.range(5000), ["id"], count("*")
    )
    assert sketch_df.count() == 48


def test_monthly_auc_estimates_are_within_tolerance(spark, data_dir):
    rows_by_month = group_by_key(
        (r["period"], r) for r in read_valid_scores(data_dir) if r["label"] is not None
    )
    estimates = evaluation.approx_roc_auc(spark, data_dir).collect()
    assert len(estimates) == len(rows_by_month)
    for period, n_positive, n_negative, auc in estimates:
        labels = [row["label"] for row in rows_by_month[period]]
        assert (n_positive, n_negative) == (labels.count(1), labels.count(0))
        assert auc == pytest.approx(by_hand.auc(rows_by_month[period]), abs=0.01)


def test_auc_estimate_is_accurate_for_low_variance_scores(spark):
    rng = random.Random(3)
    records = [(1, n % 2, 0.5 + 1e-9 * rng.gauss(n % 2, 1)) for n in range(4000)]
    df = create_df(spark, "month int, label int, score double", records)
    estimate = sketched_auc(df, ["month"]).first()
    assert estimate.auc == pytest.approx(by_hand.auc(collect_as_dicts(df)), abs=0.01)
