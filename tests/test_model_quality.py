"""Tests for the model jobs on sample tables large enough to evaluate held-out accuracy."""

import numpy as np
import pytest

from creditcue.jobs import experiments
from tests import by_hand
from tests.support import run_sql

# Baseline log loss from always predicting the sampled purchase rate of 1/7.
BASE_RATE_LOSS = 0.41


@pytest.fixture(scope="module")
def data_dir(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="module")
def run(spark, data_dir, tmp_path_factory):
    """Return a job runner that uses a shared output directory and collects results to pandas."""
    out_dir = str(tmp_path_factory.mktemp("models"))
    return lambda job: job(spark, data_dir, out_dir=out_dir).toPandas()


@pytest.fixture(scope="module")
def cases(data_dir):
    query = "SELECT * FROM train_profile JOIN train_label USING (row_id) WHERE label IN (0, 1)"
    return run_sql(data_dir, query).to_pandas()


def count_monthly_purchases(labelled_pdf, month):
    return labelled_pdf.label[labelled_pdf.period == month].sum()


def test_rolling_backtest_scores_held_out_months_with_expected_auc(run, cases):
    scores_pdf = run(experiments.rolling_backtest)
    keys = ["row_id", "period", "label"]
    expected_pdf = cases[cases.period.between("2016-01", "2016-03")]
    assert sorted(scores_pdf[keys].values.tolist()) == sorted(
        expected_pdf[keys].values.tolist()
    )
    for _, month_pdf in scores_pdf.groupby("period"):
        assert 0.65 < by_hand.auc(month_pdf.to_dict("records")) < 0.95


def test_higher_negative_ratio_lowers_scores_but_keeps_auc_in_range(run, cases):
    sweep_pdf = run(experiments.negative_ratio_sweep).sort_values("ratio")
    assert list(sweep_pdf.n_train) == [
        count_monthly_purchases(cases, "2016-02") * n for n in (4, 7, 9)
    ]
    assert set(sweep_pdf.n_eval) == {(cases.period == "2016-03").sum()}
    assert (
        sweep_pdf.auc.between(0.65, 0.95).all()
        and sweep_pdf.mean_score.is_monotonic_decreasing
    )


def test_combined_feature_blocks_outperform_each_single_block(run, cases):
    ablation_pdf = run(experiments.feature_block_ablation).set_index("block")
    assert set(ablation_pdf.index) == {"account", "customer", "product", "all"}
    assert set(ablation_pdf.n_train) == {7 * count_monthly_purchases(cases, "2016-02")}
    assert (
        ablation_pdf.auc.between(0.55, 0.95).all()
        and ablation_pdf.auc.idxmax() == "all"
    )
