"""Tests for query plan properties that drive cost at scale: scans, shuffles and per-row work."""

import re

import pytest

from creditcue.catalog import all_jobs
from tests.support import get_physical_plan, settings, written_plans

pytestmark = pytest.mark.usefixtures("large_table_plans")


@pytest.fixture
def plan_of(spark, sample_dir):
    full_plan_conf = {
        "spark.sql.maxMetadataStringLength": "5000",
        "spark.sql.debug.maxToStringFields": "500",
    }
    with settings(spark, full_plan_conf):
        yield lambda name: get_physical_plan(all_jobs()[name](spark, sample_dir))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("clean_product_logs", 0),
        ("interval_one_hot", 0),
        ("impute_mode", 0),
        ("recency_months", 1),
        ("normalise_codes", 1),
        ("click_counts", 1),
    ],
)
def test_plan_has_expected_shuffle_count(plan_of, name, shuffles):
    assert plan_of(name).count("Exchange ") == shuffles


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("account_label_history")
    assert "GreaterThanOrEqual(period,2015-01), LessThanOrEqual(period,2016-03)" in plan
    assert "EqualTo(label,1)" in plan
    assert (
        "struct<row_id:bigint,customer_id:bigint,open_date:date,period:string>" in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "category_drift",
        "code_purchase_odds",
        "profile_quality_report",
        "target_rates_backfill",
    ],
)
def test_codes_are_stripped_after_aggregation(spark, sample_dir, name):
    # Use the logical plan: the physical plan string omits an aggregate's result expressions.
    plan = (
        all_jobs()[name](spark, sample_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    pre_agg_plan = plan.rpartition("Aggregate")[2].partition("+- ")[2]
    assert (
        "translate(" in plan
        and "Relation" in pre_agg_plan
        and "translate(" not in pre_agg_plan
    )


def test_age_is_parsed_once_for_all_intervals(plan_of):
    assert len(re.findall(r"regexp_\w+\(", plan_of("interval_one_hot"))) == 1


@pytest.mark.parametrize(
    "name",
    ["roc_curve", "stratified_folds", "store_sorted_log", "top_scored_customers"],
)
def test_rankings_avoid_single_partition_shuffle(plan_of, name):
    plan = plan_of(name)
    assert (
        "Window" in plan and "SinglePartition" not in plan and "TakeOrdered" not in plan
    )


@pytest.mark.parametrize(
    "name", [name for name in all_jobs() if name.startswith("approx_")]
)
def test_sketches_keep_scan_parallelism_and_merge_in_two_stages(plan_of, name):
    with written_plans() as plans:
        plan = plan_of(name) + "".join(plans)
    assert not re.search(r"\bCoalesce \d", plan)
    assert re.search(r"hashpartitioning\(.*(_groupingexpression|cell)#", plan)
