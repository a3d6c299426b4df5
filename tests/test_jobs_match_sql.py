"""Tests that every job with a reference SQL query returns exactly that query's result."""

import pytest

from creditcue.catalog import all_jobs, sql_statements
from tests.made_up_bank import write_tables
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    plans_of_large_tables,
    run_in_parallel,
    written_plans,
)

JOBS = all_jobs()
SQL_STATEMENTS = sql_statements()
# Operators that compare all row pairs or serialise rows to Python workers.
FORBIDDEN_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")


def compare_jobs_to_sql(spark, data_dir):
    def check_job(name):
        result_df = JOBS[name](spark, data_dir)
        plan = get_physical_plan(result_df)
        assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]
        assert_matches_sql(result_df, data_dir, SQL_STATEMENTS[name])

    return run_in_parallel(check_job, SQL_STATEMENTS)


@pytest.fixture(scope="module")
def on_sample_tables(spark, sample_dir):
    return compare_jobs_to_sql(spark, sample_dir)


@pytest.fixture(scope="module")
def odd_run(spark, odd_dir):
    with plans_of_large_tables(spark), written_plans() as plans:
        return compare_jobs_to_sql(spark, odd_dir), plans


@pytest.fixture(scope="module")
def on_odd_rows(odd_run):
    return odd_run[0]


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    return compare_jobs_to_sql(
        spark, write_tables(tmp_path_factory.mktemp("empty"), {})
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_sample_tables(on_sample_tables, name):
    on_sample_tables[name].result()


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_edge_case_rows_with_large_table_plans(on_odd_rows, name):
    on_odd_rows[name].result()


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()


@pytest.mark.parametrize("operator", FORBIDDEN_OPERATORS)
def test_write_plans_avoid_forbidden_operators(odd_run, operator):
    _, plans = odd_run
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not [plan for plan in plans if operator in plan]
