"""Tests that large-table code paths shuffle fewer rows and match the default paths' results."""

from pathlib import Path

import pytest
from pyspark.sql.functions import when

from creditcue.catalog import all_jobs, sql_statements
from creditcue.functions.text import strip_space, to_number
from creditcue.jobs.inputs import create_dataset_builder
from creditcue.operators import grouping, imputation, joins, panel
from creditcue.sources.extracts import ParquetExtracts, export_as_csv
from creditcue.sources.store import SnapshotStore, StoredTable
from creditcue.streaming import sinks
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    get_physical_plan,
    written_plans,
)

pytestmark = pytest.mark.usefixtures("large_table_plans", "small_tasks")


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 100)


def test_values_are_counted_only_in_groups_with_nulls(spark):
    # Synthetic codes, some containing the control characters that delimit packed values.
    records = [
        (1, "x", "k"),
        (1, None, "k"),
        (1, "\x02", "k"),
        (1, "", "a\x01b"),
        (2, "y", "k"),
    ]
    schema = "row_id int, key int, code string, full string"
    df = create_df(spark, schema, [(n, *record) for n, record in enumerate(records)])
    counts_df = imputation._count_in_groups_with_nulls(
        df, ["key"], ["full", "code"], None
    )
    assert_same_rows(
        counts_df, [(1, "code", value, 1) for value in ("x", None, "\x02", "")]
    )


@pytest.mark.parametrize("hot_key", [-1, None])
def test_group_modes_need_no_extra_scan_for_hot_keys(spark, tmp_path, hot_key):
    records = [(hot_key, code) for code in ["z"] * 30 + ["y"] * 10 + [None] * 60]
    records += [(key, "a") for key in range(80)] + [(0, None), (99, None)]
    schema = "row_id int, key int, code string"
    source_df = create_df(
        spark, schema, [(n, *record) for n, record in enumerate(records)]
    )
    df = StoredTable(spark, str(tmp_path)).write(source_df)
    hot_keys = joins.find_hot_keys(df, ["key"], fraction=1.0)
    with written_plans() as plans:
        modes = imputation.fit_group_modes(df, ["key"], ["code"], hot=hot_keys)
    assert hot_keys.tiers and "".join(plans).count("code:string>") == 2
    expected = [(key, code or ("a" if key == 0 else "z")) for key, code in records]
    assert_same_rows(modes.fill(df).select("key", "code"), expected)


def test_only_rows_with_nulls_are_joined_to_group_modes(spark):
    df = create_df(
        spark, "row_id int, key int, code string", [(1, None, "x"), (2, None, None)]
    )
    imputed_df = imputation.fit_group_modes(df, ["key"], ["code"]).fill_from_groups(df)
    assert "Union" in get_physical_plan(imputed_df).partition("Join")[0]
    assert_same_rows(imputed_df, [(1, None, "x"), (2, None, "x")])


@pytest.mark.parametrize("words", [1, panel._MARK_WORDS])
def test_history_of_current_keys_is_not_shuffled(spark, monkeypatch, words):
    monkeypatch.setattr(panel, "_MARK_WORDS", words)
    records = [
        (key, month) for key in range(40) for month in range(9 if key % 10 else 4)
    ]
    records += [(None, 2)] * 200 + [(77, None)]
    df = create_df(
        spark,
        "id int, key int, month int",
        [(n, *record) for n, record in enumerate(records)],
    )
    candidates_df = panel._filter_latest_candidates(
        df, grouping.Grouping.of(df, ["key"]), "month"
    )
    assert candidates_df.where("key is not null").count() < 120
    assert_same_rows(
        panel.get_latest_snapshots(df, ["key"], ["month", "id"]),
        panel.get_latest_rows(df, ["key"], ["month", "id"]),
    )


def test_account_features_use_latest_rows_of_prefiltered_history(
    spark, odd_dir, odd_bank
):
    with written_plans() as plans:
        accounts_df = all_jobs()["account_features"](spark, odd_dir)
    assert any("_marks" in plan and "SortAggregate" in plan for plan in plans)
    sorted_rows = sorted(
        odd_bank["train_profile"], key=lambda row: (row["period"], row["row_id"])
    )
    latest = {
        (row["customer_id"], row["open_date"]): (row["row_id"],)
        for row in sorted_rows
        if "2015-01" <= row["period"] <= "2016-03"
    }
    assert_same_rows(accounts_df.select("source_row_id"), latest.values())


@pytest.mark.parametrize(
    "name",
    [
        "dedupe_snapshots",
        "ingest_all_products",
        "stream_log_ingest",
        "account_label_history",
        "upsert_latest_accounts",
    ],
)
def test_jobs_repartition_by_key_based_on_row_count(spark, odd_dir, name):
    with written_plans() as plans:
        result_df = all_jobs()[name](spark, odd_dir)
    plan_lines = "".join([*plans, get_physical_plan(result_df)]).splitlines()
    assert any(
        "customer_id" in line and "REPARTITION_BY_NUM" in line for line in plan_lines
    )
    assert_matches_sql(result_df, odd_dir, sql_statements()[name])


def test_stream_writes_month_partitions_without_sorting(spark, odd_dir, monkeypatch):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    conf_values = []
    original_run = sinks.run_available

    def capture_conf(*args):
        conf_values.append(int(spark.conf.get(conf_key)))
        original_run(*args)

    monkeypatch.setattr(sinks, "run_available", capture_conf)
    all_jobs()["stream_log_ingest"](spark, odd_dir)
    assert conf_values[0] > 12 and spark.conf.get(conf_key, None) is None


def test_partitioned_table_is_written_without_sorting(spark, tmp_path):
    df = spark.range(6, numPartitions=1).selectExpr("id", "5 - id as month")
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    conf_values = []
    original_write = type(df.write).parquet

    def capture_conf(*args):
        conf_values.append(int(spark.conf.get(conf_key)))
        original_write(*args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(df.write), "parquet", capture_conf)
        stored_df = StoredTable(spark, str(tmp_path)).write(df, ["month"])
    assert conf_values[0] > 12 and spark.conf.get(conf_key, None) is None
    assert_same_rows(stored_df, df)


def test_to_number_uses_fast_path_for_padded_digits(spark):
    ages = {
        "  07": 7.0,
        "1 2": 12.0,
        "3\n": 3.0,
        " -1.5": -1.5,
        "4d": None,
        " ": None,
        None: None,
    }
    df = create_df(spark, "age string", [(text,) for text in ages]).repartition(2)
    parsed_df = df.select("age", to_number("age"))
    assert "CASE WHEN RLIKE(" in get_physical_plan(parsed_df)
    assert_same_rows(parsed_df, ages.items())


def test_large_extracts_are_exported_as_gzip_with_same_rows(spark, odd_dir, tmp_path):
    parquet_source = ParquetExtracts(spark, odd_dir)
    csv_source = export_as_csv(parquet_source, SnapshotStore(spark, str(tmp_path)))
    for name in ("train_profile", "train_log", "train_label"):
        assert {file.suffix for file in Path(csv_source.path(name)).glob("part-*")} == {
            ".gz"
        }
        assert_same_rows(csv_source.read(name), parquet_source.read(name))


def test_only_rare_or_long_values_are_normalised_per_row(spark, monkeypatch):
    monkeypatch.setattr(imputation, "_SPELLINGS_PER_COLUMN", 2)
    long_code = "x " * imputation._MAX_RAW_VALUE_LENGTH
    codes = [long_code] * 4 + [" a"] * 3 + [" "] * 2 + ["b\t", None]
    schema = "row_id int, key int, code string"
    df = create_df(spark, schema, [(n, 1, code) for n, code in enumerate(codes)])
    modes = imputation.fit_group_modes(
        df, ["key"], ["code"], tidy=strip_space("category")
    )
    marked_col = modes.tidied("code", lambda code: when(code.isNotNull(), "computed"))
    expected = {
        " a": "a",
        " ": "",
        "b\t": "computed",
        long_code: "computed",
        None: None,
    }
    assert_same_rows(df.select("code", marked_col).distinct(), expected.items())
    normalised_df = df.select("row_id", modes.tidied("code", strip_space))
    assert_same_rows(normalised_df, df.select("row_id", strip_space("code")))


def test_history_is_validated_in_one_pass_and_file_count_is_bounded(
    spark, odd_dir, tmp_path
):
    with written_plans() as plans:
        create_dataset_builder(spark, odd_dir, str(tmp_path))
    files = list((tmp_path / "outcomes").rglob("part-*.parquet"))
    assert 0 < len(files) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    cleaning_plans = [
        plan for plan in plans if "CollectMetrics" in plan and "Join" in plan
    ]
    assert [plan.count("CollectMetrics") for plan in cleaning_plans] == [1]
