"""Streaming results match batch results regardless of arrival order, restarts and replays."""

import json
import os
import random
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name
from pyspark.sql.streaming import StreamingQuery

from creditcue.catalog import all_jobs, sql_statements
from creditcue.sources.ranges import RangePartitionedTable
from creditcue.streaming import jobs
from creditcue.streaming.sinks import ChangeTable
from tests.made_up_bank import write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    find_manifests,
    plans_of_large_tables,
    run_in_parallel,
    settings,
)

JOBS = all_jobs()
SQL_STATEMENTS = sql_statements()
STREAMED_TABLES = {
    "stream_log_ingest": ["train_log", "test_log"],
    "stream_impute_profiles": ["test_profile"],
    "stream_latest_accounts": ["train_profile"],
    "stream_customer_features": ["train_profile", "train_label"],
    "stream_product_recency": ["train_log"],
    "stream_target_rates": ["train_profile"],
    "stream_daily_click_rates": ["offer_impressions"],
    "stream_score_monitor": ["campaign_scores"],
}


def split_into_batches(bank, name, n_batches):
    """Randomly split a job's streamed tables into batches, with the static tables in the first."""
    rng = random.Random(5)
    shuffled = {
        table: rng.sample(bank[table], len(bank[table]))
        for table in STREAMED_TABLES[name]
    }
    batches = [
        {table: rows[n::n_batches] for table, rows in shuffled.items()}
        for n in range(n_batches)
    ]
    return [bank | batches[0], *batches[1:]]


@pytest.fixture(scope="module")
def resumed_streams(spark, odd_bank, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run_with_restarts(name):
        for tables in split_into_batches(odd_bank, name, 2):
            data_dir = write_tables(root / name, tables, files=2)
            result_df = JOBS[name](
                spark, data_dir, out_dir=str(root / "out"), files_per_batch=1
            )
            assert_matches_sql(result_df, data_dir, SQL_STATEMENTS[name])
        assert len(list(root.glob(f"out/{name}/checkpoint/commits/[0-9]"))) == 4
        assert_same_rows(
            JOBS[name](spark, data_dir, out_dir=str(root / "out")), result_df
        )

    return run_in_parallel(run_with_restarts, STREAMED_TABLES)


@pytest.mark.parametrize(
    "name",
    [
        "stream_latest_accounts",
        "stream_customer_features",
        "stream_target_rates",
        "stream_daily_click_rates",
    ],
)
def test_written_but_uncommitted_batch_is_applied_exactly_once(
    spark, odd_bank, tmp_path, name
):
    data_dir = write_tables(
        tmp_path / "data", split_into_batches(odd_bank, name, 1)[0], files=3
    )
    options = {"out_dir": str(tmp_path / "out"), "files_per_batch": 1}
    apply = ChangeTable.apply

    def apply_and_fail(table, changes, batch_id):
        apply(table, changes, batch_id)
        if batch_id == 1:
            raise InterruptedError

    with patch.object(ChangeTable, "apply", apply_and_fail), pytest.raises(
        StreamingQueryException
    ):
        JOBS[name](spark, data_dir, **options)
    assert_matches_sql(
        JOBS[name](spark, data_dir, **options), data_dir, SQL_STATEMENTS[name]
    )


def test_late_file_with_old_mtime_is_not_skipped(spark, odd_bank, tmp_path):
    name = "stream_score_monitor"
    out_dir = str(tmp_path / "out")
    first_batch, late_batch = split_into_batches(odd_bank, name, 2)
    data_dir = write_tables(tmp_path / "data", first_batch)
    JOBS[name](spark, data_dir, out_dir=out_dir)
    initial_files = set(tmp_path.glob("data/*/*"))
    write_tables(tmp_path / "data", late_batch)
    for path in set(tmp_path.glob("data/*/*")) - initial_files:
        os.utime(path, (10**9, 10**9))
    assert_matches_sql(
        JOBS[name](spark, data_dir, out_dir=out_dir), data_dir, SQL_STATEMENTS[name]
    )


def test_compaction_preserves_data_and_bounds_files_read(spark, tmp_path):
    schema = "key int, n long"

    def sum_by_key(changes):
        return changes.groupBy("key").agg(F.sum("n").alias("n"))

    table = ChangeTable(spark, str(tmp_path), schema, sum_by_key, compact_every=2)
    assert table.read().count() == 0
    for batch_id in (0, 1, 2, 2, 3, 4, 5):
        table.apply(
            create_df(spark, schema, [(batch_id % 3, 1), (9, batch_id)]), batch_id
        )
    assert_same_rows(table.read(), [(0, 2), (1, 2), (2, 2), (9, 15)])
    assert {int(path.split("/")[-3]) for path in table.read().inputFiles()} == {4, 5}
    assert {int(path.parts[-3]) for path in find_manifests(tmp_path)} == {2, 3, 4, 5}


def test_micro_batch_cost_does_not_grow_with_history(spark, tmp_path, monkeypatch):
    options = {"out_dir": str(tmp_path / "out"), "files_per_batch": 1}
    for start_id in range(0, 800, 100):
        ids = range(start_id, start_id + 100)
        profiles = [{"row_id": n, "customer_id": n, "period": "2016-01"} for n in ids]
        # Half of the snapshots never receive a matching label.
        labels = [{"row_id": n, "label": 1} for n in ids[::2]]
        data_dir = write_tables(
            tmp_path, {"train_profile": profiles, "train_label": labels}
        )

    state_updates = []
    await_termination = StreamingQuery.awaitTermination

    def record_progress(query):
        await_termination(query)
        state_updates.extend(
            batch.stateOperators[0].numRowsUpdated for batch in query.recentProgress
        )

    with patch.object(StreamingQuery, "awaitTermination", record_progress):
        totals_df = jobs.stream_customer_features(spark, data_dir, **options)
    assert len(state_updates) == 8 and max(state_updates) <= 150
    assert totals_df.agg(F.sum("n_rows"), F.sum("purchases")).first() == (800, 400)

    labels_read = []
    read_between = RangePartitionedTable.read_between

    def record_rows_read(table, *bounds):
        df = read_between(table, *bounds)
        labels_read.append(spark.read.parquet(*df.inputFiles()).count())
        return df

    monkeypatch.setattr(RangePartitionedTable, "read_between", record_rows_read)
    with plans_of_large_tables(spark), settings(
        spark, {"spark.sql.shuffle.partitions": "16"}
    ):
        jobs.stream_target_rates(spark, data_dir, **options)
    assert len(labels_read) == 8 and max(labels_read) <= 100


@pytest.mark.usefixtures("large_table_plans")
def test_newly_skewed_customer_is_split_across_tasks(spark, odd_bank, tmp_path):
    data_dir = write_tables(tmp_path / "data", odd_bank)
    out_dir = str(tmp_path / "out")
    jobs.stream_impute_profiles(spark, data_dir, out_dir=out_dir)
    skewed_rows = [{"row_id": 1000 + n, "customer_id": 999} for n in range(4000)]
    write_tables(tmp_path / "data", {"test_profile": skewed_rows})
    imputed_df = jobs.stream_impute_profiles(spark, data_dir, out_dir=out_dir)
    rows_per_task_df = (
        imputed_df.where("customer_id = 999").groupBy(input_file_name()).count()
    )
    assert rows_per_task_df.agg(F.sum("count"), F.max("count") < 3000).first() == (
        4000,
        True,
    )


def test_state_store_uses_rocksdb_without_changing_session_conf(
    spark, odd_dir, tmp_path
):
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    jobs.stream_score_monitor(spark, odd_dir, out_dir=str(tmp_path))
    offsets = (
        (tmp_path / "stream_score_monitor/checkpoint/offsets/0")
        .read_text()
        .splitlines()
    )
    assert "RocksDB" in json.loads(offsets[1])["conf"][conf_key]
    assert spark.conf.get(conf_key, None) is None
