"""Stored results survive reruns and interruptions, and are never served stale."""

import csv
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, when

from creditcue.jobs import clicks, encoders, evaluation, history, ingestion, maintenance
from creditcue.schema import TABLE_SCHEMAS
from creditcue.session import run_concurrently
from creditcue.sources.folders import Location
from creditcue.sources.scratch import materialize, materialize_stage, shared_folder
from creditcue.sources.store import StoredTable, repartition_for_write
from creditcue.timeline import FeatureWindow
from tests.made_up_bank import write_tables
from tests.support import assert_same_rows, find_manifests, collect_as_dicts, settings


def current(spark, root) -> Path:
    return Path(StoredTable(spark, str(root)).require().path)


def count_files_per_dir(df) -> Counter:
    return Counter(Path(file).parent.name for file in df.inputFiles())


def test_only_large_partitions_are_written_by_multiple_tasks(spark, tmp_path):
    month = when(col("id") % 100 == 0, "quiet").otherwise("busy")
    df = spark.range(40_000, numPartitions=8).withColumn("month", month)
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "101",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    with settings(spark, small_partition_conf):
        stored_df = StoredTable(spark, str(tmp_path)).write(
            repartition_for_write(df, "month"), ["month"]
        )
    file_counts = count_files_per_dir(stored_df)
    assert file_counts["month=quiet"] == 1 and file_counts["month=busy"] >= 4
    assert stored_df.count() == 40_000


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.write(spark.range(2))
    failing_df = spark.range(100).where(assert_true(col("id") < 90, "stopped").isNull())
    with pytest.raises(Exception, match="stopped"):
        table.write(failing_df)
    with pytest.raises(ValueError, match="rejected"):
        table.write(spark.range(50), check=Mock(side_effect=ValueError("rejected")))
    assert_same_rows(table.read(), [(0,), (1,)])

    table.write(table.read().withColumn("id", col("id") + 10))
    assert_same_rows(table.read(), [(10,), (11,)])


def test_version_with_truncated_manifest_is_ignored(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    create_text = Location.create_text

    def write_truncated_manifest(location, text):
        create_text(location, text)
        find_manifests(tmp_path).pop().write_text(text[:10])
        raise InterruptedError

    with patch.object(Location, "create_text", write_truncated_manifest), pytest.raises(
        InterruptedError
    ):
        table.write(spark.range(2))
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.read_or_write(lambda: spark.range(3)).count() == 3


def test_scratch_tables_are_written_to_shared_dir(spark):
    shared_dir = shared_folder(spark).removeprefix("file:").lstrip("/")
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())


def test_stage_cleans_up_only_its_own_scratch_tables(spark, scratch_dir):
    existing_df = materialize(spark.range(3))
    scratch_location = Location(spark, scratch_dir)
    children_before = set(scratch_location.children())

    def build():
        (copy_df,) = run_concurrently(spark, lambda: materialize(existing_df))
        return materialize(copy_df)

    assert materialize_stage(spark, build).count() == existing_df.count() == 3
    assert len(set(scratch_location.children()) - children_before) == 1


def test_unclaimed_location_is_not_removed(spark, tmp_path):
    existing = Location(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        existing.claim()
    existing.remove_claimed()
    assert tmp_path.exists()


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_snapshots_are_reused_until_inputs_change(spark, odd_bank, tmp_path):
    data_dir = write_tables(tmp_path / "data", odd_bank)
    out_dir = str(tmp_path / "out")

    def get_reuse_flags():
        options = {"out_dir": out_dir, "requests": [FeatureWindow()]}
        features_df = history.feature_snapshot_reuse(spark, data_dir, **options)
        return {row.customer_id: row.reused for row in features_df.collect()}

    history.customer_features(spark, data_dir, out_dir=out_dir)
    manifests_before = find_manifests(out_dir)
    assert (
        all(get_reuse_flags().values()) and find_manifests(out_dir) == manifests_before
    )

    new_customer = {"row_id": -1, "customer_id": 999, "period": "2016-03"}
    write_tables(tmp_path / "data", {"train_profile": [new_customer]})
    assert get_reuse_flags()[999] is False


@pytest.mark.parametrize(
    ("job", "history_table"),
    [
        (maintenance.upsert_latest_accounts, "train_profile"),
        (maintenance.merge_monthly_holdings, "train_log"),
    ],
)
def test_merge_rerun_is_idempotent_and_needs_no_history(
    spark, odd_bank, odd_dir, tmp_path, job, history_table
):
    out_dir = str(tmp_path / "out")
    first_run_df = job(spark, odd_dir, out_dir=out_dir)
    no_history_dir = write_tables(tmp_path / "data", odd_bank | {history_table: []})
    rerun_df = job(spark, no_history_dir, out_dir=out_dir)
    assert_same_rows(rerun_df.drop("outcome"), first_run_df.drop("outcome"))
    assert {row.outcome for row in rerun_df.collect()} <= {"kept", "updated"}


@pytest.mark.usefixtures("large_table_plans")
def test_score_export_is_sorted_headerless_and_idempotent(spark, odd_dir, tmp_path):
    evaluation.export_customer_scores(spark, odd_dir, out_dir=str(tmp_path))
    scores_df = evaluation.export_customer_scores(spark, odd_dir, out_dir=str(tmp_path))
    written_rows = [
        (part_file.parent.name.removeprefix("period="), int(customer_id), float(score))
        for part_file in sorted(tmp_path.rglob("*.csv"))
        for customer_id, score in csv.reader(part_file.read_text().splitlines())
    ]
    assert (
        written_rows
        == sorted(set(written_rows))
        == sorted(map(tuple, scores_df.collect()))
    )


@pytest.mark.usefixtures("large_table_plans")
def test_index_row_ranges_match_sorted_log(spark, odd_bank, odd_dir, tmp_path):
    index = maintenance.store_sorted_log(
        spark, odd_dir, out_dir=str(tmp_path)
    ).collect()
    part_files = sorted(current(spark, tmp_path / "sorted_log").glob("*.parquet"))
    written_rows = [
        row for part_file in part_files for row in pq.read_table(part_file).to_pylist()
    ]
    assert_same_rows(written_rows, odd_bank["train_log"])
    for customer_id, period, n_rows, start_row in index:
        block = written_rows[start_row - 1 : start_row - 1 + n_rows]
        assert {(row["customer_id"], row["period"]) for row in block} == {
            (customer_id, period)
        }


@pytest.mark.usefixtures("large_table_plans")
def test_sort_splits_duplicate_log_rows_across_files(spark, odd_bank, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", {"train_log": odd_bank["train_log"][:1] * 400}, 4
    )
    maintenance.store_sorted_log(spark, data_dir, out_dir=str(tmp_path))
    part_files = current(spark, tmp_path / "sorted_log").glob("*.parquet")
    assert max(pq.read_metadata(part_file).num_rows for part_file in part_files) <= 200


def test_deduplicated_snapshots_are_stored_with_all_columns(
    spark, odd_bank, odd_dir, tmp_path
):
    deduped_rows = maintenance.dedupe_snapshots(
        spark, odd_dir, out_dir=str(tmp_path)
    ).collect()
    columns = TABLE_SCHEMAS["train_profile"].names
    row_ids = {row.row_id for row in deduped_rows}
    assert_same_rows(
        StoredTable(spark, f"{tmp_path}/snapshots").read().select(columns),
        [
            map(row.get, columns)
            for row in odd_bank["train_profile"]
            if row["row_id"] in row_ids
        ],
    )


@pytest.mark.parametrize(
    "job", [ingestion.parse_profile_files, ingestion.parse_log_files]
)
def test_malformed_lines_are_quarantined_with_raw_text(
    spark, odd_bank, odd_dir, tmp_path, job
):
    status = dict(
        job(spark, odd_dir, out_dir=str(tmp_path)).select("line_id", "status").collect()
    )
    raw_text = {row["line_id"]: row["line_text"] for row in odd_bank["delivery_lines"]}
    version_dir = find_manifests(tmp_path).pop().parent
    assert len(set(status.values())) == 3
    assert_same_rows(
        pq.read_table(
            version_dir / "outcome=accepted", columns=["line_id"]
        ).to_pylist(),
        [(line_id,) for line_id in status if status[line_id] == "ok"],
    )
    quarantined = pq.read_table(version_dir / "outcome=quarantined")
    assert_same_rows(
        quarantined.select(["line_id", "status", "line_text"]).to_pylist(),
        [
            (line_id, status[line_id], raw_text[line_id])
            for line_id in status
            if status[line_id] != "ok"
        ],
    )


def test_vocabulary_is_stored_with_unique_indicator_names(spark, odd_dir, tmp_path):
    n_slots = (
        encoders.one_hot_encode(spark, odd_dir, out_dir=str(tmp_path)).first().n_slots
    )
    entries = collect_as_dicts(StoredTable(spark, f"{tmp_path}/vocabulary").read())
    assert sorted(entry["slot"] for entry in entries) == list(range(n_slots))
    assert len({entry["indicator"].lower() for entry in entries}) == n_slots


def test_click_ratios_are_also_stored_as_separate_table(spark, odd_dir, tmp_path):
    rates_df = clicks.click_rates(spark, odd_dir, out_dir=str(tmp_path))
    assert_same_rows(
        StoredTable(spark, f"{tmp_path}/offer_ratios").read(),
        rates_df.select("offer_code", "click_rate", "no_click_rate", "odds"),
    )
