"""End-to-end CLI tests for the full pipeline and individual jobs."""

import csv
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from creditcue.catalog import all_jobs
from creditcue.cli import main
from creditcue.schema import EXTRACT_TABLES
from creditcue.sources.extracts import ParquetExtracts, export_as_csv
from creditcue.sources.store import SnapshotStore
from tests.test_extracts import write_keyless

SMALL_OPTIONS = ["--step-size", "0.3", "--max-rounds", "2"]


@pytest.fixture(scope="module")
def extracts(spark, odd_dir, tmp_path_factory):
    store = SnapshotStore(spark, str(tmp_path_factory.mktemp("csv")))
    return export_as_csv(ParquetExtracts(spark, odd_dir), store)


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("run")


def get_stage_names(out_dir, paths):
    return {path.relative_to(out_dir).parts[0] for path in paths}


def read_csv_scores(directory):
    return [
        (int(customer_id), float(score))
        for part_file in sorted(Path(directory).glob("*.csv"))
        for customer_id, score in csv.reader(part_file.read_text().splitlines())
    ]


def parse_stdout(capsys):
    return dict(
        line.split(": ")
        for line in capsys.readouterr().out.splitlines()
        if ": " in line
    )


def test_label_month_without_examples_fails_with_clear_error(odd_dir, tmp_path, capsys):
    assert (
        main(["run", odd_dir, str(tmp_path), "--format=parquet", "--label=2015-03"])
        == 1
    )
    assert "0 purchases and 0 non-purchases" in capsys.readouterr().err


def test_cli_lists_and_runs_individual_jobs(spark, odd_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )
    assert main(["job", "fold_log_loss", odd_dir, str(tmp_path)]) == 0
    assert spark.read.parquet(parse_stdout(capsys)["result"]).count() == 3


def test_keyless_run_matches_labels_by_row_position(spark, tmp_path, capsys):
    def build_snapshot(customer_id, period):
        fields = {
            "customer_id": customer_id,
            "period": period,
            "segment": "AB"[customer_id % 4 == 0],
        }
        return defaultdict(
            lambda: None, fields | {"label": int(customer_id % 4 == 0), "age": "30"}
        )

    train = [
        build_snapshot(customer_id, "2016-03") for customer_id in range(200, 0, -1)
    ]
    test = [build_snapshot(customer_id, "2016-04") for customer_id in range(300, 308)]
    for name in EXTRACT_TABLES:
        write_keyless(tmp_path, name, train if name.startswith("train") else test)
    command = [
        "run",
        str(tmp_path),
        f"{tmp_path}/out",
        "--format=keyless-csv",
        *SMALL_OPTIONS,
    ]
    assert main(command) == 0
    scores = read_csv_scores(parse_stdout(capsys)["scores"])
    assert [(n, score > 0.5) for n, score in scores] == [
        (n, n % 4 == 0) for n in range(300, 308)
    ]
