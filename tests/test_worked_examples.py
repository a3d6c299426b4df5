"""Check job output on a small synthetic dataset against hand-computed results."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from creditcue.catalog import all_jobs
from creditcue.schema import SNAPSHOT_COLUMNS
from tests.made_up_bank import write_tables
from tests.support import assert_same_rows, find_manifests, run_in_parallel

OPEN_DATE = date(2010, 5, 5)


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def build_profile_line(**fields: str) -> str:
    return ",".join(
        ({"period": "2016-01"} | fields).get(name, "") for name in SNAPSHOT_COLUMNS
    )


SNAPSHOT_FIELDS = "row_id customer_id open_date period join_channel gender segment"
BANK_TABLES = {
    "train_profile": rows(
        SNAPSHOT_FIELDS,
        (1, 1, None, "2016-01", "A", "F", "x"),
        (2, 1, None, "2016-02", " A", "M", "old"),
        (3, 1, None, "2016-02", "A", None, " y"),
        (4, 1, None, "2016-03", "B", None, None),
        (5, 2, OPEN_DATE, "2014-12", "A", None, None),
        (6, 2, OPEN_DATE, "2016-03", None, None, None),
        (7, 3, None, "2016-03", "B", "F", None),
    ),
    "train_label": rows(
        "row_id label", (1, 1), (2, 0), (4, 1), (5, None), (6, 0), (7, 1), (99, 1)
    ),
    "test_profile": rows(
        SNAPSHOT_FIELDS,
        (1, 1, None, "2016-04", "A ", None, None),
        (2, 1, OPEN_DATE, "2016-04", "B", None, None),
        (3, 9, None, "2016-04", "new", None, None),
    ),
    "train_log": rows(
        "customer_id period has_tax",
        (1, "2015-12", 1),
        (1, "2015-12", 0),
        (1, "2016-02", None),
        (2, "2016-02", 0),
        (2, "2016-03", 1),
        (3, None, 1),
    ),
    "test_log": rows("customer_id period", (1, None), (1, "2016-02")),
    "offer_impressions": rows(
        "impression_id offer_code shown_at click",
        (1, "o", datetime(2016, 1, 1, 9), 3.0),
        (2, "o", datetime(2016, 1, 1, 23), 0.5),
        (2, "o", datetime(2016, 1, 1, 23), 0.5),
        (3, "o", datetime(2016, 1, 2, 0), 0.0),
        (4, "o", None, 1.0),
    ),
    "campaign_scores": rows(
        "score_id customer_id period score label",
        (1, 1, "2016-02", 0.9, 0),
        (2, 1, "2016-02", 0.5, 1),
        (3, 2, "2016-02", 0.5, 0),
        (4, 3, "2016-02", 0.5, 1),
        (5, 3, "2016-02", -1.0, 0),
        (6, 4, "2016-02", 0.1, None),
    ),
    # Intentionally invalid: the second profile line is malformed and delivery 2 has no labels.
    "delivery_lines": rows(
        "line_id delivery_id file_kind line_text",
        (10, 1, "profile", "header"),
        (
            11,
            1,
            "profile",
            build_profile_line(customer_id="1", gender=" F", customer_level=" 2"),
        ),
        (12, 1, "profile", "too,short"),
        (13, 1, "profile", "\r"),
        (
            15,
            1,
            "profile",
            build_profile_line(customer_id="1", age="4 0", customer_level="2.0"),
        ),
        (20, 1, "label", "label"),
        (21, 1, "label", "NA"),
        (22, 1, "label", "0"),
        (23, 1, "label", "1\r"),
        (30, 2, "profile", "header"),
        (31, 2, "profile", build_profile_line(customer_id="1", gender="M", age="7")),
    ),
}

# Job name -> (filter condition, columns to select, expected rows).
EXPECTED = {
    "match_labels_by_position": (
        "true",
        "*",
        [
            (1, 1, 11, 21, None, True),
            (1, 2, 12, 22, 0, True),
            (1, 3, 15, 23, 1, True),
            (2, 1, 31, None, None, False),
        ],
    ),
    "ingest_keyless_deliveries": (
        "true",
        "line_id status label customer_id gender age age_bin customer_level",
        [
            (11, "loaded", None, 1, "F", None, 0, 2),
            (12, "bad_shape", *[None] * 6),
            (15, "loaded", 1, 1, "F", 40.0, 0, 1),
            (31, "misaligned", *[None] * 6),
        ],
    ),
    "label_alignment_check": (
        "true",
        "*",
        [
            ("2014-12", 1, 0, 0, 1, 0, None),
            ("2016-01", 1, 1, 0, 0, 0, 1.0),
            ("2016-02", 2, 0, 1, 0, 1, 0.0),
            ("2016-03", 3, 2, 1, 0, 0, 2 / 3),
            (None, 1, 1, 0, 0, 0, 1.0),
        ],
    ),
    "imputation_audit": (
        "column_name IN ('gender', 'join_channel')",
        "*",
        [("gender", 3, 4, 3, 1, 1), ("join_channel", 9, 1, 0, 1, 0)],
    ),
    "feature_coverage": (
        "true",
        "*",
        [
            (1, None, 1, 3, 3, 3, False),
            (1, OPEN_DATE, 1, 0, 3, 3, False),
            (9, None, 1, 0, 0, 0, True),
        ],
    ),
    "target_rate_encode": (
        "true",
        "*",
        [
            (1, "A", None, 1 / 3, None),
            (2, "B", None, 1.0, None),
            (3, "new", None, None, None),
        ],
    ),
    "click_rate_encode": (
        "true",
        "*",
        [
            (1, "o", 0, 0, None),
            (2, "o", 0, 0, None),
            (3, "o", 3, 2, 0.6),
            (4, "o", 0, 0, None),
        ],
    ),
    "labelled_history": (
        "row_id IN (1, 3, 5, 99)",
        "split row_id label",
        [("train", 1, 1), ("train", 3, None), ("test", 1, None), ("test", 3, None)],
    ),
    "customer_features_backfill": (
        "customer_id < 3",
        "*",
        [
            ("2016-01", 1, 1, 0, 0, 0.0),
            ("2016-02", 1, 0, 1, 1, 1.0),
            ("2016-03", 1, 0, 2, 1, 0.5),
            ("2016-03", 2, 1, 0, 0, 0.0),
        ],
    ),
    "target_rates_backfill": (
        "true",
        "cutoff category n_rows purchases rate",
        [
            ("2016-02", "A", 1, 1, 1.0),
            ("2016-03", "A", 3, 1, 1 / 3),
            ("2016-04", "A", 3, 1, 1 / 3),
            ("2016-04", "B", 2, 2, 1.0),
        ],
    ),
    "product_recency_backfill": (
        "true",
        "cutoff customer_id tax_bucket funds_bucket",
        [
            ("2016-01", 1, 1, 0),
            ("2016-02", 1, 2, 0),
            ("2016-03", 1, 3, 0),
            ("2016-03", 2, 0, 0),
        ],
    ),
    "previous_month_holdings": (
        "row_id IN (1, 2, 4, 7)",
        "row_id log_period logged has_tax",
        [
            (1, "2015-12", True, 1),
            (2, "2016-01", False, None),
            (4, "2016-02", True, 0),
            (7, "2016-02", False, None),
        ],
    ),
    "ingest_all_products": (
        "product = 'has_tax'",
        "*",
        [(1, "has_tax", 3, 1, 3), (2, "has_tax", 1, 0, 0)],
    ),
    "product_lift": (
        "product IN ('has_tax', 'has_home')",
        "*",
        [("has_tax", 1, 1, 2, 1, 2.0), ("has_home", 0, 0, 3, 2, None)],
    ),
    "recency_response": (
        "product = 'has_tax'",
        "bucket n_rows purchases purchase_rate",
        [(3, 1, 1, 1.0), (0, 1, 0, 0.0), (-1, 1, 1, 1.0)],
    ),
    "mean_filled_features": (
        "true",
        "row_id purchase_rate has_tax has_funds",
        [(4, 0.5, 1.0, 0.0), (6, 0.5, 0.0, 0.0), (7, 0.5, 0.5, 0.0)],
    ),
    "roc_auc_by_segment": (
        "true",
        "*",
        [("2016-02", "y", 1, 1, 0.0), ("2016-02", None, 1, 1, 0.5)],
    ),
    "customer_level_auc": ("true", "*", [("2016-02", 2, 1, 0.75)]),
    "score_gains": (
        "true",
        "decile purchases mean_score captured_share",
        [(1, 0, 0.9, 0.0), (3, 1, 0.5, 0.5), (6, 0, 0.5, 0.5), (8, 1, 0.5, 1.0)],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), BANK_TABLES)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    def run_job(name):
        condition, columns, _ = EXPECTED[name]
        return (
            all_jobs()[name](spark, data_dir)
            .where(condition)
            .select(columns.split())
            .collect()
        )

    return run_in_parallel(run_job, EXPECTED)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name][2])


def test_rejected_delivery_lines_are_quarantined_with_raw_text(
    spark, data_dir, tmp_path
):
    all_jobs()["ingest_keyless_deliveries"](spark, data_dir, out_dir=str(tmp_path))
    version_dir = find_manifests(tmp_path).pop().parent
    raw_text = {
        row["line_id"]: row["line_text"] for row in BANK_TABLES["delivery_lines"]
    }
    quarantined_df = spark.read.parquet(f"{version_dir}/outcome=quarantined").select(
        "line_id", "line_text"
    )
    assert_same_rows(quarantined_df, [(12, raw_text[12]), (31, raw_text[31])])
    accepted = pq.read_table(version_dir / "outcome=accepted/period=2016-01")
    assert sorted(accepted["line_id"].to_pylist()) == [11, 15]
