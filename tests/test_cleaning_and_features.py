"""Test cleaned profiles, features and assembled datasets against the reference implementations."""

from collections import Counter

import pytest
from creditcue.jobs import cleaning, datasets, history
from creditcue.jobs.inputs import create_dataset_builder
from creditcue.operators.encoding import vectorise
from creditcue.plans.features import ONE_HOT_GROUPS, RATE_FEATURES
from creditcue.sources.folders import Location
from creditcue.timeline import FeatureWindow
from tests import by_hand
from tests.made_up_bank import write_tables
from tests.support import (
    assert_same_rows,
    find_manifests,
    plans_of_large_tables,
    collect_as_dicts,
    settings,
    written_plans,
)


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("features"))


@pytest.fixture(scope="module")
def builder(spark, odd_dir, out_dir):
    with plans_of_large_tables(spark):
        return create_dataset_builder(spark, odd_dir, out_dir)


def assert_encoded(rows, layout, feature_history, cutoff):
    vocabulary = layout.vocabulary.orderBy("slot").collect()
    for row in rows:
        expected_features = by_hand.compute_account_features(
            row, *feature_history, cutoff
        )
        expected = [
            str(expected_features[entry.column_name]) == entry.category
            for entry in vocabulary
        ]
        for name in layout.names()[len(ONE_HOT_GROUPS) :]:
            value = expected_features.get(name)
            expected += (
                [value == n for n in range(6)] if "recency" in name else [value or 0]
            )
        assert list(row["features"].toArray()) == pytest.approx(
            list(map(float, expected))
        )


def read_stored_table(spark, table_dir):
    return spark.read.parquet(str(find_manifests(table_dir).pop().parent))


def test_clean_profiles(spark, odd_bank, odd_dir):
    cleaned_df = cleaning.clean_profiles(spark, odd_dir)
    assert {"address_type", "area_code", "spouse_index", "remark"}.isdisjoint(
        cleaned_df.columns
    )
    expected = by_hand.clean_profiles(odd_bank)
    assert_same_rows(
        cleaned_df, [[row[name] for name in cleaned_df.columns] for row in expected]
    )


def test_cleaning_scans_raw_table_three_times_and_removes_scratch_data(
    spark, odd_dir, scratch_dir, tmp_path
):
    scratch = Location(spark, scratch_dir)
    initial_contents = scratch.children()
    with settings(
        spark, {"spark.sql.maxMetadataStringLength": "5000"}
    ), written_plans() as plans:
        cleaning.clean_profiles(spark, odd_dir, out_dir=str(tmp_path))
    assert sum("train_profile.parquet" in plan for plan in plans) == 3
    assert scratch.children() == initial_contents


def test_one_hot_encoding_supports_high_cardinality(spark, tmp_path):
    ids = range(20_000)
    profiles = [
        {"row_id": n, "customer_id": n, "period": "2016-03", "segment": str(n)}
        for n in ids
    ]
    labels = [{"row_id": n, "label": int(n < 5)} for n in ids]
    data_dir = write_tables(
        tmp_path / "data", {"train_profile": profiles, "train_label": labels}
    )
    slot_by_id = {int(text): slot for slot, text in enumerate(sorted(map(str, ids)))}

    history.account_features(spark, data_dir, out_dir=str(tmp_path))
    for row in read_stored_table(spark, tmp_path / "account_indicators").collect():
        # Two single-category index columns precede the segment slots, and one follows them.
        assert list(row.features.indices) == [
            0,
            1,
            2 + slot_by_id[row.customer_id],
            20_002,
        ]
    training_rows = datasets.training_set(spark, data_dir).collect()
    assert len(training_rows) == 35 and all(
        row.segment == 2 + slot_by_id[row.customer_id] for row in training_rows
    )


def test_account_features_and_their_indicators(spark, odd_bank, odd_dir, tmp_path):
    accounts_df = history.account_features(spark, odd_dir, out_dir=str(tmp_path))
    snapshots, log = by_hand.get_feature_history(
        odd_bank, "2015-01", "2016-03", with_test=False
    )
    expected = {
        tuple(
            map(
                by_hand.compute_account_features(row, snapshots, log, "2016-03").get,
                accounts_df.columns,
            )
        )
        for row in snapshots
    }
    assert_same_rows(accounts_df, expected)

    vocabulary = (
        read_stored_table(spark, tmp_path / "vocabulary").orderBy("slot").collect()
    )
    account_rows = collect_as_dicts(accounts_df)
    categories = {
        (g, str(row[g]))
        for row in account_rows
        for g in ONE_HOT_GROUPS
        if row[g] is not None
    }
    assert {entry[:2] for entry in vocabulary} == categories
    assert len({entry.indicator.lower() for entry in vocabulary}) == len(categories)
    encoded_rows = read_stored_table(spark, tmp_path / "account_indicators").collect()
    assert {row[:2]: list(row.features.toArray()) for row in encoded_rows} == {
        (row["customer_id"], row["open_date"]): [
            *(str(row[entry.column_name]) == entry.category for entry in vocabulary),
            *(row[name] or 0 for name in RATE_FEATURES),
        ]
        for row in account_rows
    }

    initial_manifests = find_manifests(tmp_path)
    history.account_features(spark, odd_dir, out_dir=str(tmp_path))
    assert find_manifests(tmp_path) == initial_manifests


@pytest.mark.usefixtures("large_table_plans")
def test_training_set(spark, odd_bank, odd_dir, out_dir, builder):
    training_df = datasets.training_set(spark, odd_dir, out_dir=out_dir)
    layout = builder.layout(FeatureWindow())
    key_columns = ["row_id", "copy_no", "customer_id", "open_date", "label"]
    assert training_df.columns == key_columns + layout.names()

    feature_history = by_hand.get_feature_history(
        odd_bank, "2015-01", "2016-03", with_test=False
    )
    num_positives = sum(
        row["period"] == "2016-03" and row["label"] == 1 for row in feature_history[0]
    )
    rows = collect_as_dicts(vectorise(training_df, layout.names()))
    assert Counter(row["label"] for row in rows) == {
        1: num_positives,
        0: 6 * num_positives,
    }
    assert_encoded(rows, layout, feature_history, "2016-03")


def test_scoring_set(spark, odd_bank, odd_dir, out_dir, builder):
    scoring_df = datasets.scoring_set(spark, odd_dir, out_dir=out_dir)
    layout = builder.layout(FeatureWindow())
    assert scoring_df.columns == ["row_id", "customer_id", "open_date", *layout.names()]

    rows = collect_as_dicts(vectorise(scoring_df, layout.names()))
    assert sorted(row["row_id"] for row in rows) == [
        r["row_id"] for r in odd_bank["test_profile"]
    ]
    feature_history = by_hand.get_feature_history(
        odd_bank, "2015-01", "2016-03", with_test=True
    )
    assert_encoded(rows, layout, feature_history, "2016-04")


def test_labels_and_logs_at_or_after_cutoff_do_not_leak_into_features(
    spark, odd_bank, builder, tmp_path
):
    window = FeatureWindow(cutoff="2016-02")
    future_row_ids = {
        row["row_id"]
        for row in odd_bank["train_profile"]
        if row["period"] >= window.cutoff
    }
    modified_tables = odd_bank | {
        "train_label": [
            row | {"label": 1} if row["row_id"] in future_row_ids else row
            for row in odd_bank["train_label"]
        ],
        "train_log": [
            r for r in odd_bank["train_log"] if (r["period"] or "") < window.cutoff
        ],
    }
    modified_builder = create_dataset_builder(
        spark, write_tables(tmp_path / "data", modified_tables), f"{tmp_path}/out"
    )
    assert_same_rows(
        modified_builder.training_features(window).joined(),
        builder.training_features(window).joined(),
    )
