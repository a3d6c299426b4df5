"""Naive reference implementations of cleaning, features and metrics over lists of rows."""

import re
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import combinations, pairwise
from statistics import fmean, multimode

import numpy as np

from creditcue.schema import AGE_COLUMNS, CODE_COLUMNS, CORE_PRODUCTS, RATE_COLUMNS


def strip(text):
    return None if text is None else "".join(text.split())


def parse_number(text):
    return (
        float(strip(text))
        if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", strip(text) or "")
        else None
    )


def normalize_numeric_string(text):
    return (
        text
        if parse_number(text) is None
        else format((Decimal(text) + 0).normalize(), "f")
    )


def auc(rows):
    """Compute ROC AUC by comparing every positive-negative pair."""
    positives, negatives = (
        np.array([r["score"] for r in rows if r["label"] == y]) for y in (1, 0)
    )
    if not len(positives) or not len(negatives):
        return None
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def find_optimal_clusters(values, k):
    """Solve 1-D k-means by brute force and return the minimum squared error and its clusters."""
    counts = Counter(values)
    distinct = sorted(counts)

    def squared_error(cluster):
        mean = sum(x * counts[x] for x in cluster) / sum(counts[x] for x in cluster)
        return sum(counts[x] * (x - mean) ** 2 for x in cluster)

    candidates = (
        [distinct[a:b] for a, b in pairwise([0, *splits, len(distinct)])]
        for splits in combinations(range(1, len(distinct)), min(k, len(distinct)) - 1)
    )
    return min((sum(map(squared_error, clusters)), clusters) for clusters in candidates)


def clean_profiles(tables):
    rows = [
        {"split": split, **row}
        for split in ("train", "test")
        for row in tables[f"{split}_profile"]
    ]
    for row in rows:
        row.update({name: strip(row[name]) for name in CODE_COLUMNS})
        row.update({name: parse_number(row[name]) for name in AGE_COLUMNS})
        row["customer_type"] = normalize_numeric_string(row["customer_type"])
        for name in ("new_customer_index", "customer_level", "activity_index"):
            if row[name] is None:
                row[name] = int(name == "customer_level")
    for name, k in (("age", 5), ("account_age", 4)):
        _, clusters = find_optimal_clusters(_non_null_values(rows, name), k)
        bin_by_value = {
            x: bin_index for bin_index, cluster in enumerate(clusters) for x in cluster
        }
        for row in rows:
            row[f"{name}_bin"] = bin_by_value.get(row[name])
    for name in ("age_bin", "account_age_bin", *CODE_COLUMNS):
        for customer_id in {row["customer_id"] for row in rows}:
            _impute_with_mode(
                [row for row in rows if row["customer_id"] == customer_id], name, max
            )
        _impute_with_mode(rows, name, min)
    return rows


def get_feature_history(tables, start, end, *, with_test):
    """Return the cleaned, labelled snapshots and the log rows used to compute features."""
    labels = {row["row_id"]: row["label"] for row in tables["train_label"]}
    snapshots = [
        row | {"label": labels.get(row["row_id"]) if row["split"] == "train" else None}
        for row in clean_profiles(tables)
        if (start <= row["period"] <= end if row["split"] == "train" else with_test)
    ]
    log = [row for row in tables["train_log"] if start <= (row["period"] or "") < end]
    if with_test:
        log += [
            row | {"period": row["period"] or "2016-03"} for row in tables["test_log"]
        ]
    return snapshots, log


def compute_account_features(account, snapshots, log, cutoff):
    """Compute all features for one account. Missing features are None or omitted."""
    customer_rows = [
        row for row in snapshots if row["customer_id"] == account["customer_id"]
    ]
    latest = max(
        (row for row in customer_rows if row["open_date"] == account["open_date"]),
        key=lambda row: (row["period"], row["split"] == "test", row["row_id"]),
    )
    features = latest | {"source_row_id": latest["row_id"]}
    if features["staff_flag"] == "S":
        features["staff_flag"] = "A"
    for name in RATE_COLUMNS:
        category_rows = [
            r for r in snapshots if r[name] == latest[name] and r["period"] < cutoff
        ]
        features[f"{name}_rate"] = (
            fmean(row["label"] == 1 for row in category_rows) if category_rows else None
        )

    prior_rows = [row for row in customer_rows if row["period"] < cutoff]
    features["is_new"] = int(not prior_rows)
    features["purchase_rate"] = fmean(_non_null_values(prior_rows, "label") or [0])

    customer_log = [
        r
        for r in log
        if r["customer_id"] == account["customer_id"] and r["period"] < cutoff
    ]
    for product in CORE_PRODUCTS if customer_log else ():
        held_periods = [
            row["period"] for row in customer_log if row[f"has_{product}"] == 1
        ]
        gap_months = (
            ((_month_start(cutoff) - _month_start(max(held_periods))).days + 2) // 30
            if held_periods
            else 0
        )
        features[f"has_{product}"] = int(bool(held_periods))
        features[f"{product}_recency"] = [0, 1, 2, 3, 3, 4, 4, 5][min(gap_months, 7)]
    return features


def _month_start(month):
    return date.fromisoformat(f"{month}-01")


def _non_null_values(rows, column):
    return [row[column] for row in rows if row[column] is not None]


def _impute_with_mode(rows, column, tie_breaker):
    mode = tie_breaker(multimode(_non_null_values(rows, column)), default=None)
    for row in rows:
        if row[column] is None:
            row[column] = mode
