"""Test apportionment against sequential seat allocation, and data mixes against their targets."""

import random
from collections import Counter

import pytest

from creditcue.llm.apportionment import apportion_sainte_lague
from creditcue.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, create_df, plans_of_large_tables

WEIGHTS = {"hot": 3.0, "small": 5.0, "thin": 0.25, None: 1.0, "blank": 2.0}
MIX = MixConfig(budget=1.5, max_passes=2, shard_size=900)
SOURCES = ["hot", "hot", "hot", "hot", "small", "thin", "thin", None]
ROWS = [(n, generate_text(n, n % 90), SOURCES[n % 8]) for n in range(400)] + [
    (400, " ", "blank")
]


def create_documents_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string, source string", rows)
    )


def weights(spark, rows=tuple(WEIGHTS.items())):
    return create_df(spark, "source string, weight double", rows)


def compute_expected_targets(sizes, source_weights):
    """Allocate the budget by weight, repeatedly capping sources and redistributing the excess."""
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight
            for name, weight in source_weights.items()
            if name not in capped
        }
        shares = {
            name: remaining_budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def compute_totals(rows, column):
    totals = Counter()
    for row in rows:
        totals[row["source"]] += row[column]
    return totals


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(create_documents_df(spark, ROWS), weights(spark), MIX).collect()


def test_allocates_seats_to_highest_quotients(spark):
    rng, expected = random.Random(1), []
    quota_groups = [[0.0, 0.0], [1.5] * 4, [0.375] * 30 + [40.0], [0.625] * 30 + [40.0]]
    quota_groups += [[rng.random() ** 3 * 90 for _ in range(n)] for n in range(1, 25)]
    for group_id, quotas in enumerate(quota_groups):
        seats = [0] * len(quotas)
        for _ in range(int(sum(quotas) + 0.5)):
            seats[
                max(range(len(quotas)), key=lambda n: quotas[n] / (2 * seats[n] + 1))
            ] += 1
        expected += [
            (group_id, party, *entry) for party, entry in enumerate(zip(quotas, seats))
        ]
    quotas_df = create_df(
        spark, "house int, party int, quota double", [row[:3] for row in expected]
    )
    assert_same_rows(apportion_sainte_lague(quotas_df, "house", ["party"]), expected)


def test_sources_reach_their_capped_targets(plan):
    assert {row.doc_id: row.size for row in plan} == {
        n: len(split_words(t)) for n, t, _ in ROWS
    }
    sizes = compute_totals(plan, "size")
    targets = compute_expected_targets(sizes, WEIGHTS)
    assert targets["small"] == 2 * sizes["small"] and targets["thin"] < sizes["thin"]
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert dict(compute_totals(plan, "taken")) == pytest.approx(targets, rel=0.01)
    assert all(0 <= row.taken <= 2 * row.size for row in plan)
    assert all(row.source_size == sizes[row.source] for row in plan)


def test_plan_depends_on_seed_but_not_partitioning(spark, plan):
    with plans_of_large_tables(spark):
        repartitioned_df = create_documents_df(spark, ROWS[::-1]).repartition(7)
        assert_same_rows(plan_mix(repartitioned_df, weights(spark), MIX), plan)
    reseeded_df = plan_mix(
        create_documents_df(spark, ROWS),
        weights(spark),
        MixConfig(1.5, 2, shard_size=900, seed=1),
    )
    assert sorted(reseeded_df.collect()) != sorted(plan)


@pytest.mark.parametrize("whole", [False, True])
def test_mixed_documents_match_plan(spark, plan, whole):
    docs_df = create_documents_df(spark, ROWS)
    mixed_df = mix_documents(docs_df, weights(spark), MIX, whole_documents=whole)
    assert mixed_df.columns == docs_df.columns
    word_counts = Counter()
    for row in mixed_df.collect():
        assert ROWS[row.doc_id][1].startswith(row.text) and row.taken == "own"
        word_counts[row.doc_id] += len(split_words(row.text))
    rounded_counts = {
        row.doc_id: int(row.taken / max(row.size, 1) + 0.5) * row.size for row in plan
    }
    assert word_counts == Counter(
        rounded_counts if whole else {row.doc_id: row.taken for row in plan}
    )


def test_edge_case_rows_and_weights(spark):
    rows = [(*row, "" if row[0] else None) for row in EDGE_CASE_TEXTS] + [
        (9, "no weight", "other")
    ]
    weight_rows = [
        ("", 1.0),
        ("", 1.0),
        (None, 1.0),
        ("other", None),
        ("other", -1.0),
        ("absent", 9.0),
    ]
    plan = plan_mix(
        create_documents_df(spark, rows), weights(spark, weight_rows), MIX
    ).collect()
    assert_same_rows(
        [row[:3] for row in plan], [(n, s, len(split_words(t))) for n, t, s in rows]
    )
    expected = {None: 160, "other": 0, "": 1.5 * sum(row.size for row in plan) - 160}
    assert dict(compute_totals(plan, "taken")) == pytest.approx(expected, rel=0.001)


def test_empty_input(spark):
    assert (
        mix_documents(create_documents_df(spark, []), weights(spark), MIX).count() == 0
    )
