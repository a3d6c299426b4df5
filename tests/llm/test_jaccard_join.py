"""Test the Jaccard similarity join against a brute-force comparison of all document pairs."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from creditcue.llm.bitmap_tiles import (
    build_bitmap,
    intersection_size,
    overlap_upper_bounds,
)
from creditcue.llm.components import connected_components
from creditcue.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_groups,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    generate_text,
    create_texts_df,
)
from tests.support import assert_same_rows, create_df


def find_connected_components(nodes, edges):
    components = {node: node for node in nodes}
    for edge in edges:
        min_root, max_root = sorted(components[node] for node in edge)
        components = {
            node: min_root if root == max_root else root
            for node, root in components.items()
        }
    return components


def shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def compute_expected_groups(rows, width, threshold):
    docs = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    docs_with_id = [doc for doc in docs if doc[0] is not None]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(docs_with_id, 2)
        if a and len(a & b) >= Fraction(str(threshold)) * len(a | b)
    ]
    components = find_connected_components(dict(docs_with_id), edges)
    return [
        (doc_id, len(shingle_set), components.get(doc_id))
        for doc_id, shingle_set in docs
    ]


def compute_expected_pairs(rows, width, threshold):
    def is_similar(a, b):
        return len(a & b) >= Fraction(str(threshold)) * len(a | b)

    docs = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    ids_by_shingles = {}
    for doc_id, shingle_set in docs:
        if shingle_set and doc_id is not None:
            ids_by_shingles.setdefault(shingle_set, []).append(doc_id)
    pairs = []
    degrees = {
        shingle_set: len(ids) - 1 for shingle_set, ids in ids_by_shingles.items()
    }
    for a, b in combinations(ids_by_shingles, 2):
        if is_similar(a, b):
            pairs.append(
                (
                    *sorted((min(ids_by_shingles[a]), min(ids_by_shingles[b]))),
                    len(a & b) / len(a | b),
                )
            )
            degrees[a] += len(ids_by_shingles[b])
            degrees[b] += len(ids_by_shingles[a])
    members = [
        (
            (
                doc_id,
                len(shingle_set),
                min(ids_by_shingles[shingle_set]),
                degrees[shingle_set],
            )
            if doc_id in ids_by_shingles.get(shingle_set, ())
            else (doc_id, len(shingle_set), doc_id, 0)
        )
        for doc_id, shingle_set in docs
    ]
    return pairs, members


def generate_near_duplicates(seed, count):
    """Generate chains of slightly edited documents of varying length, often with a common prefix."""
    rng, docs = random.Random(seed), []
    for index in range(count):
        words = (
            generate_text(0, 30).split() * rng.randrange(2)
            + generate_text(index, index % 70).split()
        )
        if docs and rng.random() < 0.8:
            words = list(rng.choice(docs[-25:]))
            for _ in range(rng.randrange(3)):
                position = rng.randrange(len(words) + 1)
                words[position : position + rng.randrange(3)] = [f"W{rng.randrange(9)}"]
        docs.append(words)
    return list(zip(rng.sample(range(-50, 5000), count), map(" ".join, docs)))


@pytest.mark.parametrize(("width", "threshold"), [(4, 0.85), (1, 0.3), (3, 1)])
def test_groups_match_brute_force(spark, width, threshold):
    rows = generate_near_duplicates(width, 300)
    result_df = find_similarity_groups(
        create_texts_df(spark, rows), width=width, threshold=threshold
    )
    assert_same_rows(result_df, compute_expected_groups(rows, width, threshold))


@pytest.mark.usefixtures("large_table_plans")
def test_tiling_skewed_groups_preserves_matches(spark):
    rng = random.Random(2)
    words = generate_text(1, 120).split()
    rows = generate_near_duplicates(9, 150) + [
        (6000 + n, generate_text(2, 40)) for n in range(200)
    ]
    for index in range(250):
        edited_words = list(words)
        for position in rng.sample(range(0, 120, 12), rng.randint(0, 4)):
            edited_words[position] = f"edit{rng.randrange(2)}"
        rows.append((7000 + index, " ".join(edited_words)))
    result_df = find_similarity_groups(
        create_texts_df(spark, rows), threshold=0.9, block_bytes=9000, tile_weight=3000
    )
    assert_same_rows(result_df, compute_expected_groups(rows, 5, 0.9))


def test_pair_at_exact_threshold_matches_across_size_bands(spark):
    words = [f"w{n}" for n in range(20)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:15])), (3, " ".join(words[6:]))]
    result_df = find_similarity_groups(
        create_texts_df(spark, rows), width=1, threshold=0.75
    )
    assert_same_rows(result_df, [(1, 20, 1), (2, 15, 1), (3, 14, 3)])


def test_handles_edge_cases(spark):
    rows = [
        *EDGE_CASE_TEXTS,
        (8, "ONE"),
        (9, ""),
        (10, LONG_TEXT + " end"),
        (11, generate_text(6, 80)),
    ]
    rows += [
        (20, generate_text(20, 30)),
        (21, generate_text(20, 30)),
        (21, generate_text(22, 30)),
        (22, generate_text(22, 30)),
    ]
    expected = compute_expected_groups(rows, 5, 0.8)
    assert {(8, 1, 4), (9, 0, 9), (11, 76, 11), (22, 26, 20), (None, 76, None)} < set(
        expected
    )
    assert_same_rows(find_similarity_groups(create_texts_df(spark, rows)), expected)


@pytest.mark.usefixtures("large_table_plans")
def test_pairs_and_degrees_match_brute_force(spark):
    rows = generate_near_duplicates(4, 200) + [
        (6000 + n, generate_text(2, 40)) for n in range(150)
    ]
    rows += [(7000 + n, f"{generate_text(2, 40)} end{n % 60}") for n in range(90)]
    rows += [
        *EDGE_CASE_TEXTS,
        (8, "ONE"),
        (21, generate_text(20, 30)),
        (21, generate_text(20, 30) + " more"),
    ]
    rows += [(30, " ".join("abcdefghijklmn")), (31, " ".join("abcdefghijkl"))]
    expected_pairs, expected_members = compute_expected_pairs(rows, 5, 0.8)
    assert (30, 31, 0.8) in expected_pairs and (6149, 36, 6000, 239) in expected_members

    result = find_similar_pairs(
        create_texts_df(spark, rows), block_bytes=200_000, tile_weight=3000
    )
    assert_same_rows(result.pairs, expected_pairs)
    assert_same_rows(result.members, expected_members)


def test_deduplication_keeps_one_document_per_group(spark):
    rows = [
        *EDGE_CASE_TEXTS[:-1],
        (8, "ONE"),
        (9, generate_text(5, 80) + " more"),
        (2, "zz"),
    ]
    deduplicated_df = drop_near_duplicates(create_texts_df(spark, rows))
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), set(EDGE_CASE_TEXTS[:-1])
    )
    assert_columns_preserved(deduplicated_df, [])


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_texts_df(spark, [])).count() == 0
    assert [df.count() for df in find_similar_pairs(create_texts_df(spark, []))] == [
        0,
        0,
    ]


@given(*[st.sets(st.integers(0, 300), min_size=1)] * 2, st.integers(1, 3))
def test_bitmap_bound_never_underestimates_overlap(a, b, n_words):
    left, right = (np.array(sorted(values), np.uint64) for values in (a, b))
    bounds = overlap_upper_bounds(
        build_bitmap(left, n_words), build_bitmap(right, n_words)[None], len(a) + len(b)
    )
    assert intersection_size(left, right) == len(a & b) <= bounds[0]


def test_connected_components_of_long_paths_and_star_graph(spark):
    shuffled = random.Random(3).sample(range(200), 200)
    edges = [*zip(shuffled, shuffled[1:]), *((n, n + 1) for n in range(300, 500))]
    edges += [(999, n) for n in range(600, 900)]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = create_df(
        spark, "node long, parent long", [(max(edge), min(edge)) for edge in edges]
    )
    assert_same_rows(
        connected_components(edges_df),
        [(node, root) for node, root in components.items() if node != root],
    )
