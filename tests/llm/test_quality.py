"""Test quality metrics against a Python reference, and compression bands on synthetic texts."""

import base64
import random
import string
from collections import Counter

from creditcue.llm.quality import QualityRules, evaluate_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    generate_text,
    create_texts_df,
    split_words,
)
from tests.support import assert_same_rows

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
QUALITY_RESULT_COLUMNS = [
    "compression_ratio",
    "n_chunks",
    "n_bad_chunks",
    "compression_fault",
    "kept",
]


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_on_random_and_edge_case_rows(spark):
    rng, fragments = random.Random(1), [*"aAbé#|< \t\n\n\r\x1c\xa0", " a ", "a b c\n"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(300)
    ] + EDGE_CASE_TEXTS
    result_df = evaluate_quality(create_texts_df(spark, rows))
    assert_columns_preserved(result_df, COUNT_COLUMNS + QUALITY_RESULT_COLUMNS)
    assert_same_rows(
        result_df.select("doc_id", *COUNT_COLUMNS),
        [(n, *compute_expected_metrics(text)) for n, text in rows],
    )
    assert result_df.where("base_failed AND kept OR kept IS NULL").count() == 0
    assert evaluate_quality(create_texts_df(spark, [])).count() == 0


def test_metrics_exactly_at_thresholds_pass(spark):
    unique_words = [f"w{n}" for n in range(25)]
    rows = [
        (1, " ".join(unique_words + ["x"] * 25)),
        (2, " ".join(unique_words + ["x"] * 26)),
    ]
    result_df = evaluate_quality(create_texts_df(spark, rows)).select(
        "doc_id", "base_failed"
    )
    assert_same_rows(result_df, [(1, False), (2, True)])
    rules = QualityRules(bands=[(10, 0.3, 0.6), (100, 0.1, 0.2)])
    assert [rules.fault(0.3, size) for size in (9, 10, 99, 100)] == [None] * 3 + [
        "incompressible"
    ]


def test_compression_bands_reject_texts_that_pass_base_checks(spark):
    noise = base64.encodebytes(random.Random(1).randbytes(9_000)).decode()
    expected_faults = {
        generate_text(1, 60): None,
        generate_text(2, 30_000): None,
        " ".join(f"the-same-long-item-number-{n}" for n in range(300)): "repetitive",
        noise: "incompressible",
        f"{generate_text(3, 2_500)} {noise}": "bad chunks",
    }
    result_df = evaluate_quality(
        create_texts_df(spark, list(enumerate(expected_faults)))
    )
    assert_same_rows(
        result_df.select("doc_id", "base_failed", "compression_fault", "kept"),
        [
            (n, False, fault, fault is None)
            for n, fault in enumerate(expected_faults.values())
        ],
    )


def test_compression_bands_reject_texts_just_outside_prose_range(spark):
    # The random words and the repeated passage are synthetic test data.
    rng = random.Random(1)
    words = ["".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(400)]
    rows = [
        (1, " ".join(words)),
        (2, f"{generate_text(1, 300)}\n{generate_text(1, 80)}"),
        (3, generate_text(1, 300)),
    ]
    result_df = evaluate_quality(create_texts_df(spark, rows))
    assert_same_rows(
        result_df.select("doc_id", "base_failed", "kept"),
        [(1, False, False), (2, False, False), (3, False, True)],
    )
