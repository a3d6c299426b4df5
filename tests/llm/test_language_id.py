"""Test language identification against a word-by-word reference on two synthetic languages."""

import math
import re
from collections import Counter
from statistics import fmean

import pytest

from creditcue.llm.language_id import fit_language_model, identify_languages
from creditcue.llm.samples import stratified_sample
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    generate_text,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df

OTHER_LANGUAGE_SYLLABLES = "ta ri zé üx qua öl ny"
TRAINING_ROWS = [("aa", generate_text(n, 60)) for n in range(9)]
TRAINING_ROWS += [
    ("bb", generate_text(n, 60, OTHER_LANGUAGE_SYLLABLES)) for n in range(5)
]


def fit(spark, rows, **options):
    return fit_language_model(
        with_conflicting_columns(create_df(spark, "lang string, text string", rows)),
        **options,
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(
        spark,
        [
            *TRAINING_ROWS,
            *TRAINING_ROWS[:2],
            (None, "zzz"),
            ("cc", None),
            ("cc", "123"),
        ],
    )


def features(text, order):
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    return [
        [w[i : i + order] for i in range(len(w) - order + 1)] if order else [w]
        for w in words
    ]


def compute_expected_language(text):
    orders, counts = (0, 5, 4, 3, 2, 1), {}
    for language, training_text in TRAINING_ROWS:
        for order in orders:
            counts.setdefault((language, order), Counter()).update(
                sum(features(training_text, order), [])
            )

    def neg_log_prob(word, language):
        for order in orders:
            ngram_counts, (ngrams,) = counts[language, order], features(word, order)
            known_ngrams = [
                ngram
                for ngram in ngrams
                if counts["aa", order][ngram] + counts["bb", order][ngram]
            ]
            if known_ngrams:
                return fmean(
                    -math.log10(ngram_counts[ngram] / ngram_counts.total() or 1e-7)
                    for ngram in known_ngrams
                )

    words = re.findall(r"[^\W\d_]+", text)
    likelihoods = {
        lang: 10 ** -fmean(neg_log_prob(word, lang) for word in words)
        for lang in ("aa", "bb")
    }
    return max(likelihoods, key=likelihoods.get), max(likelihoods.values()) / sum(
        likelihoods.values()
    )


def test_scores_match_ngram_backoff_reference(spark, model):
    samples = [
        generate_text(50, 9),
        generate_text(51, 9, OTHER_LANGUAGE_SYLLABLES).upper(),
        "tari",
        "xqzéq 7 kenq",
        "ta ri, ta",
    ]
    actual = sorted(
        identify_languages(
            create_texts_df(spark, list(enumerate(samples))), model
        ).collect()
    )
    assert [row.lang_pred for row in actual[:2]] == ["aa", "bb"]
    for row in actual:
        assert (row.lang_pred, row.score) == pytest.approx(
            compute_expected_language(row.text), abs=1e-5
        )


def test_prediction_uses_full_text(spark, model):
    mixed_df = create_texts_df(
        spark,
        [
            (
                1,
                generate_text(1, 5_000)
                + " "
                + generate_text(2, 20_000, OTHER_LANGUAGE_SYLLABLES),
            )
        ],
    )
    assert identify_languages(mixed_df, model).first().lang_pred == "bb"


def test_handles_edge_cases(spark, model):
    result_df = identify_languages(
        create_texts_df(spark, [*EDGE_CASE_TEXTS, (8, "1 \u0301 ?"), (9, "雾")]), model
    )
    assert_columns_preserved(result_df, ["lang_pred", "score"])
    for row in result_df.collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (("aa", "bb") if has_letter else ("und",))
        assert 0.5 <= row.score <= 1 if has_letter else row.score == 0
    assert result_df.count() == len(EDGE_CASE_TEXTS) + 2


def test_breaks_ties_alphabetically(spark):
    result_df = identify_languages(
        create_texts_df(spark, [(1, "x")]), fit(spark, [("b", "x"), ("a", "x")])
    )
    assert_same_rows(result_df.select("lang_pred", "score"), [("a", 0.5)])


def test_handles_empty_training_and_inference_input(spark, model):
    assert (
        identify_languages(create_texts_df(spark, [(1, "x")]), fit(spark, []))
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(create_texts_df(spark, []), model).count() == 0


def test_model_and_sample_sizes_are_bounded(spark):
    assert (
        sum(
            len(level.features)
            for level in fit(spark, TRAINING_ROWS, max_entries=50).levels
        )
        <= 50
    )
    df = spark.range(3_003).selectExpr("id", "id < 3 AS rare")
    sample_df = stratified_sample(df, "rare", ["id"], 40)
    assert_same_rows(sample_df.groupBy("rare").count(), [(True, 3), (False, 40)])
    assert_same_rows(
        stratified_sample(df.repartition(5), "rare", ["id"], 40), sample_df
    )


def test_duplicates_do_not_reduce_sample_size(spark):
    df = spark.range(10_000).selectExpr(
        "id % 2 AS lang", "least(id, 6 + id % 2 * 400) AS text"
    )
    sample_df = stratified_sample(df, "lang", ["text"], 40)
    assert_same_rows(sample_df.groupBy("lang").count(), [(0, 4), (1, 40)])
