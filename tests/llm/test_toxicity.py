"""Test normalisation, term matching and lexicon fitting. All insults and obfuscations are synthetic."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from creditcue.llm.folding import AccentPreservingNormaliser, TextNormaliser
from creditcue.llm.lexicon_fitting import fit_lexicon
from creditcue.llm.toxicity import ENGLISH_INSULTS, Lexicon, TermMatcher, score_toxicity
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    generate_text,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df

LEXICON = Lexicon(
    {"clown": 1.0, "zork*": 0.5, "zorkish": 2.0, "go away": 0.25},
    ["clown fish*"],
    0.1,
    10,
)


def create_labels_df(spark, rows):
    return with_conflicting_columns(create_df(spark, "doc_id long, toxic int", rows))


@pytest.mark.parametrize(
    "disguised",
    [
        "LOSER",
        "l0$3r",
        "1oser$$$",
        "lоѕеr",
        "ｌｏｓｅｒ",
        "𝐥𝐨𝐬𝐞𝐫",
        "lö\u200bse\u0301r!",
    ],
)
def test_obfuscated_words_normalise_to_plain_form(disguised):
    assert TextNormaliser().words(disguised) == TextNormaliser().words("loser")


def test_numbers_are_not_normalised_to_words():
    assert TextNormaliser().words("455 $5 a") == ["455", "5", "a"]


@given(st.text() | st.text("aeÉßİǆᾳ가1$ ≠\u0301\u0323\u0338\u200b"))
def test_preserving_accents_does_not_change_word_lengths(text):
    assert [*map(len, AccentPreservingNormaliser().words(text))] == [
        *map(len, TextNormaliser().words(text))
    ]


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("ZÖRK5 zo\u0308rk", [["zörk*"], ["zörk*"]]),
        ("zork zórk", []),
        ("blat blät blát", [["blat"], ["blat", "blät"], ["blat"]]),
        ("zörk café, zörk cafe", [["zörk*"]]),
    ],
)
def test_only_accented_terms_are_accent_sensitive(text, terms):
    assert TermMatcher(["zörk*", "blat", "blät"], ["zörk café"]).match(text)[1] == terms


def test_fit_distinguishes_accented_insult_from_benign_unaccented_word(spark):
    def generate_document(doc_id):
        words = generate_text(doc_id, 60).split()
        stem = "vörx" if doc_id % 8 == 0 else "vorx"
        return " ".join(words + [stem + word for word in words[:3]])

    rows = [(doc_id, generate_document(doc_id)) for doc_id in range(400)]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(300)]
    lexicon = fit_lexicon(create_texts_df(spark, rows), create_labels_df(spark, labels))
    held_out = score_toxicity(create_texts_df(spark, rows[300:]), lexicon).collect()
    assert all(row.predicted == (row.doc_id % 8 == 0) for row in held_out)


def test_scores_use_weight_divided_by_smoothed_length(spark):
    cases = {
        "CL0WN, clown": (2, 2),
        "clowns and a subclown": (0, 4),
        "a clown fishing, and a clown": (1, 6),
        "zorks zorkish": (2.5, 2),
        "go\n  away": (0.25, 2),
        "clown fish": (0, 2),
    }
    expected = []
    for text, (weight, num_words) in cases.items():
        density = weight / (num_words + 10)
        expected.append((text, density / (density + 0.1), int(density >= 0.1)))
    scored_df = score_toxicity(create_texts_df(spark, list(enumerate(cases))), LEXICON)
    assert_same_rows(scored_df.select("text", "score", "predicted"), expected)


def test_score_of_exactly_one_half_is_toxic(spark):
    scored_row = score_toxicity(
        create_texts_df(spark, [(1, "x")]), Lexicon({"x": 1.0}, (), 0.25, 3)
    ).first()
    assert (scored_row.score, scored_row.predicted) == (0.5, 1)


@pytest.mark.parametrize("lexicon", [LEXICON, Lexicon({})])
def test_edge_case_rows(spark, lexicon):
    scored_df = score_toxicity(create_texts_df(spark, EDGE_CASE_TEXTS), lexicon)
    assert_columns_preserved(scored_df, ["score", "predicted", "toxic_terms"])
    assert_same_rows(
        scored_df.select("score", "predicted"), [(0.0, 0)] * len(EDGE_CASE_TEXTS)
    )
    assert score_toxicity(create_texts_df(spark, []), lexicon).count() == 0


def test_term_at_end_of_long_text_matches_but_scores_below_threshold(spark):
    scored_row = score_toxicity(
        create_texts_df(spark, [(1, LONG_TEXT + " clown")]), LEXICON
    ).first()
    assert (scored_row.toxic_terms, scored_row.predicted) == (["clown"], 0)


def test_learned_stem_generalises_despite_near_duplicates_and_label_noise(spark):
    rng = random.Random(1)

    def generate_document(doc_id):
        words = generate_text(doc_id, rng.randint(20, 400)).split()
        insults = [f"vorx{rng.choice(words)}" for _ in range(2 + len(words) // 60)]
        return " ".join(words + insults * (doc_id % 8 == 0))

    rows = [(doc_id, generate_document(doc_id)) for doc_id in range(900)]
    near_duplicates = [(1000 + 8 * n, f"{rows[0][1]} n{n}") for n in range(150)]
    labels = [
        (n, int((n % 8 == 0) != (n % 97 == 1))) for n, _ in rows[:600] + near_duplicates
    ]
    labels += [*labels[:9], (None, 1), (601, None), (602, 7), (99_999, 1)]
    lexicon = fit_lexicon(
        create_texts_df(spark, rows + near_duplicates + EDGE_CASE_TEXTS[6:8]),
        create_labels_df(spark, labels),
    )

    held_out = score_toxicity(create_texts_df(spark, rows[600:]), lexicon).collect()
    assert sum(row.predicted != (row.doc_id % 8 == 0) for row in held_out) <= 3


@pytest.mark.parametrize("known", [[], [(1, 1), (4, 1)]])
def test_fit_returns_initial_lexicon_when_a_class_is_missing(spark, known):
    assert (
        fit_lexicon(
            create_texts_df(spark, EDGE_CASE_TEXTS[:4]), create_labels_df(spark, known)
        )
        == ENGLISH_INSULTS
    )


def test_fit_returns_initial_lexicon_when_labelled_texts_have_no_words(spark):
    lexicon = fit_lexicon(
        create_texts_df(spark, EDGE_CASE_TEXTS[:4]),
        create_labels_df(spark, [(1, 1), (3, 0)]),
        LEXICON,
    )
    assert lexicon == LEXICON


def test_exact_and_near_duplicates_do_not_dominate_toxic_sample(spark):
    rows = [(n, generate_text(n, 60) + " vorx" * (n < 15)) for n in range(100)]
    rows += [
        (n, generate_text(100, 200) + f" n{n}" * (n % 2)) for n in range(100, 1_100)
    ]
    labels = [(n, int(not 15 <= n < 100)) for n, _ in rows]
    assert (
        "vorx"
        in fit_lexicon(
            create_texts_df(spark, rows), create_labels_df(spark, labels), max_toxic=20
        ).weights
    )
