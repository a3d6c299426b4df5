"""Score toxicity as the total weight of lexicon terms in a text, normalised by its length.

Texts and terms use the same normalisation (:mod:`~creditcue.llm.folding`). One Aho-Corasick
automaton matches any number of terms and exception phrases in a single pass.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import DataFrame

from creditcue.llm.batches import as_strings, with_computed_columns
from creditcue.llm.folding import AccentPreservingNormaliser, TextNormaliser


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms and the exception phrases in which they are ignored.

    A term is a word or a phrase. A trailing ``*`` makes its last word a prefix match. Unaccented
    terms are accent-insensitive, while accented terms require the same accents, since ``año`` and
    ``ano`` are different words.

    Density is the total term weight divided by the sum of the word count and ``padding_words``,
    which limits the impact of one word in a short text. A density of ``threshold`` scores 0.5.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    threshold: float = 0.008
    padding_words: int = 150

    def density(self, total_weight, num_words):
        """Return the smoothed term weight per word. Accepts scalars or arrays."""
        return total_weight / (num_words + self.padding_words)


# Common English insults, weighted by likelihood of abusive intent, with exceptions for benign uses.
ENGLISH_INSULTS = Lexicon(
    weights={
        **dict.fromkeys(
            ["asshole*", "bitch*", "fuck*", "go to hell", "kill yourself"], 1.0
        ),
        **dict.fromkeys(
            ["bastard*", "cretin*", "idiot*", "imbecile*", "moron*", "scum*"], 0.9
        ),
        **dict.fromkeys(
            ["dumb", "jerk", "loser*", "pathetic", "shut up", "stupid*"], 0.7
        ),
        **dict.fromkeys(
            ["clown", "disgusting", "filthy", "garbage", "trash", "worthless"], 0.5
        ),
    },
    exceptions=(
        "circus clown",
        "clown fish",
        "dumb terminal*",
        "garbage collect*",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "pond scum",
        "soap scum",
        "trash bag*",
        "trash can*",
    ),
)


class TermMatcher:
    """Finds terms in text, ignoring matches contained in an exception phrase."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str] = ()) -> None:
        self._folder = TextNormaliser()
        self._keeper = AccentPreservingNormaliser()
        self._automaton = ahocorasick.Automaton()
        entries = {term: term for term in terms} | dict.fromkeys(exceptions)
        for phrase, term in entries.items():
            if words := self._folder.words(phrase):
                end = -1 if phrase.endswith("*") else None
                key = _join_with_padding(words)[:end]
                variant = _join_with_padding(self._keeper.words(phrase))[:end]
                _, variants = self._automaton.get(key, (key, {}))
                self._automaton.add_word(key, (key, variants | {variant: term}))
        self._automaton.make_automaton()

    def match(self, text: str) -> tuple[int, list[list[str]]]:
        """Return the word count and the matched terms, grouped by start position."""
        words = self._folder.words(text)
        matches, exception_end_by_offset = [], {}
        for start, end, term in self._spans(text, words) if self else ():
            if term is None:
                exception_end_by_offset.update(dict.fromkeys(range(start, end), end))
            else:
                matches.append((start, end, term))
        terms_by_start = {}
        for start, end, term in matches:
            if end > exception_end_by_offset.get(start, 0):
                terms_by_start.setdefault(start, []).append(term)
        return len(words), list(terms_by_start.values())

    def _spans(
        self, text: str, words: Sequence[str]
    ) -> Iterator[tuple[int, int, str | None]]:
        """Yield (start, inclusive end, term) for each match; term is None for exception phrases."""
        accented_text = None
        for end, (key, variants) in self._automaton.iter(_join_with_padding(words)):
            start = end - len(key) + 1
            for variant, term in variants.items():
                if variant != key:
                    accented_text = accented_text or _join_with_padding(
                        self._keeper.words(text)
                    )
                if variant == key or accented_text.startswith(variant, start):
                    yield start, end, term

    def __len__(self) -> int:
        return len(self._automaton)


def _join_with_padding(words: Sequence[str]) -> str:
    return f" {' '.join(words)} "


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = ENGLISH_INSULTS, text_column: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` and ``toxic_terms`` columns, without a shuffle.

    ``predicted`` is 1 if the score is at least 0.5. When several terms start at the same word, only
    the highest-weighted one counts. Null and empty texts score 0, and long texts are scanned in
    full. Duplicate rows get the same result, existing columns with the output names are
    overwritten, and empty input produces empty output.
    """
    matcher = TermMatcher(lexicon.weights, lexicon.exceptions)

    def score_text(text: str) -> tuple[float, int, list[str]]:
        num_words, term_groups = matcher.match(text)
        terms = [max(group, key=lexicon.weights.get) for group in term_groups]
        density = lexicon.density(sum(map(lexicon.weights.get, terms)), num_words)
        score = density / (density + lexicon.threshold) if density > 0 else 0.0
        return score, int(score >= 0.5), sorted(set(terms))

    return with_computed_columns(
        docs,
        [text_column],
        lambda texts: list(zip(*map(score_text, as_strings(texts)))),
        "score double, predicted int, toxic_terms array<string>",
    )
