"""Word-based language identification with backoff to progressively shorter character n-grams.

For each language, the cost of an in-vocabulary word is its negative log relative frequency, or a
fixed penalty if it only occurs in other languages. An out-of-vocabulary word gets the mean cost of
its longest known n-grams. The prediction is the language with the lowest mean cost per word. See
Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for Language Identification".
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log10, row_number

from creditcue.llm.batches import (
    to_utf8_bytes,
    as_strings,
    slice_by_bytes,
    with_computed_columns,
)
from creditcue.llm.samples import stratified_sample
from creditcue.llm.words import MULTIPLIER
from creditcue.session import get_shuffle_partitions
from creditcue.sources.scratch import scratch_scope

UNDETERMINED = "und"

_WHOLE_WORD = 0
_MARK, _LETTER = 1, 2


@cache
def _build_character_type_table() -> np.ndarray:
    """Build a lookup table from code point to type: letter, combining mark or neither (0)."""
    char_types = np.zeros(sys.maxunicode + 1, np.uint8)
    all_chars = "".join(map(chr, range(len(char_types))))
    for char_type, pattern in ((_LETTER, r"\p{L}+"), (_MARK, r"\p{M}+")):
        for match in regex.finditer(pattern, all_chars):
            char_types[match.start() : match.end()] = char_type
    return char_types


class _WordBatch:
    """A batch of texts tokenized into lowercase, space-padded words for feature hashing."""

    def __init__(self, texts: Sequence[bytes], char_types: np.ndarray) -> None:
        padded_texts = [f" {text.lower()} " for text in as_strings(texts)]
        text_starts = np.cumsum([0, *map(len, padded_texts[:-1])])
        code_points = np.frombuffer(
            "".join(padded_texts).encode("utf-32-le"), np.uint32
        )
        code_point_types = char_types.take(code_points)
        boundaries = np.flatnonzero(np.diff(code_point_types > 0))
        self.has_letter = np.maximum.reduceat(code_point_types, text_starts) == _LETTER
        self._starts = boundaries[0::2]
        self._ends = boundaries[1::2] + 2
        self.per_text = np.diff(
            self._starts.searchsorted(text_starts), append=len(self._starts)
        )
        self.text_of = np.repeat(np.arange(len(texts)), self.per_text)

        # Prefix sums of a polynomial hash give the hash of any span in O(1).
        powers = np.full(len(code_points), MULTIPLIER, np.uint64).cumprod()
        self._inverses = np.full(
            len(code_points), pow(MULTIPLIER, -1, 2**64), np.uint64
        ).cumprod()
        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(
            np.where(code_point_types, code_points, ord(" ")) * powers,
            out=self._sums[1:],
        )

    def features(
        self, word_indices: np.ndarray, order: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of the given words or their n-grams, and each hash's word index."""
        starts = self._starts[word_indices]
        ends = self._ends[word_indices]
        if order != _WHOLE_WORD:
            counts = (ends - starts - order + 1).clip(min=0)
            starts = np.repeat(starts - counts.cumsum() + counts, counts) + np.arange(
                counts.sum()
            )
            ends = starts + order
            word_indices = np.repeat(word_indices, counts)
        return (self._sums[ends] - self._sums[starts]) * self._inverses[
            starts
        ], word_indices


@dataclass(frozen=True)
class _BackoffLevel:
    """Vocabulary of whole words or of n-grams of one order. ``costs`` has one row per language."""

    order: int
    features: pd.Index
    costs: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Model trained by :func:`fit_language_model`. ``levels`` are stored in backoff order."""

    languages: Sequence[str]
    levels: Sequence[_BackoffLevel]
    kinds: np.ndarray

    def predict(self, texts: Sequence[bytes]) -> tuple[Sequence[str], Sequence[float]]:
        """Return each text's language and its per-word likelihood, normalised across languages."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        words = _WordBatch(texts, self.kinds)
        total_costs = np.zeros((len(self.languages), len(texts)))
        oov_indices = np.arange(len(words.text_of))
        for level in self.levels:
            hashes, word_indices = words.features(oov_indices, level.order)
            feature_ids = level.features.get_indexer(hashes)
            feature_ids, word_indices = (
                feature_ids[feature_ids >= 0],
                word_indices[feature_ids >= 0],
            )
            match_counts = np.bincount(word_indices, minlength=len(words.text_of))
            text_indices = words.text_of[word_indices]
            weights = 1 / match_counts[word_indices]
            for language_totals, costs in zip(total_costs, level.costs):
                language_totals += np.bincount(
                    text_indices, costs[feature_ids] * weights, len(texts)
                )
            oov_indices = oov_indices[match_counts[oov_indices] == 0]
        mean_costs = total_costs / words.per_text.clip(min=1)
        scores = 1 / (10 ** (mean_costs.min(axis=0) - mean_costs)).sum(axis=0)
        predictions = np.array(self.languages, object)[mean_costs.argmin(axis=0)]
        return (
            np.where(words.has_letter, predictions, UNDETERMINED),
            scores * words.has_letter,
        )


def fit_language_model(
    labelled_df: DataFrame,
    *,
    text_column: str = "text",
    language_column: str = "lang",
    texts_per_language: int = 2_000,
    longest_ngram: int = 5,
    max_entries: int = 400_000,
    penalty: float = 7.0,
) -> LanguageModel:
    """Fit word and n-gram costs on up to ``texts_per_language`` distinct full texts per language.

    The model keeps the most frequent features per language and n-gram order, up to ``max_entries``
    in total, so it uses at most ``4 * max_entries`` bytes per language. ``penalty`` is the cost of
    a missing feature on a log10 scale. Rows with a null language or no words are ignored.
    """
    spark = labelled_df.sparkSession
    char_types = _build_character_type_table()
    orders = [_WHOLE_WORD, *range(longest_ngram, 0, -1)]

    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                for language, group_pdf in (
                    batch[row_slice].to_pandas().groupby("language")
                ):
                    yield from _count_features(
                        language, group_pdf["text"].tolist(), orders, char_types
                    )

    training_df = labelled_df.select(
        col(language_column).cast("string").alias("language"),
        to_utf8_bytes(text_column).alias("text"),
    )
    window = Window.partitionBy("language", "order")
    with scratch_scope():
        entries_pdf = (
            stratified_sample(training_df, "language", ["text"], texts_per_language)
            .repartition(get_shuffle_partitions(spark), "text")
            .sortWithinPartitions("language")
            .mapInArrow(
                count_partition_features,
                "language string, order bigint, feature bigint, count bigint",
            )
            .groupBy("language", "order", "feature")
            .agg(F.sum("count").alias("count"))
            .withColumn("cost", -log10(col("count") / F.sum("count").over(window)))
            .withColumn(
                "rank", row_number().over(window.orderBy(desc("count"), "feature"))
            )
            .orderBy("rank", "language", "order")
            .limit(max_entries)
            .select("language", "order", "feature", "cost")
            .toArrow()
            .to_pandas()
        )
    languages = pd.Index(sorted(entries_pdf["language"].unique()))
    levels = []
    for order in orders:
        level_pdf = entries_pdf[entries_pdf["order"] == order]
        feature_ids, features = pd.factorize(
            level_pdf["feature"].to_numpy(np.int64).view(np.uint64)
        )
        costs = np.full((len(languages), len(features)), penalty, np.float32)
        costs[languages.get_indexer(level_pdf["language"]), feature_ids] = level_pdf[
            "cost"
        ].clip(upper=penalty)
        levels.append(_BackoffLevel(order, pd.Index(features), costs))
    return LanguageModel(languages.tolist(), levels, char_types)


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) columns in a single pass over the full texts.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties go to the language that sorts first. Duplicate rows get the same result,
    existing columns with the output names are overwritten, and empty input gives empty output.
    """
    schema = "lang_pred string, score double"
    return with_computed_columns(
        docs_df, [text_column], model.predict, schema, slice_bytes=1 << 18
    )


def _count_features(
    language: str, texts: Sequence[bytes], orders: Sequence[int], char_types: np.ndarray
) -> Iterator[pa.RecordBatch]:
    words = _WordBatch(texts, char_types)
    for order in orders:
        hashes, _ = words.features(np.arange(len(words.text_of)), order)
        features, counts = np.unique(hashes, return_counts=True)
        yield pa.record_batch(
            {
                "language": pa.repeat(language, len(features)),
                "order": pa.repeat(order, len(features)),
                "feature": features.view(np.int64),
                "count": counts,
            }
        )
