"""Fit the terms, weights and threshold of a toxicity lexicon on labelled documents."""

import math
from collections import Counter
from collections.abc import Iterator, Sequence, Set
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    length,
    log,
    when,
    xxhash64,
    zeroifnull,
)

from creditcue.llm.batches import (
    to_utf8_bytes,
    as_strings,
    slice_by_bytes,
    with_computed_columns,
)
from creditcue.llm.folding import (
    AccentPreservingNormaliser,
    TextNormaliser,
    has_accents,
)
from creditcue.llm.samples import stratified_sample
from creditcue.llm.toxicity import ENGLISH_INSULTS, Lexicon, TermMatcher
from creditcue.llm.words import shingle_hashes
from creditcue.operators.joins import fits_broadcast
from creditcue.session import get_shuffle_partitions
from creditcue.sources.scratch import materialize, scratch_scope

_SHINGLE_WIDTH = 5
_SHORTEST_STEM, _LONGEST_STEM = 4, 8
# Minimums for a new term: number of toxic texts, fraction of its occurrences in toxic texts,
# log-likelihood ratio against chance, and marginal gain over the other selected terms.
_LEAST_TEXTS = 3
_LEAST_SHARE = 0.5
_LEAST_EVIDENCE = 10.0
_LEAST_GAIN = 0.15
_COST_OF_CLEAN_TEXT = 0.25
# Strength of a base lexicon weight as a prior, expressed as a pseudo-count of labelled documents.
_PRIOR_DOCUMENTS = 2


def fit_lexicon(
    docs_df: DataFrame,
    labels_df: DataFrame,
    base_lexicon: Lexicon = ENGLISH_INSULTS,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_toxic: int = 2_000,
    max_clean: int = 6_000,
    max_candidates: int = 20_000,
) -> Lexicon:
    """Extend ``base_lexicon`` with the words and stems that predict toxic documents (label 1).

    Trains on the full texts of up to ``max_toxic`` toxic and ``max_clean`` clean documents. Terms
    are selected greedily from the top ``max_candidates`` for as long as they cover toxic documents
    that earlier terms do not. This excludes ordinary words from a toxic text with many
    near-duplicates. A term's weight increases with the fraction of its occurrences in toxic texts,
    and the threshold minimises classification errors.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Texts are
    deduplicated per label, and an id with both labels is treated as toxic. Returns
    ``base_lexicon`` if either class has no texts.
    """
    label = col(label_column)
    valid_labels_df = (
        labels_df.where(label.isin(0, 1))
        .select(id_column, label.cast("int"))
        .toDF("id", "label")
    )
    max_per_label = when(col("label") == 1, max_toxic).otherwise(max_clean)
    with scratch_scope():
        texts_df = docs_df.select(
            col(id_column).alias("id"), to_utf8_bytes(text_column).alias("text")
        )
        sample_df = materialize(
            _sample_deduplicated(texts_df, valid_labels_df, max_per_label)
        )
        class_bytes = dict(
            sample_df.groupBy("label").agg(F.sum(length("text") + 1)).collect()
        )
        if len(class_bytes) < 2:
            return base_lexicon
        sample_df = sample_df.repartition(
            get_shuffle_partitions(docs_df.sparkSession), "text"
        )
        normaliser = AccentPreservingNormaliser()
        base_terms = {
            " ".join(normaliser.words(term)) + "*" * term.endswith("*")
            for term in base_lexicon.weights
        }
        candidates = _find_candidate_terms(
            sample_df,
            class_bytes[1] / (class_bytes[0] + class_bytes[1]),
            max_candidates,
        )
        new_candidates = {
            term: weight
            for term, weight in candidates.items()
            if term not in base_terms
        }
        terms = [*base_lexicon.weights, *new_candidates]
        matches = _find_term_matches(sample_df, terms, base_lexicon.exceptions)

    weights, text_weights = _select_terms(
        matches, [*base_lexicon.weights.values()], [*new_candidates.values()]
    )
    lexicon = replace(
        base_lexicon, weights={t: w for t, w in zip(terms, weights.tolist()) if w}
    )
    densities = lexicon.density(text_weights, matches.words)
    return replace(
        lexicon,
        threshold=_find_best_threshold(densities, matches.toxic)
        or base_lexicon.threshold,
    )


@dataclass(frozen=True)
class _TermMatches:
    """Term matches in the training sample, stored as flat arrays.

    ``toxic`` and ``words`` hold each text's label and word count. ``term`` and ``place`` hold each
    match's term id and the index of its start position, which ``text_of_place`` maps to a text.
    """

    toxic: np.ndarray
    words: np.ndarray
    text_of_place: np.ndarray
    place: np.ndarray
    term: np.ndarray


def _sample_deduplicated(
    texts_df: DataFrame, labels_df: DataFrame, max_per_label: Column
) -> DataFrame:
    """Deduplicate the texts, then sample up to ``max_per_label`` of them per label.

    The deduplication key is the MinHash of a text's shingles, which all exact duplicates and most
    near-duplicates share. Only the sampled texts are shuffled.
    """

    def compute_minhashes(texts: list[bytes]) -> list[Sequence]:
        return [[shingle_hashes(text, _SHINGLE_WIDTH)[:1].tobytes() for text in texts]]

    unique_labels_df = materialize(
        labels_df.groupBy("id").agg(F.max("label").alias("label"))
    )
    if fits_broadcast(unique_labels_df):
        texts_df = texts_df.join(broadcast(unique_labels_df), "id", "left_semi")
    texts_df = texts_df.withColumn("digest", xxhash64("text"))
    deduplicated_df = materialize(
        with_computed_columns(texts_df, ["text"], compute_minhashes, "family binary")
        .select("id", "family", "digest")
        .distinct()
        .join(unique_labels_df, "id")
        .groupBy("family", "label")
        .agg(F.min("digest").alias("digest"))
    )
    sample_df = stratified_sample(deduplicated_df, "label", ["digest"], max_per_label)
    return (
        texts_df.join(broadcast(sample_df), "digest").select("label", "text").distinct()
    )


def _find_candidate_terms(
    sample_df: DataFrame, toxic_prior: float, limit: int
) -> dict[str, float]:
    """Return the words and stems that occur mostly in toxic texts, mapped to their weights."""

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        normaliser = TextNormaliser()
        accent_normaliser = AccentPreservingNormaliser()
        for batch in batches:
            for chunk in (
                batch[row_slice] for row_slice in slice_by_bytes(batch["text"], 4 << 20)
            ):
                counters = (Counter(), Counter())
                for text, label in zip(
                    as_strings(chunk["text"].to_pylist()), chunk["label"]
                ):
                    counters[label.as_py()].update(
                        _extract_terms(text, normaliser, accent_normaliser)
                    )
                for label, counter in enumerate(counters):
                    terms = pa.array(list(counter), pa.string())
                    counts = pa.array(list(counter.values()), pa.int64())
                    toxic_counts = pc.multiply(counts, label)
                    yield pa.record_batch(
                        {"term": terms, "uses": counts, "toxic": toxic_counts}
                    )

    n_toxic = col("toxic")
    n_clean = col("uses") - col("toxic")
    n_total = col("uses")
    log_likelihood_ratio = sum(
        observed * zeroifnull(log(observed / n_total / prior))
        for observed, prior in ((n_toxic, toxic_prior), (n_clean, 1 - toxic_prior))
    )
    # Correct for class imbalance: upweight clean occurrences when most of the sample is toxic.
    precision = n_toxic / (
        n_toxic + n_clean * max(toxic_prior / (1 - toxic_prior), 1.0) + 1
    )
    top_terms_df = (
        sample_df.mapInArrow(
            count_partition_terms, "term string, uses bigint, toxic bigint"
        )
        .groupBy("term")
        .agg(F.sum("uses").alias("uses"), F.sum("toxic").alias("toxic"))
        .where((precision >= _LEAST_SHARE) & (log_likelihood_ratio >= _LEAST_EVIDENCE))
        .orderBy(
            -log_likelihood_ratio, col("term").endswith("*"), -length("term"), "term"
        )
        .limit(limit)
    )
    return dict(top_terms_df.select("term", precision * precision).collect())


def _extract_terms(
    text: str, normaliser: TextNormaliser, accent_normaliser: AccentPreservingNormaliser
) -> list[str]:
    """Return a text's words and stems with accents stripped, plus any accented variants."""
    unaccented_words = set(normaliser.words(text))
    accented_words = (
        set()
        if text.isascii()
        else set(accent_normaliser.words(text)) - unaccented_words
    )
    return [
        *_words_and_stems(unaccented_words),
        *filter(has_accents, _words_and_stems(accented_words)),
    ]


def _words_and_stems(words: Set[str]) -> list[str]:
    """Return each distinct word and its prefix stems. A stem appears once per word form."""
    stem_lengths = range(_SHORTEST_STEM, _LONGEST_STEM + 1)
    return [
        *words,
        *[f"{word[:n]}*" for n in stem_lengths for word in words if len(word) >= n],
    ]


def _find_term_matches(
    sample_df: DataFrame, terms: Sequence[str], exceptions: Sequence[str]
) -> _TermMatches:
    matcher = TermMatcher(terms, exceptions)
    term_to_id = {term: i for i, term in enumerate(terms)}

    def match_batch(texts: list[bytes]) -> list[Sequence]:
        word_counts, matches = zip(*map(matcher.match, as_strings(texts)))
        return [
            word_counts,
            [
                [[term_to_id[term] for term in position] for position in positions]
                for positions in matches
            ],
        ]

    matched_df = with_computed_columns(
        sample_df, ["text"], match_batch, "words bigint, places array<array<int>>"
    )
    table = matched_df.select("label", "words", "places").toArrow()
    matches_by_text = table["places"].combine_chunks()
    matches_by_position = matches_by_text.flatten()
    return _TermMatches(
        toxic=table["label"].to_numpy() == 1,
        words=table["words"].to_numpy(),
        text_of_place=matches_by_text.value_parent_indices().to_numpy(),
        place=matches_by_position.value_parent_indices().to_numpy(),
        term=matches_by_position.flatten().to_numpy(),
    )


def _select_terms(
    matches: _TermMatches, priors: Sequence[float], candidate_weights: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Select terms greedily and return the weights per term (0 if not selected) and per text.

    Terms with ``priors`` are always retained, with their weights updated from the labelled texts.
    """
    n_terms = len(priors) + len(candidate_weights)
    base_slice = slice(len(priors))
    pair_keys = matches.text_of_place[matches.place] * n_terms + matches.term
    unique_keys, pair_indices = np.unique(pair_keys, return_inverse=True)
    text_ids, term_ids = np.divmod(unique_keys, n_terms)
    doc_freq = np.bincount(term_ids, minlength=n_terms)
    toxic_freq = np.bincount(term_ids, matches.toxic[text_ids], n_terms)
    weights = np.zeros(n_terms)
    smoothed_toxic_freq = toxic_freq[base_slice] + _PRIOR_DOCUMENTS * np.array(priors)
    weights[base_slice] = smoothed_toxic_freq / (
        doc_freq[base_slice] + _PRIOR_DOCUMENTS
    )
    proposed_weights = np.concatenate([weights[base_slice], candidate_weights]) * (
        toxic_freq >= _LEAST_TEXTS
    )

    def evaluate_selection() -> tuple[np.ndarray, np.ndarray]:
        """Return the current weight of each text and the marginal gain of adding each term."""
        max_weights = np.zeros(len(matches.text_of_place))
        np.maximum.at(max_weights, matches.place, weights[matches.term])
        text_weights = np.bincount(
            matches.text_of_place, max_weights, len(matches.toxic)
        )
        # Diminishing returns: each unit of weight a toxic text already has halves the gain from it.
        potential_gains = np.where(
            matches.toxic, 0.5**text_weights, -_COST_OF_CLEAN_TEXT
        )
        deltas = np.bincount(
            pair_indices,
            (proposed_weights[matches.term] - max_weights[matches.place]).clip(min=0),
        )
        return text_weights, np.bincount(
            term_ids, (1 - 0.5**deltas) * potential_gains[text_ids], n_terms
        ).round(9)

    selected_ids = []
    while (gains := evaluate_selection()[1]).max(initial=0) >= _LEAST_GAIN:
        selected_ids.append(gains.argmax())
        weights[selected_ids] = proposed_weights[selected_ids]
    # Prune terms made redundant by better ones, such as a broad stem that was selected early.
    for term_id in selected_ids:
        weights[term_id] = 0
        weights[term_id] = proposed_weights[term_id] * (
            evaluate_selection()[1][term_id] >= _LEAST_GAIN
        )
    return weights, evaluate_selection()[0]


def _find_best_threshold(densities: np.ndarray, is_toxic: np.ndarray) -> float | None:
    """Return the threshold that minimises errors, as the geometric mean of adjacent densities."""
    cutoffs, cutoff_indices = np.unique(densities[densities > 0], return_inverse=True)
    if not len(cutoffs):
        return None
    error_reduction = np.bincount(
        cutoff_indices, np.where(is_toxic[densities > 0], 1, -1)
    )[::-1].cumsum()[::-1]
    best_index = int(error_reduction.argmax())
    return math.sqrt(
        cutoffs[best_index]
        * (cutoffs[best_index - 1] if best_index else cutoffs[0] / 2)
    )
