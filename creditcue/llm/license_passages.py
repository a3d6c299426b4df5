"""Split text into candidate passages for licence template matching, without a shuffle."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    array_union,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    lit,
    log,
    log2,
    lower,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

# A newline ends a block unless the next line starts with a comment marker.
_BLOCK_END = r"\n(?![ \t]*(?:#|//|\*|--|;))"
_PARAGRAPH_END = r"\n[ \t\r]*\n"
_TERM = r"\p{L}+|[0-9]+(?:\.[0-9]+)?"
_ANY_TERM = r"[\p{L}0-9]"
_RUN_STEPS = 16


def extract_terms(text: Column | str) -> Column:
    """Tokenize text into lowercase words and version numbers, preserving their order."""
    return regexp_extract_all(lower(text), lit(_TERM), 0)


@dataclass(frozen=True)
class TermWeights:
    """Template terms grouped by weight, the out-of-vocabulary weight and the cosine threshold."""

    terms: Mapping[float, Sequence[str]]
    other_weight: float
    threshold: float

    def may_match(self, passage: Column) -> Column:
        """Return false only if ``passage`` cannot reach the cosine threshold with any template.

        The cosine similarity is bounded above by the norm of the passage's in-vocabulary terms
        divided by the norm of all its terms.
        """
        vocabulary = [term for terms in self.terms.values() for term in terms]
        # Similarities are rounded to six decimal places before comparison, so allow a tolerance.
        threshold_sq = max(self.threshold - 1e-6, 0) ** 2

        def can_reach_threshold(terms: Column) -> Column:
            known_terms = sort_array(
                F.filter(terms, lambda term: term.isin(vocabulary))
            )
            oov_terms = array_distinct(
                F.filter(terms, lambda term: ~term.isin(vocabulary))
            )
            oov_norm_sq = array_size(oov_terms) * self.other_weight**2
            return (1 - threshold_sq) * _evaluate_once(
                known_terms, self._squared_norm
            ) > threshold_sq * oov_norm_sq

        return _evaluate_once(extract_terms(passage), can_reach_threshold)

    def _squared_norm(self, sorted_terms: Column) -> Column:
        def add_squared_weight(acc: Column, end: Column) -> Column:
            term = get(sorted_terms, end - 1)
            weight = lit(self.other_weight)
            for idf, terms in sorted(self.terms.items(), reverse=True):
                weight = when(term.isin(terms), idf).otherwise(weight)
            total = acc["total"] + ((1 + log(end - acc["start"])) * weight) ** 2
            return struct(end.alias("start"), total.alias("total"))

        run_ends = transform(
            sorted_terms,
            lambda term, i: when(~term.eqNullSafe(get(sorted_terms, i + 1)), i + 1),
        )
        initial = struct(lit(0).alias("start"), lit(0.0).alias("total"))
        return aggregate(
            F.filter(run_ends, lambda end: end.isNotNull()), initial, add_squared_weight
        )["total"]


def candidate_passages(
    text: Column, is_license: Column, term_weights: TermWeights
) -> Column:
    """Return a struct of the distinct ``passages`` and ``stretches`` that may match a template.

    Passages are lines, comment blocks, paragraphs and the full text of a licence file. A stretch is
    a sequence of candidate lines of any length. It continues across lines without terms and across
    single non-matching lines, such as a name.
    """
    blocks = concat(split(text, _BLOCK_END), split(text, _PARAGRAPH_END))
    segments = when(is_license, concat(blocks, array(text))).otherwise(blocks)

    def find_candidates(lines: Column) -> Column:
        def build_struct(line_indices: Column) -> Column:
            candidate_lines = transform(line_indices, lambda i: get(lines, i))
            candidate_segments = F.filter(
                array_except(segments, lines), term_weights.may_match
            )
            return struct(
                array_union(candidate_lines, candidate_segments).alias("passages"),
                array_distinct(_join_adjacent_lines(lines, line_indices)).alias(
                    "stretches"
                ),
            )

        candidate_indices = transform(
            lines, lambda line, i: when(term_weights.may_match(line), i)
        )
        return _evaluate_once(
            F.filter(candidate_indices, lambda i: i.isNotNull()), build_struct
        )

    return _evaluate_once(
        F.filter(split(text, "\n"), lambda line: line.rlike(_ANY_TERM)), find_candidates
    )


def explode_line_spans(stretches_df: DataFrame) -> DataFrame:
    """Explode each ``passage`` into spans of two or more adjacent lines, keyed by ``stretch``.

    Spans of up to 16 lines use a stride of one line, spans of up to 32 a stride of two, and so on
    up to the full passage. This keeps the cost close to linear for long passages.
    """
    lines, stride, start, n_steps = map(col, ("lines", "step", "start", "steps"))
    n_lines = array_size(lines)
    levels = sequence(lit(0), greatest(ceil(log2(n_lines / _RUN_STEPS)), lit(0)))
    min_steps = when(stride == 1, 2).otherwise(_RUN_STEPS // 2 + 1)
    span_text = array_join(F.slice(lines, start + 1, n_steps * stride), "\n")
    return (
        stretches_df.select("stretch", split("passage", "\n").alias("lines"))
        .withColumn(
            "step", explode(transform(levels, lambda level: (2**level).cast("int")))
        )
        .withColumn("start", explode(sequence(lit(0), n_lines - 1, stride)))
        .withColumn("steps", explode(sequence(min_steps, lit(_RUN_STEPS))))
        .where(start + (n_steps - 1) * stride < n_lines)
        .select("stretch", span_text.alias("passage"))
    )


def _join_adjacent_lines(lines: Column, line_indices: Column) -> Column:
    def find_boundaries(offset: int) -> Column:
        def is_boundary(line_index: Column, i: Column) -> Column:
            return coalesce(
                F.abs(get(line_indices, i + offset) - line_index) > 2, lit(True)
            )

        return F.filter(line_indices, is_boundary)

    def join_lines(first: Column, last: Column) -> Column:
        return when(
            last > first, array_join(F.slice(lines, first + 1, last - first + 1), "\n")
        )

    return F.filter(
        zip_with(find_boundaries(-1), find_boundaries(1), join_lines),
        lambda text: text.isNotNull(),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]
