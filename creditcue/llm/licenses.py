"""Detect the licence of each file in a directory tree, using only DataFrame functions.

Notices and licence files are matched to templates by TF-IDF cosine similarity. The vectors are
sparse, with one row per term, so a passage is only joined to templates that share a term with it.
A file without a notice inherits from the nearest ancestor directory that has a licence file.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    hypot,
    lit,
    log,
    log1p,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    sequence,
    sha2,
    split,
    sqrt,
    struct,
    unhex,
    when,
)

from creditcue.llm.license_passages import (
    TermWeights,
    candidate_passages,
    explode_line_spans,
    extract_terms,
)
from creditcue.operators.joins import fits_broadcast, join_lookup
from creditcue.sources.scratch import materialize, materialize_stage

TEMPLATE_SCHEMA = "license string, text string"
# The SPDX value for a licence that could not be determined.
UNKNOWN = "NOASSERTION"

_LICENSE_FILE = (
    r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][^/]*)?(?:\.txt|\.md|\.rst)?$"
)
# The lookahead is only an optimisation: it rejects most positions with a single check.
_LEGAL_WORD = (
    r"(?=[cClLpPrR])(?i:licen[cs]|copyright|rights reserved|permission|redistribut|public domain"
    r"|creative commons|\bcc(?:0|[ -]by))"
)
# Approximate norm of a one-line statement, used to downweight short matches against long ones.
_SHORT_NORM = 5.0


def scan_licenses(
    files_df: DataFrame,
    templates_df: DataFrame,
    *,
    id_column: str = "doc_id",
    path_column: str = "path",
    text_column: str = "text",
    threshold: float = 0.55,
) -> DataFrame:
    """Return each row's id, ``path``, ``license``, ``similarity``, ``origin`` and ``license_path``.

    Paths are ``/``-separated and start with the repository name. ``templates_df`` follows
    ``TEMPLATE_SCHEMA`` and may contain any number of texts per licence.

    A notice can be a line, comment block, paragraph or span of adjacent lines, anywhere in a file
    of any type or length. Licence files are also matched on their full text.

    The best match with a cosine similarity of at least ``threshold`` is selected. A full notice
    ranks above a brief mention, and ties go to the licence name that sorts first. ``origin`` is
    ``own`` or ``inherited``, and ``license_path`` is the file that declares the licence. All four
    result columns are null if no licence applies. A licence file that matches no template is
    reported as ``NOASSERTION`` and overrides licences from parent directories.

    Null or empty texts have no notice, and null paths inherit nothing. Null ids and duplicate rows
    are preserved, other columns are not read, and empty input gives empty output.
    """
    text = col(text_column).cast("string")
    path = col(path_column).cast("string")
    is_license = coalesce(path.rlike(_LICENSE_FILE), lit(False))

    def build_result() -> DataFrame:
        postings_df, n_licenses = _build_inverted_index(templates_df)
        term_weights = _collect_term_weights(postings_df, n_licenses, threshold)
        # Add a surrogate key so materialized rows are identifiable even with null or duplicate ids.
        keyed_df = files_df.select(
            monotonically_increasing_id().alias("file"),
            col(id_column).alias("id"),
            path.alias("path"),
            is_license.alias("is_license"),
            candidate_passages(text, is_license, term_weights).alias("candidates"),
        )
        detected_df = materialize(
            _detect_file_licenses(
                materialize(keyed_df), postings_df, n_licenses, threshold
            )
        )
        resolved = coalesce("own", "inherited")
        origin = when(col("own").isNotNull(), "own").when(
            resolved.isNotNull(), "inherited"
        )
        return _with_inherited_licenses(detected_df).select(
            col("id").alias(id_column),
            "path",
            resolved["license"].alias("license"),
            resolved["cosine"].alias("similarity"),
            origin.alias("origin"),
            resolved["path"].alias("license_path"),
        )

    return materialize_stage(files_df.sparkSession, build_result)


def match_templates(passages_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return the ``digest``, ``license`` and ``cosine`` of each distinct matching ``passage``.

    Closer and longer matches have a lower ``rank``.

    A term's weight is ``(1 + ln count) * ln(1 + licences / licences containing the term)``.
    Out-of-vocabulary terms get the maximum IDF, so unrelated text containing a few legal keywords
    does not match.

    A single rare word, such as the German "mit" on a short line, can produce a high similarity. A
    passage must therefore contain either over a third of the template's terms or a legal keyword.
    """
    return _match_passages(passages_df, *_build_inverted_index(templates_df)).drop(
        "norm"
    )


def _tf_idf_weight(n_licenses: int) -> Column:
    return (1 + log("count")) * log1p(n_licenses / coalesce("holders", lit(1)))


def _build_inverted_index(templates_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the L2-normalised template vectors, one row per term, and the number of licences."""
    valid_df = templates_df.select("license", "text").dropna().distinct()
    n_licenses = valid_df.select("license").distinct().count()
    term_counts_df = _count_terms(valid_df, "text", "license")
    doc_freq_df = term_counts_df.groupBy("term").agg(
        count_distinct("license").alias("holders")
    )
    weight = _tf_idf_weight(n_licenses)
    template_window = Window.partitionBy("digest", "license")
    postings_df = term_counts_df.join(doc_freq_df, "term").select(
        "term",
        "holders",
        "license",
        col("digest").alias("template"),
        (weight / sqrt(F.sum(weight * weight).over(template_window))).alias("unit"),
        count("*").over(template_window).alias("n_terms"),
    )
    return materialize(postings_df), n_licenses


def _collect_term_weights(
    postings_df: DataFrame, n_licenses: int, threshold: float
) -> TermWeights:
    term_groups = postings_df.groupBy("holders").agg(collect_set("term")).collect()
    terms_by_idf = {
        math.log1p(n_licenses / doc_freq): terms for doc_freq, terms in term_groups
    }
    return TermWeights(terms_by_idf, math.log1p(n_licenses), threshold)


def _match_passages(
    passages_df: DataFrame, postings_df: DataFrame, n_licenses: int
) -> DataFrame:
    weight = _tf_idf_weight(n_licenses)
    has_legal_keyword = col("passage").rlike(_LEGAL_WORD)
    distinct_df = (
        passages_df.select("passage").distinct().withColumn("legal", has_legal_keyword)
    )
    term_counts_df = materialize(_count_terms(distinct_df, "passage", "legal"))
    join_options = {"spread_by": ["digest"], "broadcast": fits_broadcast(postings_df)}
    norms_df = (
        join_lookup(
            term_counts_df,
            postings_df.select("term", "holders").distinct(),
            ["term"],
            **join_options,
        )
        .groupBy("digest")
        .agg(sqrt(F.sum(weight * weight)).alias("norm"))
    )
    # Round so that floating-point summation order cannot affect tie-breaking.
    best_match = F.min(struct(F.round(-col("product"), 9).alias("rank"), "license"))
    return (
        join_lookup(term_counts_df, postings_df, ["term"], **join_options)
        .where(col("license").isNotNull())
        .groupBy("digest", "legal", "license", "template", "n_terms")
        .agg(F.sum(weight * col("unit")).alias("product"), count("*").alias("shared"))
        .where((3 * col("shared") > col("n_terms")) | col("legal"))
        .groupBy("digest")
        .agg(best_match.alias("best"))
        .join(norms_df, "digest")
        .withColumn("cosine", F.round(-col("best.rank") / col("norm"), 6))
        .withColumn("rank", F.round(col("best.rank") / hypot("norm", _SHORT_NORM), 6))
        .select("digest", "rank", "best.license", "cosine", "norm")
    )


def _digest(text_column: str) -> Column:
    return unhex(sha2(text_column, 256))


def _count_terms(df: DataFrame, text_column: str, *group_keys: str) -> DataFrame:
    terms = explode(extract_terms(text_column))
    exploded_df = df.select(
        *group_keys, _digest(text_column).alias("digest"), text_column
    ).withColumn("term", terms)
    return exploded_df.groupBy(*group_keys, "digest", "term").count()


def _detect_file_licenses(
    files_df: DataFrame, postings_df: DataFrame, n_licenses: int, threshold: float
) -> DataFrame:
    """Return each file with its ``directory`` and an ``own`` licence struct that sorts best first."""
    passages_df = files_df.select(
        "file", explode("candidates.passages").alias("passage")
    )
    stretches_df = files_df.select(
        "file", explode("candidates.stretches").alias("passage")
    )
    spans_df = materialize(
        explode_line_spans(
            stretches_df.select(
                _digest("passage").alias("stretch"), "passage"
            ).distinct()
        )
    )
    scored_df = _match_passages(
        passages_df.select("passage").union(spans_df.select("passage")),
        postings_df,
        n_licenses,
    )
    above_threshold_df = materialize(scored_df.where(col("cosine") >= threshold))
    # Represent each stretch by the span with the most content covered by a template. Similarity
    # alone is not enough: two clauses of a three-clause notice exactly match a different licence.
    coverage_rank = F.round(-col("norm") * col("cosine") ** 2, 6).alias("explained")
    span_keys_df = spans_df.select("stretch", _digest("passage").alias("digest"))
    join_options = {
        "spread_by": ["stretch"],
        "broadcast": fits_broadcast(above_threshold_df),
    }
    best_spans_df = (
        join_lookup(span_keys_df, above_threshold_df, ["digest"], **join_options)
        .where(col("license").isNotNull())
        .groupBy("stretch")
        .agg(F.min(struct(coverage_rank, "rank", "license", "cosine")).alias("best"))
        .select("stretch", "best.rank", "best.license", "best.cosine", lit(True))
    )
    matches_df = materialize(
        above_threshold_df.drop("norm")
        .withColumn("in_runs", lit(False))
        .union(best_spans_df)
    )
    passage_keys_df = (
        passages_df.withColumn("in_runs", lit(False))
        .union(stretches_df.withColumn("in_runs", lit(True)))
        .select("file", _digest("passage").alias("digest"), "in_runs")
    )
    can_broadcast = fits_broadcast(matches_df)
    best_matches_df = (
        join_lookup(
            passage_keys_df,
            matches_df,
            ["digest", "in_runs"],
            spread_by=["file"],
            broadcast=can_broadcast,
        )
        .where(col("license").isNotNull())
        .groupBy("file")
        .agg(F.min(struct("rank", "license", "cosine")).alias("best"))
    )
    own_license = struct(
        col("best").isNull().alias("unknown"),
        col("best.rank").alias("rank"),
        coalesce("best.license", lit(UNKNOWN)).alias("license"),
        col("best.cosine").alias("cosine"),
        "path",
    )
    return files_df.join(best_matches_df, "file", "left").select(
        "file",
        "id",
        "path",
        "is_license",
        regexp_extract("path", r"(?s)^.*/", 0).alias("directory"),
        when(col("best").isNotNull() | col("is_license"), own_license).alias("own"),
    )


def _with_inherited_licenses(files_df: DataFrame) -> DataFrame:
    """Add ``inherited`` from the nearest licence file, searching up from each file's directory."""
    dir_licenses_df = materialize(
        files_df.where("is_license")
        .groupBy(col("directory").alias("ancestor"))
        .agg(F.min("own").alias("own"))
        .select("ancestor", "own.*")
    )
    path_parts = split("directory", "/")
    ancestor_path = array_join(
        array_append(F.slice(path_parts, 1, col("depth")), ""), "/"
    )
    ancestors_df = (
        files_df.select("directory")
        .distinct()
        .withColumn("depth", explode(sequence(lit(0), array_size(path_parts) - 1)))
        .withColumn("ancestor", ancestor_path)
    )
    can_broadcast = fits_broadcast(dir_licenses_df)
    inherited_df = (
        join_lookup(
            ancestors_df,
            dir_licenses_df,
            ["ancestor"],
            spread_by=["directory"],
            broadcast=can_broadcast,
        )
        .where(col("license").isNotNull())
        .groupBy("directory")
        .agg(max_by(struct(dir_licenses_df.columns[1:]), "depth").alias("inherited"))
    )
    return join_lookup(files_df, inherited_df, ["directory"], spread_by=["file"])
