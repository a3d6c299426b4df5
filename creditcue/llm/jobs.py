"""Jobs that run each operator on the tables in a data directory, using production settings."""

import os
from itertools import product
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    crc32,
    get,
    lit,
    ltrim,
    sha2,
    size,
    when,
)

from creditcue.llm.bpe import BytePairCodec, encode_texts
from creditcue.llm.jaccard_join import find_similarity_groups
from creditcue.llm.language_id import fit_language_model, identify_languages
from creditcue.llm.lexicon_fitting import fit_lexicon
from creditcue.llm.mixing import MixConfig, plan_mix
from creditcue.llm.quality import evaluate_quality
from creditcue.llm.secret_examples import generate_synthetic_findings
from creditcue.llm.secret_scan import fit_forest, scan_secrets
from creditcue.llm.toxicity import score_toxicity
from creditcue.llm.url_filter import RULE_SCHEMA, apply_url_rules, site_pattern
from creditcue.operators.ordering import number_rows
from creditcue.sources.tables import create_report_df

# (verdict, host, path prefix) rules. They cover subdomains and take precedence over BLOCKED_WORDS.
SITE_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
# URL keywords that indicate advertising, gambling, adult content or spam.
BLOCKED_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

SOURCE_WEIGHTS = (5, 2, 1)
TRAINING_MIX = MixConfig(budget=1.5, max_passes=2)
TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an allow or block verdict per page. ``rule`` is the deciding site rule, if any."""
    site_rules = [
        (site_pattern(host, path), verdict, 1) for verdict, host, path in SITE_RULES
    ]
    pattern_parts = product(("||", "-", "/"), BLOCKED_WORDS, ("-", ".", "^"))
    keyword_rules = [("".join(parts), "block", 0) for parts in pattern_parts]
    rules_df = create_report_df(spark, site_rules + keyword_rules, RULE_SCHEMA)
    pattern = col("pattern")
    matched_rule = when(
        pattern.isin([rule[0] for rule in site_rules]), ltrim(pattern, lit("|"))
    )
    verdicts_df = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules_df)
    return verdicts_df.select(
        "page_id", "host", "path", matched_rule.alias("rule"), "verdict"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and redact the secrets in each document, using ``source`` as the file path."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    scanned_df = scan_secrets(
        docs_df, fit_forest(generate_synthetic_findings(spark)), path_column="source"
    )
    n_secrets = size("secrets").cast("bigint").alias("n_secrets")
    return scanned_df.select(
        "doc_id", "n_candidates", n_secrets, "secrets", "redacted_text"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs_df = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    predictions_df = identify_languages(
        docs_df, fit_language_model(docs_df.where(~col("held_out")))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.85 on 4-word shingles."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return find_similarity_groups(docs_df, width=4, threshold=0.85)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of 20% of the documents."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    lexicon = fit_lexicon(
        docs_df, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    scored_df = score_toxicity(docs_df, lexicon)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "compression_ratio",
        "compression_fault",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    plan_df = plan_mix(docs_df, build_source_weights(docs_df), TRAINING_MIX)
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return encode_texts(
        docs_df, load_training_codec(tokenizer_dir), decode=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def build_source_weights(docs_df: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by code point, nulls last."""
    sources_df = number_rows(
        docs_df.select("source").distinct(), [asc_nulls_last("source")]
    )
    weight_index = ((col("position") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    return sources_df.select(
        "source", get(lit(list(SOURCE_WEIGHTS)), weight_index).alias("weight")
    )


def load_training_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the tokenizer from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return BytePairCodec.from_file(Path(directory, TOKENIZER_FILE))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to ``fold``. Always false for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
