"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last return the ``documents`` schema and pass extra columns through. Null and blank
texts go through the first three stages unchanged and are excluded from the mix, long texts are
not truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from creditcue.llm.bpe import encode_texts
from creditcue.llm.jaccard_join import drop_near_duplicates
from creditcue.llm.jobs import (
    TRAINING_MIX,
    read_corpus_table,
    build_source_weights,
    load_training_codec,
)
from creditcue.llm.lexicon_fitting import fit_lexicon
from creditcue.llm.mixing import mix_documents
from creditcue.llm.secret_examples import generate_synthetic_findings
from creditcue.llm.secret_scan import fit_forest, scan_secrets
from creditcue.llm.toxicity import score_toxicity
from creditcue.sources.scratch import resolve_output_dir, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon fitted on ``labels``. Duplicates get the same result."""
    lexicon = fit_lexicon(docs, read_corpus_table(spark, sf_dir, "labels"))
    scored = score_toxicity(_pack_rows_as_struct(docs), lexicon, text_column="row.text")
    return scored.where(col("predicted") == 0).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at Jaccard similarity 0.8 on 5-word shingles, keeping each group's smallest id.

    Rows that share an id are reduced to one. All rows with a null id are kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for the modified texts. No rows are dropped."""
    forest = fit_forest(generate_synthetic_findings(spark))
    scanned = scan_secrets(
        _pack_rows_as_struct(docs),
        forest,
        text_column="row.text",
        path_column="row.source",
    )
    text = col("redacted_text")
    n_chars = when(size("secrets") > 0, length(text)).otherwise(col("row.n_chars"))
    row = col("row").withField("text", text).withField("n_chars", n_chars)
    return scanned.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to each source's target, including the null source."""
    return mix_documents(
        docs, build_source_weights(docs), TRAINING_MIX, whole_documents=True
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and ``token_ids``, overwriting them if they exist."""
    return encode_texts(docs, load_training_codec()).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output to a new table under ``out_dir``."""
    output_dir = resolve_output_dir(spark, out_dir, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _pack_rows_as_struct(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct so that operator output cannot overwrite input columns."""
    return docs.select(struct("*").alias("row"))
