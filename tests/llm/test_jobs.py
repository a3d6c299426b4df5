"""Test the jobs and the pipeline on sample tables and synthetic documents with known cases."""

import zlib
from collections import Counter

import pytest

import corpus_pipeline
from creditcue.llm import jobs
from creditcue.llm.statements import URL_VERDICTS_SQL
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.llm.test_jaccard_join import compute_expected_groups as groups_by_hand
from tests.llm.test_mixing import compute_expected_targets, compute_totals
from tests.support import assert_matches_sql, assert_same_rows, create_df, written_plans

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Fake secret key for testing.
KEY = "9f2c41d07be85a3361c0fe47d2b9a8135e7c60d4"


@pytest.fixture(scope="module")
def data_dir(sample_root):
    return str(sample_root / "sf0.01")


def collect_held_out_rows(spark, data_dir, job, table_name, fold, n_folds):
    ground_truth_df = jobs.read_corpus_table(spark, data_dir, table_name)
    rows = job(spark, data_dir).join(ground_truth_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % n_folds == fold)
        for row in rows
    )
    return [row for row in rows if row.held_out]


def test_held_out_language_accuracy(spark, data_dir):
    rows = collect_held_out_rows(
        spark, data_dir, jobs.document_languages, "documents", 2, 4
    )
    assert sum(row.lang == row.lang_pred for row in rows) > 0.98 * len(rows)


def test_held_out_toxicity_precision_and_recall(spark, sample_root):
    rows = collect_held_out_rows(
        spark, str(sample_root / "sf0.1"), jobs.toxicity_scores, "labels", 0, 5
    )
    confusion = Counter((row.toxic, row.predicted) for row in rows)
    assert (
        confusion[1, 1] > 5 * confusion[1, 0] and confusion[1, 1] > 20 * confusion[0, 1]
    )


def test_compression_filter_keeps_all_high_quality_documents(spark, data_dir):
    labels_df = jobs.read_corpus_table(spark, data_dir, "labels")
    verdicts_df = jobs.quality_verdicts(spark, data_dir).join(labels_df, "doc_id")
    assert {
        row.quality
        for row in verdicts_df.where("compression_fault IS NOT NULL").collect()
    } == {0}


def test_compression_filter_rejects_most_held_out_low_quality_docs_missed_by_base_rules(
    spark, sample_root
):
    folder = str(sample_root / "sf0.1")
    labels_df = jobs.read_corpus_table(spark, folder, "labels").where(
        "crc32(string(doc_id)) % 5 = 0"
    )
    verdicts_df = (
        jobs.quality_verdicts(spark, folder)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    confusion = Counter((row.quality, row.kept) for row in verdicts_df.collect())
    assert (
        confusion[0, False] > confusion[0, True]
        and confusion[1, True] > 200 * confusion[1, False]
    )


def test_similar_documents_match_brute_force(spark, sample_dir):
    rows = (
        jobs.read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        jobs.similar_documents(spark, sample_dir), groups_by_hand(rows, 4, 0.85)
    )


def test_url_verdicts_and_source_mix_run_without_python_udfs(spark, data_dir, tmp_path):
    with written_plans() as plans:
        for job in (jobs.url_verdicts, jobs.source_mix):
            job(spark, data_dir).write.parquet(f"{tmp_path}/{job.__name__}")
    assert not [plan for plan in plans if "Python" in plan or "InArrow" in plan]
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/url_verdicts"), data_dir, URL_VERDICTS_SQL
    )

    mix_rows = spark.read.parquet(f"{tmp_path}/source_mix").collect()
    sizes = compute_totals(mix_rows, "size")
    targets = compute_expected_targets(
        sizes, {s: (5, 2, 1)[n % 3] for n, s in enumerate(sorted(sizes))}
    )
    assert dict(compute_totals(mix_rows, "taken")) == pytest.approx(targets, rel=0.01)


def run_pipeline(spark, folder, rows):
    docs = [
        (doc_id, text, None, "web" if doc_id else None, text and len(text) or None)
        for doc_id, text in rows
    ]
    with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, docs)).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_df(spark, "doc_id long, toxic int", []).write.parquet(
        f"{folder}/labels.parquet"
    )
    corpus_pipeline.run(spark, str(folder), out_dir=f"{folder}/out")
    return [
        spark.read.parquet(f"{folder}/out/{name}") for name, _ in corpus_pipeline.STAGES
    ]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The insults are synthetic test data.
    toxic_doc = (10, f"{generate_text(10, 60)} you 1d10t, you stupid moron")
    duplicates = [
        (11, generate_text(10, 60)),
        (12, generate_text(10, 60).upper()),
        (13, generate_text(10, 60) + " more"),
    ]
    doc_with_secret = (14, f'{generate_text(14, 30)} token = "{KEY}"')
    redacted_text = doc_with_secret[1].replace(KEY, "[REDACTED]")
    stages = run_pipeline(
        spark, tmp_path, [*EDGE_CASE_TEXTS, toxic_doc, *duplicates, doc_with_secret]
    )
    input_dtypes = spark.read.parquet(f"{tmp_path}/documents.parquet").dtypes
    assert [stage.dtypes for stage in stages[:-1]] == [input_dtypes] * 4

    non_toxic, deduplicated, redacted, mixed = (
        s.select("doc_id", "text").collect() for s in stages[:-1]
    )
    assert_same_rows(non_toxic, [*EDGE_CASE_TEXTS, *duplicates, doc_with_secret])
    assert_same_rows(deduplicated, {*EDGE_CASE_TEXTS, duplicates[0], doc_with_secret})
    assert_same_rows(redacted, {*EDGE_CASE_TEXTS, duplicates[0], (14, redacted_text)})
    assert stages[2].where("doc_id = 14").first().n_chars == len(redacted_text)
    assert set(mixed) < set(redacted) and max(Counter(mixed).values()) == 2
    tokenized_df = stages[-1].where("n_tokens > 0 AND length(token_ids) = 4 * n_tokens")
    assert_same_rows(tokenized_df.select("doc_id"), [row[:1] for row in mixed])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert [stage.count() for stage in run_pipeline(spark, tmp_path, [])] == [0] * 5
