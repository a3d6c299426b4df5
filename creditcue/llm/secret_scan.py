"""Detect and redact credentials.

Broad regexes generate candidates, and a random forest trained on labelled findings filters out
false positives. Features include the candidate's length, character transitions, dictionary word
coverage, file path and surrounding words. The forest is trained with Spark ML and evaluated inside
the scan, so documents are redacted without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, greatest, lit, zeroifnull

from creditcue.errors import DataError
from creditcue.llm.batches import as_strings, with_computed_columns
from creditcue.llm.samples import stratified_sample
from creditcue.llm.secret_features import CONTEXT_CHARS, describe, find_candidates
from creditcue.sources.scratch import materialize, create_scratch_dir, scratch_scope

FINDING_SCHEMA = "value string, before string, after string, path string, is_secret int"

_FINDING_COLUMNS = ["value", "before", "after", "path"]
_RESULT_SCHEMA = """
    n_candidates bigint,
    secrets array<struct<start: bigint, end: bigint, kind: string, probability: double>>,
    redacted_text string
"""


@dataclass(frozen=True)
class Forest:
    """A random forest stored as flat node arrays. Both child indices of a leaf point to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    share: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return each row's probability of being a secret, averaged over the leaves it reaches."""
        rows = np.arange(len(features))[:, None]
        nodes = np.tile(self.roots, (len(features), 1))
        while (self.left[nodes] != nodes).any():
            goes_left = features[rows, self.feature[nodes]] <= self.threshold[nodes]
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return self.share[nodes].mean(axis=1)


def fit_forest(
    findings: DataFrame,
    *,
    max_per_class: int = 50_000,
    num_trees: int = 30,
    max_depth: int = 10,
    seed: int = 0,
) -> Forest:
    """Train a random forest on up to ``max_per_class`` distinct findings per label.

    ``findings`` must match ``FINDING_SCHEMA``. Null strings are treated as empty, and labels other
    than 0 and 1 are ignored. Raises ``DataError`` unless both labels are present.
    """

    def extract_features(*columns: list[bytes]) -> list[Sequence]:
        return [list(map(describe, *map(as_strings, columns)))]

    labelled_df = findings.where(col("is_secret").isin(0, 1))
    with scratch_scope():
        sample_df = stratified_sample(
            labelled_df, "is_secret", _FINDING_COLUMNS, max_per_class, seed
        )
        # Bagging depends on partitioning and row order, so fix both. The sample size is bounded.
        sorted_df = sample_df.repartition(1).sortWithinPartitions(
            "is_secret", *_FINDING_COLUMNS
        )
        features_df = with_computed_columns(
            sorted_df, _FINDING_COLUMNS, extract_features, "features array<double>"
        )
        training_df = materialize(
            features_df.select(col("is_secret").alias("label"), "features")
        )
        if training_df.select("label").distinct().count() < 2:
            raise DataError("the findings must include both secrets and false alarms")
        classifier = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, seed=seed
        )
        model = classifier.fit(
            training_df.withColumn("features", array_to_vector("features"))
        )
        return _read_trees(findings.sparkSession, model)


def _read_trees(spark: SparkSession, model: RandomForestClassificationModel) -> Forest:
    """Convert a Spark ML model to a ``Forest`` by saving it and reading back its node table."""
    model.save(model_path := f"{create_scratch_dir(spark)}/forest")
    model_df = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    node_id = col("id")
    class_counts = col("impurityStats")
    nodes_df = model_df.select(
        "treeID",
        "id",
        greatest("split.featureIndex", lit(0)),
        zeroifnull(get("split.leftCategoriesOrThreshold", 0)),
        greatest("leftChild", node_id) - node_id,
        greatest("rightChild", node_id) - node_id,
        class_counts[1] / (class_counts[0] + class_counts[1]),
    )
    table = nodes_df.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
    _, node_ids, feature, threshold, left_offset, right_offset, probability = (
        column.to_numpy() for column in table
    )
    indices = np.arange(len(node_ids))
    return Forest(
        indices[node_ids == 0],
        feature,
        threshold,
        indices + left_offset,
        indices + right_offset,
        probability,
    )


def scan_secrets(
    docs: DataFrame,
    forest: Forest,
    *,
    text_column: str = "text",
    path_column: str | None = None,
    threshold: float = 0.5,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Scan texts for credentials and add ``n_candidates``, ``secrets`` and ``redacted_text``.

    A candidate is classified as a secret if its probability is at least ``threshold``. Spans are
    zero-based, end-exclusive code point offsets. Overlapping secrets are replaced by a single
    ``mask``, and the rest of the text is unchanged.

    Null text has no candidates and stays null, a null path is treated as empty, and long texts are
    scanned in full. Duplicate rows get the same result, existing columns with the output names are
    overwritten, and empty input produces empty output.
    """

    def scan_batch(raw_texts: list[bytes], raw_paths: list[bytes]) -> list[Sequence]:
        texts = as_strings(raw_texts)
        candidates = find_candidates(texts)
        secrets = [
            [
                finding
                for finding in _rate(text, path, spans, forest)
                if finding[-1] >= threshold
            ]
            for text, path, spans in zip(texts, as_strings(raw_paths), candidates)
        ]
        redacted_texts = [
            _redact(text, findings, mask) for text, findings in zip(texts, secrets)
        ]
        return [[len(spans) for spans in candidates], secrets, redacted_texts]

    scanned_df = with_computed_columns(
        docs, [text_column, path_column or lit("")], scan_batch, _RESULT_SCHEMA
    )
    return scanned_df.withColumn(
        "redacted_text", coalesce("redacted_text", text_column)
    )


def _rate(
    text: str, path: str, kind_by_span: dict[tuple[int, int], str], forest: Forest
) -> list[tuple]:
    """Return (start, end, kind, probability) for each candidate, sorted by position."""
    if not kind_by_span:
        return []
    spans = sorted(kind_by_span)
    features = [
        describe(
            text[start:end],
            text[max(start - CONTEXT_CHARS, 0) : start],
            text[end : end + CONTEXT_CHARS],
            path,
        )
        for start, end in spans
    ]
    probabilities = forest.predict(np.array(features)).tolist()
    return [
        (*span, kind_by_span[span], probability)
        for span, probability in zip(spans, probabilities)
    ]


def _redact(text: str, secrets: Sequence[tuple], mask: str) -> str | None:
    """Return the redacted text, or None if it is unchanged, to avoid sending it back to the JVM."""
    parts, cursor = [], 0
    for start, end, *_ in secrets:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if secrets else None
