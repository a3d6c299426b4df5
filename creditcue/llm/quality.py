"""Text quality rules based on word counts, repetition and compression ratio.

The compression ratio of prose falls in a narrow band that depends on its length. Text below the
band is repetitive, and text above it is encoded or random. Checking the whole document detects
repetition at any distance, while checking fixed-size chunks detects bad sections that average out.
"""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from creditcue.llm.batches import with_computed_columns
from creditcue.llm.words import hash_windows, hash_words

# (min length in bytes, min ratio, max ratio), where ratio is compressed / uncompressed size. The
# bounds are the 0.2% and 99.8% quantiles of documents labelled good, widened by 0.01. Those
# documents are all under 64 KB, so the last two lower bounds are extrapolated, the final one to
# texts of a few megabytes.
PROSE_BANDS = (
    (128, 0.496, 0.953),
    (256, 0.509, 0.787),
    (384, 0.527, 0.732),
    (512, 0.514, 0.690),
    (768, 0.491, 0.642),
    (1024, 0.476, 0.597),
    (1536, 0.463, 0.563),
    (2048, 0.449, 0.546),
    (3072, 0.440, 0.520),
    (4096, 0.427, 0.506),
    (6144, 0.416, 0.483),
    (8192, 0.409, 0.470),
    (12288, 0.405, 0.459),
    (16384, 0.397, 0.450),
    (24576, 0.392, 0.440),
    (32768, 0.383, 0.437),
    (65536, 0.370, 0.437),
    (131072, 0.320, 0.437),
)

_SYMBOLS = b"#*$%&|<>"
_SPACES_AND_CONTINUATIONS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_WINDOW = 3
_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    compression_ratio double, n_chunks bigint, n_bad_chunks bigint, compression_fault string
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality checks.

    ``bands`` are calibrated for zstandard at ``level``. Texts shorter than the first band always
    pass the compression check.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: Sequence[tuple[int, float, float]] = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 2048
    max_bad_chunk_share: float = 0.3

    def fault(self, ratio: float, num_bytes: int) -> str | None:
        """Return the failure reason if ``ratio`` is out of range for ``num_bytes``, else None."""
        band_index = bisect_right(self.bands, num_bytes, key=lambda band: band[0])
        if not band_index:
            return None
        _, min_ratio, max_ratio = self.bands[band_index - 1]
        return (
            "repetitive"
            if ratio < min_ratio
            else "incompressible" if ratio > max_ratio else None
        )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Add full-text quality metrics and the ``base_failed`` and ``kept`` flags, without a shuffle.

    ``word_chars`` counts code points in words, ``n_symbols`` counts characters in ``#*$%&|<>``,
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words covered by a repeated trigram. ``base_failed`` flags too few words or too many
    repeated words. ``kept`` is true if ``base_failed`` is false and ``compression_fault`` is null.

    Null text is treated as empty: its counts are 0, its ratio is null and it is not kept. A metric
    exactly at its threshold passes. Duplicate rows get the same result, existing columns with the
    output names are overwritten, and empty input produces empty output.
    """

    def compute_metrics(texts: list[bytes]) -> list[Sequence]:
        compressor = zstandard.ZstdCompressor(
            level=rules.level, write_content_size=False
        )
        return list(
            zip(
                *[
                    (
                        *_compute_text_counts(text),
                        *_measure_compression(text, compressor, rules),
                    )
                    for text in texts
                ]
            )
        )

    num_words = col("n_words")
    num_repeated = col("n_repeat_words")
    base_failed = (num_words < rules.min_words) | (
        100 * num_repeated > rules.max_repeat_percent * num_words
    )
    return with_computed_columns(
        docs, [text_column], compute_metrics, _METRICS_SCHEMA
    ).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & col("compression_fault").isNull(),
        }
    )


def _compute_text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    word_hashes = hash_words(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(word_hashes),
        len(text.translate(None, _SPACES_AND_CONTINUATIONS)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(word_hashes),
    )


def _count_repeated_words(word_hashes: np.ndarray) -> int:
    ngram_hashes = hash_windows(word_hashes, _WINDOW)
    order = ngram_hashes.argsort()
    duplicate_indices = np.flatnonzero(
        ngram_hashes[order[1:]] == ngram_hashes[order[:-1]]
    )
    starts = np.concatenate([order[duplicate_indices], order[duplicate_indices + 1]])
    is_repeated = np.zeros(len(word_hashes), bool)
    is_repeated[starts[:, None] + np.arange(_WINDOW)] = True
    return int(np.count_nonzero(is_repeated))


def _measure_compression(
    text: bytes, compressor: zstandard.ZstdCompressor, rules: QualityRules
) -> tuple[float | None, int, int, str | None]:
    if not text:
        return None, 0, 0, None
    ratio = len(compressor.compress(text)) / len(text)
    chunk_size = rules.chunk_bytes
    # Align the last chunk with the end of the text so all chunks are full and every byte is covered.
    starts = (
        [*range(0, len(text) - chunk_size, chunk_size), len(text) - chunk_size]
        if len(text) > chunk_size
        else []
    )
    chunk_ratios = [
        len(compressor.compress(text[start : start + chunk_size])) / chunk_size
        for start in starts
    ]
    num_bad_chunks = sum(
        rules.fault(chunk_ratio, chunk_size) is not None for chunk_ratio in chunk_ratios
    )
    chunk_fault = (
        "bad chunks"
        if num_bad_chunks > rules.max_bad_chunk_share * len(starts)
        else None
    )
    doc_fault = rules.fault(ratio, len(text))
    # If any chunk passes, prefer the chunk-level reason, even if the whole document also fails.
    fault = (
        (chunk_fault or doc_fault)
        if num_bad_chunks < len(starts)
        else (doc_fault or chunk_fault)
    )
    return ratio, len(starts), num_bad_chunks, fault
