"""Build per-document shingle sets and prefix-filter probes for a set similarity join.

If all sets are sorted in the same global order, two similar sets must share a shingle in their
prefixes. Ascending frequency prunes best: most prefixes then contain only unique shingles, so those
documents can be skipped.

Frequencies are computed over the whole corpus. Documents are hash-partitioned into evenly sized
blocks. Each block pre-aggregates its shingle counts, which are summed by hash range and returned to
the block. A shingle is therefore shuffled once per block, even if it occurs in every document.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from creditcue.llm.words import shingle_hashes

_ROW_BYTES = 128
_COUNTS_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "range": pa.int64(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)
_TOTALS_SCHEMA = pa.schema(
    {"block": pa.int64(), "range": pa.int64(), "levels": pa.binary()}
)
_SETS_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "size": pa.int64(),
        "copy_of": pa.int64(),
        "digest": pa.binary(),
        "shingles": pa.binary(),
        "probes": pa.list_(pa.int64()),
        "indexed": pa.int64(),
    }
)


@dataclass(frozen=True)
class Similarity:
    """Match criterion: Jaccard similarity of at least ``threshold`` on ``width``-word shingles."""

    width: int
    threshold: Fraction

    @classmethod
    def of(cls, width: int, threshold: float) -> "Similarity":
        """Create an instance, converting ``threshold`` to a fraction so that ties are exact."""
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        return cls(width, Fraction(threshold).limit_denominator(1_000_000))

    def least_overlap(self, size_sum):
        """Return the minimum overlap for two sets to be similar, given the sum of their sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-numerator * size_sum // (numerator + denominator))

    def least_size(self, size: int) -> int:
        """Return the minimum size of a set that can be similar to a set of ``size`` shingles."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-numerator * size // denominator)


def build_shingle_sets(
    docs: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Return the ``id`` and shingle set ``size`` for each row of ``id`` and binary ``text``.

    Sets that may have a match also get a ``digest``. Duplicates of an earlier set in the same block
    reference it in ``copy_of``; the others have ``shingles`` and ``probes``. For any two similar
    sets, the larger has a probe among the first ``indexed`` probes of the smaller.
    """
    total_bytes = docs.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0
    num_blocks = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    blocks = docs.withColumn("block", pmod(xxhash64("id", "text"), num_blocks)).groupBy(
        "block"
    )
    counts_df = blocks.applyInArrow(
        lambda block: _count_block_shingles(block, similarity, num_blocks),
        from_arrow_schema(_COUNTS_SCHEMA),
    )
    totals_df = counts_df.groupBy("range").applyInArrow(
        _aggregate_range_counts, from_arrow_schema(_TOTALS_SCHEMA)
    )
    return blocks.cogroup(totals_df.groupBy("block")).applyInArrow(
        lambda block, totals: _build_block_sets(block, totals, similarity),
        from_arrow_schema(_SETS_SCHEMA),
    )


def _unpack(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _pack(values: np.ndarray, split_indices: np.ndarray) -> list[bytes]:
    return [part.tobytes() for part in np.split(values, split_indices)]


def _count_block_shingles(
    block: pa.Table, similarity: Similarity, num_ranges: int
) -> pa.Table:
    """Count the block's shingles and return one row per hash range.

    Within a range, shingles are keyed by 32 bits of their hash. A collision inflates the frequency
    equally for all blocks, so it cannot cause a missed match.
    """
    shingle_sets = [
        shingle_hashes(text, similarity.width) for text in block["text"].to_pylist()
    ]
    distinct_hashes, counts = np.unique(
        np.concatenate(shingle_sets), return_counts=True
    )
    if not len(distinct_hashes):
        return _COUNTS_SCHEMA.empty_table()
    range_ids = ((distinct_hashes >> 32) * num_ranges >> 32).astype(np.int64)
    starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
    columns = [
        pa.repeat(block["block"][0], len(starts)),
        range_ids[starts],
        _pack(distinct_hashes.astype(np.uint32), starts[1:]),
        _pack(counts.clip(max=0xFFFF).astype(np.uint16), starts[1:]),
    ]
    return pa.table(columns, schema=_COUNTS_SCHEMA)


def _aggregate_range_counts(counts: pa.Table) -> pa.Table:
    """Return global frequencies for each block: one log-scaled byte per shingle, 0 if unique."""
    _, inverse_indices = np.unique(
        _unpack(counts["keys"], np.uint32), return_inverse=True
    )
    totals = np.bincount(inverse_indices, weights=_unpack(counts["counts"], np.uint16))
    log_freqs = np.ceil(4 * np.log2(totals)).astype(np.uint8)[inverse_indices]
    ends = np.cumsum([len(keys.as_buffer()) // 4 for keys in counts["keys"]])
    return pa.table(
        [counts["block"], counts["range"], _pack(log_freqs, ends[:-1])],
        schema=_TOTALS_SCHEMA,
    )


def _build_block_sets(
    block: pa.Table, totals: pa.Table, similarity: Similarity
) -> pa.Table:
    block = block.sort_by("id")
    shingle_sets = [
        shingle_hashes(text, similarity.width) for text in block["text"].to_pylist()
    ]
    _, inverse_indices = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    all_log_freqs = _unpack(totals.sort_by("range")["levels"], np.uint8)[
        inverse_indices
    ]
    log_freqs_per_set = np.split(
        all_log_freqs, np.cumsum([len(shingles) for shingles in shingle_sets])[:-1]
    )

    rows, first_id_by_digest = [], {}
    for doc_id, shingles, log_freqs in zip(
        block["id"].to_pylist(), shingle_sets, log_freqs_per_set
    ):
        size = len(shingles)
        row = {"id": doc_id, "size": size}
        rows.append(row)
        num_shared = np.count_nonzero(log_freqs)
        if doc_id is None or not size or num_shared < similarity.least_size(size):
            continue
        row["digest"] = digest = xxhash.xxh3_128_digest(shingles)
        if digest in first_id_by_digest:
            row["copy_of"] = first_id_by_digest[digest]
            continue
        first_id_by_digest[digest] = doc_id
        rarest_first = shingles[
            np.argsort(log_freqs, kind="stable")[size - num_shared :]
        ]
        row["shingles"] = shingles.tobytes()
        row["probes"] = rarest_first[
            : num_shared - similarity.least_size(size) + 1
        ].view(np.int64)
        row["indexed"] = num_shared - similarity.least_overlap(2 * size) + 1
    return pa.Table.from_pylist(rows, _SETS_SCHEMA)
