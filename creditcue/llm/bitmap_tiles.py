"""Find similar sets within a tile using a size filter, a bitmap filter and exact verification."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from creditcue.llm.shingle_sets import Similarity

_BITS_PER_SHINGLE = 4


def build_bitmap(shingles: np.ndarray, n_words: int) -> np.ndarray:
    """Build an XOR bitmap of ``n_words`` 64-bit words, in which each shingle flips one bit."""
    n_bits = 64 * n_words
    flip_counts = np.bincount((shingles % n_bits).astype(np.intp), minlength=n_bits)
    return np.packbits(flip_counts & 1).view(np.uint64)


def overlap_upper_bounds(
    bitmap: np.ndarray, others: np.ndarray, size_sums: np.ndarray
) -> np.ndarray:
    """Return overlap upper bounds. Each differing bit implies a shingle unique to one set."""
    return (
        size_sums - np.bitwise_count(others ^ bitmap).sum(axis=1, dtype=np.int64)
    ) // 2


def intersection_size(smaller: np.ndarray, larger: np.ndarray) -> int:
    """Return the intersection size of two sorted arrays of distinct values."""
    return np.count_nonzero(
        larger.take(larger.searchsorted(smaller), mode="clip") == smaller
    )


class _Tile:
    """A tile's ``rows``, sorted by ascending shingle count, with a bitmap for each row."""

    def __init__(self, rows: pa.Table, similarity: Similarity) -> None:
        sets = [
            np.frombuffer(packed, np.uint64) for packed in rows["shingles"].to_pylist()
        ]
        sizes = np.array([len(shingles) for shingles in sets])
        order = np.argsort(sizes, kind="stable")
        self.rows = rows.drop_columns("shingles").take(order)
        self.sets = [sets[i] for i in order]
        self.sizes = sizes[order]
        n_words = int(self.sizes[-1]) * _BITS_PER_SHINGLE // 64 + 1
        self._bitmaps = np.stack(
            [build_bitmap(shingles, n_words) for shingles in self.sets]
        )
        self._similarity = similarity

    def candidates(self, index: int, mask: np.ndarray) -> Iterator[tuple[int, int]]:
        """Return (candidate index, minimum overlap) pairs among sets in ``mask`` before ``index``."""
        size = int(self.sizes[index])
        start = self.sizes.searchsorted(self._similarity.least_size(size))
        others = start + np.flatnonzero(mask[start:index])
        size_sums = size + self.sizes[others]
        min_overlaps = self._similarity.least_overlap(size_sums)
        is_candidate = (
            overlap_upper_bounds(self._bitmaps[index], self._bitmaps[others], size_sums)
            >= min_overlaps
        )
        return zip(others[is_candidate].tolist(), min_overlaps[is_candidate].tolist())


def find_tile_edges(rows: pa.Table, similarity: Similarity) -> pa.Table:
    """Merge groups linked by similar sets and return edges from ``node`` to a smaller ``parent``.

    Each row holds its ``shingles`` and its current ``group``. Sets that are already connected are
    not compared, and a tile produces fewer edges than it has rows.
    """
    tile = _Tile(rows, similarity)
    initial_groups = tile.rows["group"].to_numpy()
    groups = initial_groups.copy()
    for i, shingles in enumerate(tile.sets):
        for j, min_overlap in tile.candidates(i, groups != groups[i]):
            if (
                groups[j] != groups[i]
                and intersection_size(tile.sets[j], shingles) >= min_overlap
            ):
                parent, child = sorted((groups[i], groups[j]))
                groups[groups == child] = parent
    changed = groups != initial_groups
    return pa.table({"node": initial_groups[changed], "parent": groups[changed]})


def find_tile_pairs(rows: pa.Table, similarity: Similarity) -> Iterator[pa.RecordBatch]:
    """Yield similar pairs as the smaller ``digest``, its ``partner`` and their ``jaccard`` index.

    Each row holds its ``shingles``, their ``digest`` and a ``side``. Sets on the same side are only
    compared on side 0. Pairs are streamed one set at a time, never held in memory all at once.
    """
    tile = _Tile(rows, similarity)
    sides = tile.rows["side"].to_numpy()
    digests = tile.rows["digest"].to_pylist()
    for i, shingles in enumerate(tile.sets):
        pairs = []
        for j, min_overlap in tile.candidates(i, (sides != sides[i]) | (sides == 0)):
            if (overlap := intersection_size(tile.sets[j], shingles)) >= min_overlap:
                union_size = len(shingles) + len(tile.sets[j]) - overlap
                pairs.append((*sorted((digests[i], digests[j])), overlap / union_size))
        if pairs:
            yield pa.record_batch(
                list(zip(*pairs)), names=["digest", "partner", "jaccard"]
            )
