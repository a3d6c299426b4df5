"""K-means binning for a single numeric column.

In one dimension a cluster is an interval, so a histogram of the data is sufficient. Spark
aggregates the values into histogram cells, and dynamic programming finds the optimal bin edges
between cells (Fisher, "On grouping for maximum homogeneity", 1958). Spark then splits the widest
cells until the error is provably within 7% of the optimum. The number of cells required depends on
this tolerance and the number of bins, not on the table size. Iterating from random centroids gives
no such bound, and converges to poor local optima on data with outliers.

The input is the output of ``count_numbers``: ``n_rows`` per ``column_name`` and distinct
``number``. It may be scanned several times, so it should be materialized.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, expr, get, lit, when

# If the within-cell error is at most this fraction s of the between-cell error, the fit's error is
# at most (1 + s) / (1 - sqrt(s))**2 times the optimum, by the triangle inequality.
_MAX_INNER_ERROR_RATIO = 1e-3
# The first pass splits at this many integers from 0, so clean age data needs only one pass.
_CUTS_PER_PASS = 400


@dataclass(frozen=True)
class Bins:
    """Intervals indexed from 0 by ascending centroid. ``borders`` are inclusive lower edges."""

    centres: list[float]
    borders: list[float]

    def assign(self, value: Column) -> Column:
        """Return the bin index of ``value``, or null if it is null or no bins were fitted."""
        bin_index = sum(((value >= edge).cast("int") for edge in self.borders), lit(0))
        return when(value.isNotNull() & lit(bool(self.centres)), bin_index)

    def centre(self, bin_index: Column) -> Column:
        """Return the centroid of the bin at ``bin_index``."""
        return get(lit(self.centres).cast("array<double>"), bin_index)

    def squared_distance(self, value: Column) -> Column:
        """Return the squared distance from ``value`` to the nearest centroid."""
        return array_min(
            array(*[F.pow(value - centroid, 2) for centroid in self.centres])
        )


class Histogram(NamedTuple):
    """The min, max, row count and sum of disjoint, non-empty cells, in ascending order."""

    lowest: np.ndarray
    highest: np.ndarray
    n_rows: np.ndarray
    total: np.ndarray

    @property
    def exact(self) -> bool:
        """Whether every cell contains a single distinct value."""
        return np.array_equal(self.lowest, self.highest)

    @property
    def means(self) -> np.ndarray:
        """The mean of each cell, in a type wide enough for the square of any double."""
        return (
            (self.total / self.n_rows)
            .clip(self.lowest, self.highest)
            .astype(np.longdouble)
        )

    @property
    def inner_errors(self) -> np.ndarray:
        """The Bhatia-Davis bound on each cell's squared error; 0 only for single-valued cells."""
        bounds = self.n_rows * (self.highest - self.means) * (self.means - self.lowest)
        return np.maximum(
            bounds, (self.highest.astype(np.longdouble) - self.lowest) ** 2 / 2
        )


def build_histograms(
    counts_df: DataFrame, bin_counts: Mapping[str, int]
) -> dict[str, Histogram]:
    """Build a histogram per column, fine enough for any number of bins up to its ``bin_counts``."""
    cut_points = np.arange(_CUTS_PER_PASS)
    while True:
        histograms = _build_histograms_from_cuts(
            counts_df, list(bin_counts), cut_points
        )
        coarse_histograms = [
            histograms[name]
            for name, k in bin_counts.items()
            if _is_too_coarse(histograms[name], k)
        ]
        if not coarse_histograms:
            return histograms
        cut_points = np.unique(
            np.concatenate([cut_points, *map(_refine_cuts, coarse_histograms)])
        )


def fit_bins(cells: Histogram, k: int) -> Bins:
    """Fit ``k`` bins that minimise the squared error, or one per cell if there are fewer cells."""
    if k < 1:
        raise ValueError(f"the number of bins must be at least 1, not {k}")
    if len(cells.n_rows) == 0:
        return Bins([], [])
    starts, _ = _find_optimal_bin_starts(cells, k)
    centroids = np.add.reduceat(cells.total, starts) / np.add.reduceat(
        cells.n_rows, starts
    )
    # Clip each edge between the cells it separates, so each centroid is its bin's exact mean.
    min_edges = np.nextafter(cells.highest[starts[1:] - 1], np.inf)
    edges = np.clip(_centre_midpoints(centroids), min_edges, cells.lowest[starts[1:]])
    return Bins(centroids.tolist(), edges.tolist())


def refit_bins(
    counts_df: DataFrame, column: str, centroids: Sequence[float], max_iter: int = 300
) -> Bins:
    """Run Lloyd's algorithm from existing centroids until convergence or ``max_iter``.

    Bin indices keep their meaning. A value halfway between two centroids is assigned to the lower
    one, and an empty bin keeps its centroid. The bin edges come from the last assignment step.
    """
    centroids = np.array(centroids, dtype=float)
    if max_iter < 1 or len(centroids) == 0 or np.any(np.diff(centroids) <= 0):
        raise ValueError(
            "refitting needs strictly rising centres and at least one step"
        )
    cells = previous_sizes = None
    for _ in range(max_iter):
        edges = _centre_midpoints(centroids)
        if cells is None or not cells.exact:
            cut_points = np.union1d(np.arange(_CUTS_PER_PASS), edges)
            cells = _build_histograms_from_cuts(counts_df, [column], cut_points)[column]
        bin_indices = np.searchsorted(edges, cells.lowest, side="right")
        sizes = np.bincount(bin_indices, cells.n_rows, len(centroids))
        if np.array_equal(sizes, previous_sizes):
            break
        totals = np.bincount(bin_indices, cells.total, len(centroids))
        centroids = np.divide(totals, sizes, out=centroids, where=sizes > 0)
        previous_sizes = sizes
    return Bins(centroids.tolist(), edges.tolist())


def _centre_midpoints(centroids: np.ndarray) -> np.ndarray:
    """Return, for each pair of adjacent centroids, the smallest value closer to the upper one."""
    return np.nextafter((centroids[:-1] + centroids[1:]) / 2, np.inf)


def _find_optimal_bin_starts(cells: Histogram, k: int) -> tuple[np.ndarray, float]:
    """Return each optimal bin's first cell index, and the squared error of the binned cell means."""
    n_cells = len(cells.n_rows)
    interval_errors = _interval_errors(cells)
    min_errors, backpointers = interval_errors[0], []
    for _ in range(min(k, n_cells) - 1):
        # Row i: bin the cells up to i optimally, then start a new bin at i + 1.
        candidate_errors = min_errors[:-1, None] + interval_errors[1:]
        backpointers.append(candidate_errors.argmin(axis=0) + 1)
        min_errors = candidate_errors.min(axis=0)
    starts = [n_cells]
    for last_start in reversed(backpointers):
        starts.insert(0, last_start[starts[0] - 1])
    return np.array([0, *starts[:-1]]), min_errors[-1]


def _interval_errors(cells: Histogram) -> np.ndarray:
    """Return a matrix where [i, j] is the squared error of a bin of cells i to j; inf if j < i."""
    # Offsets are relative to each bin's first cell, so outliers do not reduce precision elsewhere.
    offsets = cells.means - cells.means[:, None]
    weights = np.triu(np.broadcast_to(cells.n_rows, offsets.shape))
    terms = (weights, weights * offsets, weights * offsets * offsets)
    n_rows, sums, sum_squares = (np.cumsum(term, axis=1) for term in terms)
    return np.where(
        n_rows > 0, sum_squares - sums * sums / np.maximum(n_rows, 1), np.inf
    )


def _is_too_coarse(cells: Histogram, k: int) -> bool:
    return (
        not cells.exact
        and cells.inner_errors.sum()
        > _MAX_INNER_ERROR_RATIO * _find_optimal_bin_starts(cells, k)[1]
    )


def _refine_cuts(cells: Histogram) -> np.ndarray:
    """Return evenly spaced cut points per cell, allocated optimally by the cube root of its error."""
    weights = np.cbrt(cells.inner_errors)
    cuts_per_cell = (_CUTS_PER_PASS * weights / weights.sum()).astype(int) + (
        weights >= weights.mean()
    )
    # Cut points start at the cell's maximum, so even a single cut splits the cell.
    cut_points = map(
        np.linspace,
        cells.highest,
        cells.lowest,
        np.where(cuts_per_cell, cuts_per_cell + 2, 0),
    )
    return np.concatenate(list(cut_points))


def _build_histograms_from_cuts(
    counts_df: DataFrame, columns: Sequence[str], cut_points: np.ndarray
) -> dict[str, Histogram]:
    # Exclude numeric strings that overflow a double; they would make a centroid infinite.
    finite_df = counts_df.where(
        col("column_name").isin(columns) & (F.abs("number") < np.inf)
    )
    splits = [-np.inf, *map(float, cut_points), np.inf]
    rows = (
        Bucketizer(splits=splits, inputCol="number", outputCol="cell")
        .transform(finite_df)
        .groupBy("column_name", "cell")
        .agg(
            F.min("number"),
            F.max("number"),
            F.sum("n_rows"),
            F.sum(expr("number * n_rows")),
        )
        .collect()
    )
    cell_stats = {
        name: sorted(row[2:] for row in rows if row[0] == name) for name in columns
    }
    return {
        name: Histogram(*np.array(cell_stats[name], float).reshape(-1, 4).T)
        for name in columns
    }
