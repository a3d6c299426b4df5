"""Expressions over the outcome columns ``label`` and ``score``, and ratios of counts."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    log,
    try_divide,
    when,
    zeroifnull,
)

# Clip scores to [epsilon, 1 - epsilon] so that a confident wrong prediction has a finite loss.
_LOG_LOSS_EPSILON = 1e-15


def is_purchase() -> Column:
    """True where the label indicates a credit product purchase."""
    return col("label") == 1


def has_binary_label() -> Column:
    """True where the label is 0 or 1."""
    return col("label").isin(0, 1)


def has_valid_score() -> Column:
    """True where the score is in [0, 1]. False for NaN, which Spark orders above every number."""
    return col("score").between(0.0, 1.0)


def log_loss() -> Column:
    """Compute the per-row log loss using the natural logarithm."""
    score = least(greatest("score", lit(_LOG_LOSS_EPSILON)), lit(1 - _LOG_LOSS_EPSILON))
    return -log(when(is_purchase(), score).otherwise(1 - score))


def count_matches_per_row(columns: Sequence[str], value: int) -> Column:
    """Count how many of ``columns`` equal ``value`` in each row."""
    return sum(col(name).eqNullSafe(value).cast("int") for name in columns)


def count_matching_cells(columns: Sequence[str], value: int) -> Column:
    """Return an aggregate expression counting the cells in ``columns`` that equal ``value``."""
    return zeroifnull(F.sum(count_matches_per_row(columns, value)))


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def odds(successes: Column | str, failures: Column | str) -> Column:
    """Return ``successes / failures`` without smoothing, or infinity if there are no failures."""
    return coalesce(try_divide(successes, failures), lit(float("inf")))
