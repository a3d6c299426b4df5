"""Month arithmetic and time windows for jobs. Months use ``YYYY-MM``, which sorts chronologically."""

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

from creditcue.functions.months import MONTH_PATTERN


def _validate_months(*months: str) -> None:
    for month in months:
        if not re.fullmatch(MONTH_PATTERN, month):
            raise ValueError(f"{month!r} is not a month written YYYY-MM")


def add_months(month: str, offset: int) -> str:
    """Add ``offset`` months to ``month``. The offset may be negative."""
    _validate_months(month)
    year, month_index = divmod(int(month[:4]) * 12 + int(month[5:]) - 1 + offset, 12)
    return f"{year:04d}-{month_index + 1:02d}"


@dataclass(frozen=True)
class FeatureWindow:
    """The range of months used to compute features, from ``start`` to ``cutoff``.

    Account attributes for the cutoff month are available at scoring time. Its labels and product
    holdings are not, so features derived from them use ``before_cutoff`` to avoid leakage.
    """

    start: str = "2015-01"
    cutoff: str = "2016-03"

    def __post_init__(self) -> None:
        _validate_months(self.start, self.cutoff)
        if self.start > self.cutoff:
            raise ValueError(f"start {self.start} lies after cutoff {self.cutoff}")

    def through_cutoff(self) -> Column:
        """Return the predicate ``start <= period <= cutoff``."""
        return col("period").between(self.start, self.cutoff)

    def before_cutoff(self) -> Column:
        """Return the predicate ``start <= period < cutoff``."""
        return (col("period") >= self.start) & (col("period") < self.cutoff)

    def at_cutoff(self) -> Column:
        """Return the predicate ``period == cutoff``."""
        return col("period") == self.cutoff


@dataclass(frozen=True)
class RunMonths:
    """The four months that define a propensity run.

    Training features cover ``start`` to ``end``. The model is trained on purchases in the ``label``
    month and predicts purchases in the ``scoring`` month. Keep ``label`` equal to ``end`` to avoid
    target leakage; otherwise the features include the purchases used as training labels.
    """

    start: str = "2015-01"
    end: str = "2016-03"
    label: str = "2016-03"
    scoring: str = "2016-04"

    def __post_init__(self) -> None:
        _validate_months(*astuple(self))
        if not self.start <= self.label <= self.end < self.scoring:
            raise ValueError(
                f"months must satisfy start <= label <= end < scoring: {self}"
            )

    @property
    def last_logged(self) -> str:
        """The month before the scoring month, used as the period for undated test log rows."""
        return add_months(self.scoring, -1)

    @property
    def training_horizon(self) -> FeatureWindow:
        """The feature window for the training set."""
        return FeatureWindow(self.start, self.end)

    @property
    def scoring_horizon(self) -> FeatureWindow:
        """The feature window for the scoring set."""
        return FeatureWindow(self.start, self.scoring)
