"""Aggregation over high-cardinality keys, with a task size that is independent of the table size.

Extracts arrive monthly, so a scan task sees each key about once. Map-side aggregation would sort or
hash the whole split without combining any rows, so the data is repartitioned by key first.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from creditcue.operators.joins import HotKeys, find_hot_keys

ROWS_PER_TASK = 500_000


def estimate_task_count(df: DataFrame) -> int:
    """Return 1 if ``df`` fits one task, else the task count rounded up to a multiple of the cores."""
    n_tasks = math.ceil(df.count() / ROWS_PER_TASK)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return 1 if n_tasks <= 1 else n_cores * math.ceil(n_tasks / n_cores)


def repartition_by_key(df: DataFrame, n_partitions: int, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys``, or return it unchanged if ``n_partitions`` is 1."""
    return df if n_partitions == 1 else df.repartition(n_partitions, *keys)


@dataclass(frozen=True)
class Grouping:
    """The task count and hot keys used to aggregate a table. Neither affects the results."""

    tasks: int
    hot: HotKeys

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "Grouping":
        """Estimate the task count and hot keys of ``df``, which should be cheap to scan."""
        n_tasks = estimate_task_count(df)
        return cls(
            n_tasks,
            HotKeys(list(keys), []) if n_tasks == 1 else find_hot_keys(df, keys),
        )

    def aggregate(
        self, df: DataFrame, agg_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``agg_fn``, which must aggregate each key independently.

        Rows with hot keys are not repartitioned, since they do benefit from map-side aggregation.
        """
        if not self.hot.tiers:
            return agg_fn(repartition_by_key(df, self.tasks, *self.hot.keys))
        is_hot = self.hot.splits() > 1
        non_hot_df = repartition_by_key(df.where(~is_hot), self.tasks, *self.hot.keys)
        return agg_fn(non_hot_df).unionByName(agg_fn(df.where(is_hot)))
