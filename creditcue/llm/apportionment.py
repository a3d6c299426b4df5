"""Weighted budget allocation: capped proportional shares and integer Sainte-Laguë apportionment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from creditcue.operators.joins import fits_broadcast, join_lookup
from creditcue.operators.ordering import running_totals
from creditcue.sources.scratch import materialize


def allocate_capped_budget(df: DataFrame, key: str, budget: float) -> DataFrame:
    """Add a ``target`` column that allocates ``budget`` by ``weight``, capped at ``ceiling``.

    Any excess is redistributed to the uncapped rows (water-filling). Rows reach their ceilings in
    order of ``ceiling / weight``. For each row, assuming that all preceding rows are capped gives a
    candidate allocation per unit weight for the rest. The true value is the largest candidate.
    """
    weight = col("weight")
    ceiling = col("ceiling")
    sum_columns = {"weights": weight, "ceilings": ceiling}
    totals = running_totals(df.where(weight > 0), [ceiling / weight, key], sum_columns)
    remaining_budget = budget - col("ceilings") + ceiling
    candidate_rate = remaining_budget / (
        col("weights_overall") - col("weights") + weight
    )
    allocation_rate = totals.agg(F.max(candidate_rate)).first()[0] or 0.0
    return df.withColumn(
        "target", least(weight * allocation_rate, ceiling).cast("double")
    )


def apportion_sainte_lague(
    df: DataFrame, group_key: str, keys: Sequence[str]
) -> DataFrame:
    """Add an integer ``seats`` column apportioned from each row's fractional ``quota``.

    Each ``group_key`` group allocates the rounded sum of its quotas to the highest Sainte-Laguë
    quotients ``quota / 1, quota / 3, quota / 5, ...``. Ties are broken by ``keys`` in ascending
    order.

    In a group with H seats and N rows, each row's allocation is bounded by its rounded proportional
    shares of H - N/2 and H + N/2 seats. Only the quotients between these bounds, about two per row,
    are generated and ranked, so the cost does not grow with the number of seats.
    """
    quota = col("quota")
    group_totals = materialize(
        df.groupBy(group_key).agg(F.sum(quota).alias("due"), count("*").alias("rivals"))
    )
    joined_df = join_lookup(
        df,
        group_totals,
        [group_key],
        spread_by=keys,
        broadcast=fits_broadcast(group_totals),
    )
    total_seats = F.round("due").cast("bigint")
    margin = col("rivals") / 2
    share = zeroifnull(try_divide(quota, col("due")))
    min_seats = floor(share * greatest(total_seats - margin, lit(0)))
    candidates = joined_df.withColumns(
        {"house_size": total_seats, "sure": min_seats}
    ).withColumn(
        "seat", explode(sequence(col("sure"), floor(share * (total_seats + margin))))
    )
    min_seats_on_first_row = when(col("seat") == col("sure"), col("sure")).otherwise(0)
    ranked_df = running_totals(
        candidates,
        [-quota / (2 * col("seat") + 1), *keys, "seat"],
        {"place": lit(1), "settled": min_seats_on_first_row},
        within=[group_key],
    )
    is_allocated = col("place") <= col("house_size") - col("settled_overall")
    return ranked_df.groupBy(df.columns).agg(
        (F.max("sure") + count_if(is_allocated)).alias("seats")
    )
