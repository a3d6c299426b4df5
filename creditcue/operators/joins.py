"""Skew-resistant left joins to lookup tables.

A house account, a dominant channel or one huge file would send a large share of the rows to a
single task. Spark's adaptive skew join handling does not help when the lookup comes straight from
an aggregation, as most do here, so hot keys are salted explicitly.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, MapType, StringType

from creditcue.session import get_shuffle_partitions

BROADCAST_BYTES = 32 * 1024 * 1024
_BYTES_PER_FIELD = 16
# Spark map lookups are linear scans, so maps only pay off if they are small and replace many joins.
_MAX_MAP_ENTRIES = 200
_JOIN_COUNT_THRESHOLD = 4
_SALT = "_salt"
_ENTRY = "_entry"


@dataclass(frozen=True)
class HotKeys:
    """The values of ``keys`` that are too frequent for one task.

    Each tier pairs a salt bucket count with the hashes of the key values that use it. This only
    affects partitioning: results are the same whichever values are listed.
    """

    keys: Sequence[str]
    tiers: Sequence[tuple[int, list[int]]]

    def splits(self) -> Column:
        """Return the number of salt buckets for a row's key, which is 1 unless the key is hot."""
        key_hash = xxhash64(*self.keys)
        n_buckets = lit(1)
        for tier_buckets, hashes in self.tiers:
            n_buckets = when(key_hash.isin(hashes), tier_buckets).otherwise(n_buckets)
        return n_buckets

    def salt(self, spread_by: Sequence[str]) -> Column:
        """Return a row's salt bucket. Hashing keeps it deterministic across task retries."""
        return pmod(xxhash64(*spread_by), self.splits()).cast("int")


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], fraction: float = 0.02
) -> HotKeys:
    """Estimate the hot values of ``keys`` by sampling ``fraction`` of the rows."""
    sample_df = df.select(xxhash64(*keys).alias("key_hash")).sample(
        fraction=fraction, seed=0
    )
    return hot_keys_from_counts(
        sample_df.groupBy("key_hash").agg(count("*").alias("n_rows")), keys
    )


def hot_keys_from_counts(counts: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the keys that fill over half a shuffle partition, given ``n_rows`` per ``key_hash``.

    There can be at most two such keys per partition, regardless of the table size.
    """
    n_half_partitions = 2 * get_shuffle_partitions(counts.sparkSession)
    required_buckets = (
        n_half_partitions * col("n_rows") / counts.select(F.sum("n_rows")).scalar()
    )
    tiers = defaultdict(list)
    for key_hash, n_buckets in (
        counts.where(required_buckets > 1)
        .select("key_hash", required_buckets)
        .collect()
    ):
        tiers[2 ** math.ceil(math.log2(n_buckets))].append(key_hash)
    return HotKeys(list(keys), sorted(tiers.items()))


def fits_broadcast(lookup_df: DataFrame) -> bool:
    """Return whether a materialized table's uncompressed size is at most ``BROADCAST_BYTES``."""
    row_bytes = lit(_BYTES_PER_FIELD * len(lookup_df.columns)).cast("bigint")
    for field in lookup_df.schema:
        if not isinstance(field.dataType, AtomicType):
            return False
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += coalesce(octet_length(field.name), lit(0))
    return (lookup_df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Left or inner join using null-safe equality. Each join key appears once in the result."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), condition, how
    ).drop(*right_aliases.values())


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str] = ("row_id",),
    hot: HotKeys | None = None,
    broadcast: bool = False,
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which has one row per key, using null-safe equality.

    Hot keys are salted by ``spread_by``, columns that distinguish their rows, and only those keys'
    lookup rows are replicated to each salt bucket. Pass ``hot`` if ``df`` is a stream or expensive
    to sample. Pass ``broadcast=fits_broadcast(lookup_df)`` to avoid shuffling ``df`` if possible.
    """
    if broadcast:
        return join_null_safe(df, F.broadcast(lookup_df), keys)
    hot = hot or find_hot_keys(df, keys)
    # Equal keys only produce the same hash if their types also match.
    lookup_df = lookup_df.withColumns(
        {key: col(key).cast(df.schema[key].dataType) for key in keys}
    )
    replicated_df = lookup_df.withColumn(
        _SALT, explode(sequence(lit(0), hot.splits() - 1))
    )
    salted_df = df.withColumn(_SALT, hot.salt(spread_by))
    return join_null_safe(salted_df, replicated_df, [*keys, _SALT]).drop(_SALT)


def join_categories(
    df: DataFrame,
    lookup_df: DataFrame,
    columns: Sequence[str],
    value_column: str,
    spread_by: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Add ``<column>_<value_column>`` for each column: null if its category is null or unknown.

    ``lookup_df`` is a materialized table with one row per ``column_name`` and non-null
    ``category``. Code lists are normally tiny, so it is broadcast if it fits, and salted otherwise.
    Many low-cardinality columns use map lookups in one projection instead of a chain of joins.
    """
    lookup_key = concat("column_name", lit(":"), "category").alias(_ENTRY)
    can_broadcast = fits_broadcast(lookup_df.select(lookup_key, value_column))
    if can_broadcast and len(columns) > _JOIN_COUNT_THRESHOLD:
        non_null_df = lookup_df.select("column_name", "category", value_column).dropna(
            subset="category"
        )
        if len(entries := non_null_df.take(_MAX_MAP_ENTRIES + 1)) <= _MAX_MAP_ENTRIES:
            map_type = MapType(StringType(), lookup_df.schema[value_column].dataType)
            map_lookups = {
                f"{name}_{value_column}": _from_map(name, entries, map_type)
                for name in columns
            }
            return df.withColumns(map_lookups)
    join_keys = {
        f"{_ENTRY}_{name}": concat(lit(f"{name}:"), col(name)) for name in columns
    }
    # Leave the lookup unfiltered so that all columns reuse the same broadcast.
    broadcast_df = F.broadcast(lookup_df.select(lookup_key, value_column))
    joined_df = keyed_df = df.withColumns(join_keys)
    for column, key in zip(columns, join_keys):
        aliases = (key, f"{column}_{value_column}")
        if can_broadcast:
            joined_df = joined_df.join(broadcast_df.toDF(*aliases), key, "left")
        else:
            column_lookup_df = (
                lookup_df.where(col("column_name") == column)
                .select(lookup_key, value_column)
                .toDF(*aliases)
            )
            hot = find_hot_keys(keyed_df, [key])
            joined_df = join_lookup(
                joined_df, column_lookup_df, [key], spread_by=spread_by, hot=hot
            )
    return joined_df.drop(*join_keys)


def _from_map(column: str, entries: Sequence[Row], kind: MapType) -> Column:
    literals = [lit(item) for name, *pair in entries if name == column for item in pair]
    return try_element_at(create_map(*literals).cast(kind), col(column).cast("string"))
