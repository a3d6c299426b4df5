"""Resample sources to match target weights, using only DataFrame functions.

1. Allocate the budget by weight, capping how often each source can be repeated.
2. Full passes over a source need no sampling. Split the remainder of the targets into fixed-size
   blocks and apportion them among the sources with the Sainte-Laguë method.
3. Hash-partition each source into shards of roughly equal size, regardless of the source's size,
   and apportion its blocks the same way. This gives every shard an integer quota.
4. Sort each shard's documents by a seeded hash and select words until its block quota is filled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    count,
    floor,
    format_string,
    greatest,
    isnan,
    least,
    lit,
    pmod,
    posexplode,
    regexp_substr,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from creditcue.llm.apportionment import apportion_sainte_lague, allocate_capped_budget
from creditcue.llm.batches import temp_column_name
from creditcue.llm.words import SPACE, WORD, word_count
from creditcue.operators.joins import fits_broadcast, join_lookup
from creditcue.sources.scratch import materialize, materialize_stage

_BLOCKS_IN_SMALLEST_TARGET = 200


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``budget`` times the corpus size, capped at ``max_passes`` per source.

    Blocks hold ``block_size`` words, or fewer if needed to keep the smallest target's rounding
    error within about 0.5%. Each task sorts one shard of about ``shard_size`` words at a time.
    """

    budget: float = 1.0
    max_passes: float = 1.0
    block_size: int = 1_024
    shard_size: int = 1 << 18
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.budget, self.max_passes) < 0
            or min(self.block_size, self.shard_size) < 1
        ):
            raise ValueError(
                "budget and passes must not be negative, and sizes must be positive"
            )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig,
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``source``, ``size``, ``source_size``, ``target`` and words ``taken``.

    ``weights`` has ``source`` and ``weight`` columns. Null is treated as a regular source. Sources
    without a positive weight are not sampled, and multiple weights for a source are summed. At most
    one document per shard is partially selected. The plan is deterministic for the same rows and
    seed, regardless of partitioning.

    Null or blank texts have size 0, and long texts are counted in full. Null ids and duplicate rows
    are preserved, and identical rows are interchangeable. Other columns are not read. Empty input
    produces empty output.
    """
    sizes_df = materialize(
        _compute_document_sizes(
            docs, id_column, source_column, text_column, config
        ).drop("row")
    )
    columns = ["source", "size", "source_size", "target", "taken"]
    return _with_mix_plan(sizes_df, sizes_df, weights, config).select(
        col("id").alias(id_column), *columns
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig,
    *,
    whole_documents: bool = False,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows selected by :func:`plan_mix`, once per pass, with exactly the input columns.

    A partially selected document is truncated to the selected word count. With ``whole_documents``
    it is instead kept in full if at least half is selected, and dropped otherwise. Texts without
    words are dropped. The documents go through a single shuffle.
    """
    sized_df = _compute_document_sizes(
        docs, id_column, source_column, text_column, config
    )
    plan_df = _with_mix_plan(
        sized_df, materialize(sized_df.drop("row")), weights, config
    )
    size = col("size")
    taken = col("taken")
    word_limit_column = temp_column_name()
    num_passes = (F.round if whole_documents else ceil)(try_divide(taken, size)).cast(
        "int"
    )
    exploded_df = plan_df.select(
        "row", "size", "taken", posexplode(array_repeat(lit(0), num_passes))
    )
    if whole_documents:
        return exploded_df.select("row.*")
    remaining = taken - col("pos") * size
    mixed_df = exploded_df.select(
        "row.*", when(remaining < size, remaining).alias(word_limit_column)
    )
    prefix_pattern = format_string(f"^(?:{SPACE}*+{WORD}+){{%d}}+", word_limit_column)
    truncated_text = when(
        col(word_limit_column).isNotNull(), regexp_substr(text_column, prefix_pattern)
    )
    return mixed_df.withColumn(text_column, coalesce(truncated_text, text_column)).drop(
        word_limit_column
    )


def _source_key(source_column: str) -> Column:
    """Build a non-null source key so that joins and windows on it can share one partitioning."""
    return coalesce(concat(lit("="), col(source_column).cast("string")), lit("")).alias(
        "key"
    )


def _compute_document_sizes(
    docs: DataFrame,
    id_column: str,
    source_column: str,
    text_column: str,
    config: MixConfig,
) -> DataFrame:
    return docs.select(
        col(id_column).alias("id"),
        col(source_column).alias("source"),
        _source_key(source_column),
        word_count(text_column).alias("size"),
        xxhash64(lit(config.seed), id_column, text_column).alias("draw"),
        struct("*").alias("row"),
    )


def _with_mix_plan(
    docs: DataFrame, sizes_df: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Add the plan columns to ``docs``. ``sizes_df`` holds the same rows without their content."""
    spark = docs.sparkSession
    targets_df = materialize_stage(
        spark, lambda: _compute_source_targets(sizes_df, weights, config)
    )
    min_target = (
        targets_df.where(col("target") > 0).agg(F.min("target")).first()[0] or 0
    )
    block_size = max(
        min(config.block_size, int(min_target / _BLOCKS_IN_SMALLEST_TARGET)), 1
    )
    can_broadcast = fits_broadcast(targets_df)

    def assign_shards(df: DataFrame) -> DataFrame:
        joined_df = join_lookup(
            df, targets_df, ["key"], spread_by=["draw"], broadcast=can_broadcast
        )
        return joined_df.withColumn("shard", pmod("draw", "shards"))

    quotas_df = materialize_stage(
        spark,
        lambda: _compute_shard_quotas(assign_shards(sizes_df), targets_df, block_size),
    )
    size = col("size")
    shard_window = Window.partitionBy("key", "shard").orderBy("draw")
    word_offset = (
        F.sum(size).over(shard_window.rowsBetween(Window.unboundedPreceding, 0)) - size
    )
    sampled_words = least(
        greatest(col("seats") * block_size - word_offset, lit(0)), size
    )
    joined_df = assign_shards(docs).join(quotas_df, ["key", "shard"], "left")
    return joined_df.withColumn("taken", col("passes") * size + sampled_words)


def _compute_source_targets(
    sizes_df: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's size, target, full passes and shard count, under one ``mix`` id."""
    weights_by_source = weights.where((col("weight") > 0) & ~isnan("weight")).groupBy(
        _source_key("source")
    )
    source_size = col("source_size")
    sources_df = materialize(
        sizes_df.groupBy("key")
        .agg(F.sum("size").alias("source_size"), count("*").alias("rows"))
        .join(
            weights_by_source.agg(F.sum("weight").cast("double").alias("weight")),
            "key",
            "left",
        )
        .withColumns(
            {"weight": zeroifnull("weight"), "ceiling": source_size * config.max_passes}
        )
    )
    word_budget = config.budget * (sources_df.agg(F.sum(source_size)).first()[0] or 0)
    return allocate_capped_budget(sources_df, "key", word_budget).select(
        lit(0).alias("mix"),
        "key",
        "source_size",
        "target",
        floor(zeroifnull(try_divide("target", source_size))).alias("passes"),
        ceil((source_size + col("rows")) / config.shard_size).alias("shards"),
    )


def _compute_shard_quotas(
    sharded_df: DataFrame, targets_df: DataFrame, block_size: int
) -> DataFrame:
    """Compute ``seats``, the number of blocks to sample from each shard beyond the full passes."""
    remainder = greatest(col("target") - col("passes") * col("source_size"), lit(0.0))
    source_quotas_df = targets_df.select(
        "mix", "key", (remainder / block_size).alias("quota")
    )
    source_blocks_df = materialize(
        apportion_sainte_lague(source_quotas_df, "mix", ["key"]).select("key", "seats")
    )
    shard_sizes_df = sharded_df.groupBy("key", "shard", "source_size").agg(
        F.sum("size").alias("size")
    )
    can_broadcast = fits_broadcast(source_blocks_df)
    shard_sizes_df = join_lookup(
        shard_sizes_df,
        source_blocks_df,
        ["key"],
        spread_by=["shard"],
        broadcast=can_broadcast,
    )
    quota = col("seats") * zeroifnull(try_divide("size", "source_size"))
    shard_quotas_df = materialize(
        shard_sizes_df.select("key", "shard", quota.alias("quota"))
    )
    return apportion_sainte_lague(shard_quotas_df, "key", ["shard"]).drop("quota")
