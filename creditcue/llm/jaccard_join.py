"""An exact self-join of documents on the Jaccard index of their word shingles.

1. :mod:`~creditcue.llm.shingle_sets` prunes sets that cannot have a match. Identical sets are
   deduplicated to one representative.
2. Sets are assigned to *buckets*, keyed by size band and leader: the smallest id indexed under one
   of the set's probes in that band. Near-duplicates have the same leader for almost all their
   probes, so each set is shuffled a few times rather than once per probe.
3. Buckets are split into *tiles* of bounded weight. In each tile, :mod:`~creditcue.llm.bitmap_tiles`
   bounds the overlaps using bit counts and intersects only the remaining candidate pairs.
4. In multi-tile buckets, sets outside the largest group are then compared with the whole bucket.
   A large near-duplicate cluster is already one group by then and adds no further cost. The work is
   quadratic only in sets that share rare shingles but remain unlinked, and is distributed across
   bounded tiles.

:func:`find_similarity_groups` uses these steps to find connected components.
:func:`find_similar_pairs` lists and counts the individual links, so it considers every pair in a
bucket in steps 3 and 4.
"""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from creditcue.llm.batches import to_utf8_bytes, temp_column_name
from creditcue.llm.bitmap_tiles import find_tile_edges, find_tile_pairs
from creditcue.llm.components import connected_components
from creditcue.llm.shingle_sets import Similarity, build_shingle_sets
from creditcue.operators.joins import find_hot_keys, fits_broadcast, join_lookup
from creditcue.sources.scratch import materialize, materialize_stage

_SET_KEYS = ["id", "digest"]
_BUCKET_KEYS = ["leader", "band"]
# Fixed weight added to each set's shingle count, to limit the number of small sets per tile.
_SET_OVERHEAD = 256
# Approximate number of sets replicated to every tile of a bucket to connect groups across tiles.
_BRIDGES = 16


def find_similarity_groups(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 8 << 20,
    tile_weight: int = 1 << 19,
) -> DataFrame:
    """Group similar documents and return each row's integer id, ``n_shingles`` and ``component_id``.

    A document's set holds its distinct ``width``-word shingles, with A-Z lowercased; a shorter text
    is a single shingle. Documents are linked if their sets have a Jaccard index of at least
    ``threshold``, and ``component_id`` is the smallest id in the connected component. The result is
    exact apart from 64-bit shingle hash collisions. ``block_bytes`` (text bytes) and ``tile_weight``
    (shingles) control how much a task processes at a time and do not affect the result.

    Null and blank texts have no shingles or links, and long texts are not truncated. Rows with a
    null id have no links and a null component. Rows with duplicate ids are all returned and share
    their links. Other columns are not read, and empty input produces empty output.
    """
    similarity = Similarity.of(width, threshold)
    texts = _select_texts(docs, id_column, text_column)

    def build_groups() -> DataFrame:
        sets = materialize(build_shingle_sets(texts, similarity, block_bytes))
        grouped = _with_groups(
            sets.select("id", "size"), _find_components(sets, similarity, tile_weight)
        )
        return grouped.select("id", "size", "group").toDF(
            id_column, "n_shingles", "component_id"
        )

    return materialize_stage(docs.sparkSession, build_groups)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **join_options,
) -> DataFrame:
    """Keep the document with the smallest id in each group from :func:`find_similarity_groups`.

    All columns are preserved. Among rows with the same id, the one whose text sorts first is kept.
    Rows with a null id are always kept, as are blank texts with unique ids.
    """
    groups = find_similarity_groups(
        docs, id_column=id_column, text_column=text_column, **join_options
    )
    duplicates = materialize(
        groups.where(col(id_column).isNotNull())
        .groupBy(col(id_column).alias("id"), "component_id")
        .count()
        .withColumn("stays", col("id") == col("component_id"))
        .where(~col("stays") | (col("count") > 1))
        .select("id", "stays")
    )
    tied_ids = duplicates.where("stays")
    maybe_broadcast = broadcast if fits_broadcast(duplicates) else lambda df: df
    unique_docs = docs.join(
        maybe_broadcast(duplicates), docs[id_column] == duplicates["id"], "left_anti"
    )
    if tied_ids.isEmpty():
        return unique_docs
    rank_column = temp_column_name()
    tied_docs = docs.join(
        maybe_broadcast(tied_ids), docs[id_column] == tied_ids["id"], "left_semi"
    )
    window = Window.partitionBy(id_column).orderBy(text_column, to_json(struct("*")))
    ranked = tied_docs.withColumn(rank_column, row_number().over(window))
    return unique_docs.union(ranked.where(col(rank_column) == 1).drop(rank_column))


class SimilarPairs(NamedTuple):
    """The result of a similarity self-join.

    Documents with identical sets form an equivalence class, identified by its smallest id.
    ``pairs`` has one row per pair of similar classes: ``left_id``, ``right_id`` (at least
    ``left_id``) and their ``jaccard`` index. ``members`` has one row per document: its id,
    ``n_shingles``, ``class_id`` and ``n_links``, the number of other rows similar to it.
    """

    pairs: DataFrame
    members: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 8 << 20,
    tile_weight: int = 1 << 19,
) -> SimilarPairs:
    """Find all similar pairs. See :func:`find_similarity_groups` for the arguments.

    Exact duplicates are never expanded into pairs. Near-duplicates are, so the cost of a cluster is
    proportional to its number of links; that work is distributed across bounded tiles.

    A null or blank text forms its own class with no links, and a row with a null id has a null
    class and no links. Long texts are not truncated, and the threshold is inclusive. Rows with
    duplicate ids count as separate documents. Other columns are not read, and empty input produces
    empty output.
    """
    similarity = Similarity.of(width, threshold)
    texts = _select_texts(docs, id_column, text_column)
    spark = docs.sparkSession
    sets = materialize(build_shingle_sets(texts, similarity, block_bytes))
    set_pairs = materialize_stage(
        spark, lambda: _find_similar_set_pairs(sets, similarity, tile_weight)
    )
    classes = materialize(
        sets.where(col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("id").alias("class_id"), count("*").alias("copies"))
    )
    partners = classes.toDF("partner", "partner_id", "partner_copies")
    class_pairs = join_lookup(set_pairs, classes, ["digest"], spread_by=["partner"])
    hot_keys = find_hot_keys(set_pairs, ["partner"])
    class_pairs = join_lookup(
        class_pairs, partners, ["partner"], spread_by=["digest"], hot=hot_keys
    )
    endpoint_columns = ("class_id", "partner_id")
    pairs = class_pairs.select(
        least(*endpoint_columns), greatest(*endpoint_columns), "jaccard"
    )

    partial_counts = (
        classes.select("digest", "class_id", (col("copies") - 1).alias("n_links"))
        .union(class_pairs.select("digest", "class_id", "partner_copies"))
        .union(class_pairs.select("partner", "partner_id", "copies"))
    )
    link_counts = partial_counts.groupBy("digest", "class_id").agg(
        F.sum("n_links").alias("n_links")
    )
    doc_digests = sets.select("id", "size", "digest")
    members = join_lookup(
        doc_digests, link_counts, ["digest"], spread_by=["id"]
    ).select("id", "size", coalesce("class_id", "id"), zeroifnull("n_links"))
    return SimilarPairs(
        pairs.toDF("left_id", "right_id", "jaccard"),
        members.toDF(id_column, "n_shingles", "class_id", "n_links"),
    )


def _select_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(col(id_column).cast("bigint"), to_utf8_bytes(text_column)).toDF(
        "id", "text"
    )


def _get_block_representatives(sets: DataFrame) -> DataFrame:
    """Return each set's first row per block, with the set's global minimum id as ``copy_of``."""
    # Each digest appears at most once per block here, regardless of the number of duplicates.
    min_id = F.min("id").over(Window.partitionBy("digest"))
    representatives = sets.where(col("indexed").isNotNull()).drop("shingles")
    return materialize(representatives.withColumn("copy_of", min_id))


def _with_shingles(members: DataFrame, sets: DataFrame) -> DataFrame:
    return members.join(sets.select(*_SET_KEYS, "shingles").dropna(), _SET_KEYS)


def _find_similar_set_pairs(
    sets: DataFrame, similarity: Similarity, tile_weight: int
) -> DataFrame:
    """Return each pair of similar, non-identical sets as ``digest``, ``partner`` and ``jaccard``."""

    def find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from find_tile_pairs(pa.Table.from_batches(batches), similarity)

    members = materialize(_assign_buckets(_get_block_representatives(sets), similarity))
    buckets = members.groupBy(_BUCKET_KEYS).agg(
        ceil(_total_weight() / tile_weight).alias("parts")
    )
    members = _with_bucket_stats(members, materialize(buckets.where(col("parts") > 1)))
    n_parts = coalesce("parts", lit(1))
    other_part = col("other")
    part = pmod(xxhash64("digest"), n_parts)
    tile_columns = {
        "low": least(part, other_part),
        "high": greatest(part, other_part),
        "side": part - other_part,
    }
    return (
        _with_shingles(members, sets)
        .withColumn("other", explode(sequence(lit(0), n_parts - 1)))
        .withColumns(tile_columns)
        .groupBy(*_BUCKET_KEYS, "low", "high")
        .applyInArrow(find_pairs, "digest binary, partner binary, jaccard double")
        .distinct()
    )


def _find_components(
    sets: DataFrame, similarity: Similarity, tile_weight: int
) -> DataFrame:
    """Return the connected components of the similarity graph over ``sets``."""
    representatives = _get_block_representatives(sets)
    duplicate_edges = sets.select("id", "copy_of").union(
        representatives.select("id", "copy_of")
    )
    duplicate_edges = duplicate_edges.where(col("id") != col("copy_of")).toDF(
        "node", "parent"
    )

    def find_edges(members: DataFrame, tile_ids: Column) -> DataFrame:
        tiled_sets = _with_shingles(members, sets).select(
            *_BUCKET_KEYS, explode(tile_ids).alias("tile"), "group", "shingles"
        )
        return tiled_sets.groupBy(*_BUCKET_KEYS, "tile").applyInArrow(
            lambda tile: find_tile_edges(tile, similarity), "node bigint, parent bigint"
        )

    members = materialize(_assign_buckets(representatives, similarity))
    buckets = members.groupBy(_BUCKET_KEYS).agg(
        count("*").alias("sets"), ceil(_total_weight() / tile_weight).alias("tiles")
    )
    large_buckets = materialize(buckets.where(col("tiles") > 1))
    members = _with_bucket_stats(members, large_buckets)
    edges = find_edges(members.withColumn("group", col("id")), _assign_single_tiles())
    components = connected_components(duplicate_edges.union(edges))
    if large_buckets.isEmpty():
        return components

    large_bucket_members = members.where(col("tiles") > 1).select(
        *_BUCKET_KEYS, *_SET_KEYS, "size"
    )
    large_bucket_members = materialize(_with_groups(large_bucket_members, components))
    split_plan = materialize(_plan_bucket_splits(large_bucket_members, tile_weight))
    edges = find_edges(
        _with_bucket_stats(large_bucket_members, split_plan), _assign_pair_tiles()
    )
    return connected_components(components.union(edges))


def _assign_buckets(representatives: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign distinct sets to buckets. Similar sets share a bucket in the smaller set's band."""
    distinct_sets = representatives.where(col("id") == col("copy_of"))
    numerator, denominator = similarity.threshold.as_integer_ratio()
    size_band = length(F.bin("size"))
    min_band = length(
        F.bin(expr(f"(size * {numerator} + {denominator - 1}) div {denominator}"))
    )
    probes = distinct_sets.select(
        *_SET_KEYS, "size", "indexed", posexplode("probes").alias("place", "probe")
    ).withColumn("band", explode(sequence(min_band, size_band)))
    is_indexed = (col("place") < col("indexed")) & (col("band") == size_band)
    leaders = (
        probes.groupBy("probe", "band")
        .agg(
            F.min(when(is_indexed, col("id"))).alias("leader"), count("*").alias("sets")
        )
        .where(col("sets") > 1)
    )
    joined = join_lookup(probes, leaders, ["probe", "band"], spread_by=_SET_KEYS)
    return (
        joined.where(col("leader").isNotNull())
        .select(*_BUCKET_KEYS, *_SET_KEYS, "size")
        .distinct()
    )


def _with_groups(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "id"), "id", "left")
    return joined.withColumn("group", coalesce("parent", "id")).drop("parent")


def _with_bucket_stats(members: DataFrame, stats: DataFrame) -> DataFrame:
    return join_lookup(
        members,
        stats,
        _BUCKET_KEYS,
        spread_by=_SET_KEYS,
        broadcast=fits_broadcast(stats),
    )


def _total_weight() -> Column:
    return F.sum(col("size") + _SET_OVERHEAD)


def _assign_single_tiles() -> Column:
    """Assign each set to one tile in its bucket, replicating bridge sets to every tile."""
    n_tiles = coalesce("tiles", lit(1))
    is_bridge = pmod(xxhash64("digest", "leader"), "sets") < _BRIDGES
    single_tile = array(pmod(xxhash64("digest"), n_tiles))
    return when(is_bridge, sequence(lit(0), n_tiles - 1)).otherwise(single_tile)


def _plan_bucket_splits(members: DataFrame, tile_weight: int) -> DataFrame:
    """Return each bucket's largest group by weight (``core``) and its core and non-core part counts."""
    weights = members.groupBy(*_BUCKET_KEYS, "group").agg(
        _total_weight().alias("weight")
    )
    return weights.groupBy(_BUCKET_KEYS).agg(
        F.max(struct("weight", "group"))["group"].alias("core"),
        ceil(F.max("weight") / tile_weight).alias("core_parts"),
        ceil((F.sum("weight") - F.max("weight")) / tile_weight).alias("rest_parts"),
    )


def _assign_pair_tiles() -> Column:
    """Assign a tile to each pair of parts in a bucket, skipping pairs where both are in the core."""
    n_rest_parts = col("rest_parts")
    n_parts = col("rest_parts") + col("core_parts")
    in_core = col("group") == col("core")
    set_hash = xxhash64("digest")
    part = when(in_core, n_rest_parts + pmod(set_hash, "core_parts")).otherwise(
        pmod(set_hash, n_rest_parts)
    )
    other_parts = sequence(lit(0), when(in_core, n_rest_parts).otherwise(n_parts) - 1)
    tile_ids = transform(
        other_parts, lambda other: least(part, other) * n_parts + greatest(part, other)
    )
    return when(n_rest_parts > 0, tile_ids)
