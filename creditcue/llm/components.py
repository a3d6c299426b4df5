"""Distributed connected components using iterative aggregations and joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from creditcue.operators.joins import find_hot_keys, join_lookup
from creditcue.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its component's root (the smallest node) as ``parent``.

    ``edges`` must point from a ``node`` to a smaller ``parent``. In each iteration, a node selects
    its smallest parent, links its other parents to that one, and jumps to its grandparent, halving
    path lengths. Every iteration is materialized, so losing an executor costs at most one.
    """
    edges = materialize(edges.select("node", "parent").distinct())
    while True:
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
        relinked_edges = (
            edges.join(min_parents, "node")
            .where(col("parent") != col("smallest"))
            .select(col("parent").alias("node"), col("smallest").alias("parent"))
            .distinct()
            .withColumn("changed", lit(True))
        )
        shortcut_edges = join_lookup(
            min_parents.toDF("node", "parent"),
            min_parents.toDF("parent", "grandparent"),
            ["parent"],
            spread_by=["node"],
            hot=find_hot_keys(edges, ["parent"]),
        ).select(
            "node",
            coalesce("grandparent", "parent").alias("parent"),
            col("grandparent").isNotNull().alias("changed"),
        )
        next_edges = materialize(shortcut_edges.unionByName(relinked_edges))
        edges = next_edges.drop("changed")
        if next_edges.where("changed").isEmpty():
            return edges
