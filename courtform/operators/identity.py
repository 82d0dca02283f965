"""Identity resolution: group player ids that are linked by shared names.

The groups are connected components, found by alternating large-star and small-star steps (Kiveris
et al., "Connected Components in MapReduce and Beyond", 2014). Long chains converge in a logarithmic
number of iterations, and no step generates all pairs of ids that share a name.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    posexplode,
)

from courtform.operators.joins import join_lookup
from courtform.storage.scratch import IterationCheckpoint, materialize


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that vertex's smallest lower neighbour, if it has one."""
    parents = _min_neighbours(edges).withColumnRenamed("high", "low")
    return join_lookup(edges, parents, "low").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and all its lower neighbours to the minimum id among them."""
    return (
        join_lookup(edges, _min_neighbours(edges), "high")
        .selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every vertex with a lower neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "id"))
    return (
        endpoints.groupBy("id")
        .agg(expr("max(is_high) = 1 AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root id to its component's minimum id. Input edges must have ``high`` greater than ``low``."""
    checkpoint = IterationCheckpoint(edges.sparkSession)
    edges = checkpoint.save(edges.distinct())
    while not _has_converged(edges):
        edges = checkpoint.save(_small_star(_large_star(edges)))
    return edges


def identity_groups(directory: DataFrame) -> DataFrame:
    """Given distinct (id, name) pairs, return each id with its group's minimum id, id count and name count."""
    pairs = materialize(directory)
    min_id_by_name = (
        pairs.dropna()
        .groupBy("player_name")
        .agg(F.min("player_id").alias("first_holder"))
    )
    pairs_with_min_id = join_lookup(pairs, min_id_by_name, "player_name")
    edges = pairs_with_min_id.filter("player_id > first_holder").selectExpr(
        "player_id AS high", "first_holder AS low"
    )
    roots = connected_components(edges).toDF("player_id", "root")

    # Count each name only at its minimum id, so it is counted once per group.
    name_counts = pairs_with_min_id.groupBy("player_id").agg(
        count_if(col("player_id") == col("first_holder")).alias("names")
    )
    members = name_counts.join(roots, "player_id", "left").withColumn(
        "group_id", coalesce("root", "player_id")
    )
    group_sizes = members.groupBy("group_id").agg(
        count("*").alias("group_players"), F.sum("names").alias("group_names")
    )
    return join_lookup(members, group_sizes, "group_id").select(
        "player_id", "group_id", "group_players", "group_names"
    )
