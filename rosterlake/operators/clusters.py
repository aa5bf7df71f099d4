"""Clustering of ids that are connected through shared values.

Connected components are found by alternating large-star and small-star steps (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014). The edge count never grows, long chains converge
in few iterations, and every step is a pre-aggregated minimum followed by a salted join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    when,
)

from rosterlake.functions.columns import all_not_null
from rosterlake.operators.skew import salted_join
from rosterlake.session import materialize


def cluster_by_shared_values(
    df: DataFrame, id_col: str, values: Sequence[str]
) -> DataFrame:
    """Return each non-null id with its ``cluster_id`` (the component's smallest id) and ``cluster_size``.

    Ids are connected if they have rows that are equal and non-null in all ``values`` columns. Each id
    gets an edge only to the smallest id that shares its values, rather than to all of them.
    """
    id_values = materialize(
        df.where(col(id_col).isNotNull()).select(id_col, *values).distinct()
    )
    non_null = id_values.where(all_not_null(values))
    value_groups = non_null.groupBy(*values).agg(
        F.min(id_col).alias("low"), count("*").alias("_ids")
    )
    edges = salted_join(non_null, value_groups.where("_ids > 1"), values).select(
        col(id_col).alias("high"), "low"
    )
    stars = contract_to_stars(edges.where("high != low"))

    sizes = stars.groupBy("low").agg((count("*") + 1).alias("_size"))
    members = salted_join(stars, sizes, ["low"]).unionByName(
        sizes.withColumn("high", col("low"))
    )
    return (
        id_values.select(id_col)
        .distinct()
        .join(members.withColumnRenamed("high", id_col), id_col, "left")
        .select(
            id_col,
            coalesce("low", id_col).alias("cluster_id"),
            coalesce("_size", lit(1)).alias("cluster_size"),
        )
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Reduce edges from ``high`` to a smaller ``low`` to one per id, pointing to its component's smallest id."""
    while True:
        edges = materialize(edges.distinct())
        edge_count, unconverged_count = _count_edges_and_unconverged(edges)
        if not unconverged_count:
            return edges
        edges = _small_star(_large_star(edges, edge_count), edge_count)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that id's smallest neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = salted_join(edges, min_neighbours, ["low"], "left", max_rows=edge_count)
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each id and all its smaller neighbours to the smallest of them."""
    joined = salted_join(edges, _min_neighbours(edges), ["high"], max_rows=edge_count)
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low"))


def _count_edges_and_unconverged(edges: DataFrame) -> tuple[int, int]:
    """Return the number of edges and the number of ids that are neither a star's centre nor a leaf."""
    endpoints = edges.select(posexplode(array("high", "low")))
    degrees = endpoints.groupBy("col").agg(
        count_if(col("pos") == 0).alias("outgoing"), count("*").alias("degree")
    )
    is_unconverged = (col("outgoing") > 0) & (col("degree") > 1)
    return tuple(degrees.agg(F.sum("outgoing"), count_if(is_unconverged)).first())
