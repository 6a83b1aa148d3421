"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in the path length, and no task ever materializes a node's adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from epiledger.operators.skew import salted_join
from epiledger.scratch import checkpoint_dataframe


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node in a two-column edge list.

    The root of a component is its smallest node.
    """
    src, dst = edges.columns
    edges = checkpoint_dataframe(
        edges.filter(col(src) != col(dst))
        .select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint_dataframe(
            _small_star(checkpoint_dataframe(_large_star(edges)))
        )
    return edges.toDF("node", "root")


def group_by_shared_link(links: DataFrame) -> DataFrame:
    """Group ``member`` values that are transitively connected by shared ``link`` values.

    Returns every member with its ``group``, identified by the smallest member, and the group's
    ``members`` and ``links`` counts. Null links do not connect members.
    """
    links = checkpoint_dataframe(links.select("member", "link").distinct())
    owners = links.dropna().groupBy("link").agg(F.min("member").alias("owner"))
    links_with_owner = salted_join(links, owners, ["link"], "left")
    roots = connected_components(links_with_owner.select("member", "owner")).toDF(
        "member", "root"
    )
    # Count each link only at its smallest member, so it is counted once per group.
    members = checkpoint_dataframe(
        links_with_owner.groupBy("member")
        .agg(count_if(col("member") == col("owner")).alias("links_owned"))
        .join(roots, "member", "left")
        .withColumn("group", coalesce("root", "member"))
    )
    group_sizes = members.groupBy("group").agg(
        count("*").alias("members"), F.sum("links_owned").alias("links")
    )
    return salted_join(members, group_sizes, ["group"]).select(
        "member", "group", "members", "links"
    )


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("high", "low")
    joined_df = salted_join(edges, min_neighbours, ["low"], "left")
    return joined_df.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return (
        salted_join(edges, _smallest_neighbours(edges), ["high"])
        .select(new_high.alias("high"), col("smallest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter((col("is_high") == 1) & (col("n") > 1)).isEmpty()
