"""Connected components by alternating large-star and small-star rounds (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from riskloom.llm.frames import join_lookup
from riskloom.sources.scratch import materialise, staged


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Return (`node`, `root`) for undirected edges (`a`, `b`).

    The root is the smallest node in a component and has no row of its own. Self-loops, duplicate
    edges and edges with a null endpoint are ignored.

    The edge count never grows, and even a path graph converges in a logarithmic number of rounds.
    Neighbours are reduced to their minimum before each shuffle and are never collected into a list.
    """
    edges_df = input_edges_df.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    while True:
        edges_df = staged(edges_df.distinct())
        internal_nodes_df = materialise(_find_internal_nodes(edges_df))
        if internal_nodes_df.count() == 0:
            return edges_df.toDF("node", "root")
        edges_df = _small_star(_large_star(edges_df, internal_nodes_df))


def _find_internal_nodes(edges_df: DataFrame) -> DataFrame:
    """Return nodes that are neither the root nor a leaf of a star, with their smallest neighbour."""
    endpoints_df = edges_df.selectExpr("explode(array(high, low)) AS node", "low")
    nodes_df = endpoints_df.groupBy("node").agg(
        F.min("low").alias("smallest"), count("*").alias("degree")
    )
    return nodes_df.filter("smallest < node AND degree > 1").drop("degree")


def _large_star(edges_df: DataFrame, internal_nodes_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    joined_df = join_lookup(edges_df, internal_nodes_df, {"node": col("low")})
    return joined_df.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours_df = edges_df.groupBy("high").agg(F.min("low").alias("smallest"))
    joined_df = join_lookup(edges_df, min_neighbours_df, "high")
    return joined_df.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    )
