"""Connected components using the two-phase large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in the longest path, and the number of edges never grows. Edges are salted so that
a high-degree node is spread across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from ledgerloom.operators.keys import join_on
from ledgerloom.operators.salting import filter_groups
from ledgerloom.sources.parquet import materialize


def with_connected_component(
    df: DataFrame, output_col: str, node_col: str, links_df: DataFrame
) -> DataFrame:
    """Add ``output_col``, the minimum node in the component of ``node_col`` (possibly itself).

    ``links_df`` must have two non-null node columns. Edge direction and duplicates are ignored.
    """
    src_col, dst_col = links_df.columns
    edges_df = links_df.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges_df = materialize(edges_df.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))
    roots_df = edges_df.select(
        col("high").alias(node_col), col("low").alias(output_col)
    )
    return join_on(df, roots_df, [node_col], "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    both_directions = stack(lit(2), "high", "low", "low", "high")
    return edges_df.select(both_directions.alias("node", "neighbour"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree one."""
    by_node = _symmetrize_edges(edges_df).groupBy("node")
    degrees_df = by_node.agg(
        count("*").alias("degree"), F.min("neighbour").alias("lowest")
    )
    return degrees_df.filter(
        (col("degree") > 1) & (col("lowest") < col("node"))
    ).isEmpty()


def _with_min_neighbour(
    edges_df: DataFrame, node_col: str, neighbour_col: str
) -> DataFrame:
    """Add ``lowest``, the minimum ``neighbour_col`` over all edges with the same ``node_col``."""
    return filter_groups(
        edges_df, [node_col], neighbour_col, lit(True), lowest=F.min(neighbour_col)
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Link each node's higher neighbours to the minimum of the node and its neighbours."""
    neighbours_df = _with_min_neighbour(
        _symmetrize_edges(edges_df), "node", "neighbour"
    )
    higher_df = neighbours_df.filter(col("neighbour") > col("node"))
    return higher_df.select(
        col("neighbour").alias("high"), least("lowest", "node").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node and its lower neighbours to its minimum neighbour."""
    neighbours_df = _with_min_neighbour(edges_df, "high", "low")
    relinked_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return neighbours_df.select(
        relinked_node.alias("high"), col("lowest").alias("low")
    ).distinct()
