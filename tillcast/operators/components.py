"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillcast.operators.evaluation import pinned
from tillcast.operators.joins import join_without_broadcast


def with_connected_components(
    df: DataFrame, node_col: str, edges_df: DataFrame
) -> DataFrame:
    """Add a `component` column identifying each node's connected component in the graph `edges_df` (`a`, `b`).

    Each iteration merges every node into the minimum of itself and its neighbours. Odd iterations order nodes
    by a reseeded hash, which shrinks any graph by a constant factor, so even a long chain converges in a
    logarithmic number of iterations. Even iterations use the natural order, which quickly collapses star graphs.
    """
    labelled_df = df.withColumn("component", col(node_col))
    edges_df = _normalize_edges(edges_df)
    iteration = 0
    while not edges_df.isEmpty():
        min_endpoint = least(
            _merge_priority("a", iteration), _merge_priority("b", iteration)
        )
        endpoints_df = edges_df.select(
            explode(array("a", "b")).alias("component"), min_endpoint.alias("first")
        )
        mapping_df = pinned(
            endpoints_df.groupBy("component").agg(
                F.min("first")["node"].alias("merged")
            )
        )
        edges_df = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges_df, "a", mapping_df), "b", mapping_df)
        )
        labelled_df = _relabel_nodes(labelled_df, "component", mapping_df)
        iteration = iteration + 1
    return labelled_df


def _merge_priority(node_col: str, iteration: int) -> Column:
    priority = xxhash64(lit(iteration), node_col) if iteration % 2 else lit(0)
    return struct(priority.alias("turn"), col(node_col).alias("node"))


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    non_loops_df = edges_df.filter(col("a") != col("b"))
    return pinned(
        non_loops_df.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )


def _relabel_nodes(df: DataFrame, node_col: str, mapping_df: DataFrame) -> DataFrame:
    joined_df = join_without_broadcast(
        df, mapping_df.withColumnRenamed("component", node_col), node_col, "left"
    )
    return joined_df.withColumn(node_col, coalesce("merged", node_col)).drop("merged")
