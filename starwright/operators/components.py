"""Connected components by randomised contraction (based on Bögeholz, Brand and Todor, ICDE 2020).

Each iteration ranks the nodes by a new hash, merges every node into a nearby low-ranked node, and
relabels the edges. This removes a constant fraction of the nodes regardless of topology, so even a long
chain takes a logarithmic number of iterations, each on a smaller table than the last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.sizing import materialize_for_reuse
from starwright.operators.skew import join_lookup_tables
from starwright.sources.scratch import Scratch, materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with its ``component`` (minimum node) and component ``size``."""
    with Scratch(edges_df.sparkSession) as scratch:
        edges_df = scratch.materialize(edges_df.select("a", "b"))
        mapping_dfs = []
        while not mapping_dfs or not edges_df.isEmpty():
            mapping_dfs.append(
                scratch.materialize(
                    _find_merge_targets(edges_df, step=len(mapping_dfs))
                )
            )
            edges_df = scratch.materialize(_contract_edges(edges_df, mapping_dfs[-1]))
        labels_df = mapping_dfs.pop()
        for mapping_df in reversed(mapping_dfs):
            labels_df = _with_next_target(mapping_df, labels_df).select(
                "node", F.coalesce("next", "target").alias("target")
            )
        labels_df = materialize(labels_df)
    components_df = labels_df.groupBy("target").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_lookup_tables(
        labels_df, {"target": materialize_for_reuse(components_df)}, spread_by=["node"]
    ).select("node", "component", "size")


def _find_merge_targets(edges_df: DataFrame, step: int) -> DataFrame:
    """Find each node's ``target``: its lowest-ranked neighbour or that neighbour's own, whichever ranks lower.

    Looking two hops ahead contracts a star graph of any size in one iteration.
    """

    def hash_rank(node_col: str) -> Column:
        return F.xxhash64(F.lit(f"step {step}"), node_col)

    adjacency_df = edges_df.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    min_neighbours_df = materialize_for_reuse(
        adjacency_df.groupBy("node").agg(
            F.min_by("neighbour", hash_rank("neighbour")).alias("target")
        )
    )
    merge_target = F.when(
        hash_rank("next") < hash_rank("target"), F.col("next")
    ).otherwise(F.col("target"))
    return _with_next_target(min_neighbours_df, min_neighbours_df).select(
        "node", merge_target.alias("target")
    )


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    relabelled_df = join_lookup_tables(
        edges_df,
        {endpoint: mapping_df.toDF(endpoint, f"new_{endpoint}") for endpoint in "ab"},
        spread_by=["a", "b"],
    )
    loop_free_df = relabelled_df.filter(F.col("new_a") != F.col("new_b"))
    return loop_free_df.select(
        F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")
    ).distinct()


def _with_next_target(nodes_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Add a ``next`` column by looking up each node's target in ``mapping_df``."""
    return join_lookup_tables(
        nodes_df, {"target": mapping_df.toDF("target", "next")}, spread_by=["node"]
    )
