"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.skew import LookupTable
from tillbook.session import truncate_lineage, materialize_to_parquet

# Reuse each seed: a star graph retains half its leaves with each new seed, but fully contracts if the seed repeats.
_PASSES_PER_SEED = 4


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component` (identified by its smallest node) and `component_size`.

    `edges` connect nodes `a` and `b`. Each pass merges every node into its neighbour with the lowest
    hash, which shrinks the graph by a constant factor, so even long chains converge in few passes.
    """
    active_edges = materialize_to_parquet(edges.selectExpr("a", "b").filter("a != b"))
    members = nodes.selectExpr("node AS member", "node")
    for iteration in count():
        if active_edges.isEmpty():
            break
        representatives = LookupTable(
            _find_representatives(active_edges, iteration // _PASSES_PER_SEED), ["node"]
        )
        members = representatives.join_to(members, "left").selectExpr(
            "member", "coalesce(leader, node) AS node"
        )
        a_relabelled = representatives.join_to(
            active_edges.selectExpr("a AS node", "b")
        ).selectExpr("leader AS a", "b AS node")
        contracted = representatives.join_to(a_relabelled).filter("a != leader")
        active_edges = materialize_to_parquet(
            contracted.selectExpr(
                "least(a, leader) AS a", "greatest(a, leader) AS b"
            ).distinct()
        )

    members = truncate_lineage(members)
    components = members.groupBy("node").agg(
        F.min("member").alias("component"), F.count("*").alias("component_size")
    )
    return (
        LookupTable(components, ["node"])
        .join_to(members)
        .selectExpr("member AS node", "component", "component_size")
    )


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = f"least(struct(xxhash64(a, {seed}) AS hash, a AS id), struct(xxhash64(b, {seed}) AS hash, b AS id))"
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_endpoint} AS lower_end"
    )
    return endpoints.groupBy("node").agg(F.expr("min(lower_end).id AS leader"))
