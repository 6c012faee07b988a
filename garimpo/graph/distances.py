"""Shortest-path distance from each member of an economic group to its leader.

Stakes are sorted so that connected ones are close together, then partitioned into equal-sized blocks regardless of group.
Each block runs a local search from its known distances, and blocks exchange the distances of their shared boundary
nodes until convergence. A hub is distributed across several blocks, and a chain takes one iteration per block boundary
it crosses rather than one per edge.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garimpo.graph.blocks import shortest_paths
from garimpo.graph.components import hierarchical_components, build_star_edges
from garimpo.graph.groups import find_group_leaders
from garimpo.graph.stakes import filter_shared_stakes
from garimpo.plans.joins import skew_join
from garimpo.plans.ordering import ascending_order, add_row_numbers
from garimpo.plans.scratch import materialize, materialize_with_metrics

MAX_BLOCK_STAKES = 200_000

_LEADER_COLUMN = "leader_cnpj_basico"


def _search_within_blocks(
    edges: DataFrame, boundary_nodes: DataFrame, portals_only: bool
) -> DataFrame:
    """Compute the distance (``steps``) to the nodes of each ``block``, starting from its reached boundary nodes."""
    num_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        df.repartition(num_partitions, "block").groupBy("block")
        for df in (edges, boundary_nodes)
    )
    search = partial(shortest_paths, portals_only=portals_only)
    return left.cogroup(right).applyInArrow(
        search, "block long, node string, steps long"
    )


def _compute_boundary_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the final ``steps`` of each block's boundary nodes (portals): sources and nodes shared between blocks."""
    nodes = edges.select(
        "block", F.explode(F.array("src", "dst")).alias("node")
    ).distinct()
    block_counts = nodes.groupBy("node").agg(F.count("*").alias("blocks"))
    initial_distances = block_counts.join(
        sources.withColumn("steps", F.lit(0).cast("long")), "node", "left"
    )
    boundary_nodes = skew_join(
        nodes, initial_distances.filter("blocks > 1 OR steps = 0"), "node"
    ).withColumn("news", F.isnotnull("steps"))
    boundary_nodes, metrics = materialize_with_metrics(
        boundary_nodes, unsettled=F.count_if(F.col("blocks") > 1)
    )

    # Distances only decrease, so the loop terminates.
    while metrics["unsettled"]:
        active_blocks = boundary_nodes.filter("news").select("block").distinct()
        recomputed = _search_within_blocks(
            *(
                df.join(active_blocks, "block", "left_semi")
                for df in (edges, boundary_nodes)
            ),
            portals_only=True,
        )
        local_distances = materialize(recomputed).union(
            boundary_nodes.join(active_blocks, "block", "left_anti").select(
                *recomputed.columns
            )
        )
        with_best = skew_join(
            local_distances,
            local_distances.groupBy("node").agg(F.min("steps").alias("best")),
            "node",
        )
        is_updated = (~F.col("best").eqNullSafe(F.col("steps"))).alias("news")
        boundary_nodes = with_best.select(
            "block", "node", F.col("best").alias("steps"), is_updated
        )
        boundary_nodes, metrics = materialize_with_metrics(
            boundary_nodes, unsettled=F.count_if("news")
        )
    return boundary_nodes


def compute_leader_distances(
    stakes: DataFrame, companies: DataFrame, block_stakes: int = MAX_BLOCK_STAKES
) -> DataFrame:
    """Return each grouped company with its leader and the minimum number of shared-partner links to it (``hops``).

    ``block_stakes`` is the maximum number of stakes that a task holds at once. It does not affect the result.
    """
    shared_stakes = materialize(filter_shared_stakes(stakes).drop("reach"))
    hierarchy = hierarchical_components(
        build_star_edges(shared_stakes, "cnpj_basico", "partner"), block_stakes // 2
    )
    members = hierarchy.select(
        F.col("node").alias("cnpj_basico"),
        "nesting",
        F.col("nesting")[0].alias("component"),
    )
    leaders = materialize(
        find_group_leaders(members, companies).select("component", _LEADER_COLUMN)
    )

    def node_id(prefix: str, column: str):
        return F.concat(F.lit(prefix), column)

    ordered_stakes = add_row_numbers(
        skew_join(shared_stakes, members, "cnpj_basico"),
        ascending_order("nesting", "cnpj_basico", "partner"),
    ).rows
    block_id = F.floor((F.col("position") - 1) / block_stakes)
    edges = ordered_stakes.select(
        block_id, node_id("c", "cnpj_basico"), node_id("p", "partner")
    ).toDF("block", "src", "dst")
    boundary_nodes = _compute_boundary_distances(
        edges, leaders.select(node_id("c", _LEADER_COLUMN).alias("node"))
    )

    # The graph is bipartite, so one hop is two steps: company -> partner -> company.
    hops = (
        _search_within_blocks(edges, boundary_nodes, portals_only=False)
        .groupBy("node")
        .agg(F.floor(F.min("steps") / 2).alias("hops"))
    )
    member_hops = members.withColumn("node", node_id("c", "cnpj_basico")).join(
        hops, "node"
    )
    return skew_join(member_hops, leaders, "component").select(
        "cnpj_basico", _LEADER_COLUMN, "hops"
    )
