"""Connected components by iterative graph contraction.

Each pass assigns every node a pseudo-random priority and shuffles every edge to the partition of its
higher-priority endpoint. Each task labels the components of its local edges. A node that receives multiple labels
links those labels, and these links form the smaller graph for the next pass.

A node survives a pass only if it has the lowest priority in some other node's neighbourhood, so the graph is expected
to shrink by a constant factor per pass, regardless of topology (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020). Long chains therefore need few passes, and the edges of a hub are
distributed across several tasks.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garimpo.errors import ConvergenceError
from garimpo.graph.blocks import label_within_blocks
from garimpo.plans.joins import skew_join
from garimpo.plans.scratch import materialize, materialize_with_metrics

MAX_BLOCK_EDGES = 2_000_000
MAX_PASSES = 100

_SHARES_PER_BLOCK = 8


def _contract_edges(
    edges: DataFrame, seed: int, block_edges: int, edge_count: int | None
) -> DataFrame:
    """Run one contraction pass, returning each ``node`` with its sorted ``labels`` (at most one per block)."""
    priorities = {
        f"{endpoint}_ticket": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("src", "dst")
    }
    node_type = edges.schema["src"].dataType.simpleString()
    # Fuller blocks merge more nodes, so use no more partition keys than needed when the edge count is known.
    partition_key = (
        F.col("home")
        if edge_count is None
        else F.pmod("home", _SHARES_PER_BLOCK * edge_count // block_edges + 1)
    )
    return (
        edges.withColumns(priorities)
        .withColumn("home", F.greatest(*priorities))
        .withColumn("share", partition_key)
        .hint("rebalance", "share")
        # Sort deterministically so that a retried task produces the same blocks.
        .sortWithinPartitions("home", "src", "dst")
        .mapInArrow(
            partial(label_within_blocks, block_rows=block_edges),
            f"node {node_type}, label {node_type}",
        )
        .groupBy("node")
        .agg(F.sort_array(F.collect_set("label")).alias("labels"))
    )


def _resolve_labels(levels: list[DataFrame]) -> DataFrame:
    """Resolve each first-level label through the later levels, joining from the smallest level backwards."""
    *earlier_levels, last_level = levels
    resolved = last_level.select("node", F.array("label").alias("nesting"))
    for level in reversed(earlier_levels):
        relabelled = skew_join(level, resolved.toDF("label", "outer"), "label", "left")
        label_path = F.concat(F.coalesce("outer", F.array()), F.array("label"))
        resolved = relabelled.select("node", label_path.alias("nesting"))
    return materialize(resolved) if earlier_levels else resolved


def hierarchical_components(
    edges: DataFrame,
    block_edges: int = MAX_BLOCK_EDGES,
    max_passes: int = MAX_PASSES,
    edge_count: int | None = None,
) -> DataFrame:
    """Label each ``node`` of an undirected graph with its ``nesting``: the clusters it was merged into, largest first.

    The first entry is the node's connected component. Each cluster is identified by one of its nodes. Sorting by
    ``nesting`` keeps neighbours close together.

    Args:
        edges: Non-null columns ``src`` and ``dst``, both strings or both integers.
        block_edges: Approximate maximum number of edges that a task holds in memory at once.
        max_passes: Maximum number of contraction passes.
        edge_count: The number of edges, if known. Providing it can reduce the number of passes.

    Raises:
        ConvergenceError: If components are still merging after ``max_passes`` passes.
    """
    levels = []
    min_label = F.col("labels")[0]
    for seed in range(max_passes):
        contracted = _contract_edges(
            edges.select("src", "dst"), seed, block_edges, edge_count
        )
        labelled, metrics = materialize_with_metrics(
            contracted, ties=F.sum(F.size("labels") - 1)
        )
        levels.append(labelled.select("node", min_label.alias("label")))
        if not (edge_count := metrics["ties"]):
            return _resolve_labels(levels)
        edges = labelled.select(
            F.explode("labels").alias("src"), min_label.alias("dst")
        ).filter("src != dst")
    raise ConvergenceError(f"Components were still merging after {max_passes} passes.")


def connected_components(edges: DataFrame, **options: int) -> DataFrame:
    """Label each ``node`` of an undirected graph with its ``component``. Options go to ``hierarchical_components``."""
    return hierarchical_components(edges, **options).select(
        "node", F.col("nesting")[0].alias("component")
    )


def build_star_edges(
    memberships: DataFrame, member_col: str, link_col: str
) -> DataFrame:
    """Connect each member of a link to its smallest member, which gives the same connectivity as all pairs would."""
    centres = memberships.groupBy(link_col).agg(
        F.min(member_col).alias("dst"), F.count("*").alias("_members")
    )
    with_centres = skew_join(memberships, centres.filter("_members > 1"), link_col)
    return with_centres.select(F.col(member_col).alias("src"), "dst").filter(
        "src != dst"
    )


def find_linked_components(
    memberships: DataFrame, member_col: str, link_col: str
) -> DataFrame:
    """Return the ``component`` of each member that shares a link with another. Rows must be distinct and non-null."""
    return connected_components(
        build_star_edges(memberships, member_col, link_col)
    ).withColumnRenamed("node", member_col)
