"""Centrality of partners and companies in the ownership graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garimpo.plans.joins import skew_join
from garimpo.plans.scratch import materialize

ITERATIONS = 20
DAMPING = 0.85
SHARD_EDGES = 10_000

_CHECKPOINT_INTERVAL = 5


def _node_columns(kind: str, id_col: str) -> list[Column]:
    return [F.lit(kind).alias("node_kind"), F.col(id_col).alias("node_id")]


def _index_nodes(stakes: DataFrame) -> DataFrame:
    """Return each node with its degree and a numeric surrogate key, ``node``, which is cheaper to shuffle than its id."""
    endpoints = stakes.select(*_node_columns("company", "cnpj_basico")).unionByName(
        stakes.select(*_node_columns("partner", "partner"))
    )
    nodes = endpoints.groupBy("node_kind", "node_id").agg(F.count("*").alias("degree"))
    return materialize(nodes.withColumn("node", F.monotonically_increasing_id()))


def _build_salted_edges(
    stakes: DataFrame, nodes: DataFrame, shard_edges: int
) -> DataFrame:
    """Build edges in both directions per stake, salting a hub's outgoing edges into shards of about ``shard_edges``."""
    for kind, id_col in (("company", "cnpj_basico"), ("partner", "partner")):
        endpoints = nodes.filter(F.col("node_kind") == kind).select(
            "node_id", F.struct("node", "degree")
        )
        stakes = skew_join(stakes, endpoints.toDF(id_col, f"{kind}_end"), id_col)

    def build_edge(source: Column, target: Column) -> Column:
        shard = F.pmod(
            F.xxhash64(target["node"]), F.ceil(source["degree"] / shard_edges)
        )
        return F.struct(
            source["node"].alias("source"),
            shard.alias("shard"),
            target["node"].alias("node"),
            target["degree"].alias("degree"),
        )

    company = F.col("company_end")
    partner = F.col("partner_end")
    return materialize(
        stakes.select(
            F.inline(
                F.array(build_edge(company, partner), build_edge(partner, company))
            )
        )
    )


def compute_pagerank(
    stakes: DataFrame, iterations: int = ITERATIONS, shard_edges: int = SHARD_EDGES
) -> DataFrame:
    """Compute the PageRank of every ``company`` and ``partner`` node, scaled so that ranks sum to the number of nodes.

    All ranks start at 1. Each iteration sets a node's rank to ``1 - DAMPING`` plus ``DAMPING`` times the sum of its
    neighbours' contributions, where each neighbour contributes its rank divided by its degree.
    """
    stakes = materialize(stakes)
    nodes = _index_nodes(stakes)
    edges = _build_salted_edges(stakes, nodes, shard_edges)

    exploded_shards = F.explode(
        F.sequence(F.lit(0), F.ceil(F.col("degree") / shard_edges) - 1)
    ).alias("shard")
    contribution_cols = [
        F.col("node").alias("source"),
        (F.col("influence") / F.col("degree")).alias("share"),
        exploded_shards,
    ]
    updated_rank = (1 - DAMPING + DAMPING * F.sum("share")).alias("influence")

    ranks = nodes.select("node", "degree", F.lit(1.0).alias("influence"))
    for iteration in range(1, iterations + 1):
        contributions = ranks.select(*contribution_cols)
        ranks = (
            edges.join(contributions, ["source", "shard"])
            .groupBy("node", "degree")
            .agg(updated_rank)
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            ranks = materialize(ranks)
    return nodes.join(ranks.drop("degree"), "node").drop("node")
