"""Direct and indirect ownership through chains of corporate partners."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garimpo.functions.registry import corporate_partner_root
from garimpo.graph.components import connected_components
from garimpo.plans.joins import skew_join
from garimpo.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_OWNERSHIP_KEY = ["cnpj_basico", "owner_root"]
_SINGLE_HOP_ITERATIONS = 4


def find_direct_owners(raw_partners: DataFrame) -> DataFrame:
    """Return each company's corporate partners (``owner_root``), flagging those with no corporate owner as ``is_top``."""
    owners = (
        raw_partners.select("cnpj_basico", corporate_partner_root().alias("owner_root"))
        .filter("cnpj_basico != owner_root")
        .distinct()
    )
    owned_companies = (
        owners.select(F.col("cnpj_basico").alias("owner_root"))
        .distinct()
        .withColumn("is_top", F.lit(False))
    )
    return (
        skew_join(owners, owned_companies, "owner_root", "left")
        .fillna(True, "is_top")
        .select(*_OWNERSHIP_KEY, "is_top")
    )


def find_reachable_owners(owners: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the ``cnpj_basico`` of every intermediate owner that may be reachable from the given companies.

    Most chains are short, so the first few hops use breadth-first search. After that, the whole connected component of
    each frontier node is included, ignoring edge direction, because that takes few passes regardless of chain depth.
    """
    intermediate_edges = owners.filter("NOT is_top").select(*_OWNERSHIP_KEY)
    frontier = companies.select("cnpj_basico").distinct()
    visited = intermediate_edges.select("cnpj_basico").limit(0)
    for _ in range(_SINGLE_HOP_ITERATIONS):
        parents = skew_join(
            intermediate_edges, frontier, "cnpj_basico", "left_semi"
        ).selectExpr("owner_root AS cnpj_basico")
        frontier, frontier_size = materialize_with_count(
            parents.distinct().join(visited, "cnpj_basico", "left_anti")
        )
        if not frontier_size:
            return visited
        expanded = visited
        visited = visited.union(frontier)
    remaining_edges = intermediate_edges.toDF("src", "dst")
    for endpoint in remaining_edges.columns:
        remaining_edges = skew_join(
            remaining_edges, expanded.toDF(endpoint), endpoint, "left_anti"
        )
    nodes = connected_components(remaining_edges).withColumnRenamed(
        "node", "cnpj_basico"
    )
    frontier_components = (
        nodes.join(frontier, "cnpj_basico").select("component").distinct()
    )
    return visited.union(
        skew_join(nodes, frontier_components, "component", "left_semi").select(
            "cnpj_basico"
        )
    )


def _initial_ownership_edges(owners: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the direct owners of the given companies (``wanted``) and of those from ``find_reachable_owners``."""
    requested = companies.select("cnpj_basico", F.lit(True).alias("wanted"))
    intermediates = find_reachable_owners(owners, companies).withColumn(
        "wanted", F.lit(False)
    )
    start_nodes = (
        requested.union(intermediates)
        .groupBy("cnpj_basico")
        .agg(F.bool_or("wanted").alias("wanted"))
    )
    return skew_join(owners, start_nodes, "cnpj_basico").withColumn(
        "depth", F.lit(1).cast("long")
    )


def trace_holdings(raw_partners: DataFrame, companies: DataFrame) -> DataFrame:
    """Return every direct and indirect owner of the given companies, with its shortest-path length as ``depth``.

    Computes the transitive closure by path doubling: appending all shortest paths of up to n steps to those of exactly
    n steps gives all of up to 2n, so even deep chains take few iterations. Known pairs are dropped, so cycles terminate.
    """
    new_paths = _initial_ownership_edges(
        materialize(find_direct_owners(raw_partners)), companies
    )
    levels = []
    for iteration in count():
        max_depth = 2**iteration
        is_extendable = (F.col("depth") == max_depth) & ~F.col("is_top")
        level, metrics = materialize_with_metrics(
            new_paths, open_chains=F.count_if(is_extendable & F.col("wanted"))
        )
        levels.append(level)
        known_paths = reduce(DataFrame.unionByName, levels)
        if metrics["open_chains"] == 0:
            return known_paths.filter("wanted").select(
                *_OWNERSHIP_KEY, "depth", "is_top"
            )

        extendable_paths = level.filter(is_extendable).select(
            "cnpj_basico", "wanted", F.col("owner_root").alias("via")
        )
        new_paths = (
            skew_join(
                extendable_paths,
                known_paths.drop("wanted").withColumnRenamed("cnpj_basico", "via"),
                "via",
            )
            .filter("cnpj_basico != owner_root")
            .groupBy(*_OWNERSHIP_KEY, "is_top", "wanted")
            .agg((max_depth + F.min("depth")).alias("depth"))
            .join(known_paths, _OWNERSHIP_KEY, "left_anti")
        )
