"""Community detection within economic groups that are too large to treat as a single customer.

A group becomes oversized for two reasons: placeholder ids link unrelated companies, and a few investors hold small
stakes in many companies. Entity resolution removes the first kind of edge. Components that are still too large then
have their weakest edges pruned iteratively until every part is within the size limit. Finally, the fragments of a core
that was only split because of its size, which all share one partner, are merged into a few communities.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from garimpo.errors import ConvergenceError
from garimpo.graph.groups import find_groups
from garimpo.graph.identity import with_person_ids
from garimpo.graph.stakes import (
    partner_key_by_id,
    deduplicate_sets,
    compute_set_signatures,
    extract_stakes,
)
from garimpo.plans.joins import skew_join
from garimpo.plans.ordering import ascending_order, first_per_group, add_row_numbers
from garimpo.plans.scratch import materialize, materialize_with_metrics

MAX_COMMUNITY_SIZE = 50
# From the third split on, each split halves a part's weakness range, so double precision runs out before this limit.
MAX_SPLITS = 100


def _build_weighted_edges(stakes: DataFrame) -> DataFrame:
    """Return the stakes of partners in multiple companies, each weighted by its partner's ``weakness``.

    An edge is weaker the more companies its partner spans, and stronger the more partners hold exactly those companies.
    An investor in thirty companies is therefore pruned before a family that owns three. Deterministic jitter, too small
    to reorder clearly different weights, makes a chain of equal edges break in a few places instead of everywhere.
    """
    portfolios = deduplicate_sets(
        compute_set_signatures(stakes, "partner", "cnpj_basico"), "partner"
    )
    multi_company_portfolios = portfolios.filter("size > 1")
    jitter = F.pmod(F.xxhash64("partner"), 2**40) / 2**41
    weaknesses = multi_company_portfolios.select(
        "partner", (F.log2(F.col("size") / F.col("weight")) + jitter).alias("weakness")
    )
    return skew_join(stakes, weaknesses, "partner")


def _split_oversized_groups(
    edges: DataFrame, max_community_size: int, max_splits: int
) -> DataFrame:
    """Run ``find_groups`` repeatedly, pruning the weakest edges of oversized groups until none remain."""
    finished_parts = []
    is_oversized = F.col("group_size") > max_community_size
    for iteration in range(max_splits + 1):
        parts, metrics = materialize_with_metrics(
            find_groups(edges), oversized=F.count_if(is_oversized)
        )
        finished_parts.append(parts.filter(~is_oversized))
        if metrics["oversized"] == 0:
            return reduce(DataFrame.unionByName, finished_parts)
        oversized_edges = skew_join(edges, parts.filter(is_oversized), "cnpj_basico")
        weakest = F.max("weakness")
        strongest = F.min("weakness")
        prune_fraction = min(2**iteration / 8, 1 / 2)
        thresholds = oversized_edges.groupBy("group_root").agg(
            (weakest - prune_fraction * (weakest - strongest)).alias("too_weak")
        )
        edges = materialize(
            skew_join(oversized_edges, thresholds, "group_root")
            .filter("weakness < too_weak")
            .select(*edges.columns)
        )
    raise ConvergenceError(
        f"Some communities were still too large after {max_splits} splits."
    )


def _merge_small_parts(
    edges: DataFrame, parts: DataFrame, max_community_size: int
) -> DataFrame:
    """Assign each linked company to a part, merging small parts in which one partner has a stake in every company.

    Each part is assigned to the strongest such partner. That partner's parts are sorted and split into evenly sized
    chunks, with headroom for a part that straddles a chunk boundary.
    """
    singleton_defaults = {
        "group_root": F.coalesce("group_root", "cnpj_basico"),
        "group_size": F.coalesce("group_size", F.lit(1)),
    }
    part_edges = materialize(
        skew_join(edges, parts, "cnpj_basico", "left").withColumns(singleton_defaults)
    )
    members = part_edges.select("cnpj_basico", "group_root").distinct()
    covering_partners = part_edges.groupBy(
        "group_root", "group_size", "partner", "weakness"
    ).count()
    covering_partners = covering_partners.filter(
        f"count = group_size AND 2 * group_size <= {max_community_size}"
    )
    candidates = skew_join(
        covering_partners,
        covering_partners.groupBy("partner").count().filter("count > 1"),
        "partner",
        "left_semi",
    )
    best_partners = first_per_group(
        candidates, ["group_root"], ascending_order("weakness", "partner")
    ).select("group_root", "partner")

    ordered_members = add_row_numbers(
        members.join(best_partners, "group_root"),
        ascending_order("partner", "group_root", "cnpj_basico"),
    ).rows
    part_ranges = ordered_members.groupBy("partner", "group_root").agg(
        F.min("position").alias("start"), F.count("*").alias("size")
    )
    total_size = F.sum("size")
    chunk_capacity = max_community_size + 1 - F.max("size")
    chunk_count = F.when(total_size <= max_community_size, 1).otherwise(
        F.ceil(total_size / chunk_capacity)
    )
    cores = part_ranges.groupBy("partner").agg(
        F.min("start").alias("origin"),
        total_size.alias("total"),
        chunk_count.alias("pieces"),
    )
    chunk_id = F.concat_ws(
        "/", "partner", F.expr("string((start - origin) * pieces div total)")
    ).alias("piece")
    chunked_members = members.join(
        skew_join(part_ranges, cores, "partner").select("group_root", chunk_id),
        "group_root",
        "left",
    )

    community_window = Window.partitionBy(
        "piece", F.when(F.isnull("piece"), F.col("group_root"))
    )
    return chunked_members.select(
        "cnpj_basico",
        F.min("cnpj_basico").over(community_window),
        F.count("*").over(community_window),
    )


def find_communities(
    companies: DataFrame,
    partners: DataFrame,
    max_community_size: int = MAX_COMMUNITY_SIZE,
    max_splits: int = MAX_SPLITS,
) -> DataFrame:
    """Return each grouped company with the root (smallest member) and size of its group and of its community.

    A group of up to ``max_community_size`` companies is one community. A larger group is split into communities of at
    most that size, each connected through resolved partners. A company left with no such edge is a singleton community.

    Raises:
        ConvergenceError: If a community is still too large after ``max_splits`` splits.
    """
    groups = materialize(find_groups(extract_stakes(partners, companies)))
    is_oversized = F.col("group_size") > max_community_size
    resolved_partners = with_person_ids(
        skew_join(
            partners.filter(partner_key_by_id().isNotNull()),
            groups.filter(is_oversized),
            "cnpj_basico",
        )
    )
    stakes = materialize(
        extract_stakes(resolved_partners, identity=F.concat("person_id", "group_root"))
    )
    edges = materialize(_build_weighted_edges(stakes))
    parts = _merge_small_parts(
        edges,
        _split_oversized_groups(edges, max_community_size, max_splits),
        max_community_size,
    )

    root = F.when(is_oversized, F.coalesce("part_root", "cnpj_basico")).otherwise(
        F.col("group_root")
    )
    size = F.when(is_oversized, F.coalesce("part_size", F.lit(1))).otherwise(
        F.col("group_size")
    )
    communities = groups.join(
        parts.toDF("cnpj_basico", "part_root", "part_size"), "cnpj_basico", "left"
    )
    return communities.select(
        *groups.columns, root.alias("community_root"), size.alias("community_size")
    )
