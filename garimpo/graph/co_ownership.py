"""Exact co-ownership links between companies, computed without enumerating all pairs of a high-degree partner."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garimpo.graph.stakes import (
    deduplicate_sets,
    compute_set_signatures,
    filter_shared_stakes,
)
from garimpo.plans.joins import self_join_pairs, skew_join, tiled_join
from garimpo.plans.ordering import (
    ascending_order,
    descending,
    add_row_numbers,
    top_k_per_group,
)
from garimpo.plans.scratch import materialize, materialize_with_metrics

MAX_MAIN_PARTNERS = 8


def _non_empty_subsets(items: Column) -> Column:
    """Return all non-empty subsets of a short array, preserving element order."""
    masks = F.sequence(F.lit(1), F.pow(2, F.size(items)).cast("int") - 1)
    return F.transform(
        masks,
        lambda mask: F.filter(items, lambda _, index: F.bit_get(mask, index) == 1),
    )


def _main_partner_neighbour_terms(classes: DataFrame) -> DataFrame:
    """Return inclusion-exclusion terms that sum, per class, to the number of other companies sharing a main partner."""
    subsets = classes.select(
        "cnpj_basico",
        "weight",
        F.explode(_non_empty_subsets(F.col("main"))).alias("subset"),
    )
    subset_counts = (
        subsets.groupBy("subset")
        .agg((F.sum("weight") - 1).alias("others"))
        .filter("others > 0")
    )
    sign = F.when(F.size("subset") % 2 == 1, 1).otherwise(-1)
    return skew_join(subsets, subset_counts, "subset").select(
        "cnpj_basico", (sign * F.col("others")).alias("neighbours")
    )


def _build_partner_bitmaps(stakes: DataFrame) -> DataFrame:
    """Build bitmaps of each partner's companies by ``bucket`` and by whether it is their main partner (``their_main``).

    Only companies linked to some company's minor partner are assigned a bit. Companies with the same main partners get
    adjacent bits, so that a partner's companies span few buckets.
    """
    minor_partners = stakes.filter("NOT is_main").select("partner").distinct()
    relevant_companies = (
        skew_join(stakes, minor_partners, "partner", "left_semi")
        .select("main", "cnpj_basico")
        .distinct()
    )
    positions = add_row_numbers(
        relevant_companies, ascending_order("main", "cnpj_basico")
    ).rows.drop("main")
    indexed_stakes = skew_join(
        stakes.drop("main"), positions, "cnpj_basico"
    ).withColumnRenamed("is_main", "their_main")
    bucket = F.bitmap_bucket_number("position").alias("bucket")
    by_bucket = materialize(indexed_stakes).groupBy("partner", "their_main", bucket)
    return by_bucket.agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("position")).alias("holders")
    )


def _minor_partner_neighbour_terms(
    shared_stakes: DataFrame, main_partner_lists: DataFrame, classes: DataFrame
) -> DataFrame:
    """Return terms that sum, per class, to the number of neighbours with no shared partner that is main for both.

    This is the union of the class's partner bitmaps, minus the union of those already counted by inclusion-exclusion.
    Only buckets reachable through a minor stake are read, so a high-degree main partner adds no cost here.
    """
    is_main = F.array_contains("main", F.col("partner"))
    bitmap_keys = ["partner", "their_main", "bucket"]
    stakes = materialize(
        skew_join(
            shared_stakes.drop("reach"), main_partner_lists, "cnpj_basico"
        ).withColumn("is_main", is_main)
    )
    bitmaps = _build_partner_bitmaps(stakes)

    class_stakes = skew_join(
        stakes, classes.select("cnpj_basico"), "cnpj_basico", "left_semi"
    )
    uncounted = class_stakes.withColumn(
        "their_main", F.explode(F.lit([False, True]))
    ).filter("NOT (is_main AND their_main)")
    uncounted_lookups = materialize(
        tiled_join(
            uncounted.drop("is_main"), bitmaps.select(*bitmap_keys), bitmap_keys[:2]
        )
    )
    class_buckets = uncounted_lookups.select("cnpj_basico", "main", "bucket").distinct()
    counted_lookups = class_buckets.select(
        "cnpj_basico", F.explode("main"), F.lit(True), "bucket", F.lit(True)
    )
    lookups = materialize(
        uncounted_lookups.select(
            "cnpj_basico", *bitmap_keys, F.lit(False).alias("is_counted")
        ).union(counted_lookups)
    )

    counted_bitmap = F.when(F.col("is_counted"), F.col("holders"))
    total_count, already_counted = (
        F.bitmap_count(F.bitmap_or_agg(bitmap))
        for bitmap in (F.col("holders"), counted_bitmap)
    )
    by_bucket = tiled_join(lookups, bitmaps, bitmap_keys).groupBy(
        "cnpj_basico", "bucket"
    )
    return by_bucket.agg((total_count - already_counted).alias("neighbours")).drop(
        "bucket"
    )


def count_neighbours(
    stakes: DataFrame, companies: DataFrame, max_main_partners: int = MAX_MAIN_PARTNERS
) -> DataFrame:
    """Count, per company, the other companies sharing a partner (``neighbours``) and its shared partners (``shared_ids``).

    Companies with identical shared partners are deduplicated into one weighted equivalence class. A class's
    highest-degree partners are its *main* partners. Neighbours through those are counted by inclusion-exclusion, using
    only group sizes. The remaining neighbours are counted with an exact bitmap union. Pairs are never enumerated.
    """
    shared_stakes = materialize(filter_shared_stakes(stakes))
    partner_sets = materialize(
        compute_set_signatures(shared_stakes, "cnpj_basico", "partner")
    )
    classes = deduplicate_sets(partner_sets, "cnpj_basico")
    top_partners = top_k_per_group(
        shared_stakes,
        ["cnpj_basico"],
        descending("reach") + ascending_order("partner"),
        max_main_partners,
    )
    main_partner_lists = top_partners.groupBy("cnpj_basico").agg(
        F.sort_array(F.collect_list("partner")).alias("main")
    )
    overflow_count = F.count_if(F.col("size") > max_main_partners)
    classes_with_main, metrics = materialize_with_metrics(
        classes.join(main_partner_lists, "cnpj_basico"), with_more=overflow_count
    )

    terms = _main_partner_neighbour_terms(classes_with_main)
    if metrics["with_more"]:
        terms = terms.unionByName(
            _minor_partner_neighbour_terms(
                shared_stakes, main_partner_lists, classes_with_main
            )
        )
    totals = terms.groupBy("cnpj_basico").agg(F.sum("neighbours").alias("neighbours"))
    signature_counts = classes_with_main.join(totals, "cnpj_basico").select(
        "signature", "neighbours"
    )
    company_counts = skew_join(partner_sets, signature_counts, "signature").selectExpr(
        "cnpj_basico", "neighbours", "size AS shared_ids"
    )
    return (
        companies.select("cnpj_basico")
        .distinct()
        .join(company_counts, "cnpj_basico", "full")
        .fillna(0)
    )


def find_strong_pairs(stakes: DataFrame) -> DataFrame:
    """Find company pairs (``company_a`` < ``company_b``) with at least two common partners, counted in ``shared_ids``.

    Such a pair forms a 4-cycle with two partners. Each cycle is enumerated from its highest-degree node, traversing only
    towards lower-degree nodes (Chiba and Nishizeki, "Arboricity and subgraph listing algorithms", 1985). This avoids
    generating all pairs of a high-degree partner's companies or of a high-degree company's partners.
    """
    shared_stakes = filter_shared_stakes(stakes)
    company_degrees = (
        shared_stakes.groupBy("cnpj_basico")
        .agg(F.count("*").alias("width"))
        .filter("width > 1")
    )
    edges = materialize(skew_join(shared_stakes, company_degrees, "cnpj_basico"))

    # Cycles starting at a partner: any two of its companies that also share a second partner are a result.
    second_partners = edges.select(
        "cnpj_basico",
        F.col("partner").alias("second"),
        F.col("reach").alias("second_reach"),
    )
    partner_pairs = skew_join(
        edges.filter("reach >= width"), second_partners, "cnpj_basico"
    ).filter("second_reach < reach OR (second_reach = reach AND second < partner)")
    from_partners = self_join_pairs(
        partner_pairs, ["partner", "second"], "cnpj_basico"
    ).select(
        F.col("low").alias("company_a"),
        F.col("high").alias("company_b"),
        F.explode(F.array("partner", "second")).alias("partner"),
    )

    # Cycles starting at a company: pair it with the other companies of each partner that has a lower degree than it.
    other_companies = edges.select("partner", F.col("cnpj_basico").alias("other"))
    from_companies = (
        tiled_join(edges.filter("reach < width"), other_companies, ["partner"])
        .filter("cnpj_basico != other")
        .select(
            F.least("cnpj_basico", "other").alias("company_a"),
            F.greatest("cnpj_basico", "other").alias("company_b"),
            "partner",
        )
    )
    by_pair = from_partners.unionByName(from_companies).groupBy(
        "company_a", "company_b"
    )
    return by_pair.agg(F.count_distinct("partner").alias("shared_ids")).filter(
        "shared_ids > 1"
    )


def find_direct_neighbours(
    stakes: DataFrame, watched_companies: DataFrame
) -> DataFrame:
    """Find the companies that share a partner with each watched company, with the number of shared partners."""
    watched_stakes = skew_join(
        stakes,
        watched_companies.select("cnpj_basico").distinct(),
        "cnpj_basico",
        "left_semi",
    )
    other_stakes = stakes.withColumnRenamed("cnpj_basico", "other_root")
    return (
        skew_join(
            other_stakes,
            watched_stakes.withColumnRenamed("cnpj_basico", "watched_root"),
            "partner",
        )
        .filter("watched_root != other_root")
        .groupBy("watched_root", "other_root")
        .agg(F.count("*").alias("shared_ids"))
    )
