"""Economic groups: sets of two or more companies that are connected through shared partners."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garimpo.functions.text import null_to_empty
from garimpo.graph.components import find_linked_components
from garimpo.graph.stakes import extract_stakes
from garimpo.plans.joins import skew_join
from garimpo.plans.ordering import ascending_order, add_row_numbers


def find_group_members(stakes: DataFrame) -> DataFrame:
    """Label each company that shares a partner with its group's ``component``, the id of an arbitrary member."""
    return find_linked_components(stakes, "cnpj_basico", "partner")


def find_groups(stakes: DataFrame) -> DataFrame:
    """Return each grouped company with its group's smallest member (``group_root``) and its ``group_size``."""
    members = find_group_members(stakes)
    groups = members.groupBy("component").agg(
        F.min("cnpj_basico").alias("group_root"), F.count("*").alias("group_size")
    )
    return skew_join(members, groups, "component").select(
        "cnpj_basico", "group_root", "group_size"
    )


def find_group_leaders(members: DataFrame, companies: DataFrame) -> DataFrame:
    """Return one row per ``component`` with its root, size and leader (highest capital, ties broken by smallest id).

    ``companies`` must contain ``cnpj_basico``, ``razao_social`` and a numeric ``capital_social``. Multiple rows
    for a company are deduplicated by taking the minimum name and the maximum capital.
    """
    candidates = companies.groupBy("cnpj_basico").agg(
        F.min("razao_social").alias("razao_social"),
        (-F.max(F.coalesce("capital_social", F.lit(0.0)))).alias("precedence"),
    )
    leader = F.min(F.struct("precedence", "cnpj_basico", "razao_social"))
    return (
        members.join(candidates, "cnpj_basico")
        .groupBy("component")
        .agg(
            F.min("cnpj_basico").alias("group_root"),
            F.count("*").alias("group_size"),
            leader["cnpj_basico"].alias("leader_cnpj_basico"),
            leader["razao_social"].alias("leader_name"),
        )
    )


def find_economic_groups(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Return each grouped company with its group's number, leader, size and name, such as ``GRUPO 7: ALFA LTDA``.

    Only the given companies are considered. Groups are numbered in order of their smallest member, so the
    names are deterministic.
    """
    members = find_group_members(extract_stakes(partners, companies))
    group_name = F.concat(
        F.lit("GRUPO "),
        F.col("position").cast("string"),
        F.lit(": "),
        null_to_empty("leader_name"),
    )
    groups = add_row_numbers(
        find_group_leaders(members, companies), ascending_order("group_root")
    ).rows.select(
        "component",
        F.col("position").alias("group_number"),
        "leader_cnpj_basico",
        F.col("group_size").alias("qtd_empresas_grupo"),
        group_name.alias("nome_grupo_economico"),
    )
    return skew_join(members, groups, "component").drop("component")


def parse_group_number(group_name: Column) -> Column:
    """Extract the number from a group name. Numbers are consecutive, so the maximum is also the group count."""
    return F.substring_index(F.substring_index(group_name, ":", 1), " ", -1).cast(
        "long"
    )
