"""Aggregate leads into one sales account per economic group or standalone company, to avoid duplicate outreach."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garimpo.config import DEFAULT_RULES, Rules
from garimpo.graph.groups import find_group_members
from garimpo.graph.stakes import extract_stakes
from garimpo.operators.exclusion import is_qualified
from garimpo.plans.scratch import materialize


def lead_sort_key() -> Column:
    """Return a sort key whose minimum is the best lead: highest score, then smallest ``cnpj`` with nulls last."""
    return F.struct(
        (-F.col("lead_score")).alias("negated_score"),
        F.isnull("cnpj").alias("lacks_id"),
        "cnpj",
    )


def score_from_sort_key(sort_key: Column) -> Column:
    """Extract the lead score from a ``lead_sort_key`` struct."""
    return -sort_key["negated_score"]


def build_sales_accounts(
    scored_leads: DataFrame, partners: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per account with its company and lead counts, total capital and best qualified lead.

    Each company's capital is counted once, regardless of its number of branches.
    """
    is_qualified_lead = F.expr(is_qualified(rules))
    companies = materialize(
        scored_leads.groupBy("cnpj_basico").agg(
            F.count("*").alias("leads"),
            F.count_if(is_qualified_lead).alias("qualified_leads"),
            F.max("capital_social").alias("capital"),
            F.min(F.when(is_qualified_lead, lead_sort_key())).alias("best"),
        )
    )
    return (
        companies.join(
            find_group_members(extract_stakes(partners, companies)),
            "cnpj_basico",
            "left",
        )
        .groupBy(F.coalesce("component", "cnpj_basico").alias("account"))
        .agg(
            F.min("cnpj_basico").alias("account_root"),
            F.count("*").alias("companies"),
            F.sum("leads").alias("leads"),
            F.sum("qualified_leads").alias("qualified_leads"),
            F.sum("capital").alias("capital_total"),
            F.min("best")["cnpj"].alias("best_cnpj"),
            score_from_sort_key(F.min("best")).alias("best_score"),
        )
        .drop("account")
    )
