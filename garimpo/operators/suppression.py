"""Call suppression for existing customers and for recently contacted companies and phones."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garimpo.config import DEFAULT_RULES, Rules
from garimpo.functions.contacts import NO_PHONE
from garimpo.operators.contacts import with_cleaned_phone
from garimpo.operators.exclusion import is_qualified
from garimpo.plans.joins import skew_join
from garimpo.plans.ordering import ascending_order, descending, first_per_group
from garimpo.plans.scratch import materialize

COOLDOWN_PERIOD = timedelta(days=30)
STATUS_OPEN = "open"


def compute_calling_status(
    scored_leads: DataFrame,
    outcomes: DataFrame,
    cutoff: datetime,
    cooldown: timedelta = COOLDOWN_PERIOD,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per qualified ``cnpj`` with its top lead's score and phone, ``status`` and ``company_contacts``.

    A contact recorded before ``cutoff`` applies to the company and phone of every lead with the same ``cnpj``, including
    excluded leads. It is recent if it occurred at most ``cooldown`` before ``cutoff``. Status precedence is
    ``customer``, ``company_contacted``, ``phone_contacted``, then ``open``. Duplicate rows do not affect the result.
    """
    qualifies = F.expr(is_qualified(rules)).alias("qualifies")
    leads = with_cleaned_phone(scored_leads.filter("cnpj IS NOT NULL"))
    leads = materialize(
        leads.select("cnpj", "cnpj_basico", "telefone", "lead_score", qualifies)
    )

    # Pre-aggregate by cnpj. Each contact belongs to one cnpj, so the distinct counts can be summed per company.
    contact_stats = (
        outcomes.filter(F.col("recorded_at") < cutoff)
        .groupBy("cnpj")
        .agg(
            F.count_distinct("outcome_id").alias("contacts"),
            F.bool_or("converted").alias("converted"),
            F.bool_or(F.col("contacted_at") >= cutoff - cooldown).alias("recent"),
        )
    )
    company_status = (
        leads.select("cnpj", "cnpj_basico")
        .distinct()
        .join(contact_stats, "cnpj")
        .groupBy("cnpj_basico")
        .agg(
            F.sum("contacts").alias("company_contacts"),
            F.when(F.bool_or("converted"), "customer")
            .when(F.bool_or("recent"), "company_contacted")
            .alias("by_company"),
        )
    )
    recently_contacted = skew_join(
        leads.filter(F.col("telefone") != NO_PHONE),
        contact_stats.filter("recent"),
        "cnpj",
        "left_semi",
    )
    phone_status = recently_contacted.select(
        "telefone", F.lit("phone_contacted").alias("by_phone")
    ).distinct()

    dedup_order = descending("lead_score") + ascending_order("telefone", "cnpj_basico")
    deduped_leads = first_per_group(leads.filter("qualifies"), ["cnpj"], dedup_order)
    joined = skew_join(
        skew_join(deduped_leads, company_status, "cnpj_basico", "left"),
        phone_status,
        "telefone",
        "left",
    )
    status = F.coalesce("by_company", "by_phone", F.lit(STATUS_OPEN)).alias("status")
    return joined.select(
        "cnpj", "lead_score", "telefone", status, "company_contacts"
    ).fillna(0, "company_contacts")
