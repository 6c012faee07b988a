"""Exclusion rules that filter leads before they reach the sales team. Every lead is either excluded or qualified."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garimpo.config import DEFAULT_RULES, Rules
from garimpo.functions.bands import short_amount
from garimpo.plans.ordering import ascending_order, top_k_per_group


class ExclusionRule(NamedTuple):
    """A rule's stable name, its display label for the sales team, and its SQL predicate."""

    name: str
    label: str
    condition: str


def build_exclusion_rules(rules: Rules = DEFAULT_RULES) -> list[ExclusionRule]:
    """Build the rules for low capital, new companies with insufficient capital, and no valid contact details."""
    min_capital, min_capital_if_new, age_threshold = map(
        float, (rules.least_capital, rules.least_capital_if_new, rules.new_age)
    )
    too_new = (
        f"idade_anos < {age_threshold}D AND capital_social < {min_capital_if_new}D"
    )
    return [
        ExclusionRule(
            "low_capital",
            f"capital<{short_amount(min_capital)}",
            f"capital_social < {min_capital}D",
        ),
        ExclusionRule(
            "too_new", f"nova+capital<{short_amount(min_capital_if_new)}", too_new
        ),
        ExclusionRule(
            "no_contact",
            "sem contato",
            "NOT tem_email_valido AND NOT tem_telefone_valido",
        ),
    ]


def is_excluded(rules: Rules = DEFAULT_RULES) -> str:
    """Return the SQL predicate for leads that match any exclusion rule.

    IS TRUE makes it null-safe; otherwise a lead with a null age could be neither excluded nor qualified.
    """
    return (
        "("
        + " OR ".join(f"({rule.condition})" for rule in build_exclusion_rules(rules))
        + ") IS TRUE"
    )


def is_qualified(rules: Rules = DEFAULT_RULES) -> str:
    """Return the SQL predicate for leads that match no exclusion rule."""
    return f"NOT ({is_excluded(rules)})"


def qualified(leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the leads that match no exclusion rule."""
    return leads.filter(is_qualified(rules))


def with_exclusion_reason(leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``motivo_exclusao``: the labels of all rules that a lead matches, or null if it is qualified."""
    labels = F.concat_ws(
        " | ",
        *(
            F.when(F.expr(rule.condition), rule.label)
            for rule in build_exclusion_rules(rules)
        ),
    )
    return leads.withColumn(
        "motivo_exclusao", F.when(F.expr(is_excluded(rules)), labels)
    )


def excluded(leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the leads that match any exclusion rule, with ``motivo_exclusao``."""
    return with_exclusion_reason(leads.filter(is_excluded(rules)), rules)


def sample_excluded_leads(
    leads: DataFrame, per_reason: int = 50, seed: int = 0, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return a uniform sample of excluded ids, stratified by combination of reasons, with each stratum's size.

    Ids are sampled by a seeded hash, so the result does not depend on row order or duplicate rows.
    """
    population = (
        excluded(leads, rules)
        .filter("cnpj IS NOT NULL")
        .select("motivo_exclusao", "cnpj")
        .distinct()
    )
    stratum_sizes = population.groupBy("motivo_exclusao").agg(
        F.count("*").alias("stratum_size")
    )
    hashed = population.withColumn(
        "lot", F.xxhash64(F.lit(seed), "motivo_exclusao", "cnpj")
    )
    sampled = top_k_per_group(
        hashed, ["motivo_exclusao"], ascending_order("lot", "cnpj"), per_reason
    )
    return sampled.join(stratum_sizes, "motivo_exclusao").select(
        "motivo_exclusao", "cnpj", "stratum_size"
    )
