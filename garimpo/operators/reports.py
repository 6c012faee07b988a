"""Aggregate reports on the leads.

A company's capital is repeated on each of its leads, so totals here count it once per establishment.
``build_sales_accounts`` counts it once per company.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garimpo.config import DEFAULT_RULES, Rules
from garimpo.functions.numbers import (
    money_abbreviated,
    format_currency_millions,
    rounded_sum_ratio_sql,
    deterministic_sum,
)
from garimpo.operators.exclusion import is_qualified
from garimpo.operators.segments import Segment, fan_out_segments

LEAD_FACETS = ("uf", "regiao", "bucket_capital", "bucket_idade", "matriz_filial")
PARTNER_FACETS = ("qualificacao_socio", "tipo_socio")
CAPITAL_PERCENTILES = (10, 25, 50, 75, 90, 99)

# Shared by the DataFrame API and the saved query, so the state ranking is defined only once.
STATE_RANKING_SQL = f"""
    SELECT uf,
           count(*) AS qtd_empresas,
           {rounded_sum_ratio_sql("capital_social", "1000000000", 2)} AS capital_total_bi,
           {rounded_sum_ratio_sql("capital_social", "count(*) * 1000000", 2)} AS capital_medio_mi,
           {rounded_sum_ratio_sql("lead_score", "count(*)", 1)} AS score_medio
    FROM {{leads}}
    GROUP BY uf
    ORDER BY capital_total_bi DESC, uf NULLS LAST
"""


def rank_states(scored_leads: DataFrame) -> DataFrame:
    """Rank states by total capital (billions), descending, with lead count, mean capital (millions) and mean score."""
    return scored_leads.sparkSession.sql(STATE_RANKING_SQL, leads=scored_leads)


def summary_metrics() -> list[Column]:
    """Return aggregate expressions for lead count, mean score, and total and mean capital (numeric and formatted)."""
    lead_count = F.count("*")
    total_capital = deterministic_sum("capital_social")
    mean_capital = F.try_divide(total_capital, lead_count)
    return [
        lead_count.alias("leads"),
        F.try_divide(deterministic_sum("lead_score"), lead_count).alias("mean_score"),
        total_capital.alias("capital_total"),
        mean_capital.alias("capital_mean"),
        money_abbreviated(total_capital).alias("capital_total_text"),
        format_currency_millions(mean_capital).alias("capital_mean_text"),
    ]


def summarize_views(leads: DataFrame, views: Iterable[Segment]) -> DataFrame:
    """Compute ``summary_metrics`` for each non-empty view."""
    members = fan_out_segments(leads, views, ["lead_score", "capital_social"])
    return members.groupBy(F.col("segment").alias("view_name")).agg(*summary_metrics())


def _count_table_facets(
    df: DataFrame, table_name: str, facets: Sequence[str]
) -> DataFrame:
    facet_values = df.unpivot([], list(facets), "facet", "facet_value")
    counts = facet_values.groupBy("facet", "facet_value").agg(
        F.count("*").alias("row_count")
    )
    return counts.select(F.lit(table_name).alias("table_name"), "*")


def count_facets(leads: DataFrame, partners: DataFrame) -> DataFrame:
    """Count rows per facet value. Nulls are included, so each facet's counts sum to its table's row count."""
    return _count_table_facets(leads, "leads", LEAD_FACETS).unionByName(
        _count_table_facets(partners, "partners", PARTNER_FACETS)
    )


def _segment_size(segment: Segment) -> Column:
    size = F.count_if(F.expr(segment.condition))
    return size if segment.limit is None else F.least(size, F.lit(segment.limit))


def build_segment_index(
    leads: DataFrame, segments: Iterable[Segment], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List every segment, even if empty, with its row count and the run's total leads, qualified leads and groups."""
    entries = (
        F.struct(
            F.lit(segment.name).alias("segment"),
            F.lit(segment.description).alias("description"),
            _segment_size(segment).alias("segment_rows"),
        )
        for segment in segments
    )
    totals = leads.agg(
        F.array(*entries).alias("entries"),
        F.count("*").alias("total_leads"),
        F.count_if(F.expr(is_qualified(rules))).alias("qualified_leads"),
        F.count_distinct("nome_grupo_economico").alias("group_count"),
    )
    return totals.select(
        F.inline("entries"), "total_leads", "qualified_leads", "group_count"
    )


def estimate_capital_quantiles(
    leads: DataFrame,
    percents: Sequence[int] = CAPITAL_PERCENTILES,
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate capital percentiles per state using mergeable sketches with a rank error of ``1 / accuracy``."""
    estimates = F.percentile_approx(
        "capital_social", [percent / 100 for percent in percents], accuracy
    )
    estimates_by_percent = F.map_from_arrays(
        F.lit(list(percents)).cast("array<bigint>"), estimates
    )
    return (
        leads.groupBy("uf")
        .agg(F.count("*").alias("leads"), estimates_by_percent.alias("estimates"))
        .select(
            "uf", "leads", F.explode("estimates").alias("percent", "capital_estimate")
        )
        .select("uf", "percent", "leads", "capital_estimate")
    )
