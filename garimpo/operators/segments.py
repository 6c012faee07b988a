"""Named segments of the leads table.

Two catalogs share the same twelve segment names. ``VIEWS`` is for exploration, so most views include excluded
leads. ``DELIVERY_SEGMENTS`` goes to the sales team, so excluded leads appear only in its exclusion list.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garimpo.config import DEFAULT_RULES, Rules
from garimpo.operators.exclusion import is_excluded, is_qualified, with_exclusion_reason
from garimpo.plans.ordering import (
    SortOrder,
    ascending_order,
    with_tiebreakers,
    descending,
    sort_rows,
    sorted_evenly,
)

BY_SCORE = descending("lead_score") + ascending_order("cnpj")
BY_CAPITAL = descending("capital_social") + ascending_order("cnpj")
BY_GROUP = (
    descending("qtd_empresas_grupo")
    + ascending_order("nome_grupo_economico")
    + BY_SCORE
)

# Output columns for call lists, size lists, group lists, on-screen display and the delivery.
CALL_COLUMNS = "lead_score razao_social cnpj capital_social uf municipio telefone1 email lead_score_motivos".split()
SIZE_COLUMNS = (
    "razao_social cnpj capital_social idade_anos uf municipio telefone1 email".split()
)
GROUP_COLUMNS = "nome_grupo_economico qtd_empresas_grupo razao_social cnpj uf capital_social lead_score".split()
DISPLAY_COLUMNS = """
    lead_score razao_social nome_fantasia cnpj capital_social bucket_capital idade_anos uf municipio
    telefone1 email email_dominio_proprio qtd_socios nome_grupo_economico lead_score_motivos
""".split()
DELIVERY_COLUMNS = """
    lead_score lead_score_motivos razao_social nome_fantasia cnpj capital_social bucket_capital idade_anos
    bucket_idade matriz_filial qtd_estabelecimentos ufs_distintas uf municipio regiao bairro logradouro numero
    ddd1 telefone1 email email_dominio_proprio qtd_socios tem_socio_pj nome_grupo_economico qtd_empresas_grupo
    cnae_principal cnae_secundario parece_spe data_inicio_atividade cnpj_basico motivo_exclusao
""".split()


def add_tiebreakers(order: SortOrder, columns: Iterable[str]) -> SortOrder:
    """Break ties by legal name and then by the output columns, so the sort is independent of input order."""
    return with_tiebreakers(order, ["razao_social", *columns])


def _with_reason_if_selected(
    leads: DataFrame, columns: Sequence[str], rules: Rules
) -> DataFrame:
    return (
        with_exclusion_reason(leads, rules) if "motivo_exclusao" in columns else leads
    )


@dataclass(frozen=True)
class Segment:
    """A filter, a sort order and an optional limit over the leads.

    Attributes:
        condition: A Spark SQL predicate, so that the same definition serves DataFrames and saved SQL.
        leading_columns: Columns shown before the default display columns.
        rules: The rules used to derive exclusion reasons.
    """

    name: str
    description: str
    condition: str = "true"
    order: SortOrder = BY_SCORE
    limit: int | None = None
    leading_columns: tuple[str, ...] = ()
    rules: Rules = DEFAULT_RULES

    @property
    def display_columns(self) -> list[str]:
        return list(dict.fromkeys([*self.leading_columns, *DISPLAY_COLUMNS]))

    def members(self, leads: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return the segment's leads in no guaranteed order."""
        df = _with_reason_if_selected(leads.filter(self.condition), columns, self.rules)
        if self.limit is not None:
            df = sort_rows(df, add_tiebreakers(self.order, columns)).limit(self.limit)
        return df.select(*columns)

    def listing(
        self, leads: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the segment's leads in sort order. ``columns`` defaults to the available display columns."""
        if columns is None:
            available_columns = {*leads.columns, "motivo_exclusao"}
            columns = [
                column for column in self.display_columns if column in available_columns
            ]
        required_columns = list(
            dict.fromkeys([*columns, *(key.name for key in self.order)])
        )
        return sorted_evenly(self.members(leads, required_columns), self.order).select(
            *columns
        )

    def sql(self, table: str, columns: Sequence[str]) -> str:
        """Render the listing as a SQL statement. Segments with a limit also get a ``position`` column."""
        order_by = "ORDER BY " + ", ".join(
            key.sql() for key in add_tiebreakers(self.order, columns)
        )
        query = f"SELECT {', '.join(columns)} FROM {table} WHERE {self.condition} {order_by}"
        if self.limit is None:
            # As in sorted_evenly, the extra sort key lets duplicate rows be split across tasks.
            return f"{query}, spark_partition_id()"
        return f"SELECT bigint(row_number() OVER ({order_by})) AS position, * FROM ({query} LIMIT {self.limit})"

    def qualified_only(self, rules: Rules, order: SortOrder = BY_SCORE) -> "Segment":
        """Return a copy of the segment that filters out excluded leads and uses the given sort order."""
        return replace(
            self, condition=f"{is_qualified(rules)} AND ({self.condition})", order=order
        )


TOP_LEADS = Segment("top100", "The 100 best-scored leads", limit=100)
NEW_COMPANIES = Segment(
    "recem",
    "Less than a year old, with capital above R$ 500,000",
    "idade_anos < 1 AND capital_social > 500000",
    BY_CAPITAL,
)
LARGE_COMPANIES = Segment(
    "grandes",
    "Head offices over ten years old, with capital above R$ 10 million",
    "capital_social > 10000000 AND idade_anos > 10 AND eh_matriz",
    BY_CAPITAL,
)
CONTACTABLE = Segment(
    "contataveis",
    "Score of 60 or more, with a valid e-mail and a valid phone",
    "lead_score >= 60 AND tem_email_valido AND tem_telefone_valido",
)
REACHABLE = Segment(
    "contataveis",
    "Score of 60 or more, with at least two of valid e-mail, valid phone and corporate e-mail",
    "lead_score >= 60 AND score_contato >= 2",
)
GROUP_MEMBERS = Segment(
    "grupos",
    "Members of an economic group, the largest groups first",
    "qtd_empresas_grupo >= 2",
    BY_GROUP,
    leading_columns=("nome_grupo_economico", "qtd_empresas_grupo"),
)
LARGE_GROUP_MEMBERS = replace(
    GROUP_MEMBERS,
    description="Members of an economic group of three or more companies",
    condition="qtd_empresas_grupo >= 3",
)


def _build_qualification_segments(rules: Rules) -> list[Segment]:
    """Build the qualified base segment, one segment per priority state, and the exclusion list."""
    state_segments = (
        Segment(f"uf_{code}", f"Qualified leads in {code}", f"uf = '{code}'")
        for code in rules.priority_states
    )
    exclusion_list = Segment(
        "blacklist", "Excluded leads and the reasons", is_excluded(rules)
    )
    return [
        Segment("base", "All qualified leads", is_qualified(rules)),
        *(segment.qualified_only(rules) for segment in state_segments),
        replace(exclusion_list, leading_columns=("motivo_exclusao",)),
    ]


def build_views(rules: Rules) -> dict[str, Segment]:
    """Build the views for leads evaluated under the given rules."""
    views = (
        TOP_LEADS,
        NEW_COMPANIES,
        LARGE_COMPANIES,
        CONTACTABLE,
        GROUP_MEMBERS,
        *_build_qualification_segments(rules),
    )
    return {view.name: replace(view, rules=rules) for view in views}


def build_delivery_segments(rules: Rules) -> dict[str, Segment]:
    """Build the delivery segments for leads evaluated under the given rules."""
    by_score = (
        segment.qualified_only(rules)
        for segment in (TOP_LEADS, NEW_COMPANIES, LARGE_COMPANIES, REACHABLE)
    )
    segments = (
        *by_score,
        GROUP_MEMBERS.qualified_only(rules, BY_GROUP),
        *_build_qualification_segments(rules),
    )
    return {segment.name: replace(segment, rules=rules) for segment in segments}


VIEWS = build_views(DEFAULT_RULES)
DELIVERY_SEGMENTS = build_delivery_segments(DEFAULT_RULES)
BASE_VIEW = VIEWS["base"]


def _fan_out_single_pass(
    leads: DataFrame,
    segments: Sequence[Segment],
    columns: Sequence[str],
    order: SortOrder | None,
) -> DataFrame:
    """Fan out leads with one scan and at most one sort. Segments must share a catalog and have no limit."""
    members = _with_reason_if_selected(leads, columns, segments[0].rules)
    if order:
        in_any_segment = " OR ".join(f"({segment.condition})" for segment in segments)
        members = sorted_evenly(
            members.filter(in_any_segment), add_tiebreakers(order, columns)
        )
    segment_names = F.concat_ws(
        "\n", *(F.when(F.expr(segment.condition), segment.name) for segment in segments)
    )
    return members.select(
        F.explode(F.split(segment_names, "\n")).alias("segment"), *columns
    ).filter("segment != ''")


def fan_out_segments(
    leads: DataFrame,
    segments: Iterable[Segment],
    columns: Sequence[str],
    in_order: bool = False,
) -> DataFrame:
    """Return one row per lead for each ``segment`` it belongs to.

    With ``in_order``, each segment's rows follow its sort order. Leads are sorted before they are exploded,
    once per distinct sort order, so a lead in five segments is not shuffled five times.
    """
    segment_dfs = []
    unlimited_by_order = defaultdict(list)
    for segment in segments:
        if segment.limit is None:
            unlimited_by_order[segment.order if in_order else None].append(segment)
        else:
            segment_dfs.append(
                segment.members(leads, columns).select(
                    F.lit(segment.name).alias("segment"), "*"
                )
            )
    segment_dfs += [
        _fan_out_single_pass(leads, group, columns, order)
        for order, group in unlimited_by_order.items()
    ]
    return reduce(DataFrame.unionByName, segment_dfs)
