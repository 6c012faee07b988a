"""Saved Spark SQL queries over the leads and partners tables for common analyst questions."""

import string
from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from garimpo.operators import segments
from garimpo.operators.reports import STATE_RANKING_SQL
from garimpo.operators.search import (
    PARTNER_HIT_COLUMNS,
    PARTNER_HIT_ORDER,
    MAX_PARTNER_HITS,
)


class SavedQuery(NamedTuple):
    """A SQL template with ``{leads}`` and ``{partners}`` table placeholders and ``:name`` string parameters."""

    sql: str
    parameters: tuple[str, ...] = ()


def _ascii_upper(sql_expr: str) -> str:
    return (
        f"translate({sql_expr}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"
    )


_PARTNER_SEARCH = rf"""
    SELECT {", ".join(PARTNER_HIT_COLUMNS)}
    FROM {{leads}} JOIN {{partners}} USING (cnpj_basico)
    WHERE {_ascii_upper("nome_socio")} LIKE concat('%', replace({_ascii_upper(":term")}, '\\', '\\\\'), '%')
    ORDER BY {", ".join(key.sql() for key in PARTNER_HIT_ORDER)}
    LIMIT {MAX_PARTNER_HITS}
"""

SAVED_QUERIES = {
    "top_leads": SavedQuery(segments.TOP_LEADS.sql("{leads}", segments.CALL_COLUMNS)),
    "new_company_leads": SavedQuery(
        segments.NEW_COMPANIES.sql("{leads}", segments.SIZE_COLUMNS)
    ),
    "large_established_leads": SavedQuery(
        segments.LARGE_COMPANIES.sql("{leads}", segments.SIZE_COLUMNS)
    ),
    "contactable_leads": SavedQuery(
        segments.CONTACTABLE.sql("{leads}", segments.CALL_COLUMNS)
    ),
    "larger_group_leads": SavedQuery(
        segments.LARGE_GROUP_MEMBERS.sql("{leads}", segments.GROUP_COLUMNS)
    ),
    "state_ranking": SavedQuery(STATE_RANKING_SQL),
    "partner_search": SavedQuery(_PARTNER_SEARCH, parameters=("term",)),
}


def run_saved_query(
    name: str, tables: Mapping[str, DataFrame], **parameters: Any
) -> DataFrame:
    """Run a query from ``SAVED_QUERIES``. ``tables`` must contain ``leads``, plus ``partners`` if the query uses it."""
    return tables["leads"].sparkSession.sql(
        SAVED_QUERIES[name].sql, args=parameters, **tables
    )
