"""Reference implementations of the queries in plain DuckDB SQL.

The statements in ``sql/`` favour clarity over speed and share no code with the Spark jobs, so the tests can use
them as an independent check. They read the input tables as views of the same names; ``@name`` marks a parameter.
"""

import re
from collections.abc import Mapping
from importlib.resources import files

_SQL_DIR = files("garimpo.queries") / "sql"
_SHARED_CTES_NAME = "shared_tables"

# Parameter values as SQL text: the defaults, followed by per-query overrides.
_DEVELOPER_PARAMS = {
    "campaign": "'developers'",
    "activity": "'4110700'",
    "as_of": "DATE '2026-03-01'",
    "priority_states": "'SP', 'RJ', 'MG', 'PR', 'SC'",
    "bonus_states": "'SP', 'RJ', 'MG', 'DF', 'RS'",
    "age_limits": "2, 7, 15",
    "capital_limits": "1e5, 1e6, 1e7",
    "least_capital": "50000",
    "new_age": "0.5",
    "least_capital_if_new": "500000",
}
_BUILDER_PARAMS = _DEVELOPER_PARAMS | {
    "campaign": "'builders'",
    "activity": "'4120400'",
    "priority_states": "'BA', 'GO', 'PE', 'SP'",
    "bonus_states": "'CE', 'DF', 'SP'",
    "age_limits": "1, 5, 10",
    "capital_limits": "5e4, 5e5, 5e6",
    "least_capital": "20000",
    "new_age": "1",
    "least_capital_if_new": "200000",
}
_QUERY_PARAMS = {
    "sector_campaigns": [_DEVELOPER_PARAMS, _BUILDER_PARAMS],
    "stored_lead_dossiers": [
        _DEVELOPER_PARAMS | {"activity": "'4120400'", "as_of": "DATE '2026-06-30'"}
    ],
}


def list_defined_queries() -> list[str]:
    """Return the names of the queries that have a SQL definition."""
    return sorted(
        {file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir()}
        - {_SHARED_CTES_NAME}
    )


def with_shared_ctes(
    statement: str, params: Mapping[str, str] = _DEVELOPER_PARAMS
) -> str:
    """Prepend the shared CTEs, such as ``extracted``, ``scored`` and ``leads``, and substitute the parameters."""
    template = f"{_read_sql(_SHARED_CTES_NAME)}SELECT * FROM (\n{statement}\n)"
    return re.sub(r"@(\w+)", lambda match: params.get(match[1], match[0]), template)


def build_definition_sql(query_name: str) -> str:
    """Build a query's full SQL definition: its statement rendered per parameter set, combined with UNION ALL."""
    first, *rest = (
        with_shared_ctes(_read_sql(query_name), params)
        for params in _QUERY_PARAMS.get(query_name, [_DEVELOPER_PARAMS])
    )
    return (
        "\nUNION ALL\n".join(f"({statement})" for statement in (first, *rest))
        if rest
        else first
    )


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
