"""Test that every query with a SQL definition returns the same result as that definition in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from garimpo.queries.catalog import QUERIES
from garimpo.queries.definitions import list_defined_queries, build_definition_sql
from tests.support import assert_same_rows, connect_duckdb, collect_rows

_GROUP_SORT_COLUMNS = [
    "qtd_empresas_grupo",
    "nome_grupo_economico",
    "lead_score",
    "cnpj",
]

# Sort columns of the queries that guarantee a row order.
SORT_COLUMNS_BY_QUERY = {
    "top_leads": ["position"],
    "new_company_leads": ["capital_social", "cnpj"],
    "large_established_leads": ["capital_social", "cnpj"],
    "contactable_leads": ["lead_score", "cnpj"],
    "grouped_leads": _GROUP_SORT_COLUMNS,
    "larger_group_leads": _GROUP_SORT_COLUMNS,
    "attribute_filter": ["qtd_estabelecimentos", "cnpj"],
    "group_siblings": ["watched_cnpj", "capital_social", "cnpj"],
    "state_ranking": ["capital_total_bi"],
    "qualified_lead_pages": ["position"],
    "crm_contact_list": ["position"],
    "dialler_list": ["position"],
    "email_list": ["position"],
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def results(spark, request, folder):
    """Yield a future of (columns, rows) per selected query. Small jobs leave most cores idle, so run them concurrently."""
    data_dir = request.getfixturevalue(folder)
    selected_cases = (
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    )

    def run_query(name: str) -> tuple[list[str], list[tuple]]:
        result_df = QUERIES[name](spark, data_dir)
        return result_df.columns, collect_rows(result_df)

    with ThreadPoolExecutor(4) as pool:
        yield {
            case["name"]: pool.submit(run_query, case["name"])
            for case in selected_cases
            if case["folder"] == folder
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_defined_queries())
def test_query_matches_sql_definition(request, results, folder, name):
    actual_columns, actual = results[name].result()
    with connect_duckdb(request.getfixturevalue(folder)) as connection:
        relation = connection.sql(build_definition_sql(name))
        expected_columns = relation.columns
        expected = relation.fetchall()

    assert actual_columns == expected_columns
    assert_same_rows(actual, expected)
    assert expected or folder == "empty_dir", "the data should exercise the query"

    sort_indices = [
        expected_columns.index(column) for column in SORT_COLUMNS_BY_QUERY.get(name, [])
    ]
    assert [[row[i] for i in sort_indices] for row in actual] == [
        [row[i] for i in sort_indices] for row in expected
    ]
