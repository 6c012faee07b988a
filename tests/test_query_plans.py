"""Tests for the physical plans of the core queries: minimal scans, a single shuffle and no Python UDFs."""

import re

import pytest

from garimpo.queries import features, publishing, registry, views
from tests.support import executed_plans, get_executed_plan, settings


@pytest.fixture(autouse=True)
def whole_plan_text(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def test_sector_filter_and_projection_are_pushed_down(spark, sample_dir):
    plan = get_executed_plan(features.lead_geography(spark, sample_dir))
    scan = next(
        line for line in plan.splitlines() if "estabelecimentos.parquet" in line
    )
    assert (
        "EqualTo(situacao_cadastral,02)" in scan
        and "StringContains(cnae_secundario,4110700)" in scan
    )
    columns = re.findall(r"(\w+):string", scan.split("ReadSchema")[1])
    assert (
        columns
        == "cnpj_basico cnpj_ordem cnpj_dv situacao_cadastral cnae_principal cnae_secundario uf".split()
    )


def test_sector_extract_shuffles_each_table_once(spark, sample_dir, as_if_large):
    assert (
        get_executed_plan(registry.sector_extract(spark, sample_dir)).count(
            "Exchange hashpartitioning"
        )
        == 2
    )


def test_top_leads_avoids_global_sort_and_python_udfs(spark, sample_dir):
    plan = get_executed_plan(views.top_leads(spark, sample_dir))
    assert "TakeOrderedAndProject(limit=100" in plan
    assert not re.search("rangepartitioning|Python|Arrow", plan)


@pytest.mark.parametrize(
    "query", [views.lead_search, views.partner_search, features.reweighted_scores]
)
def test_search_and_ranking_queries_avoid_cross_join_and_single_partition(
    spark, sample_dir, as_if_large, query
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition",
        get_executed_plan(query(spark, sample_dir)),
    )


def scanned_files(plan: str) -> list[str]:
    """Return the source of each executed scan in the plan as ``name.format``."""
    final_plan = re.split(r"== Initial Plan ==|\n\n", plan)[0]
    scans = re.findall(
        r"\((\d+)\) Scan (\w+) *\n(?:.+\n)*?Location: .*/(\w+)(?:\.parquet)?\]", plan
    )
    return [
        f"{name}.{file_format}"
        for node_id, file_format, name in scans
        if f"({node_id})" in final_plan
    ]


@pytest.mark.parametrize(
    ("query", "inputs"),
    [
        (
            publishing.segment_fanout,
            ["estabelecimentos.parquet", "empresas.parquet", "socios_raw.parquet"],
        ),
        (
            views.larger_group_leads,
            ["estabelecimentos.parquet", "empresas.parquet", "socios_raw.parquet"],
        ),
        (publishing.lead_qualification, ["extract.csv", "partners.csv"]),
    ],
)
def test_job_scans_each_input_once(spark, awkward_dir, query, inputs):
    with executed_plans(spark) as plans:
        query(spark, awkward_dir).collect()
    scanned_inputs = [name for plan in plans for name in scanned_files(plan)]
    assert [scanned_inputs.count(name) for name in inputs] == [1] * len(inputs)
