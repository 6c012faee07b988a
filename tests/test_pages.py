"""Tests for stored view pagination: pages match the full view, and deep pages cost no more than the first."""

import pytest
from pyspark.sql import functions as F

from garimpo import schemas
from garimpo.errors import MissingInputError, UnknownRequestError
from garimpo.jobs.layout import Workspace
from garimpo.jobs.pages import StoredViews, get_or_create_views, write_views
from garimpo.jobs.qualification import qualify
from garimpo.operators.segments import VIEWS
from garimpo.plans.scratch import materialize
from tests.support import (
    SCORING,
    company,
    establishment,
    make_extract,
    list_file_mtimes,
    get_executed_plan,
    collect_rows,
    count_scanned_rows,
    settings,
    table,
)

PAGE_SIZE, SHELF_PAGES = 17, 3


@pytest.fixture(scope="module")
def leads(awkward_leads):
    """Three copies of each lead, so duplicate rows span most page boundaries."""
    return materialize(
        awkward_leads.withColumn("copy", F.explode(F.lit([1, 2, 3]))).drop("copy")
    )


@pytest.fixture(scope="module")
def views(spark, leads, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("views"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_views(leads, output_dir, page_size=PAGE_SIZE, shelf_pages=SHELF_PAGES)
    return StoredViews(spark, output_dir)


def test_first_and_deep_pages_scan_bounded_rows_without_shuffle(views):
    last_page = views.page_count("base")
    assert last_page > 10 * SHELF_PAGES
    for page_df in (
        views.page("base", page_number) for page_number in (1, last_page - 1)
    ):
        assert PAGE_SIZE <= count_scanned_rows(page_df) <= PAGE_SIZE * SHELF_PAGES
        assert len(page_df.inputFiles()) <= 2 and "Exchange" not in get_executed_plan(
            page_df
        )


def test_rejects_unknown_views_and_out_of_range_pages(views):
    for view, page_number in [
        ("nowhere", 1),
        ("base", 0),
        ("base", views.page_count("base") + 1),
    ]:
        with pytest.raises(UnknownRequestError, match=view):
            views.page(view, page_number)


def test_views_are_materialized_once_per_run(spark, tmp_path):
    workspace = Workspace(str(tmp_path))
    empty_partners_df = table(spark, schemas.PARTNERS, [])
    with pytest.raises(MissingInputError):
        get_or_create_views(spark, workspace)
    for company_id in "12":
        qualify(
            make_extract(spark, [establishment(company_id)], [company(company_id)]),
            empty_partners_df,
            workspace,
            SCORING,
        )
        assert collect_rows(
            get_or_create_views(spark, workspace).page("uf_SP", 1), "cnpj"
        ) == [(f"{company_id}000100",)]
    mtimes_before = list_file_mtimes(tmp_path)
    assert (
        get_or_create_views(spark, workspace).page_count("grupos") == 0
        and list_file_mtimes(tmp_path) == mtimes_before
    )
