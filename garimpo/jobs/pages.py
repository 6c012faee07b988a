"""Materialized, paginated browsing views with a page index, so that every page costs the same to fetch.

Each row is stored with its position, so ties and duplicates at page boundaries need no special handling. Consecutive
pages share a ``shelf`` partition derived from the page number. Fetching a page lists and reads only that partition.
"""

import json
import math
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from garimpo import schemas
from garimpo.config import DEFAULT_RULES, Rules
from garimpo.errors import UnknownRequestError
from garimpo.functions.constants import collection_literal
from garimpo.jobs.layout import Workspace
from garimpo.jobs.qualification import load_current_run
from garimpo.operators.browsing import PAGE_SIZE, for_display
from garimpo.operators.segments import (
    BY_CAPITAL,
    BY_GROUP,
    DISPLAY_COLUMNS,
    Segment,
    fan_out_segments,
    add_tiebreakers,
    build_views,
)
from garimpo.plans.ordering import SortOrder, add_row_numbers_per_group
from garimpo.schemas import DOUBLE, LONG, build_schema
from garimpo.sources import files
from garimpo.sources.formats import read_parquet, data_skipping_options, write_parquet
from garimpo.sources.versions import VersionedFolder

PAGES_PER_PARTITION = 1_000

_PAGES_PER_ROW_GROUP = 10
_PAGE_COLUMNS = [*DISPLAY_COLUMNS, "qtd_empresas_grupo"]
_POSITION_SCHEMA = build_schema(
    "motivo_exclusao position page view_name", position=LONG, page=LONG
)
_PAGE_ROW_SCHEMA = StructType(
    [*(schemas.LEADS[name] for name in _PAGE_COLUMNS), *_POSITION_SCHEMA]
)

# Fields of a view's sort key. The first two are null unless the view is sorted by group.
_SORT_KEY_FIELDS = ("group_size", "group", "value", "cnpj")
PAGE_INDEX_SCHEMA = build_schema(
    [
        "view_name",
        "page",
        "page_count",
        "leads",
        *(
            f"{boundary}_{field}"
            for boundary in ("first", "last")
            for field in _SORT_KEY_FIELDS
        ),
    ],
    **dict.fromkeys(
        ["page", "page_count", "leads", "first_group_size", "last_group_size"], LONG
    ),
    **dict.fromkeys(["first_value", "last_value"], DOUBLE),
)


def _build_page_index(
    paged_df: DataFrame, views: list[Segment], page_counts: dict[str, int]
) -> DataFrame:
    def is_sorted_by(order: SortOrder) -> Column:
        return F.col("view_name").isin(
            [view.name for view in views if view.order == order]
        )

    sort_key = F.struct(
        F.when(is_sorted_by(BY_GROUP), F.col("qtd_empresas_grupo")).alias("group_size"),
        F.when(is_sorted_by(BY_GROUP), F.col("nome_grupo_economico")).alias("group"),
        F.when(is_sorted_by(BY_CAPITAL), F.col("capital_social"))
        .otherwise(F.col("lead_score"))
        .alias("value"),
        "cnpj",
    )
    page_stats = paged_df.groupBy("view_name", "page").agg(
        F.count("*").alias("leads"),
        F.min_by(sort_key, "position").alias("first"),
        F.max_by(sort_key, "position").alias("last"),
    )
    page_count = collection_literal(page_counts, "map<string, bigint>")[
        F.col("view_name")
    ]
    return page_stats.select(
        "view_name", "page", page_count, "leads", "first.*", "last.*"
    ).toDF(*PAGE_INDEX_SCHEMA.names)


def write_views(
    leads: DataFrame,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    page_size: int = PAGE_SIZE,
    shelf_pages: int = PAGES_PER_PARTITION,
) -> None:
    """Write all views and their page index. The leads are sorted once per distinct sort order."""
    views = list(build_views(rules).values())
    views_with_tiebreakers = (
        replace(view, order=add_tiebreakers(view.order, view.display_columns))
        for view in views
    )
    view_rows = fan_out_segments(
        leads,
        views_with_tiebreakers,
        [*_PAGE_COLUMNS, "motivo_exclusao"],
        in_order=True,
    )
    numbered_df, row_counts = add_row_numbers_per_group(
        view_rows.withColumnRenamed("segment", "view_name"), "view_name"
    )
    page_counts = {
        view.name: math.ceil(row_counts.get(view.name, 0) / page_size) for view in views
    }

    paged_df = numbered_df.withColumn(
        "page", F.expr(f"(position - 1) div {page_size} + 1")
    )
    partitioned_df = paged_df.withColumn(
        "shelf", F.expr(f"(page - 1) div {shelf_pages}")
    )
    sorted_df = partitioned_df.sortWithinPartitions("view_name", "shelf", "position")
    write_options = data_skipping_options(page_size * _PAGES_PER_ROW_GROUP)
    write_parquet(sorted_df, f"{folder}/rows", ["view_name", "shelf"], **write_options)

    index = _build_page_index(paged_df, views, page_counts).sortWithinPartitions(
        "view_name", "page"
    )
    write_parquet(index, f"{folder}/index", ["view_name"])
    columns = {view.name: view.display_columns for view in views}
    manifest = {
        "shelf_pages": shelf_pages,
        "page_counts": page_counts,
        "columns": columns,
    }
    files.write_text(
        leads.sparkSession, f"{folder}/contents.json", json.dumps(manifest)
    )


def _view_sort_key(
    group_size: Column, group: Column, value: Column, cnpj: Column
) -> Column:
    """Build a struct key whose ascending order matches the view's sort order."""
    parts = (
        -group_size.cast("long"),
        group.cast("string"),
        -value.cast("double"),
        cnpj.isNull(),
        cnpj.cast("string"),
    )
    return F.struct(*(part.alias(f"part{i}") for i, part in enumerate(parts)))


@dataclass(frozen=True)
class StoredViews:
    """Reader for the views that ``write_views`` wrote to a folder."""

    spark: SparkSession
    folder: str

    @cached_property
    def _contents(self) -> dict:
        return json.loads(files.read_text(self.spark, f"{self.folder}/contents.json"))

    @cached_property
    def index(self) -> DataFrame:
        """The page index: one row per view and page, with its row count (``leads``) and first and last sort keys."""
        return read_parquet(
            self.spark, f"{self.folder}/index", PAGE_INDEX_SCHEMA
        ).select(*PAGE_INDEX_SCHEMA.names)

    def page_count(self, view: str) -> int:
        """Return the number of pages in a view, or 0 if it is empty.

        Raises:
            UnknownRequestError: If the view does not exist.
        """
        page_counts = self._contents["page_counts"]
        if view not in page_counts:
            raise UnknownRequestError(
                f"There is no view {view}; choose one of {', '.join(page_counts)}."
            )
        return page_counts[view]

    def page(self, view: str, page: int) -> DataFrame:
        """Return one page (1-based), sorted and formatted for display, identical to that page of ``all_pages``.

        Raises:
            UnknownRequestError: If the view or page does not exist.
        """
        page_count = self.page_count(view)
        if not 1 <= page <= page_count:
            raise UnknownRequestError(
                f"The view {view} has {page_count} page(s), so there is no page {page}."
            )
        partition_path = f"{self.folder}/rows/view_name={view}/shelf={(page - 1) // self._contents['shelf_pages']}"
        page_df = read_parquet(self.spark, partition_path, _PAGE_ROW_SCHEMA).filter(
            F.col("page") == page
        )
        display_df = for_display(page_df.coalesce(1).sortWithinPartitions("position"))
        page_count_col = F.lit(page_count).cast("long").alias("page_count")
        return display_df.select(
            "position", "page", page_count_col, *self._contents["columns"][view]
        )

    def seek(
        self,
        view: str,
        value: float,
        cnpj: str | None = "",
        group: str | None = None,
        group_size: int | None = None,
    ) -> int:
        """Return the first page that ends at or after a score or capital value, or the lead with that value and ID.

        Only the index is read. The view sorted by group also requires ``group`` and ``group_size``.
        A key past the end of the view returns the last page.
        """
        last_key = _view_sort_key(
            *(F.col(f"last_{field}") for field in _SORT_KEY_FIELDS)
        )
        target_key = _view_sort_key(*map(F.lit, (group_size, group, value, cnpj)))
        candidate_pages = self.index.filter(
            (F.col("view_name") == view) & (last_key >= target_key)
        )
        return candidate_pages.agg(F.min("page")).first()[0] or self.page_count(view)


def get_or_create_views(spark: SparkSession, workspace: Workspace) -> StoredViews:
    """Return the views of the workspace's current run, materializing them in the run's folder on first access.

    Raises:
        MissingInputError: If the workspace has no stored leads.
    """
    run = load_current_run(spark, workspace)
    versions = VersionedFolder(spark, f"{run.folder}/views")
    return StoredViews(
        spark, versions.once(partial(write_views, run.leads, rules=run.rules))
    )
