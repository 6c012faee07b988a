"""Sorted copies (layouts) of the leads and partners tables, optimized for data skipping on lookups.

A lookup filters the layout whose sort order fits it and prunes data at two levels. A small table of per-file min/max
statistics selects the files to open. Within those, Spark skips row groups using min/max statistics and Bloom filters.
"""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_, ge, gt, le, lt
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from garimpo.errors import UnknownRequestError
from garimpo.functions.constants import collection_literal
from garimpo.operators.segments import BY_CAPITAL
from garimpo.plans.bundles import apply_with_packed_strings
from garimpo.plans.clustering import z_ordered
from garimpo.plans.concurrency import run_concurrently
from garimpo.plans.joins import skew_join
from garimpo.plans.key_filter import prefilter_by_keys
from garimpo.plans.ordering import SortOrder, ascending_order, sorted_evenly
from garimpo.schemas import PARTNERS, build_schema
from garimpo.sources.formats import (
    create_empty_df,
    read_parquet,
    data_skipping_options,
    write_parquet,
)

ROW_GROUP_ROWS = 5_000
# Maximum number of values in a pushed-down IN filter. Larger DataFrames of keys are joined, with the same result.
MAX_IN_LIST_VALUES = 1_000
# Maximum number of files to read by explicit path. A broader lookup lists the whole layout, with the same result.
MOST_LISTED_FILES = 10_000


class TableLayout(NamedTuple):
    """A copy of ``leads`` or ``partners``, range-sorted by ``order`` or Z-ordered by the ``curve`` columns.

    Hash bucketing would also support lookups, but would put all rows of the largest company in one task and file.
    Partitioning by state would turn an empty state string into null.
    """

    table: str
    order: SortOrder = ()
    curve: tuple[str, ...] = ()
    bloom_filters: tuple[str, ...] = ()

    def arrange(self, rows: DataFrame) -> DataFrame:
        if self.curve:
            return apply_with_packed_strings(
                rows, self.curve, partial(z_ordered, columns=self.curve)
            )
        return apply_with_packed_strings(
            rows,
            [key.name for key in self.order],
            partial(sorted_evenly, order=self.order),
        )


LAYOUTS = {
    # An ID falls within the min/max range of one row group per state. Bloom filters identify the one that contains it.
    "leads": TableLayout(
        "leads",
        ascending_order("uf", "cnpj_basico", "cnpj"),
        bloom_filters=("cnpj_basico", "cnpj"),
    ),
    "leads_by_group": TableLayout(
        "leads", ascending_order("nome_grupo_economico") + BY_CAPITAL
    ),
    "leads_by_profile": TableLayout(
        "leads", curve=("capital_social", "lead_score", "municipio")
    ),
    "partners": TableLayout("partners", ascending_order("cnpj_basico")),
    "partners_by_id": TableLayout(
        "partners", ascending_order("cpf_cnpj_socio", "cnpj_basico")
    ),
}


class Lookup(NamedTuple):
    layout: str
    column: str


# Ordered by typical selectivity, most selective first. When lookups are combined, the first one determines the layout.
LOOKUPS = {
    "cnpj": Lookup("leads", "cnpj"),
    "cnpj_basico": Lookup("leads", "cnpj_basico"),
    "nome_grupo_economico": Lookup("leads_by_group", "nome_grupo_economico"),
    "municipio": Lookup("leads_by_profile", "municipio"),
    "lead_score": Lookup("leads_by_profile", "lead_score"),
    "capital_social": Lookup("leads_by_profile", "capital_social"),
    "uf": Lookup("leads", "uf"),
    "partner_company": Lookup("partners", "cnpj_basico"),
    "partner_id": Lookup("partners_by_id", "cpf_cnpj_socio"),
}


@dataclass(frozen=True)
class ValueRange:
    """A range predicate that matches values satisfying all of the given bounds."""

    at_least: Any = None
    above: Any = None
    at_most: Any = None
    below: Any = None

    def overlaps(self, min_value: Column, max_value: Column) -> Column:
        bounds = [(ge, max_value, self.at_least), (gt, max_value, self.above)]
        bounds += [(le, min_value, self.at_most), (lt, min_value, self.below)]
        conditions = (
            compare(endpoint, bound)
            for compare, endpoint, bound in bounds
            if bound is not None
        )
        return reduce(and_, conditions, min_value.isNotNull())


LookupCriterion = Collection | DataFrame | ValueRange


def _normalize_criterion(
    column: str, criterion: LookupCriterion
) -> list | DataFrame | ValueRange:
    if isinstance(criterion, ValueRange):
        return criterion
    if isinstance(criterion, DataFrame):
        keys_df = criterion.select(column).dropna().distinct()
        values = [value for (value,) in keys_df.head(MAX_IN_LIST_VALUES + 1)]
        return keys_df if len(values) > MAX_IN_LIST_VALUES else values
    return (
        [criterion]
        if isinstance(criterion, str)
        else [value for value in criterion if value is not None]
    )


def _row_matches(value: Column, criterion: list | ValueRange) -> Column:
    return (
        criterion.overlaps(value, value)
        if isinstance(criterion, ValueRange)
        else value.isin(criterion)
    )


def _file_may_match(field: StructField, criterion: list | ValueRange) -> Column:
    min_value = F.col(field.name)["least"]
    max_value = F.col(field.name)["greatest"]
    if isinstance(criterion, ValueRange):
        return criterion.overlaps(min_value, max_value)
    typed_values = collection_literal(criterion, "array<string>").cast(
        ArrayType(field.dataType)
    )
    return F.exists(typed_values, lambda value: value.between(min_value, max_value))


def _select_layout(names: Collection[str]) -> str:
    if unknown := [name for name in names if name not in LOOKUPS]:
        raise UnknownRequestError(
            f"There is no lookup by {unknown[0]}; choose one of {', '.join(LOOKUPS)}."
        )
    layouts = [lookup.layout for name, lookup in LOOKUPS.items() if name in names]
    if len({LAYOUTS[layout].table for layout in layouts}) != 1:
        raise UnknownRequestError(
            "Give one or more lookups, all of leads or all of partners."
        )
    return layouts[0]


def _file_stats_schema(layout: str, table_schema: StructType) -> StructType:
    """Return the schema of a layout's file statistics: the ``file`` name and the min/max of each lookup column."""
    columns = {
        lookup.column: table_schema[lookup.column].dataType
        for lookup in LOOKUPS.values()
        if lookup.layout == layout
    }
    return build_schema(
        ["file", *columns],
        **{
            name: build_schema("least greatest", dtype)
            for name, dtype in columns.items()
        },
    )


def _compute_file_stats(layout: str, stored_df: DataFrame) -> DataFrame:
    _, *columns = _file_stats_schema(layout, stored_df.schema).names
    min_max_aggs = (
        F.struct(F.min(name).alias("least"), F.max(name).alias("greatest")).alias(name)
        for name in columns
    )
    return stored_df.groupBy(F.col("_metadata.file_name").alias("file")).agg(
        *min_max_aggs
    )


def write_layouts(
    leads: DataFrame,
    partners: DataFrame,
    folder: str,
    names: Iterable[str] = LAYOUTS,
    rows_per_group: int = ROW_GROUP_ROWS,
) -> None:
    """Write the named ``LAYOUTS`` and their file statistics to a folder. Both inputs are scanned multiple times."""
    spark = leads.sparkSession
    tables = {"leads": leads, "partners": partners}

    def write_layout(name: str, layout: TableLayout) -> None:
        df = tables[layout.table]
        options = data_skipping_options(rows_per_group, layout.bloom_filters)
        write_parquet(
            layout.arrange(df), f"{folder}/{name}", compression="zstd", **options
        )
        file_stats = _compute_file_stats(
            name, read_parquet(spark, f"{folder}/{name}", df.schema)
        )
        write_parquet(file_stats, f"{folder}/file_ranges/{name}")

    run_concurrently(
        spark, [partial(write_layout, name, LAYOUTS[name]) for name in names]
    )


@dataclass(frozen=True)
class LookupTables:
    """A consistent snapshot of the layouts written together to one folder, unaffected by later writes."""

    spark: SparkSession
    folder: str
    lead_schema: StructType

    def _schema(self, layout: str) -> StructType:
        return self.lead_schema if LAYOUTS[layout].table == "leads" else PARTNERS

    def table(self, layout: str) -> DataFrame:
        return read_parquet(self.spark, f"{self.folder}/{layout}", self._schema(layout))

    def _files_where(self, layout: str, file_filter: Column) -> DataFrame:
        """Read the files whose min/max statistics satisfy the filter, or the whole layout if too many do."""
        schema = self._schema(layout)
        file_stats = read_parquet(
            self.spark,
            f"{self.folder}/file_ranges/{layout}",
            _file_stats_schema(layout, schema),
        )
        file_names = (
            file_stats.filter(file_filter).select("file").head(MOST_LISTED_FILES + 1)
        )
        if len(file_names) > MOST_LISTED_FILES:
            return self.table(layout)
        paths = [f"{self.folder}/{layout}/{name}" for (name,) in file_names]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def lookup(self, name: str, criterion: LookupCriterion) -> DataFrame:
        """Return all rows, with all columns, that match one of the ``LOOKUPS``. Nothing is written.

        Strings are compared exactly, nulls never match, and duplicate lookup values do not duplicate rows.

        Args:
            criterion: A string, a collection of values, a DataFrame of any size with the lookup column, or a range.

        Raises:
            UnknownRequestError: If the lookup does not exist.
        """
        return self.matching({name: criterion})

    def matching(self, criteria: Mapping[str, LookupCriterion]) -> DataFrame:
        """Return the rows that match all of the criteria, reading from a single layout.

        Municipality, score and capital are Z-ordered together, so combining them scans far less than any one alone.

        Raises:
            UnknownRequestError: If a lookup is unknown, none is given, or the lookups mix leads and partners.
        """
        layout = _select_layout(criteria)
        file_filter = F.lit(True)
        row_filter = F.lit(True)
        keys_by_column = {}
        for name, criterion in criteria.items():
            column = LOOKUPS[name].column
            criterion = _normalize_criterion(column, criterion)
            if isinstance(criterion, DataFrame):
                keys_by_column[column] = criterion
                continue
            row_filter &= _row_matches(F.col(column), criterion)
            if LOOKUPS[name].layout == layout:
                file_filter &= _file_may_match(self._schema(layout)[column], criterion)
        df = self._files_where(layout, file_filter).filter(row_filter)
        for column, keys_df in keys_by_column.items():
            df = skew_join(
                prefilter_by_keys(df, keys_df, column), keys_df, column, "left_semi"
            ).select(*df.columns)
        return df
