"""Data quality checks for registry snapshot faults that would silently drop or duplicate leads, or zero their values."""

from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garimpo.functions.registry import parse_capital, parse_date
from garimpo.plans.concurrency import run_concurrently
from garimpo.plans.joins import skew_join
from garimpo.plans.scratch import materialize


def _count_unparseable(raw: Column, parsed: Column) -> Column:
    return F.count_if(raw.isNotNull() & parsed.isNull())


def _sum_or_zero(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).alias(column)


def _count_duplicate_rows(table: DataFrame) -> DataFrame:
    """Count the extra copies of each potentially duplicated row.

    Full rows are shuffled only if their hash occurs more than once, which is a small fraction of a healthy table.
    """
    hashed = table.withColumn("_hash", F.xxhash64(*table.columns))
    duplicate_hashes = materialize(
        hashed.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    row_counts = (
        skew_join(hashed, duplicate_hashes, "_hash", "left_semi")
        .groupBy(*table.columns)
        .count()
    )
    return row_counts.select((F.col("count") - 1).alias("repeated_row"))


def _aggregate_by_key(
    table: DataFrame, key_columns: Sequence[str], *faults: Column
) -> DataFrame:
    """Return one row per key with its row count, null and duplicate key counts, and the ``faults`` aggregates."""
    has_null_key = reduce(or_, (F.isnull(column) for column in key_columns))
    row_count = F.col("total_rows")
    key_counts = table.groupBy(*key_columns).agg(
        F.count("*").alias("total_rows"), *faults
    )
    return key_counts.withColumns(
        {
            "null_key": F.when(has_null_key, row_count),
            "repeated_key": F.when(~has_null_key, row_count - 1),
        }
    )


def _with_orphan_counts(counted: DataFrame, companies: DataFrame) -> DataFrame:
    company_keys = (
        companies.select("cnpj_basico").distinct().withColumn("_known", F.lit(True))
    )
    flagged = skew_join(counted, company_keys, "cnpj_basico", "left")
    return flagged.withColumn(
        "no_company", F.when(F.isnull("_known"), F.col("total_rows"))
    )


def _build_table_report(
    table_name: str, table: DataFrame, counted: DataFrame, faults: Sequence[str]
) -> DataFrame:
    faults = ["repeated_row", *faults]
    fault_counts = counted.unionByName(
        _count_duplicate_rows(table), allowMissingColumns=True
    )
    totals = fault_counts.agg(
        *(_sum_or_zero(column) for column in ["total_rows", *faults])
    )
    by_fault = totals.unpivot("total_rows", faults, "fault", "bad_rows")
    return by_fault.select(
        F.lit(table_name).alias("table_name"), "fault", "bad_rows", "total_rows"
    )


def build_integrity_report(
    establishments: DataFrame, companies: DataFrame, raw_partners: DataFrame
) -> DataFrame:
    """Report ``bad_rows`` and ``total_rows`` per raw table and fault type. A row can count towards several faults."""
    start_date = F.col("data_inicio_atividade")
    capital = F.col("capital_social")
    by_establishment = _aggregate_by_key(
        establishments,
        ["cnpj_basico", "cnpj_ordem", "cnpj_dv"],
        _count_unparseable(start_date, parse_date(start_date)).alias("bad_start_date"),
    )
    by_company = _aggregate_by_key(
        companies,
        ["cnpj_basico"],
        _count_unparseable(capital, parse_capital(capital)).alias("bad_capital"),
    )
    partners_by_company = raw_partners.groupBy("cnpj_basico").agg(
        F.count("*").alias("total_rows")
    )
    checks = [
        (
            "estabelecimentos",
            establishments,
            _with_orphan_counts(by_establishment, companies),
            ["null_key", "repeated_key", "no_company", "bad_start_date"],
        ),
        (
            "empresas",
            companies,
            by_company,
            ["null_key", "repeated_key", "bad_capital"],
        ),
        (
            "socios_raw",
            raw_partners,
            _with_orphan_counts(partners_by_company, companies),
            ["no_company"],
        ),
    ]
    reports = run_concurrently(
        companies.sparkSession,
        [partial(_build_table_report, *check) for check in checks],
    )
    return reduce(DataFrame.unionByName, reports)
