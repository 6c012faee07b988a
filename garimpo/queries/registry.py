"""Queries on the raw registry tables."""

from pyspark.sql import DataFrame, SparkSession

from garimpo.operators import market
from garimpo.operators.integrity import build_integrity_report
from garimpo.operators.names import find_similar_names
from garimpo.queries.inputs import QueryInputs


def sector_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leads: the sector's active establishments joined with their company fields."""
    return QueryInputs(spark, data_dir).extract


def sector_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct partner rows of companies with an active establishment in the sector."""
    return QueryInputs(spark, data_dir).partners


def registry_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, invalid keys, orphan records and unparseable values to validate a data refresh."""
    inputs = QueryInputs(spark, data_dir)
    return build_integrity_report(
        inputs.table("estabelecimentos"),
        inputs.table("empresas"),
        inputs.table("socios_raw"),
    )


def activity_market_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market size of each activity code, to help choose another sector."""
    return market.summarize_market_by_activity(
        QueryInputs(spark, data_dir).table("estabelecimentos")
    )


def approx_market_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of companies and phones per primary activity, by state and nationally."""
    return market.estimate_market_reach(
        QueryInputs(spark, data_dir).table("estabelecimentos")
    )


def frequent_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phone numbers and email addresses listed by at least 0.1% of establishments."""
    return market.find_frequent_contacts(
        QueryInputs(spark, data_dir).table("estabelecimentos")
    )


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of sector companies whose legal names share at least 80% of their tokens."""
    return find_similar_names(QueryInputs(spark, data_dir).companies)
