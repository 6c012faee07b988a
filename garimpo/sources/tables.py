"""Schemas and reader for the input tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from garimpo import schemas
from garimpo.sources.formats import read_parquet

INPUT_SCHEMAS = {
    "estabelecimentos": schemas.ESTABLISHMENTS,
    "empresas": schemas.COMPANIES,
    "socios_raw": schemas.RAW_PARTNERS,
    "landed_files": schemas.LANDED_FILES,
    "lead_selections": schemas.LEAD_SELECTIONS,
    "lead_outcomes": schemas.LEAD_OUTCOMES,
    "watchlist": schemas.WATCHLIST,
    "search_requests": schemas.SEARCH_REQUESTS,
    "free_mail_domains": schemas.FREE_MAIL_DOMAINS,
    "partner_filings": schemas.PARTNER_FILINGS,
}


@dataclass(frozen=True)
class DataFolder:
    """A directory with one ``<table>.parquet`` file or dataset for each ``INPUT_SCHEMAS`` table that a job needs."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        return read_parquet(
            self.spark, self.path(table_name), INPUT_SCHEMAS[table_name]
        )
