"""Extract a single sector from the registry.

``extra_keys`` lists additional join keys, such as the month. It allows several snapshots to be processed
in one query plan without joining rows across snapshots.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garimpo import schemas
from garimpo.config import DEVELOPERS_SECTOR, Sector
from garimpo.functions.registry import (
    establishment_id,
    in_sector,
    office_type,
    parse_capital,
)
from garimpo.plans.joins import salted_join, estimate_hot_keys, skew_join
from garimpo.plans.key_filter import prefilter_by_keys


def with_numeric_capital(companies: DataFrame) -> DataFrame:
    """Parse ``capital_social`` in raw company rows as a number. Unparseable values become null."""
    return companies.withColumn(
        "capital_social", parse_capital(F.col("capital_social"))
    )


def join_companies(
    establishments: DataFrame, companies: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Inner join establishments to their companies and project to the extract schema.

    Establishments without a company are dropped, and duplicates on either side fan out. The few companies with a
    large share of the establishments are salted to spread their rows across tasks.
    """
    hot_keys = estimate_hot_keys(establishments, "cnpj_basico")
    office = office_type(F.col("matriz_filial"))
    parsed_establishments = establishments.withColumns(
        {"cnpj": establishment_id(), "matriz_filial": office}
    )
    # Both tables grow, so neither is broadcast. The shuffle also balances the scoring load regardless of file layout.
    parsed_companies = with_numeric_capital(companies.hint("merge"))
    joined = salted_join(
        parsed_establishments,
        parsed_companies,
        [*extra_keys, "cnpj_basico"],
        hot_keys,
        spread_by="cnpj",
    )
    return joined.select(*extra_keys, *schemas.EXTRACT.names)


def extract_sector(
    establishments: DataFrame,
    companies: DataFrame,
    sector: Sector = DEVELOPERS_SECTOR,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Filter establishments to the sector and apply ``join_companies``. Each output row is one lead.

    Nearly all companies outside the sector are filtered out before the shuffle.
    """
    sector_establishments = establishments.filter(in_sector(sector))
    return join_companies(
        sector_establishments,
        prefilter_by_keys(companies, sector_establishments, "cnpj_basico"),
        extra_keys,
    )


def semi_join_companies(
    df: DataFrame, companies: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of ``df`` whose ``cnpj_basico`` exists in ``companies``."""
    join_keys = [*extra_keys, "cnpj_basico"]
    return skew_join(
        prefilter_by_keys(df, companies, "cnpj_basico"),
        companies.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
    )


def deduplicate_partners(
    raw_partners: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Drop the representative's id from partner rows, then deduplicate on the remaining columns."""
    return raw_partners.select(*extra_keys, *schemas.PARTNERS.names).distinct()


def extract_partners(
    establishments: DataFrame,
    raw_partners: DataFrame,
    sector: Sector = DEVELOPERS_SECTOR,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Return the deduplicated partners of companies with an establishment in the sector. No company row is required."""
    return deduplicate_partners(
        semi_join_companies(
            raw_partners, establishments.filter(in_sector(sector)), extra_keys
        ),
        extra_keys,
    )


def extract_companies(
    establishments: DataFrame,
    companies: DataFrame,
    sector: Sector = DEVELOPERS_SECTOR,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Return the sector's company rows with numeric capital, without duplicating them per branch.

    Company-level jobs read this instead of the extract.
    """
    return with_numeric_capital(
        semi_join_companies(
            companies, establishments.filter(in_sector(sector)), extra_keys
        )
    )
