"""The landing area, where the registry's monthly archives arrive as ``YYYY-MM/<Family><n>.zip``.

Landed files are represented as a DataFrame with ``file_path``, ``advertised_bytes`` and ``landed_at``. Each file's
content is either inlined in ``file_bytes``, or referenced by ``file_uri`` with its size in ``landed_bytes``.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from garimpo import schemas
from garimpo.errors import SnapshotNotReadyError
from garimpo.plans.joins import skew_join
from garimpo.plans.scratch import materialize
from garimpo.sources import files


@dataclass(frozen=True)
class ArchiveFamily:
    """An archive type and the raw table its records are loaded into.

    Attributes:
        strict: Whether a malformed record fails the load instead of being quarantined.
    """

    name: str
    table: str
    schema: StructType
    strict: bool = False


COMPANIES = ArchiveFamily("Empresas", "empresas", schemas.COMPANIES)
ESTABLISHMENTS = ArchiveFamily(
    "Estabelecimentos", "estabelecimentos", schemas.ESTABLISHMENTS
)
PARTNERS = ArchiveFamily("Socios", "socios_raw", schemas.RAW_PARTNERS, strict=True)
FAMILIES = (COMPANIES, ESTABLISHMENTS, PARTNERS)
REQUIRED_FAMILIES = (COMPANIES, ESTABLISHMENTS)

STATUS_COMPLETE = "complete"

_MONTH_FOLDER_PATTERN = r"\A([0-9]{4}-[0-9]{2})/"
_FAMILY_ARCHIVE_PATTERN = (
    _MONTH_FOLDER_PATTERN
    + "("
    + "|".join(family.name for family in FAMILIES)
    + r")[^/]*\.[Zz][Ii][Pp]\z"
)


class LandedMonths(NamedTuple):
    """The landed months, split by completeness and sorted oldest first."""

    complete: list[str]
    incomplete: list[str]


def list_landing_folder(
    spark: SparkSession, folder: str, manifest: DataFrame | None = None
) -> DataFrame:
    """List a folder on shared storage as a landed files DataFrame, without reading file contents.

    Args:
        spark: The Spark session.
        folder: The landing folder, with one subfolder per month.
        manifest: The publisher's file listing (``file_path``, ``advertised_bytes``), used to detect truncated and
            missing files. Files not in the manifest are assumed to be complete.
    """
    files.require(
        spark,
        folder,
        "landing folder",
        "Download a month's archives into a YYYY-MM subfolder of it.",
    )
    root = files.qualified(spark, folder).rstrip("/") + "/"
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    landed_files = listing.select(
        F.substr("path", F.lit(len(root) + 1)).alias("file_path"),
        F.col("path").alias("file_uri"),
        F.col("length").alias("landed_bytes"),
        F.col("modificationTime").alias("landed_at"),
    )
    if manifest is None:
        return landed_files.withColumn("advertised_bytes", F.col("landed_bytes"))
    joined = landed_files.join(
        manifest.select("file_path", "advertised_bytes"), "file_path", "full"
    )
    return joined.withColumn(
        "advertised_bytes", F.coalesce("advertised_bytes", "landed_bytes")
    ).fillna(0, "landed_bytes")


def get_content_column(landed_files: DataFrame) -> str:
    """Return the name of the column that holds or references the file content."""
    return "file_bytes" if "file_bytes" in landed_files.columns else "file_uri"


def _extract_path_part(pattern: str, group: int) -> Column:
    return F.nullif(F.regexp_extract("file_path", pattern, group), F.lit(""))


def select_family_archives(landed_files: DataFrame) -> DataFrame:
    """Return the archives of the three families, with ``competencia`` (the month), ``family``, size and ``status``."""
    if get_content_column(landed_files) == "file_bytes":
        landed_files = landed_files.withColumn(
            "landed_bytes", F.length("file_bytes").cast("long")
        )
    size = F.col("landed_bytes")
    expected_size = F.col("advertised_bytes")
    status = (
        F.when(size == expected_size, STATUS_COMPLETE)
        .when(size > expected_size, "oversize")
        .when(size == 0, "missing")
    )
    return landed_files.filter(
        F.col("file_path").rlike(_FAMILY_ARCHIVE_PATTERN)
    ).withColumns(
        {
            "competencia": _extract_path_part(_FAMILY_ARCHIVE_PATTERN, 1),
            "family": _extract_path_part(_FAMILY_ARCHIVE_PATTERN, 2),
            "file_name": F.substring_index("file_path", "/", -1),
            "status": status.otherwise("partial"),
        }
    )


def get_latest_month(landed_files: DataFrame) -> str:
    """Return the name of the latest month folder.

    Raises:
        SnapshotNotReadyError: If there is no month folder, or if the latest one contains no family archive.
    """
    latest_month, latest_archive_month = landed_files.agg(
        F.max(_extract_path_part(_MONTH_FOLDER_PATTERN, 1)),
        F.max(_extract_path_part(_FAMILY_ARCHIVE_PATTERN, 1)),
    ).first()
    if latest_month is None:
        raise SnapshotNotReadyError("No landed file lies in a YYYY-MM folder.")
    if latest_month != latest_archive_month:
        raise SnapshotNotReadyError(
            f"The latest month, {latest_month}, has no Empresas, Estabelecimentos or Socios archive."
        )
    return latest_month


def select_month_archives(landed_files: DataFrame, month: str) -> DataFrame:
    """Return the family archives of one month, including incomplete ones."""
    return select_family_archives(
        landed_files.filter(F.col("file_path").startswith(f"{month}/"))
    )


def require_complete(
    archives: DataFrame, required_families: tuple[ArchiveFamily, ...] = ()
) -> None:
    """Raise ``SnapshotNotReadyError`` if an archive differs from its advertised size or a required family is missing."""
    incomplete_path = F.when(F.col("status") != STATUS_COMPLETE, F.col("file_path"))
    incomplete_count, example_path, present_families = archives.agg(
        F.count(incomplete_path), F.min(incomplete_path), F.collect_set("family")
    ).first()
    if incomplete_count:
        raise SnapshotNotReadyError(
            f"{incomplete_count} archive(s) differ from their advertised size, among them {example_path}."
        )
    missing_families = [
        family.name
        for family in required_families
        if family.name not in present_families
    ]
    if missing_families:
        raise SnapshotNotReadyError(
            f"The snapshot has no {' or '.join(missing_families)} archive."
        )


def _month_completeness(archives: DataFrame) -> DataFrame:
    is_complete = F.bool_and(F.col("status") == STATUS_COMPLETE)
    for family in REQUIRED_FAMILIES:
        is_complete &= F.bool_or(F.col("family") == family.name)
    return archives.groupBy("competencia").agg(is_complete.alias("month_complete"))


def get_landed_months(landed_files: DataFrame) -> LandedMonths:
    """Split the landed months by completeness. A complete month has every required family and no incomplete archive."""
    completeness = dict(
        _month_completeness(select_family_archives(landed_files)).collect()
    )
    complete_months = {
        month for month, is_complete in completeness.items() if is_complete
    }
    return LandedMonths(
        sorted(complete_months), sorted(completeness.keys() - complete_months)
    )


def audit_sizes(landed_files: DataFrame) -> DataFrame:
    """Return each family archive with its status, the bytes left to download, and whether its month is complete.

    A partial download can be resumed, but an oversize file must be downloaded again in full.
    """
    reusable_bytes = F.when(F.col("status") == "oversize", 0).otherwise(
        F.col("landed_bytes")
    )
    bytes_to_fetch = (F.col("advertised_bytes") - reusable_bytes).alias(
        "bytes_to_fetch"
    )
    sizes = materialize(
        select_family_archives(landed_files).select(
            "file_path",
            "competencia",
            "family",
            "landed_bytes",
            "status",
            bytes_to_fetch,
        )
    )
    return skew_join(sizes, _month_completeness(sizes), "competencia").select(
        *sizes.columns, "month_complete"
    )
