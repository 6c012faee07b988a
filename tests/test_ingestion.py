"""Tests for ingesting landed archives into raw tables. All corrupted bytes and records are synthetic."""

import io
import random
import re
import zipfile
from collections import defaultdict

import pytest

from garimpo import schemas
from garimpo.errors import SnapshotNotReadyError
from garimpo.jobs.extraction import extract_snapshot, load_extraction
from garimpo.jobs.layout import Workspace
from garimpo.queries import ingestion, streams
from garimpo.queries.definitions import build_definition_sql
from garimpo.sources import landing
from tests.plain_reader import (
    decode_member,
    complete_archives,
    query_month,
    read_records,
)
from tests.support import (
    assert_same_rows,
    company,
    to_registry_bytes,
    establishment,
    make_landed_file,
    make_landed_month,
    partner,
    collect_rows,
    table,
    make_zip,
)

LATEST_MONTH = "2026-02"


def make_landed_df(spark, *files):
    return table(spark, schemas.LANDED_FILES, files)


def make_archives_df(spark, *files):
    return landing.select_family_archives(make_landed_df(spark, *files))


def make_company_archive(path: str, *roots: str, **options) -> dict:
    return make_landed_file(
        path,
        make_zip(to_registry_bytes(schemas.COMPANIES, map(company, roots))),
        **options,
    )


def list_text_files(directory) -> dict:
    """Map each Parquet file of stored archive members to its modification time."""
    return {
        path: path.stat().st_mtime_ns for path in directory.glob("text/**/*.parquet")
    }


def with_corrupt_content(file: dict) -> dict:
    """Return a copy of the landed file with same-length invalid content, so any attempt to unzip it fails."""
    return {**file, "file_bytes": b"x" * len(file["file_bytes"])}


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize(
    ("scan", "family"),
    [
        (ingestion.establishment_scan, landing.ESTABLISHMENTS),
        (ingestion.company_scan, landing.COMPANIES),
        (ingestion.partner_scan, landing.PARTNERS),
    ],
)
def test_scans_match_reference_reader(spark, request, scan, family, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        scan(spark, data_dir), read_records(data_dir, LATEST_MONTH, family)
    )


def test_transcoding_audit_matches_reference_reader(spark, sample_dir):
    expected = [
        (
            archive.path,
            name,
            len(raw),
            raw.count(0),
            decode_member(raw).count("�"),
            len(decode_member(raw).encode()),
        )
        for archive in complete_archives(sample_dir)
        for name, raw in archive.members.items()
    ]
    assert_same_rows(ingestion.archive_transcoding(spark, sample_dir), expected)


def test_each_archive_is_loaded_by_first_run_after_it_lands(spark, sample_dir):
    expected = [
        (
            a.path,
            a.month,
            a.family.name,
            1 if a.landed_at < ingestion.FIRST_RUN_AT else 2,
            len(a.accepted),
            a.rejected,
        )
        for a in complete_archives(sample_dir)
    ]
    assert_same_rows(ingestion.resumable_ingestion(spark, sample_dir), expected)


def test_streaming_ingestion_matches_reference_reader(spark, sample_dir):
    shards = defaultdict(list)
    for archive in complete_archives(sample_dir):
        shards[archive.month, archive.family].append(archive)
    expected = []
    for (month, family), archives in shards.items():
        roots = [record[0] for record in read_records(sample_dir, month, family)]
        rejected_count = sum(archive.rejected for archive in archives)
        expected.append(
            (
                month,
                family.name,
                len(archives),
                len(roots),
                rejected_count,
                len(set(roots) - {None}),
            )
        )
    assert_same_rows(streams.stream_archive_ingestion(spark, sample_dir), expected)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_extraction_applies_the_sector_rules_to_the_latest_month(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    expected = query_month(
        data_dir, LATEST_MONTH, build_definition_sql("sector_extract")
    )
    assert_same_rows(ingestion.snapshot_extraction(spark, data_dir), expected)


def test_selects_only_family_archives_directly_under_latest_month(spark):
    paths = [
        "2025-12/Socios0.zip",
        "2026-01/Empresas0.ZIP",
        "2026-01/Cnaes.zip",
        "2026-01/empresas1.zip",
    ]
    paths += [
        "2026-01/old/Socios0.zip",
        "2026-01/Socios0.zip.bak",
        "tmp/Socios0.zip",
        "2027-01",
        "2027-011/Socios.zip",
    ]
    files = make_landed_df(spark, *(make_landed_file(path, b"") for path in paths))
    manifest = landing.select_month_archives(files, landing.get_latest_month(files))
    assert collect_rows(manifest, "file_path", "family") == [
        ("2026-01/Empresas0.ZIP", "Empresas")
    ]


@pytest.mark.parametrize(
    ("paths", "message"),
    [
        ([], "YYYY-MM"),
        (["tmp/Socios0.zip"], "YYYY-MM"),
        (["2026-01/Socios0.zip", "2026-02/notes/a.txt"], "2026-02"),
    ],
)
def test_missing_month_raises_snapshot_not_ready(spark, paths, message):
    with pytest.raises(SnapshotNotReadyError, match=message):
        landing.get_latest_month(
            make_landed_df(spark, *(make_landed_file(path, b"") for path in paths))
        )


def test_extraction_counts_all_rejected_records(spark, sample_dir, tmp_path):
    report = extract_snapshot(
        spark.read.parquet(f"{sample_dir}/landed_files.parquet"),
        Workspace(str(tmp_path)),
    )
    rejected_count = sum(
        archive.rejected
        for archive in complete_archives(sample_dir)
        if archive.month == LATEST_MONTH
    )
    assert report.rejected_records == rejected_count > 0
    expected = query_month(
        sample_dir, LATEST_MONTH, build_definition_sql("sector_partners")
    )
    assert_same_rows(
        load_extraction(spark, Workspace(str(tmp_path))).partners, expected
    )


def test_extraction_matches_cnpj_roots_that_require_csv_parsing(spark, tmp_path):
    roots = ['1"2', ";", "3\n4", "plain"]
    companies = [company(root) for root in [*roots, "1"]]
    files = make_landed_month(
        "2026-01", [*map(establishment, roots)], companies, [partner('1"2', "p001")]
    )
    files.append(
        make_landed_file("2026-01/Empresas1.zip", make_zip(b"plain;UNQUOTED;;;;;\n"))
    )
    report = extract_snapshot(make_landed_df(spark, *files), Workspace(str(tmp_path)))
    assert (report.extract_rows, report.partner_rows, report.rejected_records) == (
        5,
        1,
        0,
    )
