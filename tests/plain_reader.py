"""Reference reader that parses landed archives with the standard library, to cross-check the Spark jobs."""

import csv
import io
import re
import zipfile
from dataclasses import dataclass
from datetime import datetime
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq

from garimpo.queries.definitions import with_shared_ctes
from garimpo.sources.landing import FAMILIES, ArchiveFamily
from tests.support import connect_duckdb


@dataclass(frozen=True)
class Archive:
    path: str
    month: str
    family: ArchiveFamily
    landed_at: datetime
    members: dict[str, bytes]
    accepted: list[tuple]
    rejected: int


def decode_member(member: bytes) -> str:
    return member.replace(b"\0", b"").decode("windows-1252", "replace")


def _read_archive(file: dict, family: ArchiveFamily) -> Archive:
    with zipfile.ZipFile(io.BytesIO(file["file_bytes"])) as zip_file:
        members = {name: zip_file.read(name) for name in zip_file.namelist()}
    streams = (
        io.StringIO(decode_member(member), newline="") for member in members.values()
    )
    records = [
        record
        for stream in streams
        for record in csv.reader(stream, delimiter=";")
        if record
    ]
    accepted = [
        tuple(field or None for field in record)
        for record in records
        if len(record) == len(family.schema)
    ]
    path = file["file_path"]
    return Archive(
        path,
        path[:7],
        family,
        file["landed_at"],
        members,
        accepted,
        len(records) - len(accepted),
    )


@cache
def complete_archives(data_dir: str) -> list[Archive]:
    return [
        _read_archive(file, family)
        for file in pq.read_table(f"{data_dir}/landed_files.parquet").to_pylist()
        for family in FAMILIES
        if re.fullmatch(
            rf"\d{{4}}-\d\d/{family.name}[^/]*\.(?i:zip)", file["file_path"]
        )
        and len(file["file_bytes"]) == file["advertised_bytes"]
    ]


def read_records(data_dir: str, month: str, family: ArchiveFamily) -> list[tuple]:
    archives = (
        archive
        for archive in complete_archives(data_dir)
        if (archive.month, archive.family) == (month, family)
    )
    return [record for archive in archives for record in archive.accepted]


def query_month(data_dir: str, month: str, statement: str) -> list[tuple]:
    """Run DuckDB SQL on one month's records. The statement may reference the query definitions' shared CTEs."""
    with connect_duckdb(data_dir) as connection:
        for family in FAMILIES:
            columns = family.schema.names
            rows = [
                dict(zip(columns, record))
                for record in read_records(data_dir, month, family)
            ]
            connection.sql(f"DROP VIEW {family.table}")
            connection.register(
                family.table,
                pa.Table.from_pylist(
                    rows, pa.schema(dict.fromkeys(columns, pa.string()))
                ),
            )
        return connection.sql(with_shared_ctes(statement)).fetchall()
