"""Tests for the monthly refresh and month-over-month comparisons."""

import pytest

from garimpo import schemas
from garimpo.errors import MalformedRecordsError, SnapshotNotReadyError
from garimpo.jobs.extraction import ExtractionReport, extract_snapshot
from garimpo.jobs.layout import Workspace
from garimpo.jobs.qualification import QualificationReport, load_current_run
from garimpo.jobs.refresh import refresh
from tests.plain_reader import query_month
from tests.support import (
    SCORING,
    company,
    read_csv_records,
    current,
    establishment,
    make_landed_file,
    make_landed_month,
    partner,
    collect_rows,
    table,
    write_table,
    make_zip,
)

MONTHS = ["2025-12", "2026-01", "2026-02"]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_each_month(data_dir, statement):
    return {month: query_month(data_dir, month, statement) for month in MONTHS}


def test_refresh_replaces_all_outputs_only_when_snapshot_is_complete(spark, tmp_path):
    workspace = Workspace(str(tmp_path))
    partners = [partner("1", "p001"), partner("2", "p001", "NUL\0 DENTRO")]
    january = make_landed_month(
        "2026-01",
        [establishment("1"), establishment("2")],
        [company("1"), company("2")],
        partners,
    )
    february = make_landed_month("2026-02", [establishment("2")], [company("2")])

    report = refresh(table(spark, schemas.LANDED_FILES, january), workspace, SCORING)
    assert report.extraction == ExtractionReport(
        "2026-01", 2, 2, nul_bytes=1, rejected_records=0
    )
    assert report.qualification == QualificationReport(
        leads=2, qualified=2, partners=2, groups=1
    )

    truncated_files = [february[0], {**february[1], "file_bytes": b""}]
    for incomplete_files, message in [
        (february[:1], "no Empresas"),
        (truncated_files, "size"),
    ]:
        with pytest.raises(SnapshotNotReadyError, match=message):
            extract_snapshot(
                table(spark, schemas.LANDED_FILES, january + incomplete_files),
                workspace,
            )
    malformed_file = make_landed_file("2026-02/Socios0.zip", make_zip(b'"9";"2"\n'))
    with pytest.raises(MalformedRecordsError, match="2026-02/Socios0.zip"):
        extract_snapshot(
            table(spark, schemas.LANDED_FILES, [*february, malformed_file]), workspace
        )
    assert len(read_csv_records(current(spark, workspace.extraction) / "extract")) == 2

    for _ in range(2):
        refresh(
            table(spark, schemas.LANDED_FILES, january + february), workspace, SCORING
        )
        (lead,) = load_current_run(spark, workspace).dated_leads.collect()
        assert (
            lead.competencia,
            lead.cnpj_basico,
            lead.qtd_socios,
            lead.qtd_empresas_grupo,
        ) == ("2026-02", "2", 0, 0)
        assert (spark.table("leads").count(), spark.table("partners").count()) == (1, 0)
        delivered_df = spark.read.parquet(
            str(current(spark, workspace.delivery) / "segments")
        )
        assert set(collect_rows(delivered_df, "cnpj_basico")) == {("2",)}
