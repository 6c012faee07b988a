"""Test workspace retention: cleanup removes only unneeded folders that this process created."""

import shutil
from itertools import product

import pytest

from garimpo import schemas
from garimpo.errors import MalformedRecordsError
from garimpo.jobs.cleanup import clean_workspace
from garimpo.jobs.layout import Workspace
from garimpo.jobs.qualification import load_current_run
from garimpo.jobs.refresh import refresh
from garimpo.jobs.serving import load_latest_publication, publish_workspace
from garimpo.sources import files
from garimpo.sources.landing import select_family_archives
from garimpo.sources.versions import VersionedFolder
from tests.support import (
    SCORING,
    assert_same_rows,
    company,
    establishment,
    list_file_mtimes,
    make_landed_file,
    make_landed_month,
    to_local_path,
    partner,
    collect_rows,
    table,
    write_table,
    make_zip,
)


def _make_landed_month_df(spark, month: str, root: str, *extra_files: dict):
    archives = make_landed_month(
        month, [establishment(root)], [company(root)], [partner(root, "p001")]
    )
    return table(spark, schemas.LANDED_FILES, [*archives, *extra_files])


def _commit_versions(spark, folder: str, count: int) -> None:
    for _ in range(count):
        with VersionedFolder(spark, folder).new_version() as version:
            files.write_text(spark, f"{version}/rows.txt", "12345")


def test_cleanup_retains_current_served_and_unfinished_outputs(spark, tmp_path):
    workspace = Workspace(str(tmp_path))
    refresh(
        _make_landed_month_df(spark, "2025-12", "1"),
        workspace,
        SCORING,
        schema="year_end",
    )
    publish_workspace(spark, workspace, "latest")
    refresh(
        _make_landed_month_df(spark, "2026-01", "2"),
        workspace,
        SCORING,
        schema="latest",
    )
    # Inject a synthetic malformed record so that the third run fails.
    malformed_file = make_landed_file("2026-02/Socios1.zip", make_zip(b"short\n"))
    with pytest.raises(MalformedRecordsError):
        refresh(
            _make_landed_month_df(spark, "2026-02", "3", malformed_file),
            workspace,
            SCORING,
        )

    mtimes_before = list_file_mtimes(tmp_path)
    dry_run_report = clean_workspace(spark, workspace, report_only=True).collect()
    assert list_file_mtimes(tmp_path) == mtimes_before and not any(
        item.removed for item in dry_run_report
    )
    expected = list(
        product(["extraction", "qualification", "delivery"], ["unneeded", "current"])
    )
    expected += [("serving", status) for status in ("served", "unneeded", "served")]
    expected += [
        ("scratch", status) for status in ("unneeded", "unneeded", "unfinished")
    ]
    expected += [
        ("unpacked/2025-12", "unneeded"),
        ("unpacked/2026-01", "unneeded"),
        ("unpacked/2026-02", "unfinished"),
    ]
    assert_same_rows([(item.output, item.status) for item in dry_run_report], expected)
    assert all(item.bytes > 0 and item.files > 0 for item in dry_run_report)

    cleanup_report = clean_workspace(spark, workspace).collect()
    assert [item[:-1] for item in cleanup_report] == [
        item[:-1] for item in dry_run_report
    ]
    assert all(
        item.removed == (item.status == "unneeded") != to_local_path(item.path).exists()
        for item in cleanup_report
    )
    assert clean_workspace(spark, workspace).collect() == [
        item for item in cleanup_report if not item.removed
    ]

    retained_dfs = (
        spark.table("year_end.partners"),
        spark.table("latest.leads"),
        load_current_run(spark, workspace).leads,
    )
    assert [collect_rows(df, "cnpj_basico") for df in retained_dfs] == [
        [("1",)],
        [("2",)],
        [("2",)],
    ]
    assert (
        load_latest_publication(spark, workspace).lookup("partner_id", ["p001"]).count()
        == 1
    )
    leads = load_current_run(spark, workspace).dated_leads.collect()
    refresh(
        _make_landed_month_df(spark, "2026-01", "2"), workspace, SCORING, publish=False
    )
    assert load_current_run(spark, workspace).dated_leads.collect() == leads


def test_cleanup_reports_but_never_removes_folders_from_another_process(
    spark, tmp_path
):
    own_workspace = Workspace(str(tmp_path / "ours"))
    foreign_workspace = Workspace(str(tmp_path / "theirs"))
    _commit_versions(spark, own_workspace.delivery, 2)
    shutil.copytree(own_workspace.folder, foreign_workspace.folder)
    # Forge marker files that register an unrelated folder as finished scratch tables.
    files.write_text(spark, f"{tmp_path}/run-1/keep.txt", "keep")
    files.write_text(
        spark, f"{foreign_workspace.scratch_notes}/started/run-1", f"{tmp_path}/run-1"
    )
    files.touch(spark, f"{foreign_workspace.scratch_notes}/finished/run-1")

    mtimes_before = list_file_mtimes(tmp_path)
    report = collect_rows(
        clean_workspace(spark, foreign_workspace), "output", "status", "removed"
    )
    assert report == [
        ("delivery", "unneeded", False),
        ("delivery", "current", False),
        ("scratch", "unneeded", False),
    ]
    assert list_file_mtimes(tmp_path) == mtimes_before


def test_interrupted_cleanup_is_safe_and_completes_on_retry(
    spark, tmp_path, monkeypatch
):
    workspace = Workspace(str(tmp_path))
    original_locate = files.locate
    _commit_versions(spark, workspace.delivery, 3)
    oldest, *remaining = (
        versions := VersionedFolder(spark, workspace.delivery)
    ).present()

    def fail_after_first_delete(*args):
        if not to_local_path(oldest).exists():
            raise InterruptedError
        return original_locate(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "locate", fail_after_first_delete)
        clean_workspace(spark, workspace)
    assert versions.present() == remaining and versions.current() == remaining[-1]
    clean_workspace(spark, workspace)
    assert versions.present() == remaining[-1:]
