"""Report a workspace's storage usage and garbage-collect unreferenced data.

Retention is based on reachability, not age. The roots are the current version of each output and the publication that
each catalog schema serves. Files from unfinished runs are also retained, as they may be in use or needed for a restart.
"""

import logging
from collections.abc import Collection, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from garimpo.jobs.history import LeadMaster
from garimpo.jobs.ingestion import RawStore
from garimpo.jobs.layout import Workspace
from garimpo.jobs.serving import list_served_versions
from garimpo.plans.scratch import list_scratch_scopes
from garimpo.schemas import BOOLEAN, LONG, build_schema
from garimpo.sources import files
from garimpo.sources.formats import create_small_df
from garimpo.sources.own_folders import remove_owned_folders
from garimpo.sources.versions import VersionedFolder

logger = logging.getLogger(__name__)

CURRENT = "current"
SERVED = "served"
UNFINISHED = "unfinished"
UNNEEDED = "unneeded"
STORAGE_REPORT_SCHEMA = build_schema(
    "output path status bytes files removed", bytes=LONG, files=LONG, removed=BOOLEAN
)


class _StorageItem(NamedTuple):
    output: str
    path: str
    status: str


def _list_version_items(
    output: str, versions: VersionedFolder, served_versions: Collection[str] = ()
) -> Iterator[_StorageItem]:
    statuses = dict.fromkeys(versions.committed(), UNNEEDED) | {
        versions.current(): CURRENT
    }
    statuses |= dict.fromkeys(served_versions, SERVED)
    return (
        _StorageItem(output, version, statuses.get(version, UNFINISHED))
        for version in versions.present()
    )


def _list_storage_items(
    spark: SparkSession, workspace: Workspace
) -> Iterator[_StorageItem]:
    """Yield every item that a later run can make obsolete. Raw tables, exports and models are always retained."""
    versioned_outputs = {
        name: getattr(workspace, name)
        for name in ("extraction", "qualification", "delivery", "dossiers")
    }
    for month in files.children(spark, workspace.lead_history):
        versioned_outputs[f"lead_history/{month}"] = f"{workspace.lead_history}/{month}"
    for output, folder in versioned_outputs.items():
        yield from _list_version_items(output, VersionedFolder(spark, folder))
    served_versions = list_served_versions(spark, workspace.serving)
    yield from _list_version_items(
        "serving", VersionedFolder(spark, workspace.serving), served_versions
    )

    master_versions = LeadMaster(spark, workspace.lead_master).versions()
    yield from (
        _StorageItem(
            "lead_master",
            version,
            CURRENT if version == master_versions[-1] else UNNEEDED,
        )
        for version in master_versions
    )
    for month, unpacked in RawStore(spark, workspace.raw).unpacked().items():
        yield _StorageItem(
            f"unpacked/{month}",
            unpacked.folder,
            UNNEEDED if unpacked.is_spent() else UNFINISHED,
        )
    for folder, is_finished in list_scratch_scopes(
        spark, workspace.scratch_notes
    ).items():
        yield _StorageItem("scratch", folder, UNNEEDED if is_finished else UNFINISHED)

    for name in files.children(spark, workspace.campaigns):
        for item in _list_storage_items(spark, workspace.campaign(name)):
            yield item._replace(output=f"campaigns/{name}/{item.output}")


def clean_workspace(
    spark: SparkSession, workspace: Workspace, report_only: bool = False
) -> DataFrame:
    """Report the ``status`` and size of each output version, unpacked month and scratch folder.

    Unless ``report_only`` is set, unneeded folders created by this process are deleted and flagged as ``removed``.
    Folders from earlier processes are only reported: the library never deletes what it did not create, so remove them
    with your storage tooling. Needed data is never touched, so an interruption at any point is safe for readers of
    current outputs and served tables.
    """
    items = sorted(
        item._replace(path=files.qualified(spark, item.path))
        for item in _list_storage_items(spark, workspace)
    )
    sizes = {
        item: files.size(spark, item.path)
        for item in items
        if files.exists(spark, item.path)
    }
    retained_paths = {item.path for item in items if item.status != UNNEEDED}
    removed_paths = (
        []
        if report_only
        else remove_owned_folders(spark, {item.path for item in sizes} - retained_paths)
    )
    freed_bytes = sum(
        size.bytes for item, size in sizes.items() if item.path in removed_paths
    )
    logger.info(
        "Removed %d folder(s) with %d bytes for %s",
        len(removed_paths),
        freed_bytes,
        workspace.folder,
    )
    return create_small_df(
        spark,
        [(*item, *size, item.path in removed_paths) for item, size in sizes.items()],
        STORAGE_REPORT_SCHEMA,
    )
