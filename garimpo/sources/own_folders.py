"""Track the folders created by this process, which are the only ones the library ever deletes.

Each folder gets a unique random name and is tracked only in memory. No argument, setting or persisted record can
therefore make the library delete anything else, including folders created by an earlier run of the same job.
"""

import uuid
from collections.abc import Collection

from pyspark.sql import SparkSession

from garimpo.sources import files

_owned_folders: set[str] = set()


def new_owned_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Register and return a unique folder path under ``parent``. The folder is created on first write."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex[:12]}"
    _owned_folders.add(files.qualified(spark, folder))
    return folder


def remove_owned_folders(
    spark: SparkSession, candidate_paths: Collection[str]
) -> list[str]:
    """Delete the owned folders whose fully qualified paths are in ``candidate_paths``, and return the deleted paths."""
    folders_to_remove = [
        folder for folder in sorted(_owned_folders) if folder in candidate_paths
    ]
    for folder in folders_to_remove:
        fs, hadoop_path = files.locate(spark, folder)
        if not fs.delete(hadoop_path, True) and fs.exists(hadoop_path):
            raise OSError(f"Could not remove {folder}.")
        _owned_folders.discard(folder)
    return folders_to_remove
