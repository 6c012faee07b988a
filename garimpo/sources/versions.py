"""Versioned outputs. Each write commits a new version, so a failed write cannot corrupt the last committed one."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from garimpo.errors import MissingInputError
from garimpo.sources import files
from garimpo.sources.own_folders import new_owned_folder


@dataclass(frozen=True)
class VersionedFolder:
    """A directory of numbered versions. The latest version with a commit marker is the current one.

    Versions are never overwritten, so in-flight reads of an older version are safe unless a cleanup deletes it.
    """

    spark: SparkSession
    folder: str

    def _named_in(self, listing_dir: str) -> list[str]:
        return sorted(
            f"{self.folder}/{name}"
            for name in files.children(self.spark, listing_dir)
            if name.startswith("v")
        )

    def committed(self) -> list[str]:
        """Return the paths of all versions ever committed, oldest first."""
        return self._named_in(f"{self.folder}/_committed")

    def present(self) -> list[str]:
        """Return the paths of all versions that exist in storage, committed or not."""
        return self._named_in(self.folder)

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield a new version directory to write to, and commit it only if the block exits without an error."""
        last_version = max(
            (
                int(path.rpartition("/v")[2].partition("-")[0])
                for path in self.committed()
            ),
            default=0,
        )
        version_path = new_owned_folder(
            self.spark, self.folder, f"v{last_version + 1:06}"
        )
        yield version_path
        files.touch(
            self.spark, f"{self.folder}/_committed/{version_path.rpartition('/')[2]}"
        )

    def current(self) -> str | None:
        """Return the path of the current version, or ``None`` if no version has been committed."""
        return max(self.committed(), default=None)

    def once(self, write_fn: Callable[[str], None]) -> str:
        """Return the path of the current version, first creating one with ``write_fn`` if there is none."""
        if not self.current():
            with self.new_version() as version_path:
                write_fn(version_path)
        return self.current()

    def require(self, description: str, hint: str) -> str:
        """Return the path of the current version, or raise ``MissingInputError`` with a hint on how to create it."""
        if current_path := self.current():
            return current_path
        raise MissingInputError(f"No finished {description} in {self.folder}. {hint}")
