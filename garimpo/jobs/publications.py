"""Per-publication metadata that allows a publication's tables to be restored without rewriting them."""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from garimpo.errors import MissingInputError
from garimpo.sources import files


@dataclass(frozen=True)
class Publication:
    """A version of a serving folder that either contains its own tables or points to those of an earlier version."""

    spark: SparkSession
    folder: str

    @property
    def name(self) -> str:
        return self.folder.rpartition("/")[2]

    def _note(self, file_name: str) -> str | None:
        path = f"{self.folder}/{file_name}"
        return (
            files.read_text(self.spark, path)
            if files.exists(self.spark, path)
            else None
        )

    def _size(self, subdir: str) -> list[int] | None:
        path = f"{self.folder}/{subdir}"
        return (
            list(files.size(self.spark, path))
            if files.exists(self.spark, path)
            else None
        )

    def catalog_schema(self) -> str | None:
        return self._note("schema.txt")

    def source(self) -> "Publication":
        """Return the version that contains this publication's data files."""
        source_name = self._note("restores.txt")
        return (
            Publication(self.spark, self.folder.removesuffix(self.name) + source_name)
            if source_name
            else self
        )

    def announce(self, catalog_schema: str, source: "Publication") -> None:
        """Record this version's catalog schema and source version. Call before the catalog references their files."""
        if source != self:
            files.write_text(self.spark, f"{self.folder}/restores.txt", source.name)
        files.write_text(self.spark, f"{self.folder}/schema.txt", catalog_schema)

    def seal(self, table_schemas: Mapping[str, StructType]) -> None:
        """Write a manifest with the table schemas and the size of everything written so far."""
        sizes = {
            subdir: self._size(subdir)
            for subdir in files.children(self.spark, self.folder)
        }
        json_schemas = {
            table: schema.jsonValue() for table, schema in table_schemas.items()
        }
        files.write_text(
            self.spark,
            f"{self.folder}/contents.json",
            json.dumps({"sizes": sizes, "tables": json_schemas}),
        )

    def sealed_tables(self) -> dict[str, StructType]:
        """Validate the files against the manifest and return the schema of each table.

        Raises:
            MissingInputError: If the manifest is missing, or a folder's file count or byte size no longer matches it.
        """
        manifest = json.loads(self._note("contents.json") or "null")
        if not manifest or any(
            self._size(subdir) != size for subdir, size in manifest["sizes"].items()
        ):
            raise MissingInputError(
                f"{self.folder} is not known to be complete any more. Publish its leads again."
            )
        return {
            table: StructType.fromJson(schema)
            for table, schema in manifest["tables"].items()
        }
