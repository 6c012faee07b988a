"""Serving layer: the catalog tables and saved queries that give analysts SQL access to the leads."""

import logging
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from garimpo import schemas
from garimpo.errors import MissingInputError, NotReadOnlyError, UnknownRequestError
from garimpo.jobs.catalog import ServedSchema
from garimpo.jobs.layout import Workspace
from garimpo.jobs.lookups import LAYOUTS, ROW_GROUP_ROWS, LookupTables, write_layouts
from garimpo.jobs.publications import Publication
from garimpo.jobs.qualification import load_current_run
from garimpo.operators.saved_sql import SAVED_QUERIES
from garimpo.session import clone_session
from garimpo.sources import files
from garimpo.sources.versions import VersionedFolder

logger = logging.getLogger(__name__)

TABLES = ("leads", "partners")


def _register_saved_queries(
    spark: SparkSession, define_view: Callable[[str, str], Any], schema: str | None
) -> None:
    """Register each saved query as a view, or as a table function if parameterized. Temporary if ``schema`` is None."""
    prefix, function_type = (
        ("", "TEMPORARY FUNCTION") if schema is None else (f"{schema}.", "FUNCTION")
    )
    for name, query in SAVED_QUERIES.items():
        body = query.sql.format(**{table: prefix + table for table in TABLES})
        if not query.parameters:
            define_view(name, body)
            continue
        for parameter in query.parameters:
            body = body.replace(f":{parameter}", f"{name}.{parameter}")
        signature = ", ".join(f"{parameter} STRING" for parameter in query.parameters)
        spark.sql(
            f"CREATE OR REPLACE {function_type} {prefix}{name}({signature}) RETURNS TABLE RETURN {body}"
        )


def _cast_for_serving(leads: DataFrame) -> DataFrame:
    return leads.withColumn(
        "data_inicio_atividade", F.col("data_inicio_atividade").cast("string")
    )


def _open_served_schema(
    spark: SparkSession, folder: str, schema: str | None
) -> ServedSchema:
    served_schema = ServedSchema(spark, schema or spark.catalog.currentDatabase())
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {served_schema.name} LOCATION {{folder}}",
        folder=folder,
    )
    served_schema.require_replaceable(LAYOUTS)
    return served_schema


def _activate_publication(
    served_schema: ServedSchema,
    publication: Publication,
    source: Publication,
    table_schemas: Mapping[str, StructType],
) -> None:
    publication.announce(served_schema.name, source)
    served_schema.switch_to(source.folder, table_schemas, publication.name)
    _register_saved_queries(
        served_schema.spark, served_schema.define_view, served_schema.name
    )


def publish_tables(
    leads: DataFrame,
    partners: DataFrame,
    folder: str,
    schema: str | None = None,
    rows_per_group: int = ROW_GROUP_ROWS,
) -> None:
    """Replace the ``leads`` and ``partners`` tables, refresh their statistics and register the saved queries.

    Each of the ``LAYOUTS`` exposes the same rows under its own name, for lookups. The start date is served as an ISO
    string. All objects are created in the given catalog schema (default: the session's current schema). The tables are
    swapped atomically after all files are written, so they always serve the same run. If the job fails after the swap,
    it is rolled back.

    Raises:
        OutputExistsError: If one of the names is already taken by an unrelated object in the schema.
    """
    spark = leads.sparkSession
    folder = files.qualified(spark, folder)
    tables = {"leads": _cast_for_serving(leads), "partners": partners}
    served_schema = _open_served_schema(spark, folder, schema)
    table_schemas = {
        name: tables[layout.table].schema for name, layout in LAYOUTS.items()
    }
    # Commit last. Until then, cleanup retains both the previously served version and this uncommitted one.
    with served_schema.changing(LAYOUTS), VersionedFolder(
        spark, folder
    ).new_version() as version_path:
        write_layouts(*tables.values(), version_path, rows_per_group=rows_per_group)
        publication = Publication(spark, version_path)
        publication.seal(table_schemas)
        _activate_publication(served_schema, publication, publication, table_schemas)
    logger.info(
        "Published %s in %s", ", ".join([*LAYOUTS, *SAVED_QUERIES]), served_schema.name
    )


def _list_committed_publications(spark: SparkSession, folder: str) -> list[Publication]:
    return [
        Publication(spark, version_path)
        for version_path in VersionedFolder(spark, folder).committed()
    ]


def _select_restore_target(
    committed: list[Publication], schema: str, version: str | None
) -> Publication:
    if version is not None:
        by_name = {pub.name: pub for pub in committed}
        if version not in by_name:
            raise UnknownRequestError(
                f"There is no publication {version}; there are: {', '.join(by_name) or 'none'}."
            )
        return by_name[version].source()
    history = [pub.source() for pub in committed if pub.catalog_schema() == schema]
    older = [pub for pub in history if pub.name < history[-1].name]
    if not older:
        raise MissingInputError(
            f"The schema {schema} has served no earlier publication."
        )
    return older[-1]


def restore_publication(
    spark: SparkSession,
    workspace: Workspace,
    schema: str | None = None,
    version: str | None = None,
) -> str:
    """Restore an earlier publication for SQL and lookups, and return its name. No table data is rewritten.

    Use this to roll back a run that succeeded on bad input. Without a ``version``, each call rolls back to the run that
    the schema served before the current one. With a ``version``, it can also roll forward, promote a run tested in
    another schema, or populate a new catalog. A restore is itself a publication: it is atomic, and cleanup retains the
    files it references.

    Raises:
        UnknownRequestError: If the version was never committed.
        MissingInputError: If there is no earlier publication, or some of its files are missing.
    """
    folder = files.qualified(spark, workspace.serving)
    source = _select_restore_target(
        _list_committed_publications(spark, folder),
        schema or spark.catalog.currentDatabase(),
        version,
    )
    table_schemas = source.sealed_tables()
    served_schema = _open_served_schema(spark, folder, schema)
    with served_schema.changing(LAYOUTS), VersionedFolder(
        spark, folder
    ).new_version() as version_path:
        _activate_publication(
            served_schema, Publication(spark, version_path), source, table_schemas
        )
    logger.info("Restored %s in %s", source.name, served_schema.name)
    return source.name


def list_served_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return the path of each catalog schema's latest committed publication in a folder, without querying the catalog.

    Also includes the earlier versions that they restore, or that an uncommitted publication may have started serving.
    """
    committed = _list_committed_publications(spark, folder)
    latest = {
        schema: pub for pub in committed if (schema := pub.catalog_schema())
    }.values()
    uncommitted = {
        Publication(spark, version_path)
        for version_path in VersionedFolder(spark, folder).present()
    } - {*committed}
    sources = {pub.source() for pub in (*latest, *uncommitted)} - uncommitted
    return sorted(pub.folder for pub in {*latest, *sources})


def load_latest_publication(spark: SparkSession, workspace: Workspace) -> LookupTables:
    """Load the workspace's latest committed publication for lookups that read its files directly.

    Raises:
        MissingInputError: If the workspace has no publication.
    """
    version_path = VersionedFolder(spark, workspace.serving).require(
        "publication", "Publish the leads first."
    )
    return LookupTables(
        spark, Publication(spark, version_path).source().folder, schemas.SERVED_LEADS
    )


def publish_workspace(
    spark: SparkSession, workspace: Workspace, schema: str | None = None
) -> None:
    """Run ``publish_tables`` on a workspace's stored leads and partners.

    Raises:
        MissingInputError: If there are no stored leads.
    """
    run = load_current_run(spark, workspace)
    publish_tables(run.leads, run.partners, workspace.serving, schema)


def attach_workspace(spark: SparkSession, workspace: Workspace) -> None:
    """Register the tables and saved queries as session-scoped objects, for use without a persistent catalog."""
    run = load_current_run(spark, workspace)
    _cast_for_serving(run.leads).createOrReplaceTempView("leads")
    run.partners.createOrReplaceTempView("partners")
    _register_saved_queries(
        spark,
        lambda name, body: spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS {body}"),
        None,
    )


def run_read_only(
    spark: SparkSession,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Run an analyst's query, binding each ``:name`` marker to a parameter.

    If ``schema`` is given, unqualified names resolve to that schema; the caller's session is unchanged.

    The statement is wrapped in a subquery, where Spark's grammar rejects anything that writes or modifies the catalog.
    This only guards against mistakes; the cluster's access control still determines what an analyst may read or call.

    Raises:
        NotReadOnlyError: If the statement is not a single query.
    """
    query = f"SELECT * FROM (\n{statement.strip().removesuffix(';')}\n)"
    if schema is not None:
        spark = clone_session(spark)
        spark.catalog.setCurrentDatabase(schema)
    try:
        return spark.sql(query, args=dict(parameters or {}))
    except ParseException as error:
        raise NotReadOnlyError(
            f"Only a single, well-formed query can be run here: {error}"
        ) from error
