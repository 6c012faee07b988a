"""Command-line interface. Run ``python -m garimpo COMMAND``, or pass this package's ``__main__.py`` to ``spark-submit``."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from garimpo import schemas
from garimpo.config import (
    DEFAULT_RULES,
    DEVELOPERS_SECTOR,
    Rules,
    ScoreWeights,
    Scoring,
    Sector,
)
from garimpo.errors import GarimpoError
from garimpo.jobs.cleanup import clean_workspace
from garimpo.jobs.delivery import FILE_FORMATS, deliver_segments
from garimpo.jobs.dossiers import write_dossiers
from garimpo.jobs.exports import LAYOUTS, export_calling_lists, export_view
from garimpo.jobs.extraction import extract_snapshot
from garimpo.jobs.layout import Workspace
from garimpo.jobs.lookups import LOOKUPS, ValueRange
from garimpo.jobs.pages import get_or_create_views
from garimpo.jobs.qualification import qualify_extract, load_current_run
from garimpo.jobs.refresh import refresh
from garimpo.jobs.serving import (
    attach_workspace,
    load_latest_publication,
    publish_workspace,
    restore_publication,
    run_read_only,
)
from garimpo.operators.browsing import PAGE_SIZE
from garimpo.operators.segments import VIEWS, build_views
from garimpo.operators.suppression import COOLDOWN_PERIOD, compute_calling_status
from garimpo.queries.catalog import QUERIES
from garimpo.session import build_session
from garimpo.sources.formats import read_csv, read_parquet, create_small_df
from garimpo.sources.landing import list_landing_folder
from garimpo.sources.versions import VersionedFolder


def _list_landed_files(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.landed_table:
        return read_parquet(spark, options.landed_table, schemas.LANDED_FILES)
    expected_sizes = (
        read_csv(spark, options.advertised, schemas.ADVERTISED_SIZES)
        if options.advertised
        else None
    )
    return list_landing_folder(spark, options.landing, expected_sizes)


def _sector(options: Namespace) -> Sector:
    return Sector(options.activity, tuple(options.statuses))


def _build_scoring(spark: SparkSession, options: Namespace) -> Scoring:
    domains = (
        read_parquet(spark, options.free_mail, schemas.FREE_MAIL_DOMAINS)
        if options.free_mail
        else None
    )
    rules = (
        Rules.from_json(options.rules.read_text(encoding="utf-8"))
        if options.rules
        else DEFAULT_RULES
    )
    return Scoring(options.as_of, ScoreWeights(*options.weights), domains, rules)


def _output_result(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _run_refresh(spark: SparkSession, options: Namespace) -> None:
    """Run the monthly update: extract, qualify, deliver and publish."""
    refresh(
        _list_landed_files(spark, options),
        options.workspace,
        _build_scoring(spark, options),
        _sector(options),
        options.schema,
    )
    if options.clean:
        clean_workspace(spark, options.workspace)


def _run_extract(spark: SparkSession, options: Namespace) -> None:
    """Turn the latest month's archives into the sector's CSV files."""
    extract_snapshot(
        _list_landed_files(spark, options), options.workspace, _sector(options)
    )


def _run_qualify(spark: SparkSession, options: Namespace) -> None:
    """Build the leads table from the extracted CSV files."""
    qualify_extract(spark, options.workspace, _build_scoring(spark, options))


def _run_deliver(spark: SparkSession, options: Namespace) -> None:
    """Write the sales segments."""
    run = load_current_run(spark, options.workspace)
    deliver_segments(run.leads, options.workspace.delivery, options.format, run.rules)
    print(VersionedFolder(spark, options.workspace.delivery).current())


def _run_publish(spark: SparkSession, options: Namespace) -> None:
    """Replace the catalog tables and saved queries."""
    publish_workspace(spark, options.workspace, options.schema)


def _run_restore(spark: SparkSession, options: Namespace) -> None:
    """Roll back to an earlier published version."""
    print(
        restore_publication(spark, options.workspace, options.schema, options.version)
    )


def _run_lookup(spark: SparkSession, options: Namespace) -> None:
    """Look up published leads or partners by value or by range."""
    value_range = ValueRange(
        options.at_least, options.above, options.at_most, options.below
    )
    if bool(options.values) == (value_range != ValueRange()):
        raise GarimpoError("Give either some values or the limits of a range.")
    criteria = {options.lookup: options.values or value_range} | {
        name: values for name, *values in options.within
    }
    if len(criteria) <= len(options.within) or not all(criteria.values()):
        raise GarimpoError("Give each lookup once, with at least one value.")
    _output_result(
        load_latest_publication(spark, options.workspace).matching(criteria), options
    )


def _run_page(spark: SparkSession, options: Namespace) -> None:
    """Show one page of a view."""
    views = get_or_create_views(spark, options.workspace)
    page = (
        options.page
        if options.down_to is None
        else views.seek(options.view, options.down_to)
    )
    views.page(options.view, page).show(PAGE_SIZE, truncate=False)


def _run_storage(spark: SparkSession, options: Namespace) -> None:
    """Report a workspace's storage usage and what can be cleaned up."""
    _output_result(clean_workspace(spark, options.workspace, report_only=True), options)


def _run_export(spark: SparkSession, options: Namespace) -> None:
    """Export a view as a calling list."""
    run = load_current_run(spark, options.workspace)
    views = build_views(run.rules)
    if options.view not in views:
        raise GarimpoError(
            f"This workspace has no view {options.view}; choose one of {', '.join(views)}."
        )
    with VersionedFolder(spark, options.workspace.exports).new_version() as folder:
        export = export_view(
            run.leads,
            folder,
            views[options.view],
            name_term=options.name,
            id_term=options.id,
            limit=options.limit or None,
            one_per_phone=not options.keep_repeated_phones,
            layout=options.layout,
        )
    print(export.path)


def _run_dossiers(spark: SparkSession, options: Namespace) -> None:
    """Write the profile, research links, partner roster and group of stored leads, and show their summaries."""
    ids = options.ids and create_small_df(
        spark, [(cnpj,) for cnpj in options.ids], schemas.WATCHLIST
    )
    _output_result(write_dossiers(spark, options.workspace, ids), options)
    print(VersionedFolder(spark, options.workspace.dossiers).current())


def _run_suppress(spark: SparkSession, options: Namespace) -> None:
    """Export the leads to call, listing customers and recently contacted leads separately."""
    run = load_current_run(spark, options.workspace)
    outcomes = read_parquet(spark, options.outcomes, schemas.LEAD_OUTCOMES)
    leads_with_status = compute_calling_status(
        run.leads,
        outcomes,
        options.cut_off,
        timedelta(days=options.pause_days),
        run.rules,
    )
    with VersionedFolder(spark, options.workspace.exports).new_version() as folder:
        export_calling_lists(leads_with_status, folder)
    print(folder)


def _run_sql(spark: SparkSession, options: Namespace) -> None:
    """Run read-only SQL over the leads and partners tables and the saved queries."""
    attach_workspace(spark, options.workspace)
    _output_result(
        run_read_only(spark, options.statement, dict(options.parameter)), options
    )


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a data folder."""
    _output_result(QUERIES[options.query](spark, options.data), options)


def _add_workspace_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--workspace", type=Workspace, required=True, help="folder of the jobs' outputs"
    )


def _add_extraction_options(command: ArgumentParser) -> None:
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--landing", help="folder with one YYYY-MM subfolder of ZIP archives per month"
    )
    source_group.add_argument(
        "--landed-table", help="Parquet table that holds the landed files"
    )
    command.add_argument(
        "--advertised",
        help="CSV of file_path and advertised_bytes to check the folder against",
    )
    command.add_argument(
        "--activity",
        default=DEVELOPERS_SECTOR.activity_code,
        help="activity code of the sector",
    )
    command.add_argument(
        "--statuses",
        nargs="+",
        default=DEVELOPERS_SECTOR.statuses,
        help="accepted status codes",
    )


def _add_scoring_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="day on which ages count",
    )
    command.add_argument(
        "--weights",
        type=float,
        nargs=8,
        default=ScoreWeights(),
        metavar=ScoreWeights._fields,
    )
    command.add_argument(
        "--free-mail", help="Parquet table of further free e-mail domains"
    )
    command.add_argument(
        "--rules",
        type=Path,
        help="JSON file with other states, bands or exclusion limits",
    )


def _add_delivery_options(command: ArgumentParser) -> None:
    command.add_argument("--format", choices=FILE_FORMATS, default="parquet")


def _add_catalog_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--schema", help="catalog schema to publish into; by default the current one"
    )


def _add_refresh_options(command: ArgumentParser) -> None:
    for add_options in (
        _add_extraction_options,
        _add_scoring_options,
        _add_catalog_options,
    ):
        add_options(command)
    command.add_argument(
        "--clean",
        action="store_true",
        help="remove this run's unpacked text and scratch tables",
    )


def _add_lookup_options(command: ArgumentParser) -> None:
    command.add_argument("lookup", choices=LOOKUPS)
    command.add_argument("values", nargs="*")
    for range_option in ("--at-least", "--above", "--at-most", "--below"):
        command.add_argument(range_option)
    command.add_argument(
        "--within",
        nargs="+",
        action="append",
        default=[],
        help="a further lookup and its values",
    )


def _add_restore_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--version",
        help="a folder name that storage lists; by default the run served before",
    )


def _add_page_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--view",
        default="base",
        help=f"under the default rules, one of {', '.join(VIEWS)}",
    )
    page_group = command.add_mutually_exclusive_group()
    page_group.add_argument("--page", type=int, default=1)
    page_group.add_argument(
        "--down-to",
        type=float,
        help="show the first page that reaches this score or capital",
    )


def _add_export_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--view",
        default="base",
        help=f"under the default rules, one of {', '.join(VIEWS)}",
    )
    command.add_argument("--layout", choices=LAYOUTS, default="table")
    command.add_argument("--name", help="text to find in company names")
    command.add_argument("--id", help="text to find in cnpj")
    command.add_argument(
        "--limit", type=int, default=100, help="leads to take; 0 takes all"
    )
    command.add_argument("--keep-repeated-phones", action="store_true")


def _add_dossier_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--ids",
        nargs="+",
        metavar="CNPJ",
        help="leads to drill into; by default all qualified ones",
    )


def _add_suppression_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--outcomes", required=True, help="Parquet table of sales contacts"
    )
    command.add_argument(
        "--cut-off",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="by default now",
    )
    command.add_argument(
        "--pause-days",
        type=int,
        default=COOLDOWN_PERIOD.days,
        help="how long a contact stays recent",
    )


def _add_sql_options(command: ArgumentParser) -> None:
    command.add_argument("statement")
    command.add_argument(
        "--parameter", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )


def _add_query_options(command: ArgumentParser) -> None:
    command.add_argument(
        "query", choices=QUERIES, metavar="QUERY", help=", ".join(QUERIES)
    )
    command.add_argument("--data", required=True, help="folder of the input tables")


def _add_result_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; by default it is shown",
    )
    command.add_argument("--rows", type=int, default=20, help="rows to show")


_COMMANDS = {
    "refresh": (_run_refresh, [_add_workspace_option, _add_refresh_options]),
    "extract": (_run_extract, [_add_workspace_option, _add_extraction_options]),
    "qualify": (_run_qualify, [_add_workspace_option, _add_scoring_options]),
    "deliver": (_run_deliver, [_add_workspace_option, _add_delivery_options]),
    "publish": (_run_publish, [_add_workspace_option, _add_catalog_options]),
    "restore": (
        _run_restore,
        [_add_workspace_option, _add_catalog_options, _add_restore_options],
    ),
    "lookup": (
        _run_lookup,
        [_add_workspace_option, _add_lookup_options, _add_result_options],
    ),
    "page": (_run_page, [_add_workspace_option, _add_page_options]),
    "storage": (_run_storage, [_add_workspace_option, _add_result_options]),
    "export": (_run_export, [_add_workspace_option, _add_export_options]),
    "dossiers": (
        _run_dossiers,
        [_add_workspace_option, _add_dossier_options, _add_result_options],
    ),
    "suppress": (_run_suppress, [_add_workspace_option, _add_suppression_options]),
    "sql": (_run_sql, [_add_workspace_option, _add_sql_options, _add_result_options]),
    "query": (_run_query, [_add_query_options, _add_result_options]),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="garimpo",
        description="Qualified sales leads from Brazil's company registry.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, option_groups) in _COMMANDS.items():
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(command)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("garimpo").setLevel(logging.INFO)
    try:
        options.run(spark or build_session(), options)
    except GarimpoError as error:
        print(f"garimpo: {error}", file=sys.stderr)
        return 1
    return 0
