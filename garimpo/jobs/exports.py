"""On-demand exports for sales outreach: a view as a table, CRM contacts, phones, e-mails, or selected leads.

An export is a folder named after its view and row count, with part files in row order.
Existing exports are never overwritten, so use a separate folder for each request.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garimpo.operators import contacts
from garimpo.operators.browsing import selected_leads
from garimpo.operators.reports import summary_metrics
from garimpo.operators.search import search_leads
from garimpo.operators.segments import BASE_VIEW, BY_SCORE, Segment
from garimpo.operators.suppression import STATUS_OPEN
from garimpo.plans.concurrency import run_concurrently
from garimpo.plans.ordering import Numbered, ascending_order, sorted_evenly
from garimpo.plans.scratch import materialize
from garimpo.sources.formats import write_csv, write_lines

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportResult:
    """The location and contents of a completed export.

    Attributes:
        rows: The exported rows, with each row's ``position``.
        view_figures: The ``summary_metrics`` of the view, before limit and deduplication.
    """

    path: str
    rows: DataFrame
    row_count: int
    view_figures: dict[str, Any] | None = None


def _write_export(
    numbered: Numbered,
    write: Callable[[DataFrame, str], None],
    path_prefix: str,
    extension: str,
) -> ExportResult:
    path = f"{path_prefix}_{numbered.row_count}.{extension}"
    write(numbered.rows.drop("position"), path)
    logger.info("Exported %s", path)
    return ExportResult(path, numbered.rows, numbered.row_count)


def export_contacts(
    leads: DataFrame, folder: str, view: Segment = BASE_VIEW
) -> ExportResult:
    """Write the given leads of a view as a CRM contact list, deduplicated by phone number."""
    return _write_export(
        contacts.build_crm_contacts(leads),
        write_csv,
        f"{folder}/{view.name}_contacts",
        "csv",
    )


def export_phones(
    leads: DataFrame, folder: str, view: Segment = BASE_VIEW
) -> ExportResult:
    """Write the distinct phone numbers of the given leads of a view, one per line, for a dialler."""
    return _write_export(
        contacts.build_phone_list(leads, view.order),
        write_lines,
        f"{folder}/{view.name}_phones",
        "txt",
    )


def export_emails(
    leads: DataFrame, folder: str, view: Segment = BASE_VIEW
) -> ExportResult:
    """Write the distinct valid e-mail addresses of the given leads of a view, one per line, for a campaign."""
    return _write_export(
        contacts.build_email_list(leads, view.order),
        write_lines,
        f"{folder}/{view.name}_emails",
        "txt",
    )


LIST_LAYOUTS = {
    "contacts": export_contacts,
    "phones": export_phones,
    "emails": export_emails,
}
LAYOUTS = ("table", *LIST_LAYOUTS)


def export_view(
    leads: DataFrame,
    folder: str,
    view: Segment = BASE_VIEW,
    *,
    name_term: str | None = None,
    id_term: str | None = None,
    limit: int | None = 100,
    one_per_phone: bool = True,
    layout: str = "table",
) -> ExportResult:
    """Search the leads, apply the view and limit, deduplicate by phone, and write the result.

    The limit applies before deduplication, so an export can have fewer rows than its limit.

    Args:
        leads: The leads table.
        folder: The folder in which to create the export.
        view: One of ``VIEWS``, or any other segment.
        name_term: Text to search for in company names.
        id_term: Text to search for in ``cnpj``.
        limit: Maximum number of leads to take from the view, or ``None`` for all.
        one_per_phone: Keep only the first lead per phone number, and move leads without one to the end.
        layout: One of ``LAYOUTS``.
    """
    if layout not in LAYOUTS:
        raise ValueError(
            f"Unknown layout {layout!r}; choose one of {', '.join(LAYOUTS)}."
        )
    matching_leads = (
        search_leads(leads, name_term, id_term) if name_term or id_term else leads
    )

    def write_shortlist() -> ExportResult:
        shortlist = contacts.build_shortlist(matching_leads, view, limit, one_per_phone)
        if layout in LIST_LAYOUTS:
            return LIST_LAYOUTS[layout](shortlist.rows, folder, view)
        return _write_export(
            shortlist.select(*view.display_columns),
            write_csv,
            f"{folder}/{view.name}",
            "csv",
        )

    metrics_df = view.members(matching_leads, ["lead_score", "capital_social"]).agg(
        *summary_metrics()
    )
    export, metrics = run_concurrently(
        leads.sparkSession, [write_shortlist, metrics_df.first]
    )
    logger.info("Before limit and deduplication, view %s had %s", view.name, metrics)
    return replace(export, view_figures=metrics.asDict())


def export_selections(
    leads: DataFrame, selections: DataFrame, folder: str, view: Segment = BASE_VIEW
) -> DataFrame:
    """Write the leads of all selections to ``selected.csv`` and return them.

    Rows carry a ``selection_id`` column, since partitioning by millions of short lists would create too many
    small files. ``selection_sizes.csv`` gives each selection's row count.
    """
    selected = materialize(selected_leads(leads, view, selections))
    with_empty_selections = selected.unionByName(
        selections.select("selection_id"), allowMissingColumns=True
    )
    row_counts = with_empty_selections.groupBy("selection_id").agg(
        F.count("cnpj").alias("row_count")
    )
    sorted_leads = sorted_evenly(selected, ascending_order("selection_id") + view.order)
    run_concurrently(
        leads.sparkSession,
        [
            lambda: write_csv(sorted_leads, f"{folder}/selected.csv"),
            lambda: write_csv(row_counts, f"{folder}/selection_sizes.csv"),
        ],
    )
    return selected


def export_calling_lists(leads_with_status: DataFrame, folder: str) -> DataFrame:
    """Write the rows of ``calling_status``, best score first, to ``open.csv`` and ``withheld.csv``, and return them."""
    leads = materialize(leads_with_status)
    is_open = F.col("status") == STATUS_OPEN
    calling_lists = {
        "open": leads.filter(is_open).drop("status"),
        "withheld": leads.filter(~is_open),
    }
    write_tasks = [
        partial(
            write_csv,
            sorted_evenly(calling_lists[name], BY_SCORE),
            f"{folder}/{name}.csv",
        )
        for name in calling_lists
    ]
    run_concurrently(leads_with_status.sparkSession, write_tasks)
    return leads
