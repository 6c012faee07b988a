"""Build contact lists, deduplicated so that no phone number or e-mail address is contacted twice."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garimpo.functions.contacts import (
    NO_PHONE,
    clean_phone,
    international_phone,
    clean_email,
    whatsapp_url,
)
from garimpo.functions.text import null_to_empty
from garimpo.operators.segments import BY_SCORE, Segment, add_tiebreakers
from garimpo.plans.ordering import (
    Numbered,
    SortOrder,
    ascending_order,
    with_tiebreakers,
    first_per_group,
    add_row_numbers,
    sort_rows,
)
from garimpo.plans.scratch import materialize

CRM_COLUMNS = """
    razao_social cnpj telefone telefone_e164 whatsapp_url email uf municipio capital_social lead_score
""".split()


def with_cleaned_phone(leads: DataFrame) -> DataFrame:
    """Add ``telefone``, the cleaned phone number, which is empty if the lead has none."""
    return leads.withColumn("telefone", clean_phone())


def _deduplicate_by_phone(leads: DataFrame, order: SortOrder) -> Numbered:
    """Return the first lead per ``telefone`` in the given order, followed by all leads without a phone.

    Leads without a phone bypass deduplication, where they would all share one heavily skewed key.
    """
    flagged = materialize(leads).withColumn("_no_phone", F.col("telefone") == NO_PHONE)
    deduplicated = first_per_group(flagged.filter("NOT _no_phone"), ["telefone"], order)
    combined = deduplicated.unionByName(flagged.filter("_no_phone"))
    return add_row_numbers(combined, ascending_order("_no_phone") + order).select(
        *leads.columns
    )


def build_shortlist(
    leads: DataFrame,
    segment: Segment,
    limit: int | None = None,
    one_per_phone: bool = True,
) -> Numbered:
    """Return the display columns, area code and cleaned phone of a segment's top ``limit`` leads (all by default).

    Phones are deduplicated after the limit is applied, so the result can have fewer than ``limit`` rows.
    """
    order = add_tiebreakers(segment.order, [*segment.display_columns, "telefone"])
    shortlist = with_cleaned_phone(
        segment.members(leads, [*segment.display_columns, "ddd1"])
    )
    if limit is not None:
        shortlist = sort_rows(shortlist, order).limit(limit)
    return (
        _deduplicate_by_phone(shortlist, order)
        if one_per_phone
        else add_row_numbers(shortlist, order)
    )


def build_crm_contacts(leads: DataFrame) -> Numbered:
    """Return the top-scoring lead per phone with its E.164 number and WhatsApp URL, then the leads without a phone."""
    columns = [
        "razao_social",
        "cnpj",
        "telefone",
        "email",
        "uf",
        "municipio",
        "capital_social",
        "lead_score",
    ]
    contacts, row_count = _deduplicate_by_phone(
        with_cleaned_phone(leads).select(*columns), add_tiebreakers(BY_SCORE, columns)
    )
    phone = F.col("telefone")
    formatted_columns = {
        "telefone_e164": international_phone(phone),
        "whatsapp_url": whatsapp_url(phone),
        "email": null_to_empty("email"),
    }
    return Numbered(contacts.withColumns(formatted_columns), row_count).select(
        *CRM_COLUMNS
    )


def _distinct_by_first_occurrence(
    leads: DataFrame, column_name: str, value: Column, order: SortOrder
) -> Numbered:
    """Return the distinct non-empty values, ordered by their first occurrence in the sorted leads."""
    values = leads.select(
        *(key.name for key in order), value.alias(column_name)
    ).filter(F.col(column_name) != "")
    return add_row_numbers(
        first_per_group(values, [column_name], order),
        with_tiebreakers(order, [column_name]),
    ).select(column_name)


def build_phone_list(leads: DataFrame, order: SortOrder = BY_SCORE) -> Numbered:
    """Return the distinct cleaned phone numbers as ``telefone``."""
    return _distinct_by_first_occurrence(leads, "telefone", clean_phone(), order)


def build_email_list(leads: DataFrame, order: SortOrder = BY_SCORE) -> Numbered:
    """Return the distinct valid e-mail addresses. Raw values are validated before trimming, and case is preserved."""
    return _distinct_by_first_occurrence(
        leads, "email", clean_email(F.col("email")), order
    )
