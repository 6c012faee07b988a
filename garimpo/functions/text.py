"""General text helpers."""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from garimpo.functions.constants import collection_literal

_OUTER_WHITESPACE_PATTERN = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"

# Accented uppercase letters found in Portuguese names, and their unaccented equivalents.
_ACCENTED = "ÁÀÂÃÄÇÉÈÊËÍÌÎÏÑÓÒÔÕÖÚÙÛÜ"
_UNACCENTED = "AAAAACEEEEIIIINOOOOOUUUU"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_one_of(text: Column, values: Iterable[str]) -> Column:
    """Check whether the text equals one of the values; false for null."""
    return F.array_contains(
        collection_literal(list(values), "array<string>"), text
    ).eqNullSafe(True)


def has_match(text: Column, pattern: str) -> Column:
    """Check whether the regex matches anywhere in the text; false for null."""
    return text.rlike(pattern).eqNullSafe(True)


def strip(text: Column) -> Column:
    """Remove all leading and trailing whitespace, unlike ``trim``, which only removes spaces."""
    return F.regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def _is_ascii(text: Column) -> Column:
    """Check whether the text is ASCII-only. This cheap check lets most values skip the slow ``translate``."""
    return F.octet_length(text) == F.length(text)


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters and leave all other characters unchanged."""
    translated = F.translate(text, string.ascii_lowercase, string.ascii_uppercase)
    return F.when(_is_ascii(text), F.upper(text)).otherwise(translated)


def tokenize_name(text: Column) -> Column:
    """Split a name into uppercase, unaccented alphanumeric tokens; return an empty array for null."""
    upper = F.upper(null_to_empty(text))
    unaccented = F.when(_is_ascii(text), upper).otherwise(
        F.translate(upper, _ACCENTED, _UNACCENTED)
    )
    return F.regexp_extract_all(unaccented, F.lit(r"[\p{L}\p{N}]+"), 0)


def form_encode(text: Column) -> Column:
    """URL-encode text for a query string: ASCII letters, digits and ``_.-~`` are unchanged, and spaces become ``+``."""
    escaped = F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A"))
    return F.replace(escaped, F.lit("%7E"), F.lit("~"))
