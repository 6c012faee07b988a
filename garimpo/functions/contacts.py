"""Validation and formatting of e-mail addresses and phone numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from garimpo.functions.text import has_match, null_to_empty

# Validation patterns for e-mail addresses and phone numbers.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
PHONE_PATTERN = r"[0-9]{8,11}"

# Free e-mail providers. Addresses at these domains do not count as corporate.
FREE_MAIL_PROVIDERS = (
    "gmail.com",
    "hotmail.com",
    "yahoo.com",
    "yahoo.com.br",
    "outlook.com",
    "outlook.com.br",
    "uol.com.br",
    "bol.com.br",
    "live.com",
    "icloud.com",
    "terra.com.br",
    "ig.com.br",
    "globo.com",
)

# Prefixes for formatting a Brazilian number as an international number or a WhatsApp link.
INTERNATIONAL_PREFIX = "+55"
WHATSAPP_PREFIX = "https://wa.me/55"

NO_PHONE = ""


def _is_full_match(text: Column, pattern: str) -> Column:
    return has_match(text, rf"\A{pattern}\n?\z")


def is_valid_email(email: Column) -> Column:
    """Check whether the untrimmed string is a single e-mail address. One trailing newline is allowed."""
    return _is_full_match(email, EMAIL_PATTERN)


def clean_email(email: Column) -> Column:
    """Strip the trailing newline from a valid e-mail, the only whitespace it can contain; return null if invalid."""
    return F.when(is_valid_email(email), F.rtrim(email, F.lit("\n")))


def is_valid_phone(number: Column) -> Column:
    """Check whether the raw number, excluding its area code, consists of 8 to 11 digits."""
    return _is_full_match(number, PHONE_PATTERN)


def email_domain(email: Column) -> Column:
    """Extract the lowercased text after the last ``@``: the whole string if there is none, or ``''`` for null."""
    return F.substring_index(F.lower(null_to_empty(email)), "@", -1)


def clean_phone(
    area_code: Column | str = "ddd1", number: Column | str = "telefone1"
) -> Column:
    """Concatenate the digits of the area code and number; return ``NO_PHONE`` unless there are 8 to 11."""
    digits = F.regexp_replace(F.concat_ws("", area_code, number), "[^0-9]+", "")
    return F.regexp_extract(digits, rf"\A{PHONE_PATTERN}\z", 0)


def _add_phone_prefix(prefix: str, phone: Column) -> Column:
    return F.when(phone == NO_PHONE, NO_PHONE).otherwise(F.concat(F.lit(prefix), phone))


def international_phone(phone: Column) -> Column:
    """Format a cleaned phone number as E.164; an empty number stays empty."""
    return _add_phone_prefix(INTERNATIONAL_PREFIX, phone)


def whatsapp_url(phone: Column) -> Column:
    """Build the WhatsApp link for a cleaned phone number; an empty number stays empty."""
    return _add_phone_prefix(WHATSAPP_PREFIX, phone)
