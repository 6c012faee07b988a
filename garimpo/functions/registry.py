"""Parsers and predicates for the registry's text fields. Malformed input yields null or false instead of an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from garimpo.config import Sector
from garimpo.functions.text import has_match

HEAD_OFFICE = "MATRIZ"
BRANCH = "FILIAL"
CORPORATE_PARTNER = "1"
MIN_PARTNER_ID_LENGTH = 4

# Legal names typical of a special-purpose entity for one building project: "SPE", "empreendimento" or a Roman numeral.
SPECIAL_PURPOSE_PATTERN = r"\bSPE\b|EMPREENDIMENTO|\sIIIV?|\sIVV?\b|\sV?I{1,3}\b"

_NUMBER_PATTERN = r"\A *[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)([eE][+-]?[0-9]+)? *\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{8}\z"


def establishment_id() -> Column:
    """Build an establishment's ``cnpj`` from its root, branch number and check digits; null if any part is null."""
    return F.concat("cnpj_basico", "cnpj_ordem", "cnpj_dv")


def in_sector(sector: Sector) -> Column:
    """Check whether an establishment has an accepted status and the sector's activity code as primary or secondary."""
    code = sector.activity_code
    has_activity = (F.col("cnae_principal") == code) | F.col(
        "cnae_secundario"
    ).contains(code)
    return F.col("situacao_cadastral").isin(*sector.statuses) & has_activity


def parse_capital(text: Column) -> Column:
    """Parse a decimal-comma amount as a double; return null if it is malformed or not finite."""
    amount = F.when(
        text.rlike(_NUMBER_PATTERN),
        F.replace(text, F.lit(","), F.lit(".")).try_cast("double"),
    )
    return F.when(F.abs(amount) < float("inf"), amount)


def parse_date(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` date of exactly eight digits; return null if it is invalid."""
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(_DATE_PATTERN), iso_date.try_cast("date"))


def office_type(code: Column) -> Column:
    """Map an office code to its label, or null if the code is unknown."""
    return F.when(code == "1", HEAD_OFFICE).when(code == "2", BRANCH)


def looks_special_purpose(legal_name: Column) -> Column:
    """Check whether a legal name suggests a special-purpose entity. Matching is case-insensitive and Unicode-aware."""
    return has_match(legal_name, f"(?iU){SPECIAL_PURPOSE_PATTERN}")


def is_usable_partner_id(partner_id: Column) -> Column:
    """Check whether an id is long enough to link companies, which excludes placeholders such as ``***`` and ``0``."""
    return F.length(partner_id) >= MIN_PARTNER_ID_LENGTH


def is_corporate_partner(partner_type: Column) -> Column:
    """Check whether a partner is a company; false for a null or unknown type."""
    return partner_type.eqNullSafe(CORPORATE_PARTNER)


def corporate_partner_root() -> Column:
    """Extract the partner's own ``cnpj_basico`` if it is a company with a well-formed id, otherwise null."""
    partner_id = F.col("cpf_cnpj_socio")
    is_company = is_corporate_partner(F.col("tipo_socio")) & partner_id.rlike(
        r"\A[0-9]{14}\z"
    )
    return F.when(is_company, partner_id.substr(1, 8))


def normalize_partner_name(name: Column) -> Column:
    """Trim and uppercase a partner's name; return null if the result is empty."""
    return F.nullif(F.upper(F.trim(name)), F.lit(""))
