"""Registry-wide reports for choosing the next target sector and identifying low-value contacts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garimpo.config import STATUS_ACTIVE
from garimpo.functions.contacts import NO_PHONE, clean_phone, clean_email
from garimpo.functions.text import null_to_empty

# 2^14 registers give HyperLogLog a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_PADDED_CODE_PATTERN = " *([0-9]{7}) *"


def _filter_active(establishments: DataFrame) -> DataFrame:
    return establishments.filter(F.col("situacao_cadastral") == STATUS_ACTIVE)


def _phone_or_null() -> Column:
    return F.nullif(clean_phone(), F.lit(NO_PHONE))


def summarize_market_by_activity(establishments: DataFrame) -> DataFrame:
    """Count active establishments, companies and states per well-formed primary or secondary activity code."""
    primary_codes = F.regexp_extract_all(
        null_to_empty("cnae_principal"), F.lit(rf"\A{_PADDED_CODE_PATTERN}\z")
    )
    secondary_codes = F.regexp_extract_all(
        null_to_empty("cnae_secundario"),
        F.lit(rf"(?:\A|,){_PADDED_CODE_PATTERN}(?=,|\z)"),
    )
    return (
        _filter_active(establishments)
        .withColumn(
            "cnae", F.explode_outer(F.array_union(primary_codes, secondary_codes))
        )
        .filter("cnae IS NOT NULL")
        .groupBy("cnae")
        .agg(
            F.count("*").alias("establishments"),
            F.count_if(F.col("cnae") == F.trim("cnae_principal")).alias("as_primary"),
            F.count_distinct("cnpj_basico").alias("companies"),
            F.count_distinct("uf").alias("states"),
        )
    )


def estimate_market_reach(establishments: DataFrame) -> DataFrame:
    """Estimate distinct companies and phones per primary activity, by state and nationally.

    The registry is scanned once: national estimates come from merging the per-state HyperLogLog sketches.
    """
    sketch_inputs = {
        "companies_estimate": F.col("cnpj_basico"),
        "phones_estimate": _phone_or_null(),
    }
    state_sketches = (
        _filter_active(establishments)
        .filter("cnae_principal IS NOT NULL")
        .groupBy("cnae_principal", "uf")
        .agg(
            F.count("*").alias("establishments"),
            *(
                F.hll_sketch_agg(value, _HLL_LG_CONFIG_K).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
    )
    return (
        state_sketches.withColumn("scope", F.explode(F.lit(["state", "national"])))
        .groupBy(
            "cnae_principal",
            "scope",
            F.when(F.col("scope") == "state", F.col("uf")).alias("uf"),
        )
        .agg(
            F.sum("establishments").alias("establishments"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )


def find_frequent_contacts(
    establishments: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Return phones and emails that account for at least ``1 / inverse_support`` of the values of their contact type.

    These are accounting firms' contacts and placeholder values rather than the companies' own contacts.
    """
    email = F.lower(clean_email(F.col("email")))
    contacts = establishments.select(
        _phone_or_null().alias("phone"), email.alias("email")
    )
    counts = (
        contacts.unpivot([], ["phone", "email"], "contact_kind", "contact")
        .filter("contact IS NOT NULL")
        .groupBy("contact_kind", "contact")
        .agg(F.count("*").alias("rows_estimate"))
    )
    # Safe to broadcast: there is one row for each of the two contact types.
    totals = F.broadcast(
        counts.groupBy("contact_kind").agg(F.sum("rows_estimate").alias("total"))
    )
    return (
        counts.join(totals, "contact_kind")
        .filter(F.col("rows_estimate") * inverse_support >= F.col("total"))
        .drop("total")
    )
