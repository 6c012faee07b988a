"""Lead age calculation and the age and capital bands used in reports."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from garimpo.config import DEFAULT_RULES, Rules
from garimpo.functions.numbers import round_half_even

DAYS_PER_YEAR = 365.25

# Exclusive lower bound of the first band, and inclusive upper bounds of the last age and capital bands.
BAND_LOWER_BOUND = -1
MAX_AGE_YEARS = 999
MAX_CAPITAL = 1e15


def short_amount(amount: float) -> str:
    """Abbreviate an amount for use in labels, such as ``50k`` or ``1.5M``."""
    unit, suffix = (
        (1e6, "M") if amount >= 1e6 else (1e3, "k") if amount >= 1e3 else (1, "")
    )
    return f"{amount / unit:g}{suffix}"


def age_bands(rules: Rules = DEFAULT_RULES) -> dict[str, float]:
    """Map each age band label to its inclusive upper bound."""
    low, middle, high = (f"{limit:g}" for limit in rules.age_limits)
    labels = (
        f"nascente (<{low}y)",
        f"crescimento ({low}-{middle}y)",
        f"madura ({middle}-{high}y)",
    )
    return dict(zip(labels, rules.age_limits)) | {
        f"consolidada (>{high}y)": MAX_AGE_YEARS
    }


def capital_bands(rules: Rules = DEFAULT_RULES) -> dict[str, float]:
    """Map each capital band label to its inclusive upper bound."""
    low, middle, high = map(short_amount, rules.capital_limits)
    labels = f"micro (<{low})", f"pequena ({low}-{middle})", f"media ({middle}-{high})"
    return dict(zip(labels, rules.capital_limits)) | {f"grande (>{high})": MAX_CAPITAL}


def age_in_years(start_date: Column, as_of: date) -> Column:
    """Return the years from ``start_date`` to ``as_of``, rounded to one decimal. All age rules use this rounded value."""
    return round_half_even(
        F.datediff(F.lit(as_of.isoformat()).cast("date"), start_date) / DAYS_PER_YEAR, 1
    )


def band_label(value: Column, bands: Mapping[str, float]) -> Column:
    """Return the label of the band containing the value, or null if it is out of range."""
    label = F.when(value <= BAND_LOWER_BOUND, None)
    for name, upper_bound in bands.items():
        label = label.when(value <= upper_bound, name)
    return label


def band_number(label: Column, bands: Mapping[str, float]) -> Column:
    """Return the 1-based index of a band label, or null for a null label."""
    return F.array_position(F.lit(list(bands)), label)
