"""Rounding, order-independent sums and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT_DECIMAL_TYPE = "decimal(24,6)"
_EXACT_DECIMAL_LIMIT = 1e17


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even by scaling, rounding to an integer and scaling back, all in double precision.

    Adding zero normalizes ``-0.0`` to ``0.0``.
    """
    scale = float(10**decimals)
    return F.rint(value * scale) / scale + 0.0


def _decimal_sum_sql(column: str) -> str:
    """Build a SQL aggregate for the decimal sum, which is null if any value is too large for the decimal type."""
    return f"if(max(abs({column})) < {_EXACT_DECIMAL_LIMIT}, sum(try_cast({column} AS {_EXACT_DECIMAL_TYPE})), NULL)"


def deterministic_sum(column: str) -> Column:
    """Sum a double column so that the result does not depend on row order."""
    return F.coalesce(F.expr(_decimal_sum_sql(column)).cast("double"), F.sum(column))


def rounded_sum_ratio_sql(column: str, divisor: str, decimals: int) -> str:
    """Build a SQL aggregate for ``sum(column) / divisor``, rounded half away from zero, for a positive integer divisor."""
    total = _decimal_sum_sql(column)
    scale = 10**decimals
    decimal_divisor = f"CAST({divisor} AS decimal(24,0))"
    scaled_quotient = f"((abs({total}) * {2 * scale} + {decimal_divisor}) div ({decimal_divisor} * 2))"
    return f"coalesce(signum({total}) * {scaled_quotient} / {scale} + 0D, round(sum({column}) / {decimal_divisor}, {decimals}))"


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format as fixed-point without thousands separators, rounding the double's exact value half to even."""
    pattern = "0." + "0" * decimals if decimals else "0"
    return F.call_function("format_number", value, F.lit(pattern))


def format_currency(amount: Column, decimals: int) -> Column:
    """Format an amount in reais with commas as thousands separators, such as ``R$ 1,250,000.00``."""
    return F.concat(F.lit("R$ "), F.format_number(amount, decimals))


def format_currency_millions(amount: Column) -> Column:
    """Format an amount in millions of reais, such as ``R$ 12.5M``."""
    return F.concat(F.lit("R$ "), format_fixed_point(amount / 1e6, 1), F.lit("M"))


def money_abbreviated(amount: Column) -> Column:
    """Format an amount in billions if it is at least one billion, such as ``R$ 1.25B``, otherwise in millions."""
    billions = F.concat(F.lit("R$ "), format_fixed_point(amount / 1e9, 2), F.lit("B"))
    return F.when(amount >= 1e9, billions).otherwise(format_currency_millions(amount))
