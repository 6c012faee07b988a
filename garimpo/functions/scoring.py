"""The lead score and its one-line explanation, as expressions over a lead's feature columns."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from garimpo.config import ScoreWeights
from garimpo.functions.numbers import format_fixed_point, round_half_even

# Capital and age are capped at these values for scoring.
MAX_SCORE_CAPITAL = 5e7
MAX_SCORE_AGE = 15.0

NO_POSITIVE_SIGNALS = "Sem sinais positivos"

_FLAG_TERMS = {
    "head_office": "eh_matriz",
    "valid_email": "tem_email_valido",
    "valid_phone": "tem_telefone_valido",
    "corporate_email": "email_dominio_proprio",
    "priority_state": "uf_top_imobiliario",
    "bonus_state": "uf_bonus",
}


def _clip(column: str, upper_bound: float) -> Column:
    """Clip the column to ``[0, upper_bound]``. ``greatest`` ignores nulls, so null becomes 0."""
    return F.least(F.greatest(column, F.lit(0.0)), F.lit(upper_bound))


def score_terms() -> dict[str, Column]:
    """Return the eight unweighted terms, each between 0 and 1, with the same names and order as ``ScoreWeights``."""
    return {
        "capital": F.log1p(_clip("capital_social", MAX_SCORE_CAPITAL))
        / F.log1p(F.lit(MAX_SCORE_CAPITAL)),
        "age": _clip("idade_anos", MAX_SCORE_AGE) / MAX_SCORE_AGE,
        **{term: F.col(flag).cast("double") for term, flag in _FLAG_TERMS.items()},
    }


def lead_score(weights: ScoreWeights) -> Column:
    """Compute the weighted sum of the score terms, rounded to one decimal."""
    weighted_terms = (
        term * float(getattr(weights, name)) for name, term in score_terms().items()
    )
    return round_half_even(reduce(add, weighted_terms), 1)


def score_explanation() -> Column:
    """List the lead's positive signals for the sales team, such as ``Capital R$12.0M ✓ | Matriz ✓ | SP ✓``."""
    capital = F.col("capital_social")
    age = F.col("idade_anos")
    capital_suffix = F.when(capital >= 1e7, "M ✓").otherwise("M")
    positive_signals = F.concat_ws(
        " | ",
        F.when(
            capital >= 1e6,
            F.concat(
                F.lit("Capital R$"),
                format_fixed_point(capital / 1e6, 1),
                capital_suffix,
            ),
        ),
        F.when(F.col("eh_matriz"), "Matriz ✓"),
        F.when(age >= 5, F.concat(format_fixed_point(age, 0), F.lit(" anos ✓"))),
        F.when(F.col("email_dominio_proprio"), "Email corporativo ✓").when(
            F.col("tem_email_valido"), "Email genérico"
        ),
        F.when(F.col("tem_telefone_valido"), "Tel ✓"),
        F.when(F.col("uf_top_imobiliario"), F.concat("uf", F.lit(" ✓"))),
    )
    return F.coalesce(F.nullif(positive_signals, F.lit("")), F.lit(NO_POSITIVE_SIGNALS))
