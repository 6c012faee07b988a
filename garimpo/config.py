"""Run configuration: the sector to extract, scoring parameters and business rules."""

import json
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

# Registry codes for establishment status and for the real-estate development and construction activities.
STATUS_ACTIVE = "02"
STATUS_CLOSED = "08"
REAL_ESTATE_DEVELOPMENT = "4110700"
BUILDING_CONSTRUCTION = "4120400"


@dataclass(frozen=True)
class Sector:
    """Filter for the establishments to prospect: an activity code and the accepted statuses."""

    activity_code: str = REAL_ESTATE_DEVELOPMENT
    statuses: tuple[str, ...] = (STATUS_ACTIVE,)


class ScoreWeights(NamedTuple):
    """Points awarded for each score term. The defaults add up to 100."""

    capital: float = 25
    age: float = 15
    head_office: float = 15
    valid_email: float = 10
    valid_phone: float = 10
    corporate_email: float = 10
    priority_state: float = 10
    bonus_state: float = 5


@dataclass(frozen=True)
class Rules:
    """Business rules for lead qualification. The defaults target real-estate developers.

    Attributes:
        priority_states: The main markets. Their leads earn points, and each state gets its own segment.
        bonus_states: States whose leads earn bonus points.
        age_limits: The three boundaries, in years, between the four age bands.
        capital_limits: The three boundaries between the four capital bands.
        least_capital: Minimum capital; leads below it are excluded.
        new_age: Age threshold in years; younger leads are excluded unless their capital is at least
            ``least_capital_if_new``.
    """

    priority_states: tuple[str, ...] = ("SP", "RJ", "MG", "PR", "SC")
    bonus_states: tuple[str, ...] = ("SP", "RJ", "MG", "DF", "RS")
    age_limits: tuple[float, float, float] = (2, 7, 15)
    capital_limits: tuple[float, float, float] = (1e5, 1e6, 1e7)
    least_capital: float = 50_000
    new_age: float = 0.5
    least_capital_if_new: float = 500_000

    def __post_init__(self):
        if not all(
            state.isalpha() for state in (*self.priority_states, *self.bonus_states)
        ):
            raise ValueError("A state is given by its letters, such as SP.")
        if any(
            len(limits) != 3 or sorted(limits) != list(limits)
            for limits in (self.age_limits, self.capital_limits)
        ):
            raise ValueError("Bands need three limits in ascending order.")

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str) -> "Rules":
        """Parse rules from a JSON object, using defaults for missing keys."""
        overrides = json.loads(text)
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in overrides.items()
            }
        )


DEFAULT_RULES = Rules()


@dataclass(frozen=True)
class Scoring:
    """Parameters for scoring and qualifying leads.

    Attributes:
        as_of: Reference date for computing ages. It is explicit so that reruns give the same scores.
        weights: Points per score term.
        free_mail_domains: Optional table (``mail_domain``) of free e-mail providers that extends the built-in list.
        rules: States, bands and exclusion thresholds.
    """

    as_of: date
    weights: ScoreWeights = field(default_factory=ScoreWeights)
    free_mail_domains: DataFrame | None = None
    rules: Rules = DEFAULT_RULES


DEVELOPERS_SECTOR = Sector()
