"""Mapping of Brazilian states to regions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from garimpo.functions.constants import collection_literal

# Brazil's five regions and their states.
REGIONS = {
    "Norte": ("AC", "AP", "AM", "PA", "RO", "RR", "TO"),
    "Nordeste": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "Centro-Oeste": ("DF", "GO", "MT", "MS"),
    "Sudeste": ("ES", "MG", "RJ", "SP"),
    "Sul": ("PR", "RS", "SC"),
}
OTHER_REGION = "Outro"


def region(state: Column) -> Column:
    """Look up a state code's region by exact match. Unknown and null codes map to ``Outro``."""
    region_by_state = collection_literal(
        {code: name for name, codes in REGIONS.items() for code in codes},
        "map<string,string>",
    )
    return F.coalesce(region_by_state[state], F.lit(OTHER_REGION))
