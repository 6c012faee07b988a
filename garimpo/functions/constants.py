"""Array and map literals for embedding lists and lookup tables in a query plan."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def collection_literal(value: list | tuple | dict, data_type: str) -> Column:
    """Build an array or map as a single literal.

    Building it element by element would cost one JVM call per element and bloat the generated code,
    which the JVM stops JIT-compiling once a method grows too large.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type)
