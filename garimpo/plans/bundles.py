"""Pack a wide table's string columns into a single column to reduce shuffle size.

Each string in a shuffled row has its own offset, length and padding. This overhead compresses poorly and, for short
strings, is larger than the data itself.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SEPARATOR, _NULL = "\x1f", "\x1e"


def apply_with_packed_strings(
    df: DataFrame,
    required_columns: Collection[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a ``transform`` that reads only ``required_columns``, packing the other string columns while it runs.

    The transform must pass all other columns through; columns it adds come last. Rows with invalid UTF-8 or a
    reserved character cannot be unpacked losslessly, so their strings are stored in an array instead.
    """
    string_columns = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name not in required_columns
    ]
    if len(string_columns) < 2:
        return transform(df)
    content = F.concat_ws(" ", *string_columns)
    is_packable = (
        F.is_valid_utf8(content)
        & ~content.contains(_SEPARATOR)
        & ~content.contains(_NULL)
    )
    packed = F.concat_ws(
        _SEPARATOR, *(F.coalesce(name, F.lit(_NULL)) for name in string_columns)
    )
    packed_columns = {
        "_bundle": F.when(is_packable, packed),
        "_separate": F.when(~is_packable, F.array(*string_columns)),
    }
    result = transform(df.withColumns(packed_columns).drop(*string_columns))

    added_columns = [
        name for name in result.columns if name not in (*df.columns, *packed_columns)
    ]
    parts = F.coalesce("_separate", F.split("_bundle", _SEPARATOR))
    unpacked = result.withColumns(
        {"_parts": parts, "_null": F.when(F.isnull("_separate"), _NULL)}
    )
    restored_columns = {
        name: F.nullif(F.get("_parts", index), F.col("_null"))
        for index, name in enumerate(string_columns)
    }
    return unpacked.withColumns(restored_columns).select(*df.columns, *added_columns)
