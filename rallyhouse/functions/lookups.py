"""Small static lookup tables, inlined as map literals."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def look_up(mapping: Mapping[str, str | int], key: Column) -> Column:
    """Return the value for `key` in `mapping`, or null if the key is missing."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )
