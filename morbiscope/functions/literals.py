"""Column expressions for array and map literals."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build a typed array literal, which may be empty.

    The values are sent to the JVM as a single JSON string that Catalyst constant-folds, whereas `F.lit` would make
    several Py4J calls per element.
    """
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def map_lookup(
    key: Column | str, mapping: Mapping[int, object], value_type: str
) -> Column:
    """Look up an integer key in a small constant mapping, returning null if it is missing."""
    map_col = F.map_from_arrays(
        literal_array(mapping, "bigint"), literal_array(mapping.values(), value_type)
    )
    return F.try_element_at(map_col, key)
