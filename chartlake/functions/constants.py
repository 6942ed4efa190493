"""Collection literals and small lookup maps for column expressions."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def collection_literal(values: list | dict, data_type: str) -> Column:
    """Build an array or map literal from JSON to avoid one JVM call per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def lookup_value(
    key: Column | str, mapping: Mapping[str, Column | str | int]
) -> Column:
    """Look up ``key`` in a small mapping, returning null if it is not found."""
    keys_and_values = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*keys_and_values), key)
