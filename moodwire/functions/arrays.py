"""Array literals and per-row array aggregations."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_min,
    array_remove,
    from_json,
    lit,
    size,
    sort_array,
    struct,
    transform,
)


def constant_array(items: Sequence, element_type: str) -> Column:
    """Build a large array literal from one JSON string; ``lit`` would make a JVM call per item."""
    return from_json(lit(json.dumps(items)), f"array<{element_type}>")


def array_sum(numbers: Column) -> Column:
    """Sum an array of doubles, sorting first so rounding does not depend on element order."""
    return aggregate(sort_array(numbers), lit(0.0), lambda acc, x: acc + x)


def array_mode(items: Column) -> Column:
    """Return the most frequent element (the smallest on ties), or null for an empty array."""

    def sort_key(item: Column) -> Column:
        return struct(
            size(array_remove(items, item)).alias("others"), item.alias("item")
        )

    return array_min(transform(array_distinct(items), sort_key))["item"]
