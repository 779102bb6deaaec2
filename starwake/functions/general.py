"""Expressions built from Python collections."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import lit, map_from_arrays, try_element_at


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with logical OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def translate(column: Column | str, mapping: Mapping, data_type: str) -> Column:
    """Look up each value of ``column`` in ``mapping`` and cast it to ``data_type``. Unmapped values become null."""
    if not mapping:
        return lit(None).cast(data_type)
    lookup_map = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return try_element_at(lookup_map, column).cast(data_type)
