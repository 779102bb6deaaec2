"""Helpers for row-level and array column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    greatest,
    lit,
    log2,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

DOCUMENT_KEY_TYPE = "struct<unnamed: boolean, doc_id: long, text_hash: long>"


def document_key(docs: DataFrame) -> Column:
    """Build a composite key that distinguishes documents with duplicate or null ids. Keys sort by id, nulls last."""
    doc_id = docs["doc_id"].cast("long")
    text_hash = xxhash64(docs["text"]).alias("text_hash")
    return struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), text_hash)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark may otherwise inline a projected column into an array function's lambda and recompute it for each element.
    """
    return transform(array(value), lambda x: func(x))[0]


def total(values: Column, data_type: str = "long") -> Column:
    """Return the sum of an array as the SQL type ``data_type``, or 0 if the array is empty."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum, in O(n log n) by doubling the stride."""
    num_passes = ceil(log2(greatest(size(values), lit(2)))).cast("int")
    strides = transform(
        sequence(lit(0), num_passes - 1), lambda power: F.pow(lit(2), power).cast("int")
    )

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    return aggregate(strides, values, scan_step)
