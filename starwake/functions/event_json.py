"""Strict parsing of a JSON event's ``type``, ``repo.id``, ``repo.name``, ``actor.id`` and ``created_at``.

By default, ``from_json`` ignores trailing text, cannot distinguish a missing key from a null, and coerces numbers to
strings. Wrapping the line in an envelope fixes the first problem. Parsing values as variants fixes the other two but
costs twice as much, so it is only used for the few lines whose typed parse is ambiguous. In both cases, the last value
of a duplicate key is used, and payloads are syntax-checked but never materialized.
"""

import secrets

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    when,
)

from starwake.functions.general import any_of

# The key is random so that a malformed line cannot close the envelope early and be accepted as a complete object.
_SENTINEL_FIELD = f"seal_{secrets.token_hex(8)}"

_UNLIMITED = 2**31 - 1
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    "maxNumLen": str(_UNLIMITED),
}

# Spark builds variants recursively and needs even more stack to extract their fields. Without nesting depth limits, a
# single line could crash every executor that processes it with a stack overflow.
_DEEPEST_BUILT, _DEEPEST_TAKEN_APART = 1500, 500

# Matches strings that the typed parse may have coerced from an array, object, number or boolean.
_MAYBE_NON_STRING_PATTERN = r"\A([\[{]|([-+.\deE]+|true|false)\z)"


def _event_schema(text_type: str, repo_type: str, actor_type: str) -> str:
    return f"struct<type {text_type}, repo {repo_type}, actor {actor_type}, created_at {text_type}, {_SENTINEL_FIELD} boolean>"


_TYPED_SCHEMA = _event_schema(
    "string", "struct<id long, name string>", "struct<id long>"
)
_VARIANT_LEAF_SCHEMA = _event_schema(
    "variant", "struct<id variant, name variant>", "struct<id variant>"
)
_FULL_VARIANT_SCHEMA = _event_schema("variant", "variant", "variant")


def _parse_single_object(line: Column, schema: str, max_depth: int) -> Column:
    envelope = concat(
        lit(f'{{"{_SENTINEL_FIELD}":['), line, lit(f',{{"{_SENTINEL_FIELD}":true}}]}}')
    )
    options = _STRICT_JSON_OPTIONS | {"maxNestingDepth": str(max_depth)}
    parsed = from_json(
        envelope, f"{_SENTINEL_FIELD} array<{schema}>, corrupt string", options
    )
    items = parsed[_SENTINEL_FIELD]
    return when(
        parsed["corrupt"].isNull() & get(items, 1)[_SENTINEL_FIELD], get(items, 0)
    )


def parse_typed_fields(line: Column) -> Column:
    """Parse the event fields into a struct of longs and strings, or null if the line does not match the schema."""
    return _parse_single_object(line, _TYPED_SCHEMA, _UNLIMITED)


def needs_variant_parse(typed_fields: Column) -> Column:
    """Check whether a ``parse_typed_fields`` result could be masking a missing key or a type mismatch."""
    ids = [typed_fields["repo"]["id"], typed_fields["actor"]["id"]]
    texts = [
        typed_fields["type"],
        typed_fields["repo"]["name"],
        typed_fields["created_at"],
    ]
    return any_of(value.isNull() for value in ids + texts) | any_of(
        text.rlike(_MAYBE_NON_STRING_PATTERN) for text in texts
    )


def parse_variant_fields(spark: SparkSession, line: Column) -> Column:
    """Parse the event fields into a struct of variants, or null if the line is not exactly one JSON object.

    Missing keys yield null fields. A fallback parse distinguishes a ``repo`` or ``actor`` of the wrong type from
    malformed JSON. Variants only accept duplicate keys through a session config, which is enabled here and must stay
    enabled while the lines are read.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    fallback = _parse_single_object(line, _FULL_VARIANT_SCHEMA, _DEEPEST_TAKEN_APART)
    return coalesce(
        _parse_single_object(line, _VARIANT_LEAF_SCHEMA, _DEEPEST_BUILT),
        fallback.try_cast(_VARIANT_LEAF_SCHEMA),
    )


def holds(value: Column, *data_types: str) -> Column:
    """Check whether a variant has one of the given scalar SQL types. A JSON null has type ``VOID``."""
    # Skip containers: callers only check scalar types, and inferring a deeply nested schema would overflow the stack.
    is_container = (
        value.try_cast("array<boolean>").isNotNull()
        | value.try_cast("map<string, boolean>").isNotNull()
    )
    return when(is_container, False).otherwise(
        schema_of_variant(value).isin(*data_types)
    )
