"""Strict parsing and null-preserving serialization of flat JSON objects."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from flatcast.schemas import to_ddl

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def encode_object(col_names: Sequence[str]) -> Column:
    """Serialize the given columns as a JSON object, including null fields."""
    return to_json(struct(*col_names), {"ignoreNullFields": "false"})


def decode_object(text: Column, keys: Sequence[str]) -> Column:
    """Parse the given top-level keys into a struct of variants, or null unless the text is exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped
    in an array whose second element is a sentinel holding the text's hash: the parser only reaches
    the sentinel if there is no trailing content. Variants preserve each value's JSON type, which
    distinguishes ``5`` from ``"5"``. For duplicate keys, the last value is used.
    """
    sentinel = xxhash64(text)
    elements = from_json(
        concat(
            lit("["), text, lit(f',{{"{keys[0]}":'), sentinel.cast("string"), lit("}]")
        ),
        f"array<struct<{to_ddl(dict.fromkeys(keys, 'variant'))}>>",
        {"allowSingleQuotes": "false"},
    )

    def extract_valid_payload(parsed: Column) -> Column:
        is_valid = (size(parsed) == 2) & (
            get(parsed, 1)[keys[0]].try_cast("bigint") == sentinel
        )
        return when(is_valid, get(parsed, 0))

    return when(
        ~_has_nonstandard_infinity(text),
        get(transform(array(elements), extract_valid_payload), 0),
    )


def string_value(value: Column) -> Column:
    """Return a variant as a string if it holds a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def number_value(value: Column) -> Column:
    """Return a variant as a double if it holds a finite JSON number, otherwise null.

    Only finite numbers serialize as unquoted digits. Strings, NaN and infinities are quoted and fail the cast.
    """
    return to_json(value).try_cast("double")


def _has_nonstandard_infinity(text: Column) -> Column:
    """Check for infinity literals that Spark's parser accepts but no JSON writer emits."""
    is_candidate = text.contains("INF") | text.contains("+Infinity")
    return is_candidate & regexp_replace(text, _JSON_STRING_PATTERN, "").rlike(
        r"INF|\+Infinity"
    )
