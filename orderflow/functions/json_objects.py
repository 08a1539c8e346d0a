"""Strict JSON parsing that preserves the type of each value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    create_map,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from orderflow.functions.evaluation import with_pushdown_barrier

#: An object's top-level members keyed by name. Each value retains its JSON type.
JSON_OBJECT_TYPE = "map<string, variant>"

#: Possible return values of ``json_kind``.
JSON_KINDS = ("null", "integer", "decimal", "boolean", "string", "object", "array")


def with_json_object(
    df: DataFrame, input_col: str, output_col: str, data_type: str = JSON_OBJECT_TYPE
) -> DataFrame:
    """Add ``output_col`` by parsing ``input_col`` as ``data_type``.

    The result is null unless the input is exactly one JSON object. Spark's parser ignores anything
    after the first value, so the input is parsed as ``[input, hash]``. The hash acts as a sentinel:
    it is the second element only if the object has no trailing content.

    For duplicate keys, flows and sessions from ``build_session`` keep the last value. Sessions
    without ``JSON_SETTINGS`` treat the object as malformed.
    """
    sentinel = xxhash64(input_col)
    wrapped = try_parse_json(
        concat(lit("["), input_col, lit(","), sentinel.cast("string"), lit("]"))
    )
    has_sentinel = try_variant_get("_wrapped", "$[1]", "bigint") == sentinel
    parsed = when(has_sentinel, try_variant_get("_wrapped", "$[0]", data_type))
    df = df.withColumn("_wrapped", wrapped)
    return df.withColumn(output_col, with_pushdown_barrier(parsed)).drop("_wrapped")


def json_kind(value: Column) -> Column:
    """Return a variant's JSON type as one of ``JSON_KINDS``, or null if the value is missing.

    An integer is a number with no fraction or exponent that fits in 64 bits. Any other number,
    including ``2.0``, is a decimal.
    """
    kind_by_type_prefix = {
        "STR": "string",
        "BIG": "integer",
        "DEC": "decimal",
        "DOU": "decimal",
        "VOI": "null",
        "BOO": "boolean",
        "OBJ": "object",
        "ARR": "array",
    }
    kind_lookup = create_map(
        *[lit(item) for pair in kind_by_type_prefix.items() for item in pair]
    )
    return kind_lookup[schema_of_variant(value).substr(1, 3)]
