"""Strict JSON parsing: malformed documents are rejected entirely, and values of the wrong type become null.

``from_json`` returns partial results for truncated documents, ignores trailing text and coerces any value
to a string if the schema asks for one. Parsing to ``variant`` avoids all three problems.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    size,
    transform,
    try_parse_json,
    when,
)

# Variant types accepted for each target type, as reported by ``schema_of_variant``.
_ACCEPTED_VARIANT_TYPES = {
    "string": ("STRING",),
    "int": ("BIGINT",),
    "bigint": ("BIGINT",),
    "double": ("DECIMAL", "DOUBLE", "BIGINT"),
}


def parse_json_strict(spark: SparkSession, text: Column | str) -> Column:
    """Parse text as a variant, or return null unless it is exactly one JSON value. Duplicate keys keep the last value.

    This enables duplicate keys for the whole session, because Spark's parser has no per-call option for them,
    only a config setting that it reads at query execution time.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def unwrap_single_value(wrapped: Column) -> Column:
        return when(
            (size(wrapped) == 2) & is_variant_null(get(wrapped, 1)), get(wrapped, 0)
        )

    # The parser stops after one value. Wrapping the input in an array forces it to parse any trailing text too.
    wrapped = try_parse_json(concat(lit("["), text, lit(", null]"))).try_cast(
        "array<variant>"
    )
    return transform(array(wrapped), unwrap_single_value)[0]


def cast_variant(value: Column, target_type: str) -> Column:
    """Cast a variant to the target type, returning null on a type mismatch or an out-of-range value."""
    variant_type = schema_of_variant(value)
    is_compatible = reduce(
        or_,
        (
            variant_type.startswith(name)
            for name in _ACCEPTED_VARIANT_TYPES[target_type]
        ),
    )
    return when(is_compatible, value.try_cast(target_type))
