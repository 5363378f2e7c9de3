"""Strict parsing of JSON string columns in batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    contains,
    explode,
    from_json,
    get,
    isnotnull,
    json_object_keys,
    lit,
    sha2,
    size,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "doubtful",
}


def with_parsed_json(
    df: DataFrame, output_col: str, json_col: Column | str, schema: DataType | str
) -> DataFrame:
    """Parse ``json_col`` and add the result as ``output_col``.

    The result is null unless the entire string is a single JSON value matching ``schema``. Within an object, a field
    of the wrong type becomes null without affecting the others; a string field accepts any value as its JSON text.
    """
    if isinstance(schema, str):
        schema = DataType.fromDDL(schema)
    # from_json stops after the first value and returns a struct of nulls for malformed input. Wrapping the input
    # as the first of two array elements forces a full parse and distinguishes malformed JSON from an empty object.
    wrapper_schema = (
        StructType().add("pair", ArrayType(schema)).add("doubtful", StringType())
    )
    prefix = lit('{"pair":[')
    parsed_wrapper = from_json(
        concat(prefix, json_col, lit(",null]}")), wrapper_schema, _JSON_OPTIONS
    )
    # The generator blocks predicate pushdown, so the JSON is parsed once however often the result is referenced.
    parsed_df = df.withColumn("_wrapped", explode(array(parsed_wrapper)))

    # The parser tolerates syntax errors inside a value just like type mismatches, and input containing "]" may have
    # closed the wrapper early. Only these rows are revalidated, using a trailing sentinel key the input cannot forge.
    pair = col("_wrapped.pair")
    sentinel_key = sha2(json_col, 256)
    json_keys = json_object_keys(
        concat(prefix, json_col, lit(',null],"'), sentinel_key, lit('":0}'))
    )
    needs_recheck = isnotnull("_wrapped.doubtful") | contains(json_col, lit("]"))
    is_well_formed = (size(pair) == 2) & (
        ~needs_recheck | (json_keys == array(lit("pair"), sentinel_key))
    )
    return parsed_df.withColumn(
        output_col, explode(array(when(is_well_formed, get(pair, 0))))
    ).drop("_wrapped")
