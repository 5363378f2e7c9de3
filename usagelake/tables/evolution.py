"""Schema evolution for appends with new columns, missing columns or changed types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct, to_json, transform, when
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from usagelake.functions.quoting import column_named
from usagelake.functions.types import storable
from usagelake.tables.table import Table


def append_with_schema_evolution(table: Table, df: DataFrame) -> int:
    """Append ``df`` to the table, adding columns and widening types as needed.

    Adding a column only updates the catalog, and columns missing from ``df`` are filled with nulls. Parquet files
    cannot be read as another type, so widening a column requires one rewrite of the existing rows.

    A ``NullType`` column takes the existing column's type. A new one is stored as a string until its first non-null
    values determine its type.
    """
    df = table.with_generated(df)
    if not table.exists():
        return table.append(widen_to_schema(df, storable(df.schema)))
    existing_df = _reset_null_column_types(table.read(), df.schema)
    merged_schema = storable(
        wider_type(existing_df.schema.toNullable(), df.schema.toNullable())
    )
    if any(
        merged_schema[field.name].dataType != field.dataType
        for field in table.read().schema.toNullable()
    ):
        table.overwrite(widen_to_schema(existing_df, merged_schema))
    else:
        table.add_columns(merged_schema)
    return table.append(widen_to_schema(df, merged_schema))


def wider_type(left: DataType, right: DataType) -> DataType:
    """Return the narrowest common type of ``left`` and ``right``, falling back to ``StringType``."""
    match left, right:
        case _ if left == right:
            return left
        case (NullType(), other) | (other, NullType()):
            return other
        case StructType(), StructType():
            fields = {field.name.lower(): field for field in left}
            for field in right:
                existing = fields.get(field.name.lower(), field)
                merged_type = wider_type(existing.dataType, field.dataType)
                fields[field.name.lower()] = StructField(
                    existing.name, merged_type, metadata=existing.metadata
                )
            return StructType(list(fields.values()))
        case ArrayType(), ArrayType():
            return ArrayType(wider_type(left.elementType, right.elementType))
        case IntegralType(), IntegralType():
            return LongType()
        case DecimalType() | IntegralType(), DecimalType() | IntegralType():
            decimal_types = [
                dtype if isinstance(dtype, DecimalType) else DecimalType(19, 0)
                for dtype in (left, right)
            ]
            scale = max(dtype.scale for dtype in decimal_types)
            precision = scale + max(
                dtype.precision - dtype.scale for dtype in decimal_types
            )
            return DecimalType(precision, scale) if precision <= 38 else StringType()
        case NumericType(), NumericType():
            return DoubleType()
        case _:
            return StringType()


def widen_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Cast ``df`` to ``target_schema``, which must be derived from its schema by ``wider_type``."""
    source_fields = {
        field.name.lower(): (column_named(field.name), field.dataType)
        for field in df.schema
    }
    return df.select(*_widen_fields(source_fields, target_schema))


def _reset_null_column_types(
    existing_df: DataFrame, incoming_schema: StructType
) -> DataFrame:
    """Reset all-null string columns to ``NullType`` where the incoming schema gives them another concrete type."""
    non_string_columns = {
        field.name.lower()
        for field in incoming_schema
        if not isinstance(field.dataType, StringType | NullType)
    }
    candidates = (
        name
        for name, dtype in existing_df.dtypes
        if dtype == "string" and name.lower() in non_string_columns
    )
    all_null_columns = (
        name
        for name in candidates
        if existing_df.filter(column_named(name).isNotNull()).isEmpty()
    )
    return existing_df.withColumns({name: lit(None) for name in all_null_columns})


def _widen_fields(
    source_fields: dict[str, tuple[Column, DataType]], target_schema: StructType
) -> list[Column]:
    columns = []
    for field in target_schema:
        null_default = lit(None).cast(field.dataType), field.dataType
        value, source_type = source_fields.get(field.name.lower(), null_default)
        columns.append(
            _widen_value(value, source_type, field.dataType).alias(field.name)
        )
    return columns


def _widen_value(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if source_type == target_type:
        return value
    if isinstance(source_type, NullType):
        return lit(None).cast(target_type)
    if isinstance(target_type, StructType):
        source_fields = {
            field.name.lower(): (value[field.name], field.dataType)
            for field in source_type
        }
        return when(
            value.isNotNull(), struct(*_widen_fields(source_fields, target_type))
        )
    if isinstance(target_type, ArrayType):
        return transform(
            value,
            lambda item: _widen_value(
                item, source_type.elementType, target_type.elementType
            ),
        )
    return (
        value.cast(target_type)
        if isinstance(source_type, AtomicType)
        else to_json(value)
    )
