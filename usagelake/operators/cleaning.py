"""Clean a DataFrame with an ordered list of rules.

Each rule is a plain mapping with a ``type`` and that type's settings, so rule lists can be defined in
configuration.

==============  ==========================================================================
type            settings
==============  ==========================================================================
trim            column; removes leading and trailing spaces
lower, upper    column
fillna          column, value (default: empty string)
dropna          column; drops rows where the column is null
cast            column, target_type (default: string); invalid values become null
regex_replace   column, pattern, replacement (default: empty string)
deduplicate     subset (default: all columns), order_by (keeps the row that sorts highest)
==============  ==========================================================================
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, regexp_replace, trim, upper
from pyspark.sql.types import StringType

from usagelake.operators.dedup import greatest_per_key

CleaningRule = Mapping[str, Any]


def clean(rows: DataFrame, rules: Sequence[CleaningRule]) -> DataFrame:
    """Apply the rules in order, passing the output of each to the next.

    Raises ``ValueError`` for an unknown rule type and for missing or unknown settings.
    """
    for rule in rules:
        settings = dict(rule)
        handler = _RULE_HANDLERS.get(settings.pop("type", None))
        if handler is None:
            raise ValueError(
                f"Unknown cleaning rule {rule}; the types are {', '.join(_RULE_HANDLERS)}."
            )
        try:
            inspect.signature(handler).bind(rows, **settings)
        except TypeError as exc:
            raise ValueError(f"Bad cleaning rule {rule}: {exc}") from None
        rows = handler(rows, **settings)
    return rows


def _make_column_transform(
    function: Callable[[str], Column],
) -> Callable[..., DataFrame]:
    return lambda rows, column: rows.withColumn(column, function(column))


def _fill_nulls(rows: DataFrame, column: str, value: Any = "") -> DataFrame:
    column_type = rows.schema[column].dataType
    if isinstance(value, str) != isinstance(column_type, StringType):
        raise ValueError(
            f"Cannot fill {column_type.simpleString()} column {column} with {value!r}."
        )
    return rows.withColumn(column, coalesce(column, lit(value).cast(column_type)))


def _drop_nulls(rows: DataFrame, column: str) -> DataFrame:
    return rows.dropna(subset=column)


def _cast_column(
    rows: DataFrame, column: str, target_type: str = "string"
) -> DataFrame:
    return rows.withColumn(column, col(column).try_cast(target_type))


def _regex_replace(
    rows: DataFrame, column: str, pattern: str, replacement: str = ""
) -> DataFrame:
    return rows.withColumn(column, regexp_replace(column, pattern, replacement))


def _deduplicate(
    rows: DataFrame, subset: Sequence[str] = (), order_by: Sequence[str] = ()
) -> DataFrame:
    key = list(subset or rows.columns)
    return (
        greatest_per_key(rows, key, order_by) if order_by else rows.dropDuplicates(key)
    )


_RULE_HANDLERS: dict[str, Callable[..., DataFrame]] = {
    "trim": _make_column_transform(trim),
    "lower": _make_column_transform(lower),
    "upper": _make_column_transform(upper),
    "fillna": _fill_nulls,
    "dropna": _drop_nulls,
    "deduplicate": _deduplicate,
    "cast": _cast_column,
    "regex_replace": _regex_replace,
}
