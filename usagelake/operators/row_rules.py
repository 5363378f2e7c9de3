"""Evaluate named row-level validation rules and count violations.

A condition on a null value evaluates to null. Filters treat that as a failure and check constraints treat it
as a pass, so each function documents its null handling.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

# Maps each rule name to the condition that valid rows satisfy, as a Column or a SQL expression.
RowRules = Mapping[str, Column | str]


def passes_all_rules(rules: RowRules) -> Column:
    """Return true if all rules pass, false if any is violated, otherwise null. In a filter, null counts as a failure."""
    return reduce(and_, _parse_rules(rules).values(), lit(True))


def violates_any_rule(rules: RowRules) -> Column:
    """Return whether a row violates any rule. Null counts as a pass."""
    return passes_all_rules(rules).eqNullSafe(False)


def first_violated_rule(rules: RowRules) -> Column:
    """Return the name of the first rule a row violates, or null if there is none. Null counts as a pass."""
    return coalesce(
        *(when(~condition, name) for name, condition in _parse_rules(rules).items())
    )


def unmet_rules(rules: RowRules) -> Column:
    """Return the names of the rules a row does not satisfy, in rule order. Null counts as a failure."""
    rule_names = (
        when(condition, None).otherwise(name)
        for name, condition in _parse_rules(rules).items()
    )
    return array_compact(array(*rule_names))


def count_violations(
    df: DataFrame, rules: RowRules, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count``, violations per rule and ``violating_rows`` by group in one scan. Null counts as a pass."""
    return df.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        *(
            count_if(~condition).alias(name)
            for name, condition in _parse_rules(rules).items()
        ),
        count_if(violates_any_rule(rules)).alias("violating_rows"),
    )


def count_outcomes(df: DataFrame, rules: RowRules) -> DataFrame:
    """Count the rows that pass, fail or evaluate to null for each rule, in one scan."""
    result_structs = (
        struct(
            lit(name).alias("expectation"),
            count_if(condition).alias("passed_rows"),
            count_if(~condition).alias("failed_rows"),
            count_if(condition.isNull()).alias("null_rows"),
        )
        for name, condition in _parse_rules(rules).items()
    )
    return df.agg(array(*result_structs).alias("outcomes")).select(inline("outcomes"))


def _parse_rules(rules: RowRules) -> dict[str, Column]:
    return {
        name: expr(condition) if isinstance(condition, str) else condition
        for name, condition in rules.items()
    }
