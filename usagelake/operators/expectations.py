"""Validate a DataFrame against data quality expectations and apply a failure policy.

An expectation is a mapping with a ``type``, a ``column`` and the parameters for that type. Only
``not_null`` treats nulls as failures.

========  ===========================================================
type      parameters
========  ===========================================================
not_null
unique
range     min, max; both are inclusive and either may be omitted
regex     pattern; it may match anywhere unless it is anchored
in_set    values
========  ===========================================================
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from usagelake.functions.usage import sum_or_zero
from usagelake.operators.dedup import find_duplicate_values
from usagelake.operators.joins import skew_join, union_all
from usagelake.operators.row_rules import violates_any_rule, count_violations

log = logging.getLogger(__name__)

Expectation = Mapping[str, Any]

# Parameters allowed per type, besides "type" and "column". Types that accept parameters require at least one.
_ALLOWED_PARAMS = {
    "not_null": set(),
    "unique": set(),
    "range": {"min", "max"},
    "regex": {"pattern"},
    "in_set": {"values"},
}


class FailurePolicy(StrEnum):
    """How to handle rows that fail validation: warn and keep them, drop them, or fail the load."""

    WARN = "warn"
    DROP = "drop"
    FAIL = "fail"


@dataclass(frozen=True)
class ValidationResult:
    """Validation summary. ``failures`` maps each failed expectation to its unexpected row count."""

    rows_read: int
    rows_failed: int
    failures: Mapping[str, int]


class QualityError(Exception):
    """Raised when a blocking data quality check fails."""

    def __init__(self, message: str, findings: ValidationResult | None = None):
        super().__init__(message)
        self.findings = findings


def validate(rows: DataFrame, expectations: Sequence[Expectation]) -> DataFrame:
    """Return one row per expectation with total, null and unexpected counts and a ``success`` flag.

    All row-level expectations share one scan. Each ``unique`` expectation adds one aggregation on its column.
    """
    _validate_expectation_config(expectations)
    if not expectations:
        raise ValueError("There are no expectations to validate.")
    report_dfs = [
        _check_uniqueness(rows, spec)
        for spec in expectations
        if spec["type"] == "unique"
    ]
    result_structs = [
        _build_result_struct(
            spec,
            F.count("*"),
            count_if(isnull(spec["column"])),
            count_if(~_build_condition(spec)),
        )
        for spec in expectations
        if spec["type"] != "unique"
    ]
    if result_structs:
        report_dfs.append(
            rows.agg(array(*result_structs).alias("outcomes")).select(
                inline("outcomes")
            )
        )
    return union_all(report_dfs).withColumn("success", col("unexpected_count") == 0)


def enforce(
    rows: DataFrame,
    expectations: Sequence[Expectation],
    policy: FailurePolicy | str = FailurePolicy.WARN,
) -> tuple[DataFrame, ValidationResult]:
    """Validate eagerly, log failed expectations, and return the rows the policy allows along with a summary.

    With ``fail``, any failure raises ``QualityError``. With ``drop``, all rows that share a value in a
    unique column are dropped, since there is no way to tell which one is correct.
    """
    policy = FailurePolicy(policy)
    _validate_expectation_config(expectations)
    flagged_df, rules = rows, {}
    for index, spec in enumerate(expectations):
        rule_name = f"_expectation_{index}"
        if spec["type"] == "unique":
            duplicates_df = find_duplicate_values(
                rows, spec["column"]
            ).withColumnRenamed("duplicates", rule_name)
            flagged_df = skew_join(flagged_df, duplicates_df, [spec["column"]])
            rules[rule_name] = isnull(rule_name)
        else:
            rules[rule_name] = _build_condition(spec)

    rows_read, *unexpected_counts, rows_failed = count_violations(
        flagged_df, rules
    ).first()
    failures = {
        _describe(spec): count
        for spec, count in zip(expectations, unexpected_counts)
        if count
    }
    result = ValidationResult(rows_read, rows_failed, failures)
    for description, count in failures.items():
        log.warning(
            "Expectation %s failed for %d of %d rows", description, count, rows_read
        )
    if failures and policy is FailurePolicy.FAIL:
        raise QualityError(
            f"{rows_failed} of {rows_read} rows failed: {failures}", result
        )
    if failures and policy is FailurePolicy.DROP:
        return (
            flagged_df.filter(~violates_any_rule(rules)).select(*rows.columns),
            result,
        )
    return rows, result


def _validate_expectation_config(expectations: Sequence[Expectation]) -> None:
    for spec in expectations:
        if spec.get("type") not in _ALLOWED_PARAMS:
            raise ValueError(
                f"Unknown expectation {spec}; the types are {', '.join(_ALLOWED_PARAMS)}."
            )
        allowed = _ALLOWED_PARAMS[spec["type"]]
        provided = set(_get_params(spec))
        if "column" not in spec or provided - allowed or (allowed and not provided):
            raise ValueError(
                f"Bad expectation {spec}; it takes {', '.join(['column', *sorted(allowed)])}."
            )


def _get_params(expectation: Expectation) -> dict[str, Any]:
    return {
        name: value
        for name, value in expectation.items()
        if name not in ("type", "column") and value is not None
    }


def _describe(expectation: Expectation) -> str:
    params = (f"{name}={value}" for name, value in _get_params(expectation).items())
    return f"{expectation['type']}({', '.join([expectation['column'], *params])})"


def _build_condition(expectation: Expectation) -> Column:
    column = col(expectation["column"])
    match _get_params(expectation):
        case {"min": min_value, "max": max_value}:
            return column.between(min_value, max_value)
        case {"min": min_value}:
            return column >= min_value
        case {"max": max_value}:
            return column <= max_value
        case {"pattern": pattern}:
            return column.rlike(pattern)
        case {"values": allowed_values}:
            return column.isNull() | column.isin(
                [value for value in allowed_values if value is not None]
            )
        case _:
            return column.isNotNull()


def _check_uniqueness(rows: DataFrame, expectation: Expectation) -> DataFrame:
    value = col("value")
    value_count = col("count")
    result_struct = _build_result_struct(
        expectation,
        sum_or_zero(value_count),
        sum_or_zero(when(value.isNull(), value_count)),
        sum_or_zero(when(value.isNotNull() & (value_count > 1), value_count)),
    )
    value_counts_df = rows.groupBy(col(expectation["column"]).alias("value")).count()
    return value_counts_df.agg(result_struct.alias("outcome")).select("outcome.*")


def _build_result_struct(
    expectation: Expectation,
    element_count: Column,
    null_count: Column,
    unexpected_count: Column,
) -> Column:
    return struct(
        lit(expectation["type"]).alias("expectation_type"),
        lit(expectation["column"]).alias("column_name"),
        element_count.alias("element_count"),
        null_count.alias("null_count"),
        unexpected_count.alias("unexpected_count"),
    )
