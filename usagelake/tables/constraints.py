"""Not-null, check and unique constraints, which Parquet tables do not enforce by themselves."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, raise_error, when

from usagelake.functions.quoting import column_named, quote_name
from usagelake.operators.dedup import find_duplicate_values
from usagelake.operators.row_rules import RowRules, first_violated_rule

_VIOLATION_PATTERN = re.compile(r"A row for \S+ breaks constraint \w+")


class ConstraintViolation(Exception):
    """A write was refused. The table is as it was before."""


def not_null(columns: Iterable[str]) -> dict[str, str]:
    return {f"null_{name}": f"{quote_name(name)} IS NOT NULL" for name in columns}


def enforce_constraints(rows: DataFrame, rules: RowRules, table: str) -> DataFrame:
    """The same rows, but the first one that breaks a rule fails the job before it is written.

    The test rides on the write itself and costs no pass of its own. It is part of a column and not a filter,
    because a filter could be moved ahead of the steps that remove bad rows.
    """
    if not rules:
        return rows
    broken = first_violated_rule(rules)
    carrier = rows.columns[0]
    refusal = raise_error(concat(lit(f"A row for {table} breaks constraint "), broken))
    return rows.withColumn(
        carrier, when(broken.isNull(), column_named(carrier)).otherwise(refusal)
    )


def require_unique(rows: DataFrame, columns: Sequence[str], table: str) -> None:
    for column in columns:
        if not find_duplicate_values(rows, column).isEmpty():
            raise ConstraintViolation(
                f"Rows for {table} repeat values of unique column {column}"
            )


@contextmanager
def reported() -> Iterator[None]:
    """Turn the failure of a job over guarded rows into a ``ConstraintViolation``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if violation := _VIOLATION_PATTERN.search(str(error)):
            raise ConstraintViolation(violation.group()) from error
        raise
