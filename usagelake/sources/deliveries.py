"""Split ingestion history into load runs to backfill one period at a time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from usagelake.functions.dates import utc_midnight


def delivered_before(
    df: DataFrame, cutoff: date | None, time: str = "_ingest_timestamp"
) -> DataFrame:
    """Return rows ingested before midnight UTC on ``cutoff``, or all rows if ``cutoff`` is None."""
    return df.filter(col(time) < utc_midnight(cutoff)) if cutoff else df


@dataclass(frozen=True)
class LoadRun:
    """A load covering the ingestion interval ``[start, end)``. A bound of None leaves that side unbounded."""

    number: int
    start: date | None
    end: date | None

    def so_far(self, df: DataFrame, time: str = "_ingest_timestamp") -> DataFrame:
        """Return all rows ingested before the end of this run's interval."""
        return delivered_before(df, self.end, time)

    def new(self, df: DataFrame, time: str = "_ingest_timestamp") -> DataFrame:
        """Return this run's incremental rows, ingested since the previous run."""
        df = self.so_far(df, time)
        return df.filter(col(time) >= utc_midnight(self.start)) if self.start else df

    def mark(self, df: DataFrame, column: str = "load_run") -> DataFrame:
        return df.withColumn(column, lit(self.number))


def build_load_runs(cutoffs: Sequence[date]) -> list[LoadRun]:
    """Build runs numbered from 1: one ending at midnight UTC on each cutoff, plus a final open-ended run."""
    intervals = pairwise([None, *sorted(cutoffs), None])
    return [
        LoadRun(run_number, start, end)
        for run_number, (start, end) in enumerate(intervals, 1)
    ]
