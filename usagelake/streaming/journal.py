"""Write-ahead journal of micro-batch results, for streams that cannot safely recompute a batch on retry."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from usagelake import storage


class BatchJournal:
    """Persists the result of a stream's current micro-batch in a directory alongside its checkpoint."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._rows = f"{folder}/rows"
        self._notes = f"{folder}/notes"
        self._written: list[storage.ScratchPath] = []

    def computed_once(
        self, batch_id: int, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return the result committed by an earlier attempt at this batch, or compute and persist it."""
        dir_name = self._finished().get(batch_id) or self._write(batch_id, compute())
        return self._spark.read.parquet(f"{self._rows}/{dir_name}")

    def _finished(self) -> dict[int, str]:
        marker_names = storage.list_names(self._spark, self._notes)
        markers = (
            storage.read_text(self._spark, f"{self._notes}/{name}").split()
            for name in marker_names
        )
        return {int(batch_id): dir_name for batch_id, dir_name in markers}

    def _write(self, batch_id: int, df: DataFrame) -> str:
        # Spark starts a batch only after committing the previous one, so the previous result is safe to delete.
        while self._written:
            self._written.pop().remove()
        data_dir = storage.ScratchPath(self._spark, self._rows)
        marker = storage.ScratchPath(self._spark, self._notes)
        df.write.parquet(data_dir.location)
        marker.write_text(f"{batch_id} {data_dir.name}")
        self._written = [data_dir, marker]
        return data_dir.name
