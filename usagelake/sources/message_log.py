"""Streaming message log sources: a Kafka cluster or a Parquet archive of its records.

Both expose ``topic``, ``record_partition``, ``record_offset``, ``record_timestamp`` and ``record_value``, so every
streaming job can use either source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from usagelake.sources.inputs import INPUT_SCHEMAS, input_location


class MessageLog(Protocol):
    def subscribe(self, topics: Sequence[str]) -> DataFrame:
        """Stream the topics' records, starting at the earliest offset or resuming from the query's checkpoint."""


@dataclass(frozen=True)
class KafkaLog:
    """A message log backed by Kafka.

    Requires Spark's Kafka connector. ``options``, such as security and batch size settings, are passed through to it.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def source_options(self, topics: Sequence[str]) -> dict[str, str]:
        subscription = {"subscribe": ",".join(topics), "startingOffsets": "earliest"}
        # Without minPartitions, each Kafka partition is read by a single task regardless of skew.
        parallelism = {"minPartitions": str(self.spark.sparkContext.defaultParallelism)}
        return {
            "kafka.bootstrap.servers": self.servers,
            **subscription,
            **parallelism,
            **self.options,
        }

    def subscribe(self, topics: Sequence[str]) -> DataFrame:
        return to_log_records(
            self.spark.readStream.load(format="kafka", **self.source_options(topics))
        )


def to_log_records(kafka_df: DataFrame) -> DataFrame:
    record_columns = (
        col(name).alias(f"record_{name}")
        for name in ("partition", "offset", "timestamp", "value")
    )
    return kafka_df.select("topic", *record_columns)


@dataclass(frozen=True)
class ArchivedLog:
    """A message log backed by a Parquet file, or by a directory that may receive new files."""

    spark: SparkSession
    location: str
    files_per_batch: int | None = None

    @classmethod
    def among_inputs(cls, spark: SparkSession, data_dir: str) -> ArchivedLog:
        return cls(spark, input_location(data_dir, "stream_records"))

    def subscribe(self, topics: Sequence[str]) -> DataFrame:
        reader = self.spark.readStream.schema(INPUT_SCHEMAS["stream_records"])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The streaming file source rejects a single-file path, but accepts a glob that matches only that file.
        parent, separator, name = self.location.rstrip("/").rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{name}}}").filter(
            col("topic").isin(*topics)
        )
