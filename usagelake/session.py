"""Spark session creation and configuration. Jobs accept any session; only the CLI creates its own."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Spark's default INT96 timestamps have no min/max statistics, which prevents data skipping on time filters.
TIMESTAMP_PUSHDOWN_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Keep AQE from coalescing a small load into one task, which would open every partition's files sequentially.
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}
# State for all event IDs does not fit in the executor heaps, and each micro-batch should checkpoint only its changes.
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_lock = Lock()


def session_builder(master: str | None = None) -> SparkSession.Builder:
    """Return a session builder tuned for these jobs. If ``master`` is omitted, the launcher sets it."""
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # The session stream creates a checkpoint per micro-batch. Let Spark clean up the checkpoints it created.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Reuse generated code across runs and batches, which repeat the same plans.
        # Disabling artifact isolation is safe because no job adds its own classes.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        # Capturing the Python call site of every column expression takes longer than building the expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    if master:
        settings["spark.master"] = master
    if master and master.startswith("local"):
        settings["spark.sql.shuffle.partitions"] = "8"
        # Listing local directories on the driver is faster than launching a parallel listing job.
        settings["spark.sql.sources.parallelPartitionDiscovery.threshold"] = "2048"
    return SparkSession.builder.appName("usagelake").config(map=settings)


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply tuning settings, skipping any that are already set explicitly on the session.

    Settings are reference-counted across threads and unset when the last context using them exits.
    """
    with _lock:
        managed_keys = [
            key
            for key in settings
            if _conf_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            _conf_ref_counts[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _lock:
            for key in managed_keys:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)
